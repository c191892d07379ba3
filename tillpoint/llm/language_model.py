"""A hashed maximum-entropy language model, trained and applied over a whole corpus.

A word's probability has three factors: its class given the words before, its group
within the class given the class and the words before, and its share within the
group. Classes are word endings and groups are hashes of the word. The first two
factors are softmax distributions over features of the history: the previous word,
the ending of the previous word, the endings of the previous two, and, skipping one,
the word and the ending before it. Shares come from exact counts over the training texts.

Every feature has weights of its own, however rare it is, so the model grows with the corpus. Blocks take gradient steps on their own, and their
weights are averaged. Neither weights nor the vocabulary are ever collected: blocks send
both, cut by ranges of their hashes, to tasks that add them up and answer each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tokens import mix, words_with_endings
from tillpoint.session import staged

# Classes, and groups in each class. A word's hash holds both in its lowest bits.
SPLIT = 32
LEAVES = SPLIT * SPLIT
BATCH_WORDS = 1 << 15
RATE = 0.8

# Documents are learned and scored in blocks of about this size. A block has up to a feature for each word.
BLOCK_BYTES = 4 << 20

# Of the features in `_histories`, those that tell the groups of a class apart.
GROUP_KINDS = [0, 1, 3]

# Features keep the first 40 bits of their hashes: sorted, they lie so close that three bytes tell one from the next.
CUT_BITS = np.uint64(24)

_END = np.uint64(LEAVES)
_BITS = np.uint64(SPLIT - 1)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes, number of tokens per text) per group of texts, each text closed by an end token."""
    for _, words, bounds, endings in words_with_endings(texts):
        ends = bounds[1:] + np.arange(len(bounds) - 1)
        is_end = np.zeros(len(words) + len(ends), dtype=bool)
        is_end[ends] = True
        tokens = np.full(len(is_end), _END)
        # Only the end token is in class 0.
        tokens[~is_end] = (words & ~_BITS) | (1 + mix(endings) % np.uint64(SPLIT - 1))
        yield tokens, np.diff(bounds) + 1


def _histories(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Keys of every token's features, one row per kind; histories stop at the start of a text."""
    starts = np.cumsum(lengths) - lengths
    word, ending = [], []
    for back in (1, 2):
        before = np.roll(tokens, back)
        for start in range(back):
            before[(starts + start)[lengths > start]] = 0
        word.append(before)
        ending.append(np.where(before > 0, (before & _BITS) + np.uint64(1), np.uint64(0)))
    keys = (word[0], ending[0], ending[0] * np.uint64(SPLIT + 1) + ending[1], word[1], ending[1])
    return np.stack([mix(key * np.uint64(len(keys)) + np.uint64(kind)) for kind, key in enumerate(keys)])


@dataclass
class _Block:
    """The tokens of a block of texts, by their places in its sorted words and features.

    `choices` has, for classes and for groups, each token's value and the places of its features.
    """

    words: np.ndarray
    word_places: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    choices: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _Block:
        tokens, lengths = (np.concatenate(parts) for parts in zip(*_tokens(texts.combine_chunks())))
        words, word_places = _sorted_places(tokens[None])
        classes, groups = tokens & _BITS, tokens // np.uint64(SPLIT) & _BITS
        keys = _histories(tokens, lengths)
        within = mix(keys[GROUP_KINDS] + classes + np.uint64(1))
        kinds = len(keys)
        features, places = _sorted_places(np.concatenate([keys, within]) >> CUT_BITS)
        choices = [(classes.astype(np.int64), places[:kinds]), (groups.astype(np.int64), places[kinds:])]
        return cls(words, word_places[0], lengths, features, choices)


def _sorted_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and each key's place among them. `keys` has one row per kind."""
    codes, known = zip(*(pd.factorize(kind) for kind in keys))
    firsts = np.cumsum([0] + [len(kind) for kind in known])
    known = np.concatenate(known)
    order = np.argsort(known)
    places = np.empty(len(known), np.int32)
    places[order] = np.arange(len(known))
    return known[order], np.stack([places[first:][code] for first, code in zip(firsts, codes)])


def _chances(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    scores = weights[places[0]]
    for kind in places[1:]:
        scores += weights[kind]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _learn(weights: np.ndarray, values: np.ndarray, places: np.ndarray) -> None:
    """Gradient steps with per-weight step sizes, for the pairs of a feature and a value that occur."""
    seen = np.zeros(weights.shape, dtype=bool)
    seen[places, values] = True
    squares = np.ones_like(weights)
    for at in range(0, len(values), BATCH_WORDS):
        own, value = places[:, at : at + BATCH_WORDS], values[at : at + BATCH_WORDS]
        slope = -_chances(weights, own)
        slope[np.arange(len(value)), value] += 1.0
        rows, used = pd.factorize(own.ravel())
        # Adding up one column at a time is several times faster than adding rows.
        columns = np.ascontiguousarray(slope.T, dtype=np.float64)
        sums = [np.bincount(rows, np.tile(column, len(own)), len(used)) for column in columns]
        total = np.stack(sums, axis=1).astype(np.float32) * seen[used]
        scale = squares[used] + total * total
        squares[used] = scale
        total *= RATE
        total /= np.sqrt(scale, out=scale)
        weights[used] += total


def _packed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many weights each row has other than 0, and these: 11 bits in steps of 1/64, up to 16, and 5 for the column."""
    steps = np.clip(np.rint(weights * 64), -1023, 1023).astype(np.int16)
    row, column = np.nonzero(steps)
    pairs = (steps[row, column].astype(np.int64) + 1024) * SPLIT + column
    return np.bincount(row, minlength=len(weights)).astype(np.uint8), pairs.astype(np.uint16)


def _unpacked(sizes: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and weight of all `_packed` weights."""
    return np.repeat(np.arange(len(sizes)), sizes), pairs % SPLIT, (pairs.astype(np.float32) // SPLIT - 1024) / 64


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of `values` as one binary value per part; `ends` begins with 0."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values.tobytes())])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of `_cut` arrays, and where each part ends, from 0."""
    parts = column.to_pylist()
    ends = np.cumsum([0] + [len(part) for part in parts]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(parts), kind), ends


def _part_ends(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the packed weights of each part of the features end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[ends]


def _steps(keys: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
    """Sorted keys as steps from one to the next in their part; the `far` bytes are mostly 0 and take hardly any space."""
    steps = np.diff(keys, prepend=np.uint64(0))
    first = ends[:-1][np.diff(ends) > 0]
    steps[first] = keys[first]
    sizes = {"near": (0, np.uint16), "middle": (16, np.uint8), "far": (24, np.uint64)}
    return {name: _cut((steps >> np.uint64(bits)).astype(kind), ends) for name, (bits, kind) in sizes.items()}


def _from_steps(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of `_steps`, and where each part ends, from 0."""
    steps, ends = _joined(table["far"], np.uint64)
    middle = _joined(table["middle"], np.uint8)[0].astype(np.uint64)
    steps = (steps << np.uint64(24)) + (middle << np.uint64(16)) + _joined(table["near"], np.uint16)[0]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(steps, dtype=np.uint64)])
    return sums[1:] - np.repeat(sums[ends[:-1]], np.diff(ends)), ends


LEARNED = (
    "share long, block long, words binary, counts binary, near binary, middle binary, far binary, "
    "seen binary, sizes binary, pairs binary"
)
ANSWERS = "share long, block long, totals binary, sizes binary, pairs binary, leaves array<array<long>>"


def train_blocks(rows: DataFrame, shares: int) -> DataFrame:
    """What the blocks of `rows` (block, learned, doc_id, text) need to score their texts, as parts of `ANSWERS`.

    A share is a range of hashes. The parts of a block, in order of their shares, hold the
    count of each of its sorted words in all training texts, and the weights of each of its
    sorted features: the mean over all blocks, by how often they saw the feature. One part of each share
    has its numbers of training tokens and of distinct words per leaf.
    """

    def learn(table: pa.Table) -> pa.Table:
        block = _Block.of(table["text"])
        taught = np.repeat(table["learned"].to_numpy(), block.lengths)
        weights = np.zeros((len(block.features), SPLIT), np.float32)
        seen = np.zeros(len(weights), np.int64)
        for values, places in block.choices:
            places = places[:, taught]
            _learn(weights, values[taught], places)
            seen += np.bincount(places.ravel(), minlength=len(seen))
        edges = np.arange(1, shares, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shares)
        ends = [
            np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
            for keys, bounds in ((block.words, edges), (block.features, edges >> CUT_BITS))
        ]
        counts = np.bincount(block.word_places[taught], minlength=len(block.words)).astype(np.uint32)
        sizes, pairs = _packed(weights)
        columns = {
            "share": np.arange(shares),
            "block": np.full(shares, table["block"][0].as_py()),
            "words": _cut(block.words, ends[0]),
            "counts": _cut(counts, ends[0]),
            **_steps(block.features, ends[1]),
            "seen": _cut(seen.astype(np.uint32), ends[1]),
            "sizes": _cut(sizes, ends[1]),
            "pairs": _cut(pairs, _part_ends(ends[1], sizes)),
        }
        return pa.table(columns).filter(pa.array((np.diff(ends[0]) > 0) | (np.diff(ends[1]) > 0)))

    def answer(table: pa.Table) -> pa.Table:
        words, word_ends = _joined(table["words"], np.uint64)
        place, known = pd.factorize(words)
        totals = np.bincount(place, _joined(table["counts"], np.uint32)[0], len(known)).astype(np.int64)
        leaf = (known % np.uint64(LEAVES)).astype(np.int64)
        leaves = [np.bincount(leaf, n, LEAVES).astype(np.int64).tolist() for n in (totals, totals > 0)]

        features, ends = _from_steps(table)
        at, distinct = pd.factorize(features)
        seen = _joined(table["seen"], np.uint32)[0].astype(np.float64)
        row, column, value = _unpacked(_joined(table["sizes"], np.uint8)[0], _joined(table["pairs"], np.uint16)[0])
        sums = np.bincount(at[row] * SPLIT + column, value * seen[row], len(distinct) * SPLIT).reshape(-1, SPLIT)
        means = sums / np.maximum(np.bincount(at, seen, len(distinct)), 1)[:, None]
        sizes, pairs = _packed(means.astype(np.float32)[at])
        return pa.table(
            {
                "share": table["share"],
                "block": table["block"],
                "totals": _cut(totals[place], word_ends),
                "sizes": _cut(sizes, ends),
                "pairs": _cut(pairs, _part_ends(ends, sizes)),
                "leaves": pa.array([leaves] + [None] * (len(table) - 1), pa.list_(pa.list_(pa.int64()))),
            }
        )

    return rows.groupBy("block").applyInArrow(learn, LEARNED).groupBy("share").applyInArrow(answer, ANSWERS)


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its log10 probabilities, learned from the rows where `learned` is true.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (single words with half a count added to each)
    and score (the maximum-entropy model). Ids are integers; null texts count as
    empty and have one token. With no training text every word is unknown.
    """
    rows = docs.select(
        F.coalesce(learned, F.lit(False)).alias("learned"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    # A share holds about as much as a block, at any corpus size.
    answers = staged(train_blocks(rows, blocks), "language-model")
    leaf_tokens, leaf_words = np.zeros(LEAVES), np.zeros(LEAVES)
    per_leaf = answers.where("leaves is not null").select(
        F.posexplode(F.arrays_zip(F.col("leaves")[0].alias("tokens"), F.col("leaves")[1].alias("words")))
    )
    for row in per_leaf.groupBy("pos").agg(F.sum("col.tokens").alias("tokens"), F.sum("col.words").alias("words")).collect():
        leaf_tokens[row["pos"]], leaf_words[row["pos"]] = row["tokens"], row["words"]
    all_tokens, all_words = leaf_tokens.sum(), leaf_words.sum()

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block.of(texts["text"])
        known = known.sort_by("share")
        totals = _joined(known["totals"], np.int64)[0]
        row, column, value = _unpacked(_joined(known["sizes"], np.uint8)[0], _joined(known["pairs"], np.uint16)[0])
        weights = np.zeros((len(block.features), SPLIT), np.float32)
        weights[row, column] = value
        leaf = (block.words % np.uint64(LEAVES)).astype(np.int64)
        base = np.log10((totals + 0.5) / (all_tokens + 0.5 * (all_words + 1)))[block.word_places]
        chance = np.log10((totals + 0.5) / (leaf_tokens[leaf] + 0.5 * (leaf_words[leaf] + 1)))[block.word_places]
        for values, places in block.choices:
            for at in range(0, len(values), BATCH_WORDS):
                own = slice(at, at + BATCH_WORDS)
                chances = _chances(weights, places[:, own])
                chance[own] += np.log10(np.maximum(chances[np.arange(len(chances)), values[own]], 1e-30))
        starts = np.cumsum(block.lengths) - block.lengths
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((totals > 0).astype(np.int64)[block.word_places], starts),
                "train_tokens": np.full(len(starts), int(all_tokens)),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(chance, starts),
            }
        )

    return (
        rows.groupBy("block")
        .cogroup(answers.drop("leaves").groupBy("block"))
        .applyInArrow(
            score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
    )
