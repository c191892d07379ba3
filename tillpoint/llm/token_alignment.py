"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers see a text behind one space. Where a token of either ends at the
same byte, the text can be cut; between two such cuts lies a group of tokens
that only match as a whole. Cuts are found by divide and conquer: from the end
nearest the middle of a stretch, bisection leaps between both tokenizers' ends
until they agree, and both halves go on alone. A stretch without a cut inside is
a group. All stretches of a batch of texts are halved at the same time.

How often two ids end together over the whole corpus tells which token of one
vocabulary stands for which of the other. Of two tokens that end at the same
byte one ends with the other, so at most as many pairs of ids exist as both
vocabularies have bytes, whatever the corpus. That bounds the table that is sent
to all tasks.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.byte_tokens import ByteTokenizer

# Texts are encoded and aligned in groups of about this many characters.
GROUP_CHARS = 1 << 18
# Texts whose links are rated together.
RATED_ROWS = 500

_SPACE = "▁"


class BytePairs:
    """A byte-level vocabulary in a tokenizer JSON file, whose texts are split in the usual way."""

    def __init__(self, content: bytes):
        parts = json.loads(content)
        if parts["model"]["type"] != "BPE" or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"]:
            raise ValueError("the tokenizer file holds no plain byte-level vocabulary")
        byte_of = _bytes_of_characters()
        numbers = {bytes(map(byte_of.get, entry)): at for entry, at in parts["model"]["vocab"].items() if set(entry) <= set(byte_of)}
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in parts["model"]["merges"])
        merged = (bytes(map(byte_of.get, "".join(pair))) for pair in merges)
        # Earlier merges win, whatever the ids are.
        ranked = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *merged]))
        self.ids = np.array([numbers[token] for token in ranked])
        self.tokens, self.lossless = ranked, True
        self._encode = ByteTokenizer({token: rank for rank, token in enumerate(ranked)}).encode

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Places in `tokens` and `ids`."""
        return [self._encode(" " + text) for text in texts]


class Pieces:
    """A vocabulary of text pieces with single bytes as fallback; it puts the space before a text itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model, self.lossless = SentencePieceProcessor(model_proto=content), False
        self.ids = np.arange(self._model.get_piece_size())
        self.tokens = [self._bytes(number) for number in self.ids.tolist()]

    def _bytes(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(_SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def _loaded(content: bytes) -> BytePairs | Pieces:
    return BytePairs(content) if content.lstrip()[:1] == b"{" else Pieces(content)


def common_ends(one: np.ndarray, other: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The values that two rising arrays share, sorted, found by halving the stretches between `known` ones.

    `known` is a rising array of shared values; it holds the last of both arrays.
    """
    # A stretch lies between two places of `one`, whose values are cuts already.
    high = np.searchsorted(one, known)
    low = np.concatenate([[-1], high[:-1]])
    cuts = [high]
    while True:
        inside = high - low > 1
        low, high = low[inside], high[inside]
        if not len(low):
            return one[np.sort(np.concatenate(cuts))]
        middle = (low + high) // 2
        found = np.full(len(low), -1, dtype=np.int64)
        # First towards the end of the stretch, then, without success, towards its start.
        for leap in (_at_or_after, _at_or_before):
            left = np.flatnonzero(found < 0)
            at = middle[left]
            while len(left):
                there = leap(other, one[at])
                shared = there == one[at]
                found[left[shared]] = at[shared]
                left, at = left[~shared], np.searchsorted(one, there[~shared], side="left" if leap is _at_or_after else "right")
                at -= leap is _at_or_before
                within = (at > low[left]) & (at < high[left])
                left, at = left[within], at[within]
        cut = found >= 0
        low, high, found = low[cut], high[cut], found[cut]
        cuts.append(found)
        low, high = np.stack([low, found], axis=1).ravel(), np.stack([found, high], axis=1).ravel()


def _at_or_after(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The smallest end from each value on; the last end is not exceeded."""
    return ends[np.searchsorted(ends, values)]


def _at_or_before(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The largest end up to each value, 0 where there is none."""
    place = np.searchsorted(ends, values, side="right") - 1
    return np.where(place >= 0, ends[place], 0)


@functools.lru_cache(maxsize=4)
def _lengths(model: BytePairs | Pieces) -> np.ndarray:
    return np.array([len(token) for token in model.tokens], dtype=np.int64)


class Alignment:
    """Both encodings of a batch of texts, cut into groups where tokens of both end together."""

    def __init__(self, texts: list[str], models: tuple[BytePairs | Pieces, BytePairs | Pieces]):
        encoded = [model.encode(texts) for model in models]
        whole = [bool(text) for text in texts]
        for model, lists in zip(models, encoded):
            if not model.lossless:
                pairs = zip(whole, texts, lists)
                whole = [ok and b"".join(map(model.tokens.__getitem__, own)) == b" " + text.encode() for ok, text, own in pairs]
        self.ids, self.counts, ends = [], [], []
        for model, lists in zip(models, encoded):
            kept = [own if ok else [] for own, ok in zip(lists, whole)]
            places = np.fromiter(chain.from_iterable(kept), np.int64)
            self.ids.append(model.ids[places])
            self.counts.append(np.array([len(own) for own in kept], dtype=np.int64))
            ends.append(np.cumsum(_lengths(model)[places]))
        self.groups = np.zeros(len(texts), np.int64)
        filled = self.counts[0] > 0
        # Every text with tokens ends with a cut.
        text_ends = ends[0][np.cumsum(self.counts[0])[filled] - 1]
        cuts = common_ends(ends[0], ends[1], text_ends) if len(text_ends) else text_ends
        self.groups[filled] = np.diff(np.searchsorted(cuts, text_ends, side="right"), prepend=0)
        # How many tokens of each vocabulary come before the end of each group.
        self.stops = [np.searchsorted(own, cuts, side="right") for own in ends]
        self.sizes = [np.diff(stops, prepend=0) for stops in self.stops]

    def links(self) -> np.ndarray:
        first, second = (ids[stops - 1] for ids, stops in zip(self.ids, self.stops))
        return (first << 32) | second

    def written_groups(self) -> list[str]:
        """`1,2|7;3|8,9`: per text the ids of all groups, the first vocabulary's before the second's."""
        (first, second), stops, sizes = self.ids, self.stops, self.sizes
        first_place = np.arange(len(first)) + np.repeat(stops[1] - sizes[1], sizes[0])
        second_place = np.arange(len(second)) + np.repeat(stops[0], sizes[1])
        # Each id stands three times in the table of words, with the marks that may follow it.
        words = np.empty(len(first) + len(second), np.int64)
        words[first_place], words[second_place] = 3 * first, 3 * second
        words[first_place[stops[0] - 1]] += 1
        words[second_place[stops[1] - 1]] += 2
        table = _marked_ids(1 << (int(words.max(initial=0)) // 3).bit_length())
        written = list(map(table.__getitem__, words.tolist()))
        bounds = np.concatenate([[0], np.cumsum(self.counts[0] + self.counts[1])]).tolist()
        return ["".join(written[start:stop])[:-1] for start, stop in pairwise(bounds)]

    def digests(self) -> list[str]:
        return [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in self.written_groups()]


@functools.lru_cache(maxsize=1)
def _marked_ids(size: int) -> list[str]:
    return [f"{number}{mark}" for number in range(size) for mark in ",|;"]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


_INTS, _LONGS = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())

# What an alignment can return for each text.
OUTPUTS: dict[str, tuple[T.DataType, Callable[[Alignment], pa.Array]]] = {
    "first_ids": (_INTS, lambda a: _lists(a.ids[0].astype(np.int32), a.counts[0])),
    "second_ids": (_INTS, lambda a: _lists(a.ids[1].astype(np.int32), a.counts[1])),
    "first_sizes": (_INTS, lambda a: _lists(a.sizes[0].astype(np.int32), a.groups)),
    "second_sizes": (_INTS, lambda a: _lists(a.sizes[1].astype(np.int32), a.groups)),
    "n_first": (T.LongType(), lambda a: pa.array(a.counts[0])),
    "n_second": (T.LongType(), lambda a: pa.array(a.counts[1])),
    "n_groups": (T.LongType(), lambda a: pa.array(a.groups)),
    "links": (_LONGS, lambda a: _lists(a.links(), a.groups)),
    "groups": (T.StringType(), lambda a: pa.array(a.written_groups(), pa.string())),
    "groups_sha256": (T.StringType(), lambda a: pa.array(a.digests(), pa.string())),
}


def align_tokens(
    docs: DataFrame,
    first_file: str,
    second_file: str,
    outputs: Sequence[str] = ("first_ids", "second_ids", "first_sizes", "second_sizes"),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per text with its id and the chosen outputs.

    Group g of a text has the next `first_sizes[g]` of its `first_ids` and the next
    `second_sizes[g]` of its `second_ids`. `groups` writes this as text, and
    `groups_sha256` is its digest, empty without tokens. `links` holds for each group
    the two ids that end it, as first id * 2^32 + second id.

    The files hold a byte-level vocabulary (tokenizer JSON) or a piece model each.
    Strings of special tokens count as plain text. There are no tokens for texts that are
    null or empty, or that a tokenizer changes, so that its tokens don't give back the text.
    """
    contents = [Path(name).read_bytes() for name in (first_file, second_file)]
    names = ["doc_id", *outputs]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = tuple(map(_loaded, contents))
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False))
            row = 0
            while row < len(batch):
                reach = (sizes[row - 1] if row else 0) + GROUP_CHARS
                stop = max(row + 1, int(np.searchsorted(sizes, reach, side="right")))
                part = batch.slice(row, stop - row)
                found = Alignment(part.column(1).to_pylist(), models)
                yield pa.RecordBatch.from_arrays([part.column(0), *(OUTPUTS[name][1](found) for name in outputs)], names)
                row = stop

    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), value.alias("text"), F.length(value).alias("size"))
    fields = [rows.schema["doc_id"], *(T.StructField(name, OUTPUTS[name][0]) for name in outputs)]
    return rows.mapInArrow(align, T.StructType(fields))


@dataclass(frozen=True)
class LinkCounts:
    """All links of a corpus in rising order, with their counts and the highest count of their second id."""

    links: np.ndarray
    counts: np.ndarray
    highest: np.ndarray


def count_links(aligned: DataFrame) -> LinkCounts:
    """How often each pair of ids is linked over all texts of `aligned`, which has the column `links`."""
    table = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    links, counts = table["link"].to_numpy(), table["count"].to_numpy()
    second = links & 0xFFFFFFFF
    best = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(best, second, counts)
    return LinkCounts(links, counts, best[second])


def rate_links(aligned: DataFrame, counts: LinkCounts) -> DataFrame:
    """`aligned` with two columns in place of `links`, which tell how usual these are.

    `n_best` counts links that are the most frequent of their second id, ties
    included; `count_sum` adds up the counts of all links.
    """
    kept = [name for name in aligned.columns if name != "links"]
    names = [*kept, "n_best", "count_sum"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), RATED_ROWS):
                part = batch.slice(row, RATED_ROWS)
                links = part.column("links")
                bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))])
                place = np.searchsorted(counts.links, links.flatten().to_numpy())
                found = counts.counts[place]
                totals = (np.concatenate([[0], np.cumsum(own)]) for own in (found == counts.highest[place], found))
                numbers = [pa.array(total[bounds[1:]] - total[bounds[:-1]]) for total in totals]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *numbers], names)

    fields = [*(aligned.schema[name] for name in kept), *(T.StructField(name, T.LongType()) for name in names[-2:])]
    return aligned.mapInArrow(rate, T.StructType(fields))
