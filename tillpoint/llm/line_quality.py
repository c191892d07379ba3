"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from the line's own features, its
neighbours' features and the neighbours' labels. Training lines take the label of
their document. A document's quality is the mean of its lines' marginal
probabilities of being good, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillpoint.llm.tokens import hashed_words
from tillpoint.session import staged

# The field is fitted on at most this many labelled documents, those with the
# smallest id hashes, of at most this many lines each.
TRAIN_DOCUMENTS = 4000
TRAIN_LINES = 500

_ROUNDS = 150
_RATE = 0.1
_PENALTY = 1e-3

_UPPER, _DIGIT, _SYMBOL, _ANY = range(4)
_KINDS = np.zeros((4, 256), dtype=bool)
_KINDS[_UPPER, 65:91] = True
_KINDS[_DIGIT, 48:58] = True
_KINDS[_SYMBOL, 33:48] = _KINDS[_SYMBOL, 58:65] = _KINDS[_SYMBOL, 91:97] = _KINDS[_SYMBOL, 123:128] = True
_KINDS[_ANY] = True

# Own features (constant, capitals, digits, symbols, repeated words, word length,
# words), then capitals, symbols and repeats of the lines before and after.
FEATURES = 7 + 2 * 3


@dataclass(frozen=True)
class LineField:
    """Weights of the line features, and scores of going from one label to another."""

    weights: np.ndarray
    moves: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features per line, line lengths in bytes plus one, and each text's line bounds.

    Every text has at least one line; null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    lines = pa.compute.split_pattern(texts, "\n")
    bounds = lines.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    flat = lines.flatten().cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    own = np.zeros((len(flat), FEATURES), dtype=np.float64)
    sizes = np.diff(offsets)
    for row, words, ends in hashed_words(flat):
        rows = slice(row, row + len(ends) - 1)
        part = data[offsets[row] : offsets[row + len(ends) - 1]]
        at = offsets[row : row + len(ends)] - offsets[row]
        size = np.maximum(sizes[rows], 1)
        for feature, kind in ((1, _UPPER), (2, _DIGIT), (3, _SYMBOL)):
            before = np.concatenate([[0], np.cumsum(_KINDS[kind][part], dtype=np.int64)])
            own[rows, feature] = np.diff(before[at]) / size
        count = np.diff(ends)
        repeated = np.zeros(len(words) + 1, dtype=np.int64)
        for back in (1, 2, 3):
            repeated[back:-1] |= words[back:] == words[:-back]
        before = np.concatenate([[0], np.cumsum(repeated)])
        own[rows, 4] = np.diff(before[ends]) / np.maximum(count, 1)
        own[rows, 5] = np.minimum(size / np.maximum(count, 1), 40) / 10
        own[rows, 6] = np.log1p(count) / 5
    own[:, 0] = 1.0
    shared = own[:, [1, 3, 4]]
    own[1:, 7:10] = shared[:-1]
    own[:-1, 10:13] = shared[1:]
    own[bounds[:-1], 7:10] = 0.0
    own[bounds[1:] - 1, 10:13] = 0.0
    return own, sizes + 1.0, bounds


def _passes(good: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every line, (lines, 2) each, each summing to one.

    Texts advance side by side, one line at a time, longest first.
    """
    own = np.stack([1.0 - good, good], axis=1)
    jump = np.exp(moves)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    forward, backward = own.copy(), np.full_like(own, 0.5)
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] if len(lengths) else 1), side="left")
    for step, texts in enumerate(running, start=1):
        at = starts[:texts] + step
        message = (forward[at - 1] @ jump) * own[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    for back in range(2, len(running) + 2):
        texts = running[back - 2]
        at = starts[:texts] + lengths[:texts] - back
        message = (backward[at + 1] * own[at + 1]) @ jump.T
        backward[at] = message / message.sum(axis=1, keepdims=True)
    return forward, backward


def _good(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(features @ weights, -30, 30)))


def line_marginals(field: LineField, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The probability of each line to be good, given all lines of its text."""
    forward, backward = _passes(_good(features, field.weights), field.moves, bounds)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def fit_field(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> LineField:
    """Maximum-likelihood field for texts whose lines all carry the text's label (0 or 1)."""
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(labels):
        return LineField(weights, moves)
    line_labels = np.repeat(labels, np.diff(bounds)).astype(float)
    inner = np.setdiff1d(np.arange(1, len(features)), bounds)
    seen = np.bincount((line_labels[inner] * 3).astype(int), minlength=4).reshape(2, 2)
    first, second = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, _ROUNDS + 1):
        good = _good(features, weights)
        forward, backward = _passes(good, moves, bounds)
        both = forward * backward
        marginal = both[:, 1] / both.sum(axis=1)
        after = np.stack([1.0 - good[inner], good[inner]], axis=1) * backward[inner]
        pairs = forward[inner - 1][:, :, None] * np.exp(moves) * after[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slope = np.concatenate([features.T @ (line_labels - marginal), (seen - expected).ravel()]) / len(labels)
        slope -= _PENALTY * np.concatenate([weights, moves.ravel()])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        change = _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights = weights + change[:-4]
        moves = moves + change[-4:].reshape(2, 2)
    return LineField(weights, moves)


def train_line_field(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality"
) -> LineField:
    """Fit a field on a bounded sample of the labelled documents.

    Rows of `labels` with a null id or label take no part. Without any labelled
    document, every text gets the score 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    chosen = known.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = staged(chosen.orderBy(F.xxhash64("_id"), "_id").limit(TRAIN_DOCUMENTS), "quality-sample")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, _, bounds = line_features(batch.column(1))
            kept = [i for i in range(batch.num_rows) if bounds[i + 1] - bounds[i] <= TRAIN_LINES]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(kept, pa.int64())),
                    pa.array([features[bounds[i] : bounds[i + 1]].tobytes() for i in kept], pa.binary()),
                ],
                ["label", "features"],
            )

    sample = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(chosen, "_id")
    rows = sample.select("_label", "_text").mapInArrow(featured, "label int, features binary").toArrow()
    parts = [np.frombuffer(x, float).reshape(-1, FEATURES) for x in rows["features"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    return fit_field(np.concatenate([np.zeros((0, FEATURES)), *parts]), bounds, rows["label"].to_numpy())


def score_documents(docs: DataFrame, field: LineField, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with `score`: the length-weighted probability, 0 to 1, that a text's lines are good.

    All rows and columns stay, and an existing column `score` is replaced. Null
    and empty texts are scored as one empty line.
    """
    rest = docs.drop(score)
    names = [*rest.columns, score]
    at = names.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features, sizes, bounds = line_features(batch.column(at))
                good = line_marginals(field, features, bounds) * sizes
                quality = np.add.reduceat(good, bounds[:-1]) / np.add.reduceat(sizes, bounds[:-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quality)], names)

    return rest.mapInArrow(scored, StructType([*rest.schema, StructField(score, DoubleType())]))
