"""Hard negatives for contrastive training, found exactly by angular triangle filtering.

A hard negative of an anchor and one of its positives is a row of another label
that scores nearly as high as the positive, but not so high that it is probably
a positive without the label.

Scores are inner products of integer vectors. Every row stores its angles to a few
reference directions. Angles obey the triangle inequality, so those of an
anchor and of a row bound the angle between the two, and with their norms the score.
Rows are kept in small windows of similar angles. Only windows whose score
bounds overlap the scores that an anchor still looks for are scored. Bounds are
widened by more than rounding can take away, so no row is missed.

Rows and anchors are dealt to blocks of bounded size, and each pair of blocks is
one small task. Every anchor needs all rows, so the work grows with their product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import staged

REFERENCES = 32
ROW_BLOCK = 8192
ANCHOR_BLOCK = 8192
# Rows per window, and anchors that are scored together.
WINDOW = 128
GROUP = 128

# Vectors up to this length have scores that stay whole numbers of 64 bits.
LONGEST = float(1 << 28)
# Scores up to this one are exact in double precision.
_EXACT = float(1 << 53)
_NOTHING = -(1 << 62)
# The arc cosine of a rounded number is off by less than this.
_ANGLE_SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between rows and unit references; a zero vector counts as square to all."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


def store_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """`rows` (id, label, vector) with their norms and their angles to the references of their length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = _matrix(part.column("vector")).astype(float)
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                own = references if size == references.shape[1] else np.eye(1, size)
                angles = _angles(vectors, norms, own)
                listed = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(own), angles.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(norms), listed], [*names, "norm", "angles"])

    names = rows.columns
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(measure, f"{kinds}, norm double, angles array<double>")


def score_bounds(angles: np.ndarray, norms: np.ndarray, windows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of each window, (anchors, windows)."""
    nearest = np.zeros((len(angles), len(windows["low"])))
    farthest = np.full(nearest.shape, np.pi)
    for own, low, high in zip(angles.T[:, :, None], windows["low"].T, windows["high"].T):
        np.maximum(nearest, np.maximum(own - high, low - own), out=nearest)
        np.minimum(farthest, np.minimum(own + high, 2 * np.pi - own - low), out=farthest)
    best = np.cos(np.maximum(nearest - _ANGLE_SLACK, 0)) * norms[:, None]
    worst = np.cos(np.minimum(farthest + _ANGLE_SLACK, np.pi)) * norms[:, None]
    least = np.minimum(worst * windows["shortest"], worst * windows["longest"])
    most = np.maximum(best * windows["shortest"], best * windows["longest"])
    slack = 1 + 1e-9 * norms[:, None] * windows["longest"]
    return least - slack, most + slack


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest scores in each row, ties to smaller ids; _NOTHING is no score."""
    found = scores > _NOTHING
    if scores.shape[1] > count:
        found &= scores >= np.partition(scores, -count, axis=1)[:, -count, None]
    row, column = np.nonzero(found)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


class _Block:
    """The rows of one block in windows of similar angles."""

    def __init__(self, table: pa.Table):
        angles = _matrix(table["angles"])
        closest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), closest], closest))
        table, angles = table.take(pa.array(order)), angles[order]
        self.vectors = _matrix(table["vector"])
        self.ids, self.labels, self.norms = (table[name].to_numpy() for name in ("id", "label", "norm"))
        starts = np.arange(0, len(order), WINDOW)
        self.window = np.arange(len(order)) // WINDOW
        self.windows = {
            "low": np.minimum.reduceat(angles, starts),
            "high": np.maximum.reduceat(angles, starts),
            "shortest": np.minimum.reduceat(self.norms, starts),
            "longest": np.maximum.reduceat(self.norms, starts),
        }
        self.starts = starts

    def scores(self, anchors: np.ndarray, norms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of anchors and the given rows."""
        kind = float if norms.max(initial=0) * self.norms.max(initial=0) < _EXACT else np.int64
        return anchors.astype(kind) @ self.vectors[rows].astype(kind).T

    def nearest_of_label(self, asked: dict[str, np.ndarray], count: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, row, score) of each anchor's `count` highest other rows with its label."""
        least, most = score_bounds(asked["angles"], asked["norm"], self.windows)
        same = asked["label"][:, None] == self.labels[None, :]
        # The windows with the highest least scores that surely hold enough rows, the anchor's own left out.
        order = np.argsort(-least, axis=1)
        held = np.cumsum(np.take_along_axis(np.add.reduceat(same, self.starts, axis=1, dtype=int), order, axis=1), axis=1)
        enough = held > count
        last = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
        bound = np.where(enough[:, -1:], np.take_along_axis(least, last, axis=1), -np.inf)
        rows = np.flatnonzero((most >= bound).any(axis=0)[self.window])
        scores = self.scores(asked["vector"], asked["norm"], rows)
        scores[~same[:, rows] | (asked["id"][:, None] == self.ids[rows])] = _NOTHING
        anchor, column = _first(scores, self.ids[rows], count)
        yield anchor, rows[column], scores[anchor, column]

    def below(
        self, asked: dict[str, np.ndarray], percent: tuple[int, int], count: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, row, score, place) of the `count` highest rows of other labels below each of the anchor's positives."""
        least, most = score_bounds(asked["angles"], asked["norm"], self.windows)
        low, high = -(-asked["positives"] * percent[0] // 100), asked["positives"] * percent[1] // 100
        reached = (most[:, None, :] >= low[:, :, None]) & (least[:, None, :] <= high[:, :, None]) & (low <= high)[:, :, None]
        rows = np.flatnonzero(reached.any(axis=(0, 1))[self.window])
        scores = self.scores(asked["vector"], asked["norm"], rows)
        scores[asked["label"][:, None] == self.labels[rows]] = _NOTHING
        for place in range(low.shape[1]):
            fits = (scores >= low[:, place, None]) & (scores <= high[:, place, None])
            anchor, column = _first(np.where(fits, scores, _NOTHING), self.ids[rows], count)
            yield anchor, rows[column], scores[anchor, column], np.full(len(anchor), place)


def _searched(rows: DataFrame, anchors: DataFrame, search: Callable, names: list[str], out: str) -> DataFrame:
    """(anchor_id, id, score, ...) that `search` yields for each pair of blocks."""
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumns(
            {
                "dimensions": F.size("vector"),
                own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)),
                other: F.explode(F.sequence(*(F.lit(at).cast("long") for at in (0, other_blocks - 1)))),
            }
        )

    keys = ["dimensions", "row_block", "anchor_block"]
    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*keys)
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*keys)
    fields = ["anchor_id", "id", "score", "place"][: len(out.split(","))]

    def pair(stored: pa.Table, sought: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * len(fields)]
        if len(stored) and len(sought):
            block = _Block(stored)
            # Anchors near the same reference share windows.
            sought = sought.take(pa.array(np.argsort(_matrix(sought["angles"]).argmin(axis=1), kind="stable")))
            for first in range(0, len(sought), GROUP):
                part = sought.slice(first, GROUP)
                asked = {name: part[name].to_numpy() for name in ("id", "label", "norm")}
                asked |= {name: _matrix(part[name]) for name in ("vector", "angles", *names)}
                for anchor, row, *numbers in search(block, asked):
                    found.append([asked["id"][anchor], block.ids[row], *(n.astype(np.int64) for n in numbers)])
        return pa.table({name: np.concatenate(column) for name, column in zip(fields, zip(*found))})

    return left.cogroup(right).applyInArrow(pair, out)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first `count` rows per key, ranked by score and id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components x count as
    floor(scale * x). An anchor's positives are the `positives` other rows of its
    label with the highest scores. For each, the `negatives` highest rows of other
    labels are returned whose score lies between the two `percent` of the
    positive's. Ties go to the smaller id. A positive below zero has no negatives.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if the scaled vector is longer than `LONGEST`; only
    vectors of equal length are compared. Labels are whole numbers, ids are unique.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    used = F.col(id_col).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite
    whole = rows.where(F.coalesce(used, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # Directions of a few rows lie closer to the others than random ones.
    sample = whole.orderBy(F.xxhash64("id"), "id").select("vector").limit(REFERENCES).collect()
    stored = staged(store_angles(whole, _unit_references([row["vector"] for row in sample])), "stored-angles")
    stored = stored.where(F.col("norm") <= LONGEST)
    data, anchors = stored.drop("is_anchor"), stored.where("is_anchor").drop("is_anchor")

    def near(block: _Block, asked: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        return block.nearest_of_label(asked, positives)

    found = _searched(data, anchors, near, [], "anchor_id long, id long, score long")
    best = staged(_ranked(found, ["anchor_id"], positives), "positives")

    # As many positives for each anchor: below a score of -1 there are no negatives.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda positive: positive.score)
    padded = F.concat(scores, F.array_repeat(F.lit(-1).cast("long"), positives - F.size(scores)))
    asked = anchors.join(best.groupBy(F.col("anchor_id").alias("id")).agg(padded.alias("positives")), "id")
    asked = staged(asked, "anchors-with-positives")

    def hard(block: _Block, asked: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        return block.below(asked, percent, negatives)

    found = _searched(data, asked, hard, ["positives"], "anchor_id long, id long, score long, place long")
    ranked = _ranked(found, ["anchor_id", "place"], negatives)
    positive = best.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return ranked.join(positive, ["anchor_id", "place"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _unit_references(vectors: list[list[int]]) -> np.ndarray:
    """Directions of all sampled vectors as long as the first, or none."""
    same = [vector for vector in vectors if len(vector) == len(vectors[0]) and any(vector)]
    if not same:
        return np.zeros((0, 0))
    rows = np.array(same, dtype=float)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
