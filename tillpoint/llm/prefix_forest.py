"""Approximate nearest neighbours by an LSH forest.

Each tree gives every vector a long string of hash bits, one per random
hyperplane, and keeps the strings sorted, so that all vectors sharing a prefix
with a query lie side by side (Bawa et al., "LSH Forest", 2005). A search descends
to the longest matching prefixes and then shortens them in all trees at once
until enough candidates are found, which are ranked by their exact cosine.

The index is split into blocks of bounded size and the queries into others;
each pair of blocks is one small task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import staged


TREES = 64
BITS = 32
# A search shortens prefixes until the trees together offer this many times
# the block's vectors, which one vector may do in several trees.
OFFERED = 0.6
INDEX_BLOCK = 8192
QUERY_BLOCK = 2048


def _hash_strings(vectors: np.ndarray) -> np.ndarray:
    """Hash strings of all vectors, (TREES, vectors), the first bit being the highest."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], TREES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def _matching(trees: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings sharing a prefix of `length` bits with each query begin and end, (TREES, queries)."""
    rest = BITS - length
    low = (strings >> rest) << rest
    begin = np.stack([np.searchsorted(tree, own) for tree, own in zip(trees, low)])
    end = np.stack([np.searchsorted(tree, own) for tree, own in zip(trees, low + (1 << rest))])
    return begin, end


def forest_candidates(vectors: np.ndarray, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """For each query, the positions of the vectors that a search of the forest offers."""
    strings, wanted = _hash_strings(vectors), _hash_strings(queries)
    order = np.argsort(strings, axis=1, kind="stable")
    trees = np.take_along_axis(strings, order, axis=1)
    begin, end = _matching(trees, wanted, BITS)
    for length in range(BITS - 1, -1, -1):
        short = (end - begin).sum(axis=0) < least
        if not short.any():
            break
        begin[:, short], end[:, short] = _matching(trees, wanted[:, short], length)
    for query in range(len(queries)):
        found = np.zeros(len(vectors), dtype=bool)
        for tree in range(TREES):
            found[order[tree, begin[tree, query] : end[tree, query]]] = True
        yield np.flatnonzero(found)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(float).reshape(len(values), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` nearest vectors found for each query, nearest first.

    `queries` has the same id and vector columns; a vector with the query's own
    id is no candidate. The score is the cosine in double precision, and ties go
    to the smaller id. Vectors that are null, all zero, or hold a null or a
    non-finite component take no part, on either side; only vectors of equal
    length are compared. Equal vectors are indexed once, however many there are.
    """

    def usable(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return whole.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    # The query's own id may be among the smallest of its copies, so one more is kept.
    kept = count + 1
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = usable(vectors).withColumn("place", place).where(F.col("place") <= kept)
    distinct = staged(
        firsts.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors"
    )
    wanted = staged(usable(queries), "neighbour-queries")
    index_blocks = max(1, -(-distinct.count() // INDEX_BLOCK))
    query_blocks = max(1, -(-wanted.count() // QUERY_BLOCK))

    def in_blocks(rows: DataFrame, key: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumns(
            {
                "dimensions": F.size("vector"),
                own: F.pmod(F.xxhash64(key), F.lit(own_blocks)).cast("int"),
                other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))),
            }
        )

    left = in_blocks(distinct, "ids", "index_block", index_blocks, "query_block", query_blocks)
    right = in_blocks(wanted, "id", "query_block", query_blocks, "index_block", index_blocks)
    keys = ["dimensions", "index_block", "query_block"]

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows, found, scores = [], [], []
        if len(index) and len(asked):
            stored, sought = _matrix(index["vector"]), _matrix(asked["vector"])
            # Scaling by the largest component first keeps squares within range.
            stored /= np.abs(stored).max(axis=1, keepdims=True)
            sought /= np.abs(sought).max(axis=1, keepdims=True)
            norms, own_norms = (np.sqrt((x * x).sum(axis=1)) for x in (stored, sought))
            heads = np.array([ids[0] for ids in index["ids"].to_pylist()])
            least = max(kept, int(OFFERED * len(stored)))
            for query, near in enumerate(forest_candidates(stored, sought, least)):
                cosine = (stored[near] * sought[query]).sum(axis=1) / (norms[near] * own_norms[query])
                best = np.lexsort((heads[near], -cosine))[:kept]
                rows += [query] * len(best)
                found.append(near[best])
                scores.append(cosine[best])
        at = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
        return pa.table(
            {
                "query_id": asked["id"].take(pa.array(rows, pa.int64())),
                "ids": index["ids"].take(at),
                "score": np.concatenate([np.zeros(0), *scores]),
            }
        )

    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(search, "query_id long, ids array<long>, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
