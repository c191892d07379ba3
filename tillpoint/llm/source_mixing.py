"""Interleave documents of several sources by target weights.

Each source is cut into blocks of equal text volume. If all sources could be read at
once, each at its weight, a block would be read from one moment to another:
its release time and its deadline. One block is read per slot, always the one
with the earliest deadline of those released. That keeps every source within less than
one block of its target at all times (Baruah et al., "Proportionate Progress",
1996). When a source runs out, the others share its part by weight.

Only the number and weight of blocks per source are needed to schedule them, so
this is done in one place; the number of blocks is bounded. Documents then look
up the slots of their blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordered import cumulative_sum
from tillpoint.session import staged

BLOCK_CHARS = 100_000
# Blocks grow with a very large corpus, so that there are about this many, and one per source, at most.
MOST_BLOCKS = 1_000_000
# Default weights are source sizes to this power, which favours small sources.
TEMPERING = 0.7


def earliest_deadline_slots(blocks: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """(source, block, slot) for every block of sources that have `blocks` blocks and `weights` each."""
    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # With all sources read at once at speeds `weights`, this is when each ends,
    # and how many blocks have been read by then.
    order = np.argsort(blocks / weights, kind="stable")
    ends = (blocks / weights)[order]
    read = np.cumsum(blocks[order]) + ends * (weights.sum() - np.cumsum(weights[order]))
    ends, read = np.append(0.0, ends), np.append(0.0, read)
    # Rounding must not move a time that is a whole number.
    release = np.floor(np.interp(block / weights[source], ends, read) + 1e-6)
    deadline = np.ceil(np.interp((block + 1) / weights[source], ends, read) - 1e-6)

    waiting = np.lexsort((source, deadline, release)).tolist()
    waiting.reverse()
    released, due = release.tolist(), deadline.tolist()
    ready: list[tuple[float, int]] = []
    slots = np.empty(len(source), np.int64)
    for slot in range(len(source)):
        while waiting and (released[waiting[-1]] <= slot or not ready):
            job = waiting.pop()
            heapq.heappush(ready, (due[job], job))
        slots[heapq.heappop(ready)[1]] = slot
    return pd.DataFrame({"source": source, "block": block, "slot": slots})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """`docs` with `mix_slot` and `mix_place`: sort by both to read the mix.

    `weights` gives each source's target share of the text, positive numbers of
    any sum; sources without one get the smallest. By default a source weighs
    its size to the power `TEMPERING`. Every document appears once. Once a source
    has no blocks left, the others keep their proportions. Documents of a
    source come in a fixed random order, and one longer than a block fills
    several. Rows without a source form one source named by the empty string.
    Existing columns of the two names are replaced. Ids are unique.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("_mix_id"),
        F.coalesce(F.col(source), F.lit("")).alias("_source"),
        (F.coalesce(F.length(text), F.lit(0)) + 1).cast("long").alias("_size"),
        F.xxhash64(id_col).alias("mix_place"),
    )
    through = staged(
        cumulative_sum(sized, "_size", [F.col("mix_place"), F.col("_mix_id")], groups=["_source"], out="_through"),
        "source-texts",
    )
    # One row per source.
    totals = through.groupBy("_source").agg(F.sum("_size").alias("size"), F.max(F.col("_through") - F.col("_size")).alias("last"))
    totals = totals.orderBy("_source").toPandas()
    if totals.empty:
        return docs.drop("mix_slot", "mix_place").withColumns({"mix_slot": F.lit(0).cast("long"), "mix_place": F.xxhash64(id_col)})
    length = max(BLOCK_CHARS, int(totals["size"].sum()) // MOST_BLOCKS)
    if weights is None:
        shares = totals["size"].to_numpy(float) ** TEMPERING
    else:
        least = min(weights.values(), default=1.0)
        shares = np.array([float(weights.get(name, least)) for name in totals["_source"]])
    slots = earliest_deadline_slots(totals["last"].to_numpy() // length + 1, shares)
    blocks = spark.createDataFrame(
        pd.DataFrame({"_source": totals["_source"].to_numpy()[slots["source"]], "_block": slots["block"], "mix_slot": slots["slot"]}),
        "_source string, _block long, mix_slot long",
    )
    block = F.floor((F.col("_through") - F.col("_size")) / length)
    placed = through.withColumn("_block", block).join(blocks, ["_source", "_block"])
    places = staged(placed.select("_mix_id", "mix_slot", "mix_place"), "mix-places")
    rest = docs.drop("mix_slot", "mix_place")
    joined = rest.join(places, rest[id_col] == places["_mix_id"])
    return joined.select(*[rest[name] for name in rest.columns], places["mix_slot"], places["mix_place"])
