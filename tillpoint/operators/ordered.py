"""Running totals over a total order without moving the data to one task.

A window with no PARTITION BY (or one whose groups are hot) sends every row
to a single task. `cumulative_sum` instead range-partitions the rows by the
ordering, computes running sums inside each range and adds the totals of all
earlier ranges, which form a table with one row per range and group.

The ranged rows are checkpointed once so that both uses of the range
assignment (local sums and range totals) see the same partitioning, which
also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_dir

_PART = "_range_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys])
    return left.join(right, cond, "left").drop(*[f"_r_{k}" for k in keys])


def cumulative_sum(
    df: DataFrame,
    value: str | list[str],
    order: list[Column],
    groups: list[str] | None = None,
    out: str | list[str] = "cumulative",
    ranges: int | None = None,
    totals: list[str] | None = None,
) -> DataFrame:
    """Add `out`: the running sum of `value` within `groups`, in `order`, inclusive.

    `value` and `out` may be lists to compute several running sums in one
    pass. `order` must be a total order within each group for the result to
    be deterministic. `ranges` is the number of ranges (default: the
    session's shuffle partitions). `totals`, if given, names columns that
    receive each value's total over the whole group.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    groups = groups or []
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *range_keys).withColumn(_PART, F.spark_partition_id()).checkpoint()

    local_w = (
        Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumns({f"_local{i}": F.sum(v).over(local_w) for i, v in enumerate(values)})

    range_totals = ranged.groupBy(_PART, *groups).agg(
        *[F.sum(v).alias(f"_range_total{i}") for i, v in enumerate(values)]
    )
    before_w = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    whole_w = Window.partitionBy(*groups)
    offsets = range_totals.select(
        _PART,
        *groups,
        *[
            F.coalesce(F.sum(f"_range_total{i}").over(before_w), F.lit(0)).alias(f"_offset{i}")
            for i in range(len(values))
        ],
        *[F.sum(f"_range_total{i}").over(whole_w).alias(name) for i, name in enumerate(totals or [])],
    )
    if not groups:
        # One row per range: bounded by `n`, so it is safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = _null_safe_join(local, offsets, [_PART, *groups])
    joined = joined.withColumns({o: F.col(f"_offset{i}") + F.col(f"_local{i}") for i, o in enumerate(outs)})
    helpers = [f"_local{i}" for i in range(len(values))] + [f"_offset{i}" for i in range(len(values))]
    return joined.drop(*helpers, _PART)


def count_strictly_before(df: DataFrame, value: str, descending: bool = False, out: str = "before") -> DataFrame:
    """Add `out`: how many rows have a strictly smaller (or larger) `value`.

    Equal values get equal counts. Values are counted once per distinct value
    first, so the running sum runs over distinct values only.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    ranked = cumulative_sum(counts.where(F.col(value).isNotNull()), "_n", [key], out="_cum")
    ranked = ranked.select(value, (F.col("_cum") - F.col("_n")).alias(out))
    return df.join(ranked, on=value, how="left")
