"""Approximate reports: quantiles, heavy customers and sampled summaries.

Each trades exactness for one pass and memory that does not grow with the
data: quantile sketches per group, a frequent-items pass, and a sample of row
ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.parsing import to_int_truncated
from tillpoint.operators.store import store_lines

QUANTILES = [0.5, 0.9, 0.99]


def approx_sales_quantiles(store: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per region; rank error about 1/accuracy."""
    q = F.percentile_approx(F.col("sales").cast("double"), QUANTILES, accuracy)
    return (
        store.groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "region",
            "lines",
            F.col("_q")[0].alias("p50_sales"),
            F.col("_q")[1].alias("p90_sales"),
            F.col("_q")[2].alias("p99_sales"),
        )
    )


def approx_heavy_customers(store: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Customers holding at least `min_share` of all lines, without counting every customer.

    A frequent-items pass finds at most 1 / `floor_share` candidates and misses no
    customer above that share; only candidates are then counted.
    """
    candidates = store.stat.freqItems(["customer_id"], floor_share).select(
        F.explode("customer_id_freqItems").alias("customer_id")
    )
    n = store.agg(F.count(F.lit(1))).scalar()
    counted = store.join(candidates, "customer_id", "left_semi").groupBy("customer_id")
    return (
        counted.agg(F.count(F.lit(1)).alias("est_lines"))
        .withColumn("share", F.col("est_lines") / n)
        .where(F.col("share") >= min_share)
    )


def sampled_summary_estimate(raw: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """The year-region-category summary of the sales store, estimated from a sample of row ids.

    All landed versions of a row id are in the sample or none is, so only the
    sample needs deduplicating.
    """
    steps = 1_000_000
    drawn = F.pmod(F.xxhash64(to_int_truncated("row_id"), F.lit(seed)), F.lit(steps)) < int(fraction * steps)
    return store_lines(raw.where(drawn)).groupBy("year", "region", "category").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_lines"),
        F.avg("sales").alias("est_avg_sales"),
        (F.sum("sales") / F.lit(fraction)).alias("est_total_sales"),
        F.avg("profit_margin").alias("est_avg_profit_margin"),
    )
