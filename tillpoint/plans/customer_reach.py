"""A small stored summary that counts distinct customers of any mix of sales.

For every month, region and category it keeps the number of lines and a sketch of
the customers. Sketches merge, so a customer in several parts of a mix counts once,
and no question reads the sales lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = ["month", "region", "category"]

# 2^13 registers: counts are off by about 1%, and a sketch takes at most 8 KB.
SKETCH_BITS = 13


class CustomerReach:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, lines: DataFrame) -> None:
        """Replace the stored summary by one of these store lines."""
        summary = lines.groupBy(F.trunc("order_date", "month").alias("month"), "region", "category").agg(
            F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
        )
        summary.write.mode("overwrite").parquet(self.path)

    def parts(self) -> DataFrame:
        """(month, region, category, lines, customers), the last one as a sketch."""
        return self.spark.read.parquet(self.path)

    def count(self, condition: Column | None = None) -> DataFrame:
        """One row (lines, customers) for the parts that meet a condition on month, region and category."""
        parts = self.parts() if condition is None else self.parts().where(condition)
        return parts.agg(*_merged())

    def breakdowns(self) -> DataFrame:
        """Lines and customers for all combinations of splitting by month, region and category.

        `by_month`, `by_region` and `by_category` tell by what a row is split; the
        other columns of the three are null.
        """
        split = [(F.grouping(name) == 0).alias(f"by_{name}") for name in PARTS]
        return self.parts().cube(*PARTS).agg(*split, *_merged()).select(
            *[f"by_{name}" for name in PARTS], *PARTS, "lines", "customers"
        )


def _merged() -> list[Column]:
    lines = F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")
    return [lines, F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers")]
