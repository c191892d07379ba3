"""Country KPIs with exact distinct counts over a stream of landed lines.

A line identical in every column to one seen before is ignored. The state grows
by what each micro-batch adds, and no earlier line is counted again:

- `seen_lines/`: SHA-256 digests of whole lines, by landing month. Repeats of a line
  landed at the same time, so a batch reads only the months of its own lines;
- `seen_ids/`: the customers and orders known in each country;
- `country_totals/`: per batch and country, the totals of its new lines and how
  many customers and orders it brought.

All three are partitioned by batch. A batch replayed after a crash leaves its own
earlier rows out of account and replaces them, so nothing counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.kpis import country_totals, with_averages
from tillpoint.session import staged
from tillpoint.sources.parquet_sink import read_stored, write_partitioned
from tillpoint.sources.tables import RAW_COLUMNS
from tillpoint.streaming.landing import landing_stream

SEEN_SCHEMA = "digest binary, landed_month string, batch long"
IDS_SCHEMA = "country string, kind string, id string, batch long"
TOTALS = ["total_rows", "total_sales", "total_quantity", "total_profit", "total_customers", "total_orders"]
TOTALS_SCHEMA = (
    "country string, total_rows long, total_sales double, total_quantity long, total_profit double, "
    "total_customers long, total_orders long, batch long"
)
KPI_COLUMNS = ["country", *TOTALS, "aov", "asv"]


def line_digest() -> F.Column:
    """SHA-256 of every raw column, NULLs distinguished from any text."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in RAW_COLUMNS]
    return F.unhex(F.sha2(F.concat_ws("\u0001", *parts), 256))


class CountryKpiState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen_path = os.path.join(root, "seen_lines")
        self.ids_path = os.path.join(root, "seen_ids")
        self.totals_path = os.path.join(root, "country_totals")

    def _read(self, path, schema):
        return read_stored(self.spark, path, schema)

    def kpis(self) -> DataFrame:
        """The KPIs of all lines seen so far."""
        totals = self._read(self.totals_path, TOTALS_SCHEMA)
        return with_averages(totals.groupBy("country").agg(*[F.sum(c).alias(c) for c in TOTALS])).select(*KPI_COLUMNS)

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Count the lines of a batch that were not seen before; `batch` is its number in the stream."""
        landed_month = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("none"))
        keep = ["digest", "landed_month", "order_id", "customer_id", "country", "sales", "quantity", "profit"]
        digests = lines.withColumns({"digest": line_digest(), "landed_month": landed_month}).select(*keep)
        landed = staged(digests, "landed-lines")
        months = [row.landed_month for row in landed.select("landed_month").distinct().collect()]
        seen = self._read(self.seen_path, SEEN_SCHEMA).where(F.col("landed_month").isin(months) & (F.col("batch") != batch))
        new = staged(landed.dropDuplicates(["digest"]).join(seen, "digest", "left_anti"), "new-lines")

        ids = new.select("country", F.explode(F.create_map(
            F.lit("total_customers"), "customer_id", F.lit("total_orders"), "order_id")).alias("kind", "id")
        ).where("id IS NOT NULL")
        known = self._read(self.ids_path, IDS_SCHEMA).where(F.col("batch") != batch).drop("batch")
        new_ids = staged(ids.subtract(known), "new-ids")

        counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in TOTALS[4:]]
        brought = new_ids.groupBy(F.col("country").alias("_country")).agg(*counts)
        totals = country_totals(new)
        totals = totals.join(brought, totals["country"].eqNullSafe(brought["_country"]), "left").drop("_country")
        number = F.lit(batch).cast("long").alias("batch")
        write_partitioned(new.select("digest", "landed_month", number), self.seen_path, ["landed_month", "batch"], "dynamic")
        write_partitioned(new_ids.select("*", number), self.ids_path, ["batch"], "dynamic")
        write_partitioned(totals.fillna(0, TOTALS[4:]).select("*", number), self.totals_path, ["batch"], "dynamic")


def run_country_kpis(
    spark: SparkSession,
    landing_root: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    batch_bytes: int | None = None,
) -> CountryKpiState:
    state = CountryKpiState(spark, state_root)
    query = (
        landing_stream(spark, landing_root, max_files_per_trigger, batch_bytes)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", os.path.join(state_root, "_kpi_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
