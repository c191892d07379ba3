"""How long senders take to land their files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.parsing import repair_date
from tillpoint.operators.landing import utc_date


def file_arrival_lag_by_sender(raw: DataFrame, senders: DataFrame) -> DataFrame:
    """Per landing folder, sender and month of landing: days between order dates and landing.

    Lines repeated within a file count once, valid or not. Lines whose order
    date cannot be read count in `lines` only. Sender ids are trimmed and
    upper-cased; files without a known sender form a group of their own. Days
    and months of landing are those of UTC.
    """
    folder = F.when(F.col("source_file").contains("/"), F.regexp_replace("source_file", "/[^/]*$", "")).otherwise("")
    landed = utc_date(F.col("received_at"))
    lines = (
        raw.select("source_file", "row_id", "received_at", "order_date")
        .dropDuplicates(["source_file", "row_id"])
        .join(senders.select("source_file", F.upper(F.trim("sender_id")).alias("sender_id")), "source_file", "left")
        .select(
            folder.alias("folder"),
            "sender_id",
            F.trunc(landed, "month").alias("month"),
            "source_file",
            F.datediff(landed, repair_date("order_date")).alias("lag"),
        )
    )
    return lines.groupBy("folder", "sender_id", "month").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("dated_lines"),
        F.avg("lag").alias("avg_lag_days"),
        F.median("lag").alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )
