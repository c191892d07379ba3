"""How the sales of past months change as late lines and corrections land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.landing import utc_date
from tillpoint.operators.store import STORE_FORM_SQL, store_form, valid_lines


def sales_restatement_history(raw: DataFrame) -> DataFrame:
    """Sales per order month as they stood at the end of each month in which files landed.

    Every version of a line counts from the month in which it lands until the
    month in which the next version of the same row id does. Versions are first
    summed per order month and those two months, so only these sums, whose
    number depends on the months covered, are repeated for each month-end.
    """
    landed = F.trunc(utc_date(F.col("received_at")), "month")
    # One value for each month of landing.
    closes = sorted(row.month for row in raw.select(landed.alias("month")).distinct().collect())
    months = raw.sparkSession.createDataFrame(
        list(zip(closes, [None, *closes])), "close_month date, preceding_close date"
    )
    versions = Window.partitionBy("row_id").orderBy("received_at", "source_file")
    spans = (
        store_form(valid_lines(raw))
        .select("row_id", "received_at", "source_file", "order_date", "sales", landed.alias("since"))
        .withColumn("until", F.lead("since").over(versions))
        .where(F.col("until").isNull() | (F.col("until") > F.col("since")))
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "since", "until")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast("double")).alias("sales"))
    )
    last = F.coalesce(F.add_months("until", -1), F.lit(closes[-1] if closes else None).cast("date"))
    states = (
        spans.withColumn("close_month", F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))))
        .groupBy("close_month", "order_month")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("total_sales"))
        .join(months, "close_month")
    )
    before = Window.partitionBy("order_month").orderBy("close_month")
    previous = F.when(
        F.lag("close_month").over(before) == F.col("preceding_close"), F.lag("total_sales").over(before)
    )
    return states.select("close_month", "order_month", "lines", "total_sales", previous.alias("previous_sales"))


# DuckDB reference SQL: builds the whole store anew for each month-end.
SALES_RESTATEMENT_HISTORY_SQL = f"""
WITH closes AS (
  SELECT close_month, lag(close_month) OVER (ORDER BY close_month) AS preceding
  FROM (SELECT DISTINCT date_trunc('month', timezone('UTC', received_at))::DATE AS close_month FROM order_lines_raw)
), form AS MATERIALIZED (
  SELECT row_id, order_date, sales, received_at, source_file,
    date_trunc('month', timezone('UTC', received_at))::DATE AS landed FROM ({STORE_FORM_SQL})
), states AS (
  SELECT close_month, preceding, date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
    sum(sales::DOUBLE) AS total_sales
  FROM (
    SELECT *, row_number() OVER (PARTITION BY close_month, row_id ORDER BY received_at DESC, source_file DESC) AS place
    FROM closes JOIN form ON landed <= close_month
  ) WHERE place = 1 GROUP BY ALL
)
SELECT s.close_month, s.order_month, s.lines, s.total_sales, p.total_sales AS previous_sales
FROM states s LEFT JOIN states p ON p.close_month = s.preceding AND p.order_month = s.order_month
"""
