"""Days on which a region had no manager, or more than one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.store import STORE_LINES_SQL


def assignment_gaps(managers: DataFrame) -> DataFrame:
    """(region, kind, from_date, to_date): vacancies and overlaps of the assignments.

    An assignment ends the day before `valid_to`. A vacancy starts after the
    region's first assignment. `to_date` is the day after the last one, null if
    the interval has no end.
    """
    real = managers.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    starts = real.select("region", F.col("valid_from").alias("day"), F.lit(1).alias("change"))
    ends = real.where(F.col("valid_to").isNotNull()).select("region", "valid_to", F.lit(-1))
    by_day = Window.partitionBy("region").orderBy("day")
    in_charge = F.sum("change").over(by_day)
    kind = F.when(in_charge == 0, "vacancy").when(in_charge > 1, "overlap").otherwise("single")
    return (
        starts.union(ends)
        .groupBy("region", "day")
        .agg(F.sum("change").alias("change"))
        .select("region", "day", kind.alias("kind"))
        .withColumn("before", F.lag("kind").over(by_day))
        .where(F.col("before").isNull() | (F.col("before") != F.col("kind")))
        .select("region", "kind", F.col("day").alias("from_date"), F.lead("day").over(by_day).alias("to_date"))
        .where(F.col("kind") != "single")
    )


def region_manager_handover_gaps(store: DataFrame, managers: DataFrame) -> DataFrame:
    """Vacancies and overlaps of region managers, with the sales of the orders placed in them."""
    days = store.groupBy("region", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sales").cast("double")).alias("sales"),
        F.sum(F.col("profit").cast("double")).alias("profit"),
    )
    gaps = assignment_gaps(managers).alias("gap")
    within = (
        (F.col("gap.region") == F.col("day.region"))
        & (F.col("order_date") >= F.col("from_date"))
        & (F.col("to_date").isNull() | (F.col("order_date") < F.col("to_date")))
    )
    return (
        gaps.join(days.alias("day"), within, "left")
        .groupBy("gap.region", "kind", "from_date", "to_date")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
    )


# DuckDB reference SQL: looks at every single day up to the last one on which anything changes.
REGION_MANAGER_HANDOVER_GAPS_SQL = f"""
WITH last AS (SELECT greatest(max(valid_from), max(valid_to)) AS day FROM region_managers),
days AS (
  SELECT region, unnest(generate_series(min(valid_from), (SELECT day FROM last), INTERVAL 1 DAY))::DATE AS day
  FROM region_managers WHERE valid_to IS NULL OR valid_to > valid_from GROUP BY region
), states AS (
  SELECT d.region, d.day, CASE count(m.region) WHEN 0 THEN 'vacancy' WHEN 1 THEN 'single' ELSE 'overlap' END AS kind
  FROM days d LEFT JOIN region_managers m
    ON m.region = d.region AND m.valid_from <= d.day AND (m.valid_to IS NULL OR d.day < m.valid_to)
  GROUP BY 1, 2
), runs AS (
  SELECT region, kind, min(day) AS from_date,
    CASE WHEN max(day) < (SELECT day FROM last) THEN (max(day) + INTERVAL 1 DAY)::DATE END AS to_date
  FROM (SELECT *, day - row_number() OVER (PARTITION BY region, kind ORDER BY day)::INTEGER AS run FROM states)
  WHERE kind <> 'single' GROUP BY region, kind, run
)
SELECT r.region, r.kind, from_date, to_date, count(s.row_id) AS lines, sum(s.sales::DOUBLE) AS total_sales,
  sum(s.profit::DOUBLE) AS total_profit
FROM runs r LEFT JOIN ({STORE_LINES_SQL}) s
  ON s.region = r.region AND s.order_date >= from_date AND (to_date IS NULL OR s.order_date < to_date)
GROUP BY ALL
"""
