"""Order- and customer-level reports over store lines.

Order totals and customer histories are grouped aggregations. Reports that
need a position in a total order (exact medians, cumulative shares, score
quantiles) use the range-partitioned running sums of `ordered`, so no single
task ever holds all orders or all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordered import count_strictly_before, cumulative_sum
from tillpoint.operators.store import STORE_LINES_SQL
from tillpoint.session import checkpoint_dir, staged


def order_totals(store: DataFrame) -> DataFrame:
    """One row per order: customer, segment, date, lines, units, sales, profit."""
    return store.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("segment").alias("segment"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("sales").cast("double")).alias("sales"),
        F.sum(F.col("profit").cast("double")).alias("profit"),
    )


def median_order_value_by_segment(store: DataFrame) -> DataFrame:
    """Exact median and mean order value per segment.

    Orders are counted per (segment, value); a running count per segment in
    value order then locates the middle one or two values.
    """
    # Read for the means and again for the running counts.
    orders = staged(order_totals(store).select("segment", "sales"), "order-values")
    stats = orders.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("sales").alias("mean_order_value")
    )
    counts = orders.groupBy("segment", "sales").agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_sum(counts, "_n", [F.col("sales").asc()], groups=["segment"], out="_cum")
    k1 = F.floor((F.col("orders") + 1) / 2)
    k2 = F.floor(F.col("orders") / 2) + 1
    first = F.col("_cum") - F.col("_n")
    joined = cum.join(
        stats.select(F.col("segment").alias("_seg"), "orders"), cum["segment"].eqNullSafe(F.col("_seg"))
    )
    middle = joined.where(((first < k1) & (k1 <= F.col("_cum"))) | ((first < k2) & (k2 <= F.col("_cum"))))
    medians = middle.groupBy(F.col("segment").alias("_seg")).agg(F.avg("sales").alias("median_order_value"))
    return stats.join(medians, stats["segment"].eqNullSafe(medians["_seg"]), "left").select(
        "segment", "orders", "mean_order_value", "median_order_value"
    )


def customer_order_history(store: DataFrame) -> DataFrame:
    return store.groupBy(F.trim("customer_id").alias("customer_id")).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("year").alias("active_years"),
        F.sum(F.col("sales").cast("double")).alias("total_sales"),
        F.sum(F.col("profit").cast("double")).alias("total_profit"),
    )


def customer_cohort_retention(store: DataFrame) -> DataFrame:
    """Per first-order-year cohort, how many members buy in each later year."""
    cohorts = store.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = store.select("customer_id", F.col("year").alias("order_year")).distinct()
    per_year = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        per_year.join(sizes, "cohort_year")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select("cohort_year", "order_year", "cohort_size", "active_customers", "retention")
    )


def customer_totals(store: DataFrame) -> DataFrame:
    return store.groupBy("customer_id").agg(F.sum(F.col("sales").cast("double")).alias("total_sales"))


def pareto_customers(store: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top customers holding at least `share` of all sales."""
    totals = customer_totals(store).withColumn("_one", F.lit(1).cast("long"))
    order = [F.col("total_sales").desc(), F.col("customer_id").asc_nulls_first()]
    ranked = cumulative_sum(
        totals, ["total_sales", "_one"], order, out=["_running", "position"], totals=["_grand"]
    )
    ranked = ranked.withColumn("cumulative_share", F.col("_running") / F.col("_grand"))
    first_reach = ranked.where(F.col("cumulative_share") >= share).agg(F.min("position")).scalar()
    last = F.coalesce(first_reach, F.lit(2**62))
    return ranked.where(F.col("position") <= last).select(
        "customer_id", "total_sales", "position", "cumulative_share"
    )


def customer_rfm_scores(store: DataFrame, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to `bins`; equal values score equally."""
    per_customer = store.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(F.col("sales").cast("double")).alias("monetary"),
    )
    # Reused by three rankings, the last day and a count: materialise it once in the checkpoint folder.
    checkpoint_dir(store.sparkSession)
    per_customer = per_customer.checkpoint()
    as_of = per_customer.agg(F.max("_last")).scalar()
    per_customer = per_customer.withColumn("recency_days", F.datediff(as_of, F.col("_last")))
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    scored = count_strictly_before(per_customer, "monetary", out="_m_before")
    scored = count_strictly_before(scored, "frequency", out="_f_before")
    scored = count_strictly_before(scored, "recency_days", descending=True, out="_r_before")

    def score(before: str):
        return (F.lit(1) + F.floor(F.lit(bins) * F.col(before) / n)).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_before").alias("r_score"),
        score("_f_before").alias("f_score"),
        score("_m_before").alias("m_score"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL over the raw table.

_STORE = f"({STORE_LINES_SQL})"

ORDER_TOTALS_SQL = f"""
SELECT order_id, min(customer_id) AS customer_id, min(segment) AS segment, min(order_date) AS order_date,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(sales::DOUBLE) AS sales,
  sum(profit::DOUBLE) AS profit
FROM {_STORE} GROUP BY order_id
"""

MEDIAN_ORDER_VALUE_BY_SEGMENT_SQL = f"""
SELECT segment, count(*) AS orders, avg(sales) AS mean_order_value, median(sales) AS median_order_value
FROM ({ORDER_TOTALS_SQL}) GROUP BY segment
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT trim(customer_id) AS customer_id, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
  count(DISTINCT year) AS active_years, sum(sales::DOUBLE) AS total_sales, sum(profit::DOUBLE) AS total_profit
FROM {_STORE} GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS {_STORE},
c AS (SELECT customer_id, min(year) AS cohort_year FROM s GROUP BY 1),
z AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT customer_id, year AS order_year FROM s)
SELECT c.cohort_year, a.order_year, z.cohort_size, count(*) AS active_customers,
  count(*)::DOUBLE / z.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN z USING (cohort_year)
GROUP BY c.cohort_year, a.order_year, z.cohort_size
"""

PARETO_CUSTOMERS_SQL = f"""
WITH t AS (SELECT customer_id, sum(sales::DOUBLE) AS total_sales FROM {_STORE} GROUP BY 1),
r AS (SELECT customer_id, total_sales,
        row_number() OVER (ORDER BY total_sales DESC, customer_id ASC NULLS FIRST) AS position,
        sum(total_sales) OVER (ORDER BY total_sales DESC, customer_id ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT sum(total_sales) FROM t)
          AS cumulative_share
      FROM t)
SELECT customer_id, total_sales, position, cumulative_share FROM r
WHERE position <= coalesce((SELECT min(position) FROM r WHERE cumulative_share >= 0.8), 4611686018427387904)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS {_STORE},
c AS (SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM s)) AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(sales::DOUBLE) AS monetary FROM s GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c
"""
