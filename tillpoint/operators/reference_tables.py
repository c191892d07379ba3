"""Reports that join store lines to the small reference tables.

The product catalog and the region-manager assignments are small, fixed
reference tables. They are broadcast only after their row count has been
checked against a limit; above it the joins fall back to shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.store import STORE_LINES_SQL

BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when a count proves it has at most `max_rows` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per catalog product id: how many rows carry it and, if one, its labels."""
    return catalog.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.first("category").alias("_cat_category"),
        F.first("sub_category").alias("_cat_sub_category"),
        F.first("unit_cost").alias("_unit_cost"),
    )


def catalog_conformance(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines and sales per product and issue: unknown, ambiguous, or category mismatch."""
    entries = broadcast_if_small(catalog_entries(catalog))
    joined = store.join(entries, "product_id", "left")
    differs = (F.col("category").isNotNull() & (F.col("category") != F.col("_cat_category"))) | (
        F.col("sub_category").isNotNull() & (F.col("sub_category") != F.col("_cat_sub_category"))
    )
    issue = (
        F.when(F.col("_entries").isNull(), "unknown_product")
        .when(F.col("_entries") >= 2, "ambiguous_id")
        .when(differs, "category_mismatch")
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .groupBy("product_id", "issue")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast("double")).alias("total_sales"))
    )


def catalog_cost_margin(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Margin over catalog unit cost per year and sub-category, beside the ten-per-unit margin."""
    entries = broadcast_if_small(catalog_entries(catalog).where(F.col("_entries") == 1))
    joined = store.join(entries, "product_id")
    sales = F.col("sales").cast("double")
    agg = joined.groupBy("year", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(sales).alias("total_sales"),
        F.sum(F.col("quantity") * F.col("_unit_cost")).alias("total_cost"),
        F.sum("quantity").alias("_units"),
    )
    return agg.select(
        "year",
        "sub_category",
        "lines",
        "total_sales",
        "total_cost",
        F.try_divide(F.col("total_sales") - F.col("total_cost"), F.col("total_sales")).alias("cost_margin"),
        F.try_divide(F.col("total_sales") - F.lit(10.0) * F.col("_units"), F.col("total_sales")).alias(
            "unit_margin"
        ),
    )


def manager_performance(store: DataFrame, managers: DataFrame) -> DataFrame:
    """Sales credited to the manager in charge of the line's region on its order date.

    A line outside every assignment goes to a NULL manager; during an overlap
    it counts for both managers.
    """
    m = managers.select(
        F.col("region").alias("_m_region"), "manager", "valid_from", "valid_to"
    )
    m = broadcast_if_small(m)
    cond = (
        (F.col("region") == F.col("_m_region"))
        & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    )
    joined = store.join(m, cond, "left")
    return joined.groupBy("region", "manager").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sales").cast("double")).alias("total_sales"),
        F.sum(F.col("profit").cast("double")).alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_CAT = """
cat AS (SELECT product_id, count(*) AS n, min(category) AS c, min(sub_category) AS sc, min(unit_cost) AS uc
        FROM product_catalog GROUP BY 1)
"""

CATALOG_CONFORMANCE_SQL = f"""
WITH {_CAT}
SELECT product_id, issue, count(*) AS lines, sum(sales::DOUBLE) AS total_sales FROM (
  SELECT s.*, CASE WHEN cat.n IS NULL THEN 'unknown_product' WHEN cat.n >= 2 THEN 'ambiguous_id'
                   WHEN (s.category IS NOT NULL AND s.category <> cat.c)
                     OR (s.sub_category IS NOT NULL AND s.sub_category <> cat.sc) THEN 'category_mismatch' END AS issue
  FROM ({STORE_LINES_SQL}) s LEFT JOIN cat USING (product_id)
) WHERE issue IS NOT NULL GROUP BY ALL
"""

CATALOG_COST_MARGIN_SQL = f"""
WITH {_CAT}
SELECT year, sub_category, count(*) AS lines, sum(sales::DOUBLE) AS total_sales, sum(quantity * uc) AS total_cost,
  (sum(sales::DOUBLE) - sum(quantity * uc)) / NULLIF(sum(sales::DOUBLE), 0) AS cost_margin,
  (sum(sales::DOUBLE) - 10 * sum(quantity)) / NULLIF(sum(sales::DOUBLE), 0) AS unit_margin
FROM ({STORE_LINES_SQL}) s JOIN cat USING (product_id) WHERE cat.n = 1 GROUP BY ALL
"""

MANAGER_PERFORMANCE_SQL = f"""
SELECT s.region, m.manager, count(*) AS lines, sum(sales::DOUBLE) AS total_sales, sum(profit::DOUBLE) AS total_profit,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({STORE_LINES_SQL}) s LEFT JOIN region_managers m
  ON s.region = m.region AND m.valid_from <= s.order_date AND (m.valid_to IS NULL OR s.order_date < m.valid_to)
GROUP BY ALL
"""
