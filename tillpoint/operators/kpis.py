"""Country KPIs: exact over raw lines, and approximate over store lines.

Exact distinct counts are planned by Spark as one aggregation with an
expand step; partial aggregation removes repeated ids before each shuffle,
so a hot account does not land on one task. The approximate variant uses
HyperLogLog sketches instead, which keep memory per group fixed and need a
single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.parsing import to_float32, to_int_truncated
from tillpoint.operators.store import STORE_LINES_SQL

APPROX_RELATIVE_ERROR = 0.01


def country_totals(raw: DataFrame, *more: Column) -> DataFrame:
    """Rows, sales, units and profit per raw country; these add up over parts of the lines. `more` are further aggregates."""
    return raw.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(to_float32("sales").cast("double")).alias("total_sales"),
        F.sum(to_int_truncated("quantity").cast("long")).alias("total_quantity"),
        F.sum(to_float32("profit").cast("double")).alias("total_profit"),
        *more,
    )


def with_averages(kpis: DataFrame) -> DataFrame:
    """Average order value and average sales per customer beside the totals."""
    return kpis.withColumns(
        {
            "aov": F.try_divide("total_sales", "total_orders"),
            "asv": F.try_divide("total_sales", "total_customers"),
        }
    )


def country_kpis(raw: DataFrame) -> DataFrame:
    """Rows, sales, units, profit, distinct customers and orders, AOV and ASV per raw country."""
    customers = F.count_distinct("customer_id").alias("total_customers")
    return with_averages(country_totals(raw, customers, F.count_distinct("order_id").alias("total_orders")))


def approx_country_kpis(store: DataFrame, rsd: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """Country KPIs with sketch-based distinct customer and order counts."""
    return (
        store.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.sum(F.col("sales").cast("double")).alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
            F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
        )
        .withColumns(
            {
                "approx_aov": F.try_divide("total_sales", "approx_orders"),
                "approx_asv": F.try_divide("total_sales", "approx_customers"),
            }
        )
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_DEC = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _f64(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), {_DEC}) THEN TRY_CAST(trim({c}) AS FLOAT) "
        f"WHEN trim({c}) = 'NaN' THEN 'NaN'::FLOAT END)::DOUBLE"
    )


COUNTRY_KPIS_SQL = f"""
SELECT country, count(*) AS total_rows, sum({_f64('sales')}) AS total_sales,
  CAST(sum(CASE WHEN regexp_full_match(trim(quantity), {_DEC})
           THEN TRY_CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,10))) AS INTEGER) END) AS BIGINT) AS total_quantity,
  sum({_f64('profit')}) AS total_profit,
  count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
  sum({_f64('sales')}) / NULLIF(count(DISTINCT order_id), 0) AS aov,
  sum({_f64('sales')}) / NULLIF(count(DISTINCT customer_id), 0) AS asv
FROM order_lines_raw GROUP BY country
"""

# Exact counts that the approximate KPIs are held against.
EXACT_COUNTRY_COUNTS_SQL = f"""
SELECT country, count(*) AS total_rows, count(DISTINCT customer_id) AS customers,
  count(DISTINCT order_id) AS orders
FROM ({STORE_LINES_SQL}) GROUP BY country
"""
