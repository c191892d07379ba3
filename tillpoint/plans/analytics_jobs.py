"""Jobs for approximate, basket and model reports over the sales store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import approx as A
from tillpoint.operators import baskets as B
from tillpoint.operators import models as M
from tillpoint.operators.identities import customer_identities
from tillpoint.operators.level_shifts import sales_level_shifts
from tillpoint.operators.price_history import previous_sale_prices
from tillpoint.operators.purchase_patterns import next_purchase_patterns
from tillpoint.operators.returns import latest_return_status
from tillpoint.operators.store import store_lines
from tillpoint.operators.visits import web_visits
from tillpoint.plans.customer_reach import CustomerReach
from tillpoint.session import work_path
from tillpoint.sources.tables import read_order_lines, read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_lines(read_order_lines(spark, tables_dir))


def approx_sales_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_sales_quantiles(_store(spark, tables_dir))


def approx_heavy_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_heavy_customers(_store(spark, tables_dir))


def sampled_summary_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sampled_summary_estimate(read_order_lines(spark, tables_dir))


def frequent_sub_category_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.frequent_sub_category_pairs(_store(spark, tables_dir))


def product_co_purchase_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.product_co_purchase_components(_store(spark, tables_dir))


def customer_segments_kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.customer_segments_kmeans(_store(spark, tables_dir))


def return_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_order_lines(spark, tables_dir)
    status = latest_return_status(read_table(spark, tables_dir, "order_returns"), raw)
    scores, auc = M.return_risk_model(store_lines(raw), status)
    print(f"return risk model: area under ROC on scored orders = {auc:.4f}")
    return scores


def monthly_sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_sales_forecast(_store(spark, tables_dir))


def previous_sale_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_sale_prices(_store(spark, tables_dir))


def web_visit_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_visits(read_table(spark, tables_dir, "events"))


def customer_reach_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the reach summary of all store lines, then answer every breakdown from it."""
    reach = CustomerReach(spark, work_path(spark, "customer-reach"))
    reach.save(_store(spark, tables_dir))
    return reach.breakdowns()


def next_purchase_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_purchase_patterns(_store(spark, tables_dir))


def sales_level_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_level_shifts(_store(spark, tables_dir))


def customer_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_identities(read_table(spark, tables_dir, "customer_accounts"))
