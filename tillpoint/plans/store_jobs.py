"""Jobs over the sales store: each takes a session and the folder of input tables.

The store is derived from `order_lines_raw` (valid lines, latest version per
row id, labels tidied); every report below reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import customers as C
from tillpoint.operators import sales as R
from tillpoint.operators import store as ST
from tillpoint.operators.handovers import region_manager_handover_gaps
from tillpoint.operators.pricing import order_line_enrichment
from tillpoint.operators.restatements import sales_restatement_history
from tillpoint.plans.sales_store import SalesStore, apply_in_batches, landing_cuts
from tillpoint.plans.star_schema import StarSchema
from tillpoint.plans.summary_store import SummaryStore, apply_and_refresh
from tillpoint.session import work_path
from tillpoint.sources.tables import read_order_lines, read_table


def store_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.store_lines(read_order_lines(spark, tables_dir))


def line_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all faulty lines to a fresh quarantine table; report them from there."""
    return validate_lines(SalesStore(spark, work_path(spark, "store")), read_order_lines(spark, tables_dir))


def validate_lines(store: SalesStore, landed: DataFrame) -> DataFrame:
    """Set the faulty lines aside in the store's quarantine and return what is wrong with each."""
    store.set_aside_faulty(ST.with_faults(landed), batch=1)
    return ST.fault_report(store.quarantine())


def exact_duplicate_removal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.exact_duplicate_removal(read_order_lines(spark, tables_dir))


def row_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.row_id_conflicts(read_order_lines(spark, tables_dir))


def store_sales_summary(store: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return store.groupBy("year", "region", "category").agg(
        F.avg("sales").alias("avg_sales"),
        F.sum("sales").alias("total_sales"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_sales_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_sales_summary(store_lines_job(spark, tables_dir))


def country_year_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_year_kpis(store_lines_job(spark, tables_dir))


def monthly_sales_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_sales_by_region(store_lines_job(spark, tables_dir))


def region_year_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.region_year_growth(store_lines_job(spark, tables_dir))


def top_category_per_region_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_category_per_region_year(store_lines_job(spark, tables_dir))


def top_customers_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_customers_per_country(store_lines_job(spark, tables_dir))


def top_products_by_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products_by_sales(store_lines_job(spark, tables_dir))


def rollup_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rollup_sales(store_lines_job(spark, tables_dir))


def region_sales_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.region_sales_pivot(store_lines_job(spark, tables_dir))


def ship_delay_by_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ship_delay_by_mode(store_lines_job(spark, tables_dir))


def discount_band_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_band_margin(store_lines_job(spark, tables_dir))


def loss_share_by_sub_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.loss_share_by_sub_category(store_lines_job(spark, tables_dir))


def sales_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_histogram(store_lines_job(spark, tables_dir))


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.order_totals(store_lines_job(spark, tables_dir))


def median_order_value_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.median_order_value_by_segment(store_lines_job(spark, tables_dir))


def customer_order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.customer_order_history(store_lines_job(spark, tables_dir))


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.customer_cohort_retention(store_lines_job(spark, tables_dir))


def pareto_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pareto_customers(store_lines_job(spark, tables_dir))


def customer_rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.customer_rfm_scores(store_lines_job(spark, tables_dir))


def order_line_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_line_enrichment(store_lines_job(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def region_manager_handover_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    managers = read_table(spark, tables_dir, "region_managers")
    return region_manager_handover_gaps(store_lines_job(spark, tables_dir), managers)


def sales_restatement_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_restatement_history(read_order_lines(spark, tables_dir))


def star_schema_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the store lines into a fresh star schema; return its fact table."""
    return StarSchema(spark, work_path(spark, "star")).load(store_lines_job(spark, tables_dir))


def line_store_upsert_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Apply the landed files, oldest first in a few batches, to a fresh stored store; read it back."""
    raw = read_order_lines(spark, tables_dir)
    store = SalesStore(spark, work_path(spark, "store"))
    apply_in_batches(store, raw, landing_cuts(raw, batches))
    return store.lines()


def customer_data_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all landed files to a fresh stored store, then erase the customers who asked for it; read it back."""
    store = SalesStore(spark, work_path(spark, "store"))
    store.apply(read_order_lines(spark, tables_dir))
    accounts = read_table(spark, tables_dir, "customer_accounts")
    store.erase_customers(accounts.where("erasure_requested_on IS NOT NULL"))
    return store.lines()


def incremental_summary_refresh_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Apply files in landing order in batches, refreshing only touched summary partitions; read back."""
    from pyspark.sql import functions as F

    raw = read_order_lines(spark, tables_dir)
    root = work_path(spark, "store")
    store, summary = SalesStore(spark, root), SummaryStore(spark, root)
    bounds = [None, *landing_cuts(raw, batches), None]
    t = F.unix_micros("received_at")
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = raw
        if lo is not None:
            part = part.where(t >= F.lit(lo))
        if hi is not None:
            part = part.where(t < F.lit(hi))
        apply_and_refresh(store, summary, part)
    return summary.rows()
