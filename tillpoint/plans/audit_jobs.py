"""Jobs for profiles, landing audits, KPIs, returns and reference-table reports.

Each takes a session and the folder of input tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import kpis as K
from tillpoint.operators import landing as L
from tillpoint.operators import profiling as P
from tillpoint.operators import reference_tables as RT
from tillpoint.operators import returns as RE
from tillpoint.operators.senders import file_arrival_lag_by_sender
from tillpoint.operators.store import store_lines
from tillpoint.session import work_path
from tillpoint.sources.partner_csv import ingest_partner_exports
from tillpoint.sources.tables import TABLE_NAMES, read_order_lines, read_table


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_profile(read_order_lines(spark, tables_dir))


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_row_counts(spark, tables_dir, TABLE_NAMES)


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.preview_rows(read_order_lines(spark, tables_dir), 5)


def data_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.data_quality_profile(read_order_lines(spark, tables_dir))


def label_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.label_variants(read_order_lines(spark, tables_dir))


def header_normalization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.header_normalization(read_table(spark, tables_dir, "file_manifest"))


def manifest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.manifest_reconciliation(read_table(spark, tables_dir, "file_manifest"), read_order_lines(spark, tables_dir))


def file_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_load_audit(read_order_lines(spark, tables_dir))


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_arrival_profile(read_order_lines(spark, tables_dir))


def country_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.country_kpis(read_order_lines(spark, tables_dir))


def approx_country_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_country_kpis(store_lines(read_order_lines(spark, tables_dir)))


def latest_return_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = RE.latest_return_status(read_table(spark, tables_dir, "order_returns"), read_order_lines(spark, tables_dir))
    return status.select("order_id", "returned", "reports", "last_reported_at", "known_order")


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RE.latest_return_status(read_table(spark, tables_dir, "order_returns"), read_order_lines(spark, tables_dir))


def returns_rate_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_lines(read_order_lines(spark, tables_dir))
    return RE.returns_rate_by_region(store, _status(spark, tables_dir))


def returned_sales_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_lines(read_order_lines(spark, tables_dir))
    return RE.returned_sales_by_category(store, _status(spark, tables_dir))


def return_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_order_lines(spark, tables_dir)
    return RE.return_reasons(store_lines(raw), read_table(spark, tables_dir, "order_returns"), raw)


def catalog_conformance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_lines(read_order_lines(spark, tables_dir))
    return RT.catalog_conformance(store, read_table(spark, tables_dir, "product_catalog"))


def catalog_cost_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_lines(read_order_lines(spark, tables_dir))
    return RT.catalog_cost_margin(store, read_table(spark, tables_dir, "product_catalog"))


def manager_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_lines(read_order_lines(spark, tables_dir))
    return RT.manager_performance(store, read_table(spark, tables_dir, "region_managers"))


def file_arrival_lag_by_sender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_arrival_lag_by_sender(
        read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "file_senders")
    )


def partner_export_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_partner_exports(
        read_table(spark, tables_dir, "partner_exports"), work_path(spark, "partner-quarantine")
    )
