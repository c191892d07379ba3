import pytest

from tests.conftest import data_dir
from tillpoint.plans import store_jobs as SJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranked_reports_limit_before_shuffle(spark):
    for job in [SJ.top_products_by_sales_job, SJ.store_lines_job, SJ.top_customers_per_country_job]:
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__


def test_repeated_lines_are_looked_for_after_the_shuffle(spark):
    for job in [SJ.exact_duplicate_removal_job, SJ.row_id_conflicts_job]:
        below = _plan(job(spark, data_dir("sf0.001"))).rpartition("Exchange hashpartitioning")[2]
        assert "FileScan" in below and "HashAggregate" not in below, job.__name__


def test_row_id_conflicts_shuffle_no_line_text(spark):
    above = _plan(SJ.row_id_conflicts_job(spark, data_dir("sf0.001"))).rpartition("Exchange hashpartitioning")[0]
    assert "HashAggregate" in above and "product_name" not in above
