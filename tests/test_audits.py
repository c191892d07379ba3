import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from tillpoint.operators import kpis as K
from tillpoint.operators import profiling as P
from tillpoint.plans import audit_jobs as J


def test_table_profile(spark):
    folder = data_dir("odd")
    rows = J.table_profile_job(spark, folder).orderBy("position").collect()
    raw = spark.read.parquet(f"{folder}/order_lines_raw.parquet")
    assert [r.column_name for r in rows] == raw.columns
    assert rows[0].data_type == "string" and rows[-1].data_type == "timestamp"
    assert {r.row_count for r in rows} == {raw.count()}
    assert all(r.nullable for r in rows)


def test_approx_country_kpis_within_bound(spark):
    folder = data_dir("odd")
    got = {r.country: r for r in J.approx_country_kpis_job(spark, folder).collect()}
    exact = duck(folder).sql(K.EXACT_COUNTRY_COUNTS_SQL).fetchall()
    assert len(got) == len(exact)
    for country, rows, customers, orders in exact:
        g = got[country]
        assert g.total_rows == rows
        assert abs(g.approx_customers - customers) <= 0.05 * customers
        assert abs(g.approx_orders - orders) <= 0.05 * orders


def test_header_rule_on_made_up_headers(spark):
    # Made-up header lines covering case, hyphen and collision variants.
    df = spark.createDataFrame(
        [("Row ID,Sub-Category", "a.csv"), ("A B,a-b", "b.csv"), ("A - B", "c.csv")], "header_line string, source_file string"
    )
    rows = {r.header_line: r for r in P.header_normalization(df).collect()}
    assert rows["Row ID,Sub-Category"].names == ["row_id", "sub_category"]
    assert rows["A B,a-b"].collision is True
    assert rows["A - B"].names == ["a___b"]
    assert not any(r.conforms for r in rows.values())


def test_manager_join_broadcasts_small_table(spark):
    folder = data_dir("sf0.001")
    plan = J.manager_performance_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert F is not None
