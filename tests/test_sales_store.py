import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tillpoint.operators import store as ST
from tillpoint.plans import store_jobs as J
from tillpoint.sources.parquet_sink import write_partitioned


def test_stored_store_matches_reference(spark):
    folder = data_dir("odd")
    assert_same(J.line_store_upsert_job(spark, folder), duck(folder), ST.STORE_LINES_SQL)


def made_up_lines(spark, ids, file, day, sales="10"):
    """Made-up lines as they land, one for each row id."""
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines_raw.parquet")
    known = {"order_id": "O-1", "order_date": "1/2/2020", "customer_id": "C-1", "region": "East", "quantity": "1",
             "sales": sales, "source_file": file}
    rows = spark.createDataFrame([(str(i),) for i in ids], "row_id string").withColumns(
        {name: F.lit(value) for name, value in known.items()} | {"received_at": F.to_timestamp(F.lit(day))}
    )
    return raw.limit(0).unionByName(rows, allowMissingColumns=True)


def stored_files(store):
    found = {}
    for folder, _, names in os.walk(store.lines_path):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(os.path.relpath(folder, store.lines_path), set()).add(os.path.join(folder, name))
    return found


def test_erasure_matches_reference(spark):
    folder = data_dir("odd")
    assert_same(J.customer_data_erasure_job(spark, folder), duck(folder), ST.CUSTOMER_DATA_ERASURE_SQL)


def test_incremental_summary_matches_reference(spark):
    folder = data_dir("odd")
    assert_same(J.incremental_summary_refresh_job(spark, folder), duck(folder), ST.STORE_SALES_SUMMARY_SQL)


@pytest.mark.parametrize("partitions", [5, 40])
def test_lines_that_lie_together_are_stored_without_a_sort(spark, scratch_dir, partitions):
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    path = os.path.join(scratch_dir, "rows")
    rows = spark.range(0, 1000, 1, 1).withColumn("part", F.col("id") % partitions)
    write_partitioned(rows, path, ["part"], mode="dynamic", clustered=True)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    stored = spark.read.parquet(path)
    assert stored.count() == 1000 and stored.where(f"part = id % {partitions}").distinct().count() == 1000
