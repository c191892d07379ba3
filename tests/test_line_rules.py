import datetime as dt
import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillpoint.functions.parsing import to_int_truncated
from tillpoint.operators.profiling import data_quality_profile
from tillpoint.operators.store import line_validation, store_lines
from tillpoint.plans import store_jobs
from tillpoint.sources.tables import RAW_COLUMNS


def test_numbers_are_cut_not_rounded(spark):
    texts = {"2.99999999999": 2, "-2.5": -2, ".9": 0, "-.5": 0, "7.": 7, "+3.1": 3, "3000000000": None, "x": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_int_truncated("t").alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts


def test_one_huge_quantity_is_quarantined(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines_raw.parquet")
    line = store_lines(raw).select("row_id").first().row_id
    # A made-up quantity that no 32-bit integer holds.
    broken = raw.withColumn("quantity", F.when(F.trim("row_id") == str(line), "3000000000").otherwise(F.col("quantity")))
    assert store_lines(broken).where(F.col("row_id") == line).count() == 0
    faults = line_validation(broken).where(F.trim("row_id_text") == str(line)).first().faults
    assert "quantity" in faults


def test_reports_read_only_their_columns(spark):
    for job, most in ((store_jobs.sales_histogram_job, 8), (store_jobs.store_sales_summary_job, 10)):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        read = re.search(r"ReadSchema: struct<([^>]*)", plan)[1]
        assert read.count(":") <= most, read


def test_instants_in_a_repeated_hour_are_distinct(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    first = dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc)
    rows = [tuple([None] * (len(RAW_COLUMNS) - 1) + [first + dt.timedelta(hours=h)]) for h in (0, 1)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[:-1]) + ", received_at timestamp"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        profile = data_quality_profile(spark.createDataFrame(rows, schema)).where("column_name = 'received_at'").first()
        assert 2 in profile.asDict().values()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
