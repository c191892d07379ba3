from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import spark_rows
from tillpoint.plans.star_schema import DIMENSIONS, StarSchema
from tillpoint.plans.store_jobs import store_lines_job


def test_keys_last_and_give_back_the_lines(spark, scratch_dir):
    lines = store_lines_job(spark, data_dir("odd"))
    star = StarSchema(spark, scratch_dir)
    assert star.load(lines.where(F.col("year") < 2023)).count() > 0
    before = {name: set(spark_rows(star.table(name).select(f"{name}_key", *DIMENSIONS[name][0]))) for name in DIMENSIONS}
    facts = star.load(lines)
    assert facts.count() == lines.count()
    joined = facts
    for name, (natural, _) in DIMENSIONS.items():
        now = spark_rows(star.table(name).select(f"{name}_key", *natural))
        assert before[name] and before[name] < set(now)
        assert len({row[0] for row in now}) == len({row[1:] for row in now}) == len(now)
        joined = joined.join(star.table(name), f"{name}_key")
    columns = ["row_id", *[column for natural, _ in DIMENSIONS.values() for column in natural]]
    assert sorted(map(str, spark_rows(joined.select(*columns)))) == sorted(map(str, spark_rows(lines.select(*columns))))


def test_empty_store(spark, scratch_dir):
    lines = store_lines_job(spark, data_dir("odd"))
    star = StarSchema(spark, scratch_dir)
    assert star.load(lines.limit(0)).count() == 0
    assert star.load(lines.where("row_id % 50 = 0")).where("customer_key IS NULL").count() == 0
