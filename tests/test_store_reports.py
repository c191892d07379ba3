import pytest

from tests.conftest import data_dir
from tillpoint.operators import store as ST


def test_every_line_is_valid_or_quarantined(spark):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_dir('odd')}/order_lines_raw.parquet")
    marked = ST.with_faults(raw)
    valid = marked.where(F.size("faults") == 0).count()
    bad = ST.line_validation(raw).count()
    assert valid + bad == raw.count()
