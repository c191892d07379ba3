"""Event-time streams over a few made-up lines and return reports."""

import datetime as dt
import os

from tillpoint.sources.tables import RAW_COLUMNS
from tillpoint.streaming.kpis import CountryKpiState

RAW_SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in RAW_COLUMNS)
LANDED = dt.datetime(2020, 7, 1)


def line(row_id, order, date, sales, file="a.csv"):
    known = {"row_id": row_id, "order_id": order, "order_date": date, "sales": sales, "source_file": file}
    known |= {"customer_id": "C-1", "quantity": "1", "received_at": LANDED}
    return tuple(known.get(c) for c in RAW_COLUMNS)


LINES = [
    line("1", "O-1", "1/2/2020", "10"),
    line("1", "O-1", "1/2/2020", "10"),
    line("1", "O-1", "01/02/2020", "10", "b.csv"),
    line("2", "O-2", "1/2/2020", "5"),
    line("3", "O-3", "6/1/2020", "7"),
    line("4", "O-4", "1/1/2099", "9"),
]


def streamed(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def result(stream, spark, name):
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
    return spark.table(name).collect()


def test_country_kpis_add_only_new_lines_and_a_replayed_batch_counts_once(spark, scratch_dir):
    state = CountryKpiState(spark, scratch_dir)
    state.apply(spark.createDataFrame(LINES[:3], RAW_SCHEMA), 0)
    for _ in range(2):
        state.apply(spark.createDataFrame(LINES, RAW_SCHEMA), 1)
        (row,) = state.kpis().collect()
        assert (row.country, row.total_rows, row.total_sales, row.total_customers, row.total_orders) == (None, 5, 41.0, 1, 4)
        assert (row.aov, row.asv) == (41 / 4, 41.0)
    totals = {(r.batch, r.total_rows) for r in spark.read.parquet(state.totals_path).collect()}
    assert totals == {(0, 2), (1, 3)}
