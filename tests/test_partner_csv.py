import datetime as dt
import os

from tests.conftest import data_dir
from tillpoint.sources.partner_csv import ingest_partner_exports

LANDED = dt.datetime(2024, 3, 11, 23, 0, tzinfo=dt.timezone.utc)

# Made-up exports: reordered columns, a quoted line break, a blank line, a short line, and colliding names.
FILES = [
    (1, LANDED, ";", 'Sales;Gift Wrap;Row ID;Product Name\r\n10.5;"a;b";7;"two\r\nlines, 12"" wide"\r\n\r\n1;x\r\n2;;8;\r\n'),
    (2, LANDED, ",", "Sub-Category,sub category,Sales\nChairs,Tables,5\n"),
    (3, LANDED, "\t", "Row ID\tSales\n"),
    (4, LANDED, ",", ""),
]


def test_columns_are_found_by_name_and_faults_are_kept(spark, scratch_dir):
    quarantine = os.path.join(scratch_dir, "quarantine")
    exports = spark.createDataFrame(FILES, "export_id long, received_at timestamp, separator string, content string")
    rows = ingest_partner_exports(exports, quarantine).orderBy("export_id", "record_no").collect()
    assert [(r.export_id, r.record_no, r.row_id, r.sales, r.product_name, r.city) for r in rows] == [
        (1, 1, 7, 10.5, 'two\r\nlines, 12" wide', None),
        (1, 3, 8, 2.0, None, None),
    ]
    assert [[tuple(extra) for extra in r.extras] for r in rows] == [[("gift_wrap", "a;b")], [("gift_wrap", None)]]
    rejected = spark.read.parquet(quarantine).orderBy("export_id").collect()
    assert [(r.export_id, r.record_no, r.text) for r in rejected] == [(1, 2, "1;x\r\n"), (2, None, FILES[1][3])]


def test_every_line_of_the_exports_is_loaded_or_rejected(spark, scratch_dir):
    quarantine = os.path.join(scratch_dir, "quarantine")
    exports = spark.read.parquet(f"{data_dir('sf0.001')}/partner_exports.parquet")
    loaded = ingest_partner_exports(exports, quarantine)
    assert loaded.count() > 0
    assert loaded.where("row_id IS NOT NULL").count() > 0.5 * loaded.count()
    keys = loaded.select("export_id", "record_no").union(
        spark.read.parquet(quarantine).where("record_no IS NOT NULL").select("export_id", "record_no")
    )
    last = keys.groupBy("export_id").agg({"record_no": "max", "*": "count"}).collect()
    assert all(row["max(record_no)"] == row["count(1)"] for row in last)
