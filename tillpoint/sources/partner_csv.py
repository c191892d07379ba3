"""Sales lines from partner shops' CSV exports, held as whole files in a table."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.labels import normalize_name
from tillpoint.operators.cleaning import clean_sales
from tillpoint.session import staged
from tillpoint.sources.tables import EXPORT_COLUMNS

_EXTRAS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_RECORD = pa.schema(
    [("export_id", pa.int64()), ("received", pa.int64()), ("record_no", pa.int64())]
    + [(name, pa.string()) for name in EXPORT_COLUMNS]
    + [("extras", _EXTRAS), ("reason", pa.string()), ("text", pa.string())]
)
_RECORD_DDL = (
    "export_id long, received long, record_no long, "
    + ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    + ", extras array<struct<name:string,value:string>>, reason string, text string"
)


def file_records(content: str, separator: str) -> Iterator[dict]:
    """The data lines of one CSV file by column name, or the reason why a line or the whole file is rejected."""
    csv.field_size_limit(sys.maxsize)
    lines = list(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    reader = csv.reader(lines, delimiter=separator)
    names = [normalize_name(name) for name in next(reader, [])]
    if len(set(names)) < len(names):
        yield {"reason": "column names collide", "text": content}
        return
    number, start = 0, reader.line_num
    for fields in reader:
        text, start = "".join(lines[start : reader.line_num]), reader.line_num
        if not fields:
            continue
        number += 1
        if len(fields) != len(names):
            yield {"record_no": number, "reason": f"{len(fields)} fields, not {len(names)}", "text": text}
            continue
        values = {name: value or None for name, value in zip(names, fields)}
        extras = [{"name": name, "value": value} for name, value in values.items() if name not in EXPORT_COLUMNS]
        yield {"record_no": number, "extras": extras} | {name: values.get(name) for name in EXPORT_COLUMNS}


def ingest_partner_exports(exports: DataFrame, quarantine: str) -> DataFrame:
    """Typed sales lines of all exports; rejected files and lines are added to the Parquet folder `quarantine`.

    `exports` has one CSV file per row: export_id, received_at, separator and
    content. Columns are found by their normalised names, in any order; those
    that a file lacks are null, and those beyond the export layout go to
    `extras`. A file is rejected if two of its names become equal, a line if its
    number of fields differs from the header's. Blank lines are skipped.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for export_id, received, separator, content in zip(*(column.to_pylist() for column in batch.columns)):
                known = {"export_id": export_id, "received": received}
                yield pa.RecordBatch.from_pylist([known | row for row in file_records(content, separator)], _RECORD)

    files = exports.select("export_id", F.unix_micros("received_at").alias("received"), "separator", "content")
    records = staged(files.mapInArrow(parse, _RECORD_DDL), "partner-records").withColumn(
        "received_at", F.timestamp_micros("received")
    )
    rejected = records.where(F.col("reason").isNotNull())
    rejected.select("export_id", "received_at", "record_no", "reason", "text").write.mode("append").parquet(quarantine)
    return clean_sales(records.where(F.col("reason").isNull())).select(
        "export_id", "record_no", *EXPORT_COLUMNS, "received_at", "year", "profit_margin", "extras"
    )
