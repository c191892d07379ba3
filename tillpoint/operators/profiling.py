"""Profiles of the raw tables: schema, counts, previews, quality and labels.

Per-column statistics unpivot the table into (column, value) rows and group
them, so the work is spread by value across tasks and partial aggregation
removes repeats before the shuffle; no column's values are gathered in one
place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillpoint.functions.labels import HEADER_CHARACTERS, tidy_label
from tillpoint.functions.parsing import repair_date, to_float32, to_int_truncated
from tillpoint.sources.tables import EXPORT_COLUMNS, LABEL_COLUMNS, RAW_COLUMNS, read_table

# The export layout a header must match, in order.
EXPECTED_NAMES = EXPORT_COLUMNS

PARSERS = {
    "row_id": to_int_truncated,
    "order_date": repair_date,
    "ship_date": repair_date,
    "sales": to_float32,
    "quantity": to_float32,
    "discount": to_float32,
    "profit": to_float32,
}


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type name, nullability and row count."""
    fields = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count")


def table_row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Row count of each named table, repeats included."""
    parts = [
        read_table(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in a total order: source file, row id text, then every other column."""
    rest = [c for c in raw.columns if c not in ("source_file", "row_id")]
    order = [F.col(c).asc_nulls_first() for c in ["source_file", "row_id", *rest]]
    return raw.orderBy(*order).limit(n)


def _unpivot(df: DataFrame, columns: list[str], extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            # Local text of an instant is not unique when clocks go back.
            (F.unix_micros(c) if df.schema[c].dataType == TimestampType() else F.col(c)).cast("string").alias("value"),
            *[fn(c).alias(k) for k, fn in extra.items()],
        )
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells)))


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per column: missing values, unreadable values and distinct values."""

    def unreadable(c: str):
        if c in PARSERS:
            return (F.col(c).isNotNull() & PARSERS[c](c).isNull()).cast("long")
        return F.lit(None).cast("long")

    cells = _unpivot(raw, raw.columns, {"bad": unreadable})
    per_value = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("bad").alias("_bad")
    )
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.sum("_bad").alias("unreadable_count"),
        F.count("value").alias("distinct_count"),
    )


def label_variants(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every raw spelling of each label column, its tidy form and how often it occurs."""
    cells = _unpivot(raw, columns or LABEL_COLUMNS)
    counted = cells.groupBy("column_name", F.col("value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counted.select("column_name", "raw_value", tidy_label("raw_value").alias("tidy_value"), "lines")


def header_names(header):
    """Column names of a header line split on ',' by the normalisation rule."""
    return F.split(F.translate(F.lower(header), *HEADER_CHARACTERS), ",")


def header_normalization(manifest: DataFrame) -> DataFrame:
    """Each distinct announced header: its names, a collision flag and a layout check."""
    per_header = manifest.groupBy("header_line").agg(F.count_distinct("source_file").alias("files"))
    names = header_names(F.col("header_line"))
    expected = F.array(*[F.lit(n) for n in EXPECTED_NAMES])
    return per_header.select(
        "header_line",
        names.alias("names"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("collision"),
        (names == expected).alias("conforms"),
        "files",
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
    for n in ["order_lines_raw", "order_returns", "file_manifest", "product_catalog", "region_managers"]
)

PREVIEW_ROWS_SQL = (
    "SELECT * FROM order_lines_raw ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["source_file", "row_id"] + [c for c in RAW_COLUMNS if c not in ("source_file", "row_id")])
    + " LIMIT 5"
)

_DEC = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_UNREADABLE = {
    "row_id": f"NOT regexp_full_match(trim(row_id), {_DEC}) OR TRY_CAST(trunc(TRY_CAST(trim(row_id) AS DECIMAL(38,10))) AS INTEGER) IS NULL",
    "order_date": "NOT regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(trim(order_date), '%m/%d/%Y') IS NULL",
    "ship_date": "NOT regexp_full_match(trim(ship_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(trim(ship_date), '%m/%d/%Y') IS NULL",
}
for _m in ["sales", "quantity", "discount", "profit"]:
    _UNREADABLE[_m] = f"NOT (regexp_full_match(trim({_m}), {_DEC}) OR trim({_m}) = 'NaN')"

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_UNREADABLE[c]})) AS unreadable_count, "
        if c in _UNREADABLE
        else "CAST(NULL AS BIGINT) AS unreadable_count, "
    )
    + f"count(DISTINCT {c}) AS distinct_count FROM order_lines_raw"
    for c in RAW_COLUMNS
)

_TIDY = (
    "CASE WHEN raw_value IS NOT NULL THEN array_to_string(list_transform(string_split("
    "regexp_replace(trim(raw_value), ' +', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END"
)

LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, "
    + _TIDY.replace("raw_value", c)
    + f" AS tidy_value, count(*) AS lines FROM order_lines_raw GROUP BY {c}"
    for c in LABEL_COLUMNS
)

HEADER_NORMALIZATION_SQL = f"""
SELECT header_line, names,
  len(list_distinct(names)) < len(names) AS collision,
  names = {[n for n in EXPECTED_NAMES]} AS conforms,
  files
FROM (
  SELECT header_line, string_split(replace(replace(lower(header_line), '-', '_'), ' ', '_'), ',') AS names,
    count(DISTINCT source_file) AS files
  FROM file_manifest GROUP BY header_line
)
"""
