"""Validation of landed lines and the deduplicated sales store.

A landed line either enters the store or goes to quarantine with the list of
faults found. The store keeps one line per row id: the valid version that
landed last (latest `received_at`, then greatest `source_file`), with exact
repeats collapsed and label columns tidied. Because the choice depends only
on values carried by the lines, applying files again, in any grouping or
order, gives the same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.labels import tidy_label
from tillpoint.functions.margins import unit_cost_margin
from tillpoint.functions.parsing import is_integer_text, to_int_truncated
from tillpoint.operators.cleaning import typed_columns
from tillpoint.sources.tables import EXPORT_COLUMNS, LABEL_COLUMNS, RAW_COLUMNS

FAULT_NAMES = ["row_id", "order_id", "order_date", "customer_id", "sales", "quantity"]

STORE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit", "source_file",
    "received_at", "year", "profit_margin",
]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def fault_checks(raw_row_id: Column, raw_order_id: Column, raw_customer_id: Column, typed: dict) -> list:
    """(fault name, condition) pairs, in fixed order; a condition is true when the fault applies."""
    q = typed["quantity"]
    s = typed["sales"]
    return [
        ("row_id", ~is_integer_text(raw_row_id)),
        ("order_id", _blank(raw_order_id)),
        ("order_date", typed["order_date"].isNull()),
        ("customer_id", _blank(raw_customer_id)),
        ("sales", s.isNull() | F.isnan(s)),
        (
            "quantity",
            q.isNull()
            | F.isnan(q)
            | (q < 1)
            | (q.cast("double") >= F.lit(2.0**31))
            | (q.cast("double") != F.floor(q).cast("double")),
        ),
    ]


def fault_list(raw_row_id: Column, raw_order_id: Column, raw_customer_id: Column, typed: dict) -> Column:
    """Array of fault names, in fixed order, for one line."""
    checks = fault_checks(raw_row_id, raw_order_id, raw_customer_id, typed)
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def is_valid(raw_row_id: Column, raw_order_id: Column, raw_customer_id: Column, typed: dict) -> Column:
    """True when no fault applies; a plain predicate, cheaper than building the fault list."""
    checks = fault_checks(raw_row_id, raw_order_id, raw_customer_id, typed)
    any_fault = checks[0][1]
    for _, cond in checks[1:]:
        any_fault = any_fault | cond
    return ~F.coalesce(any_fault, F.lit(False))


def with_faults(raw: DataFrame) -> DataFrame:
    """Raw lines with a `faults` array column (empty for a valid line)."""
    typed = typed_columns()
    return raw.withColumn(
        "faults", fault_list(F.col("row_id"), F.col("order_id"), F.col("customer_id"), typed)
    )


def line_validation(raw: DataFrame) -> DataFrame:
    """What is wrong with every landed line that has a fault."""
    return fault_report(with_faults(raw).where(F.size("faults") > 0))


def fault_report(quarantine: DataFrame) -> DataFrame:
    """Where each quarantined line came from and its faults, repeats kept."""
    return quarantine.select(F.col("row_id").alias("row_id_text"), "source_file", "received_at", "faults")


def valid_lines(raw: DataFrame) -> DataFrame:
    """Landed lines without any fault, still as raw text."""
    typed = typed_columns()
    return raw.where(is_valid(F.col("row_id"), F.col("order_id"), F.col("customer_id"), typed))


def store_form(valid: DataFrame) -> DataFrame:
    """Typed, tidied store columns for valid raw lines."""
    typed = typed_columns()
    cols = {name: typed[name] for name in ("order_date", "ship_date", "sales", "discount", "profit")}
    cols["row_id"] = to_int_truncated("row_id")
    cols["quantity"] = typed["quantity"].try_cast("int")
    cols["order_id"] = F.trim("order_id")
    cols["customer_id"] = F.trim("customer_id")
    for label in LABEL_COLUMNS:
        cols[label] = tidy_label(label)
    out = valid.withColumns(cols)
    out = out.withColumns(
        {"year": F.year("order_date"), "profit_margin": unit_cost_margin("sales", "quantity")}
    )
    return out.select(*STORE_COLUMNS)


def latest_versions(lines: DataFrame) -> DataFrame:
    """One line per row id: latest received_at, then greatest source_file.

    Lines of one file with the same row id are copies, so any of them will do,
    and a report reads only the columns it uses. Spark applies the per-group
    limit before the shuffle, so each map task sends at most one candidate per
    row id.
    """
    w = Window.partitionBy("row_id").orderBy(F.col("received_at").desc(), F.col("source_file").desc())
    return lines.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def store_lines(raw: DataFrame) -> DataFrame:
    """The sales store computed from all landed lines at once."""
    return latest_versions(store_form(valid_lines(raw)))


def exact_duplicate_removal(raw: DataFrame) -> DataFrame:
    """Distinct landed lines over every column; corrected re-sends are kept.

    Repeats are few, so looking for them before the shuffle would only fill the
    memory of the tasks that read the lines: a small file holds very many of them.
    """
    return raw.select(*RAW_COLUMNS).repartition(*RAW_COLUMNS).distinct()


def _line_digest() -> Column:
    """SHA-256 of every raw column; each text comes with its length, so no two lines read alike."""
    texts = [F.col(c).cast("string") for c in RAW_COLUMNS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def row_id_conflicts(raw: DataFrame) -> DataFrame:
    """Row ids that arrived in two or more distinct versions.

    Versions are told apart by digests of the whole lines, so tasks hold no line text.
    """
    row_id = F.trim("row_id").cast("int").alias("row_id")
    lines = raw.where(is_integer_text("row_id")).select(row_id, "received_at", _line_digest().alias("digest"))
    return (
        lines.repartition("row_id")
        .distinct()
        .groupBy("row_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("versions") >= 2)
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_DEC = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _f32(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), {_DEC}) THEN TRY_CAST(trim({c}) AS FLOAT) "
        f"WHEN trim({c}) = 'NaN' THEN 'NaN'::FLOAT END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(try_strptime(trim({c}), '%m/%d/%Y') AS DATE) END"
    )


def _tidy(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(string_split("
        f"regexp_replace(trim({c}), ' +', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END"
    )


def _int_text(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL, false)"


FAULTS_SQL = f"""
SELECT r.*,
  list_filter([
    CASE WHEN NOT {_int_text('row_id')} THEN 'row_id' END,
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'order_id' END,
    CASE WHEN ({_date('order_date')}) IS NULL THEN 'order_date' END,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'customer_id' END,
    CASE WHEN ({_f32('sales')}) IS NULL OR isnan({_f32('sales')}) THEN 'sales' END,
    CASE WHEN ({_f32('quantity')}) IS NULL OR isnan({_f32('quantity')}) OR ({_f32('quantity')}) < 1
              OR ({_f32('quantity')})::DOUBLE <> floor(({_f32('quantity')})::DOUBLE) THEN 'quantity' END
  ], lambda x: x IS NOT NULL) AS faults
FROM order_lines_raw r
"""

LINE_VALIDATION_SQL = f"""
SELECT row_id AS row_id_text, source_file, received_at, faults
FROM ({FAULTS_SQL}) WHERE len(faults) > 0
"""

STORE_FORM_SQL = f"""
SELECT
  TRY_CAST(trim(row_id) AS INTEGER) AS row_id,
  trim(order_id) AS order_id,
  {_date('order_date')} AS order_date,
  {_date('ship_date')} AS ship_date,
  {_tidy('ship_mode')} AS ship_mode,
  trim(customer_id) AS customer_id,
  customer_name,
  {_tidy('segment')} AS segment,
  {_tidy('country')} AS country,
  city, state, postal_code,
  {_tidy('region')} AS region,
  product_id,
  {_tidy('category')} AS category,
  {_tidy('sub_category')} AS sub_category,
  product_name,
  {_f32('sales')} AS sales,
  CAST({_f32('quantity')} AS INTEGER) AS quantity,
  {_f32('discount')} AS discount,
  {_f32('profit')} AS profit,
  source_file, received_at
FROM ({FAULTS_SQL}) WHERE len(faults) = 0
"""

STORE_LINES_SQL = f"""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
  country, city, state, postal_code, region, product_id, category, sub_category, product_name,
  sales, quantity, discount, profit, source_file, received_at,
  CAST(year(order_date) AS INTEGER) AS year,
  (sales::DOUBLE - 10 * quantity::DOUBLE) / NULLIF(sales::DOUBLE, 0) AS profit_margin
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC,
      order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
      state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
      discount, profit) AS rn
  FROM ({STORE_FORM_SQL})
) WHERE rn = 1
"""

# Store lines without the personal data of customers who asked for its erasure.
CUSTOMER_DATA_ERASURE_SQL = f"""
SELECT * EXCLUDE (asked) REPLACE (
  CASE WHEN NOT asked THEN customer_id END AS customer_id,
  CASE WHEN NOT asked THEN customer_name END AS customer_name,
  CASE WHEN NOT asked THEN city END AS city,
  CASE WHEN NOT asked THEN postal_code END AS postal_code)
FROM (
  SELECT *, customer_id IN (
    SELECT trim(customer_id) FROM customer_accounts
    WHERE erasure_requested_on IS NOT NULL AND customer_id IS NOT NULL) AS asked
  FROM ({STORE_LINES_SQL}))
"""

EXACT_DUPLICATE_REMOVAL_SQL = f"SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM order_lines_raw"

ROW_ID_CONFLICTS_SQL = f"""
SELECT TRY_CAST(trim(row_id) AS INTEGER) AS row_id, count(*) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({EXACT_DUPLICATE_REMOVAL_SQL})
WHERE {_int_text('row_id')}
GROUP BY 1 HAVING count(*) >= 2
"""

STORE_SALES_SUMMARY_SQL = f"""
SELECT year, region, category, avg(sales::DOUBLE) AS avg_sales, sum(sales::DOUBLE) AS total_sales,
  avg(profit_margin) AS avg_profit_margin, count(*) AS lines
FROM ({STORE_LINES_SQL}) GROUP BY ALL
"""

__all__ = [
    "EXPORT_COLUMNS",
    "FAULT_NAMES",
    "STORE_COLUMNS",
    "exact_duplicate_removal",
    "latest_versions",
    "line_validation",
    "row_id_conflicts",
    "store_form",
    "store_lines",
    "valid_lines",
    "with_faults",
]
