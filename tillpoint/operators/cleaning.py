"""Raw order lines to typed lines.

Cleaning is one projection: it keeps every row and every column, parses the
two dates and the row id, reads the four measures as 32-bit floats, and adds
the order year and the unit-cost margin. Bad text becomes NULL.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.labels import normalize_name
from tillpoint.functions.margins import DEFAULT_UNIT_COST, unit_cost_margin
from tillpoint.functions.parsing import repair_date, to_float32, to_int_truncated

MEASURES = ["sales", "quantity", "discount", "profit"]


class NameCollisionError(ValueError):
    """Two header names normalise to the same column name."""


def normalized_names(names: list[str]) -> list[str]:
    """Normalise header names, raising when two of them become equal."""
    out = [normalize_name(n) for n in names]
    dupes = sorted(n for n, k in Counter(out).items() if k > 1)
    if dupes:
        raise NameCollisionError(f"column names collide after normalisation: {dupes}")
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule in one projection."""
    return df.toDF(*normalized_names(df.columns))


def typed_columns(unit_cost: float = DEFAULT_UNIT_COST) -> dict:
    """The cleaned value of each parsed column, keyed by its name."""
    cols = {
        "row_id": to_int_truncated("row_id"),
        "order_date": repair_date("order_date"),
        "ship_date": repair_date("ship_date"),
    }
    for m in MEASURES:
        cols[m] = to_float32(m)
    return cols


def clean_sales(raw: DataFrame, unit_cost: float = DEFAULT_UNIT_COST) -> DataFrame:
    """Typed lines: every raw row and column kept, plus `year` and `profit_margin`."""
    typed = raw.withColumns(typed_columns(unit_cost))
    return typed.withColumns(
        {
            "year": F.year("order_date"),
            "profit_margin": unit_cost_margin("sales", "quantity", unit_cost),
        }
    )
