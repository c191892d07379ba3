"""Column-level building blocks: text parsing, label tidying and margins."""

from tillpoint.functions.labels import normalize_name, tidy_label
from tillpoint.functions.margins import profit_ratio_margin, unit_cost_margin
from tillpoint.functions.parsing import (
    is_integer_text,
    iso_date,
    padded_date_text,
    repair_date,
    to_float32,
    to_int_truncated,
)

__all__ = [
    "is_integer_text",
    "iso_date",
    "normalize_name",
    "padded_date_text",
    "profit_ratio_margin",
    "repair_date",
    "tidy_label",
    "to_float32",
    "to_int_truncated",
    "unit_cost_margin",
]
