"""Names and labels: CSV header names and the tidy form of label values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters of a CSV header and what stands for them in a column name.
HEADER_CHARACTERS = ("- ", "__")

_HEADER_MAP = str.maketrans(*HEADER_CHARACTERS)


def normalize_name(name: str) -> str:
    """Column name from a CSV header: lower-case, with `HEADER_CHARACTERS` mapped.

    Nothing is trimmed and runs are not collapsed, so 'A - B' gives 'a___b'.
    """
    return name.lower().translate(_HEADER_MAP)


def tidy_label(c: Column | str) -> Column:
    """Tidy form of a label such as a region or segment.

    Surrounding spaces are trimmed, inner runs of spaces become one space and
    each space-separated word gets an upper-case first letter and a lower-case
    rest ('united  STATES ' gives 'United States'). NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.regexp_replace(F.trim(col), " +", " "))
