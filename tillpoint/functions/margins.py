"""Per-line margins.

Two margins exist for a sales line. The unit-cost margin assumes a fixed cost
per unit, (sales - unit_cost * quantity) / sales, with a default cost of 10.
The profit-ratio margin is profit / sales. Both are computed in double
precision from the 32-bit measures and are NULL when sales is NULL or zero or
the other operand is NULL; NaN propagates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_UNIT_COST = 10


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def unit_cost_margin(
    sales: Column | str = "sales",
    quantity: Column | str = "quantity",
    unit_cost: float = DEFAULT_UNIT_COST,
) -> Column:
    s = _dbl(sales)
    return F.try_divide(s - F.lit(float(unit_cost)) * _dbl(quantity), s)


def profit_ratio_margin(profit: Column | str = "profit", sales: Column | str = "sales") -> Column:
    return F.try_divide(_dbl(profit), _dbl(sales))
