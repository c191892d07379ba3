"""Months in which a product's sales move to a lastingly higher or lower level.

Every product's monthly sales are cut into segments of steady level by optimal
partitioning (Jackson et al., 2005): the cut with the least squared deviations from
the segments' means, where each segment costs as much as chance may gain by it.
Lines are summed per product and month first, so a product has one short series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months in a segment, at least.
SHORTEST = 3


def best_cuts(series: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """Where each row's segments begin, the first one at 0.

    Of equal costs the one with fewer segments wins.
    """
    rows, months = series.shape
    if months < 2 * shortest:
        return [[0]] * rows
    centred = series - series.mean(axis=1, keepdims=True)
    sums = np.pad(np.cumsum(centred, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(centred**2, axis=1), ((0, 0), (1, 0)))
    noise = (np.diff(series, axis=1) ** 2).mean(axis=1) / 2
    # The last term is below any real difference and above rounding.
    price = 2 * math.log(months) * noise + 1e-11 * (squares[:, -1] + (series**2).max(axis=1))
    cost = np.full((rows, months + 1), np.inf)
    start = np.zeros((rows, months + 1), np.int64)
    cost[:, 0] = 0
    for stop in range(shortest, months + 1):
        starts = np.arange(stop - shortest + 1)
        spread = squares[:, stop, None] - squares[:, starts] - (sums[:, stop, None] - sums[:, starts]) ** 2 / (stop - starts)
        total = cost[:, starts] + np.maximum(spread, 0)
        start[:, stop] = total.argmin(axis=1)
        cost[:, stop] = total.min(axis=1) + price
    cuts = []
    for row in start:
        found = [int(row[months])]
        while found[-1]:
            found.append(int(row[found[-1]]))
        cuts.append(found[::-1])
    return cuts


def sales_level_shifts(lines: DataFrame) -> DataFrame:
    """(product_id, month, level_before, level_after) for every shift of a product's monthly sales.

    Series run from the first to the last order month of all lines, with 0 in months
    without sales. Levels are mean monthly sales before and from `month` on, up to the
    neighbouring shifts. Lines without a product only count for the range of months.
    """
    number = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    monthly = lines.groupBy("product_id", number).agg(F.sum("sales").alias("sales"))
    bounds = lines.agg(F.min(number).alias("first"), F.max(number).alias("last")).first()
    first, months = bounds["first"] or 0, (bounds["last"] or 0) - (bounds["first"] or 0) + 1
    series = monthly.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.collect_list(F.struct("month", "sales")).alias("sales"))
    names = ["product_id", "month", "level_before", "level_after"]

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sales = batch.column("sales")
            product = np.repeat(np.arange(len(batch)), sales.value_lengths().to_numpy())
            month, value = (part.to_numpy(zero_copy_only=False) for part in sales.flatten().flatten())
            dense = np.zeros((len(batch), months))
            dense[product, month - first] = value
            found = []
            for at, cuts in enumerate(best_cuts(dense)):
                levels = [part.mean() for part in np.split(dense[at], cuts[1:])]
                found += [(at, first + cut, *pair) for cut, *pair in zip(cuts[1:], levels, levels[1:])]
            columns = list(zip(*found)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.float64()]
            columns = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("product_id").take(columns[0]), *columns[1:]], names)

    found = series.mapInArrow(shifts, "product_id string, month int, level_before double, level_after double")
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return found.withColumn("month", month)
