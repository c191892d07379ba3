"""Line prices against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.store import STORE_LINES_SQL

# Line prices within this range of the list price are in order.
LOWEST_RATIO = 0.95
HIGHEST_RATIO = 1.05


def order_line_enrichment(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store lines with their catalog cost and list price, and whether the price deviates.

    A product id that the catalog holds several times is told apart by the
    product name. A line that still fits no catalog row, or more than one, has no
    cost and list price. `price_ratio` is the unit price before discount over
    the list price; refunds count by their absolute sales.
    """
    values = [F.count(F.lit(1)).alias("n"), F.first("unit_cost").alias("cost"), F.first("list_price").alias("price")]
    by_id = catalog.groupBy("product_id").agg(F.struct(*values).alias("by_id"))
    by_name = catalog.groupBy("product_id", "product_name").agg(F.struct(*values).alias("by_name"))
    found = F.when(F.col("by_id.n") == 1, F.col("by_id")).when(F.col("by_name.n") == 1, F.col("by_name"))
    lines = (
        store.join(by_id, "product_id", "left")
        .join(by_name, ["product_id", "product_name"], "left")
        .withColumn("found", found)
        .withColumns({"unit_cost": F.col("found.cost"), "list_price": F.col("found.price")})
    )
    sales = F.abs(F.col("sales").cast("double"))
    discount = F.col("discount").cast("double")
    # NaN is greater than any number, so the comparison leaves it out too.
    before_discount = F.when(discount < 1, sales / F.col("quantity") / (1 - discount))
    ratio = F.round("price_ratio", 6)
    flag = (
        F.when(F.col("list_price").isNull(), "no_price")
        .when(ratio.isNull(), "unknown")
        .when(ratio < LOWEST_RATIO, "below")
        .when(ratio > HIGHEST_RATIO, "above")
        .otherwise("ok")
    )
    return lines.withColumn("price_ratio", F.try_divide(before_discount, "list_price")).select(
        "row_id",
        "order_id",
        "product_id",
        "quantity",
        "sales",
        "discount",
        "unit_cost",
        "list_price",
        "price_ratio",
        flag.alias("price_flag"),
        (F.round(F.try_divide(sales, F.col("quantity") * F.col("unit_cost")), 6) < 1).alias("below_cost"),
    )


# DuckDB reference SQL.
ORDER_LINE_ENRICHMENT_SQL = f"""
WITH fits AS (
  SELECT s.row_id, count(*) AS n, any_value(c.unit_cost) AS unit_cost, any_value(c.list_price) AS list_price
  FROM ({STORE_LINES_SQL}) s JOIN product_catalog c ON c.product_id = s.product_id AND (
    c.product_name = s.product_name
    OR (SELECT count(*) FROM product_catalog o WHERE o.product_id = c.product_id) = 1)
  GROUP BY 1 HAVING count(*) = 1
), priced AS (
  SELECT s.row_id, order_id, product_id, quantity, sales, discount, unit_cost, list_price,
    CASE WHEN NOT isnan(discount) AND discount < 1
      THEN abs(sales::DOUBLE) / quantity / (1 - discount::DOUBLE) / NULLIF(list_price, 0) END AS price_ratio
  FROM ({STORE_LINES_SQL}) s LEFT JOIN fits USING (row_id)
)
SELECT *, CASE WHEN list_price IS NULL THEN 'no_price' WHEN price_ratio IS NULL THEN 'unknown'
    WHEN round(price_ratio, 6) < {LOWEST_RATIO} THEN 'below' WHEN round(price_ratio, 6) > {HIGHEST_RATIO} THEN 'above'
    ELSE 'ok' END AS price_flag,
  round(abs(sales::DOUBLE) / (quantity * NULLIF(unit_cost, 0)), 6) < 1 AS below_cost
FROM priced
"""
