"""The price at which each product last sold before.

Sales are first reduced to one price per product and day, so the search for the
previous sale runs over days, of which a product has few, however often it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import staged

# Ids get reused for other products, so a product is its id and its name.
PRODUCT = ["product_id", "product_name"]


def previous_sale_prices(lines: DataFrame) -> DataFrame:
    """(row_id, product_id, order_date, price, previous_date, previous_price, price_ratio) per store line.

    `price` is the unit price before discount, null without a discount below 1. The
    previous sale is the product's latest one with a price from an earlier day; of
    several on that day, the one with the greatest row id. A ratio to a price of 0 is null.
    """
    unit = F.abs(F.col("sales").cast("double")) / F.col("quantity")
    price = F.when(F.col("discount") < 1, unit / (1 - F.col("discount").cast("double")))
    priced = staged(lines.select("row_id", *PRODUCT, "order_date", price.alias("price")), "priced-lines")

    last = F.max(F.when(F.col("price").isNotNull(), F.struct("row_id", "price")))
    days = priced.groupBy(*PRODUCT, "order_date").agg(last.price.alias("price"))
    earlier = Window.partitionBy(*PRODUCT).orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    sold = F.when(F.col("price").isNotNull(), F.struct("order_date", "price"))
    before = days.withColumn("previous", F.last(sold, ignorenulls=True).over(earlier)).select(
        *[F.col(name).alias(f"own_{name}") for name in (*PRODUCT, "order_date")],
        F.col("previous.order_date").alias("previous_date"),
        F.col("previous.price").alias("previous_price"),
    )
    same = [F.col(name).eqNullSafe(F.col(f"own_{name}")) for name in (*PRODUCT, "order_date")]
    ratio = F.try_divide("price", "previous_price").alias("price_ratio")
    columns = ["row_id", "product_id", "order_date", "price", "previous_date", "previous_price"]
    return priced.join(before, same, "left").select(*columns, ratio)
