"""Basket analytics: frequent sub-category pairs and co-purchase clusters.

Pairs are counted only over items that are frequent on their own (an item in
a frequent pair is itself frequent), so the pairs an order contributes are
bounded by the frequent vocabulary rather than by the order's size.
Co-purchase clusters are the connected components of products that share an
order; no product pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.components import connected_components


def frequent_sub_category_pairs(store: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Pairs of sub-categories bought in the same order, with support, confidence and lift."""
    items = store.where(F.col("sub_category").isNotNull()).select("order_id", F.col("sub_category").alias("item"))
    items = items.distinct()
    n = items.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    frequent = counts.where(F.col("orders") / n >= min_support)
    kept = items.join(frequent.select("item"), "item", "left_semi")
    a = kept.select("order_id", F.col("item").alias("item_a"))
    b = kept.select("order_id", F.col("item").alias("item_b"))
    together = (
        a.join(b, "order_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") / n >= min_support)
    )
    ca = frequent.select(F.col("item").alias("item_a"), F.col("orders").alias("_na"))
    cb = frequent.select(F.col("item").alias("item_b"), F.col("orders").alias("_nb"))
    out = together.join(ca, "item_a").join(cb, "item_b")
    support = F.col("together") / n
    return out.select(
        "item_a",
        "item_b",
        "together",
        support.alias("support"),
        (F.col("together") / F.col("_na")).alias("confidence_ab"),
        (F.col("together") / F.col("_nb")).alias("confidence_ba"),
        (support / ((F.col("_na") / n) * (F.col("_nb") / n))).alias("lift"),
    )


def product_co_purchase_components(store: DataFrame) -> DataFrame:
    """Each product's connected component (smallest product id in it) and the component's size."""
    pairs = store.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    # Linking each product to the smallest of its order connects the order without listing pairs.
    smallest = pairs.groupBy("order_id").agg(F.min("product_id").alias("first_product"))
    components = connected_components(pairs.join(smallest, "order_id"), "product_id", "first_product")
    labels = (
        pairs.select("product_id")
        .distinct()
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .select("product_id", F.coalesce("component", "product_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

FREQUENT_SUB_CATEGORY_PAIRS_TEMPLATE = """
WITH s AS ({store}),
it AS (SELECT DISTINCT order_id, sub_category AS item FROM s WHERE sub_category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM it),
c AS (SELECT item, count(*) AS orders FROM it GROUP BY 1),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
      FROM it a JOIN it b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, together, together / n AS support, together / ca.orders AS confidence_ab,
  together / cb.orders AS confidence_ba, (together / n) / ((ca.orders / n) * (cb.orders / n)) AS lift
FROM p, n, c ca, c cb
WHERE ca.item = p.item_a AND cb.item = p.item_b AND together / n >= 0.005
"""
