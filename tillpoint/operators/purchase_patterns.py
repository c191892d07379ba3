"""Sequences of purchases that many customers make.

Each customer is first reduced to the days on which they bought each item. A
customer follows a sequence exactly if taking each item at the first possible day
works out, so at most one row per customer and sequence is counted. Longer
sequences are only counted where their beginning is frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import staged

# The share of all customers that must follow a pattern.
LEAST_SUPPORT = 0.1


def next_purchase_patterns(lines: DataFrame, item: str = "sub_category", least_support: float = LEAST_SUPPORT) -> DataFrame:
    """(pattern, customers, support, confidence) for lists of two or three items bought on increasing days.

    `confidence` is the share of the customers who follow all but the last item that
    go on to buy it. Items may repeat. Lines without an item are left out.
    """
    bought = (
        lines.where(F.col(item).isNotNull())
        .groupBy("customer_id", F.col(item).alias("item"))
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("item", "days")).alias("items"))
    )
    bought = staged(bought, "purchase-days")
    total = bought.count()
    least = least_support * total - 1e-6

    def go_on(rows: DataFrame, name: str) -> DataFrame:
        """Every item bought after the day `day`, which moves to the first purchase of it."""
        later = F.filter("next.days", lambda day: day > F.col("day"))
        found = rows.withColumn("next", F.explode("items")).withColumn("day", F.get(later, F.lit(0)))
        return found.where(F.col("day").isNotNull()).withColumn(name, F.col("next.item")).drop("next")

    first = bought.withColumn("next", F.explode("items")).select(
        "items", F.col("next.item").alias("first"), F.get("next.days", F.lit(0)).alias("day")
    )
    ever = first.groupBy("first").agg(F.count(F.lit(1)).alias("before"))
    pairs = go_on(first, "second")
    frequent = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
    frequent = staged(frequent, "frequent-pairs")
    # A customer follows a limited number of pairs, and a tenth of all customers follow
    # each of these, so their number doesn't grow with the customers.
    known = F.broadcast(frequent.withColumnRenamed("customers", "before"))
    triples = (
        go_on(pairs.join(known, ["first", "second"]), "third")
        .groupBy("first", "second", "third")
        .agg(F.count(F.lit(1)).alias("customers"), F.first("before").alias("before"))
        .where(F.col("customers") >= least)
    )

    def reported(found: DataFrame, *names: str) -> DataFrame:
        return found.select(
            F.array(*names).alias("pattern"),
            "customers",
            (F.col("customers") / F.lit(max(total, 1))).alias("support"),
            (F.col("customers") / F.col("before")).alias("confidence"),
        )

    return reported(frequent.join(ever, "first"), "first", "second").union(reported(triples, "first", "second", "third"))
