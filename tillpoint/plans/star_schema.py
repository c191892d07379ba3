"""Store lines as a fact table with customer, product and place dimensions.

Each load writes its tables to a folder of its own and then names that folder in
`loads/`. Readers use the last load named there, so a load that stops halfway
changes nothing for them and can simply run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillpoint.session import staged

# Per dimension: the columns that identify a row, and those that describe it.
DIMENSIONS = {
    "customer": (["customer_id"], ["customer_name", "segment"]),
    "product": (["product_id", "product_name"], ["category", "sub_category"]),
    "place": (["country", "region", "state", "city", "postal_code"], []),
}
MEASURES = ["quantity", "sales", "discount", "profit"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition: equal in all columns, null being equal to null."""
    condition = F.lit(True)
    for column in columns:
        condition = condition & left[column].eqNullSafe(right[column])
    return condition


class StarSchema:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.loads_path = os.path.join(root, "loads")

    def _last_load(self) -> str | None:
        try:
            loads = self.spark.read.schema("folder string, number long").parquet(self.loads_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return loads.agg(F.max_by("folder", "number")).first()[0]

    def table(self, name: str) -> DataFrame:
        """The table `sales` or a dimension as of the last complete load."""
        return self.spark.read.parquet(os.path.join(self.root, self._last_load(), name))

    def _write_dimension(self, name: str, lines: DataFrame, last: str | None, folder: str) -> DataFrame:
        natural, described = DIMENSIONS[name]
        key = f"{name}_key"
        newest = F.max_by(F.struct(F.lit(0).alias("_"), *described), F.struct("order_date", "row_id"))
        found = lines.groupBy(*natural).agg(newest.alias("newest"))
        found = found.select(*natural, *[F.col(f"newest.{column}").alias(column) for column in described])
        path = os.path.join(self.root, folder, name)
        numbered, given = F.monotonically_increasing_id(), -1
        if last:
            known = self.spark.read.parquet(os.path.join(self.root, last, name))
            given = known.agg(F.max(key)).first()[0]
            given = -1 if given is None else given
            gone = known.join(found, _same(known, found, natural), "left_anti")
            old = known.select(key, *natural)
            kept = found.join(old, _same(found, old, natural)).select(old[key], *[found[c] for c in found.columns])
            kept.unionByName(gone).write.parquet(path)
            found = found.join(old, _same(found, old, natural), "left_anti")
        found.select((numbered + F.lit(given + 1)).alias(key), *found.columns).write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def load(self, store: DataFrame) -> DataFrame:
        """Load all store lines and return the fact table.

        Customers, products and places keep the numbers of earlier loads; new
        ones get greater numbers, not always consecutive. A dimension row whose
        last line was corrected away stays.
        """
        last = self._last_load()
        number = int(last.split("-")[1]) + 1 if last else 1
        folder = f"load-{number:06d}-{uuid.uuid4().hex[:8]}"
        lines = facts = staged(store, "star-lines")
        for name, (natural, _) in DIMENSIONS.items():
            keys = self._write_dimension(name, lines, last, folder).select(f"{name}_key", *natural)
            columns = [facts[column] for column in facts.columns]
            facts = facts.join(keys, _same(facts, keys, natural), "left").select(*columns, keys[f"{name}_key"])
        facts.select(
            "row_id", "order_id", "order_date", "ship_date", "ship_mode",
            *[f"{name}_key" for name in DIMENSIONS], *MEASURES,
        ).write.parquet(os.path.join(self.root, folder, "sales"))
        self.spark.createDataFrame([(folder, number)], "folder string, number long").write.mode("append").parquet(
            self.loads_path
        )
        return self.table("sales")
