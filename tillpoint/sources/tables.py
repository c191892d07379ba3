"""Reading the input tables and the layout of raw order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 export columns of a landed order-line CSV, in file order, under their
# normalised names.
EXPORT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# The export headers as a sender writes them.
EXPORT_HEADERS = [
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
]

# Landing metadata added to each line: the file it came from and when it landed.
RAW_COLUMNS = EXPORT_COLUMNS + ["source_file", "received_at"]

# Raw measures and dates that the cleaning rules parse.
PARSED_COLUMNS = ["row_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]

# Label columns that the store tidies.
LABEL_COLUMNS = ["ship_mode", "segment", "country", "region", "category", "sub_category"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS + ["source_file"]]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

TABLE_NAMES = ["order_lines_raw", "order_returns", "file_manifest", "product_catalog", "region_managers"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines_raw")
