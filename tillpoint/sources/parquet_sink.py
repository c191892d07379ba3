"""Partitioned Parquet output and its read-back.

Writes replace the whole target (static overwrite, set on the writer so a
session default cannot turn it into a per-partition overwrite). Rows are
first clustered by the partition columns, so each partition folder gets few
files; Spark splits a large partition value over several tasks. Rows that
already lie together can be written where they are, without a shuffle and
without sorting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task whose rows have more partitions than this sorts the rest.
OPEN_FILES = 32


@contextmanager
def _files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let each task write to several partitions at once.

    Otherwise Spark sorts a task's rows by partition first. Rows take several times as much
    memory as on disk, so the sort of a full task may spill most of them.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(max(int(before), OPEN_FILES)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "static", clustered: bool = False) -> None:
    """Write `df` as Parquet partitioned by `partition_cols`.

    `mode` 'static' replaces the whole target; 'dynamic' replaces only the
    partitions present in `df`. `clustered` says that each task of `df` has rows of few partitions.
    """
    out = df if clustered else df.hint("rebalance", *[F.col(c) for c in partition_cols])
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_cols)
    with _files_kept_open(df.sparkSession) if clustered else nullcontext():
        writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with the given schema and column order.

    Partition values are typed by `schema` rather than inferred, and NULL
    partition keys read back as NULL.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table stored at `path`, or an empty one if nothing was stored yet.

    Spark knows that the empty table is small, so a join with it does not shuffle the other side.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
