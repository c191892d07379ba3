"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in `spark.checkpoint.dir`. The setting is read from the session;
only a local session without one gets a fresh private folder under /tmp.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tillpoint") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, UI off)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only when none is set.

    A cluster must name a shared folder in `spark.checkpoint.dir`; a local
    session without one gets a fresh folder under /tmp.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        conf = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name for a job's output under the shared work folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tillpoint-work", f"{label}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared work folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation,
    and Spark knows the table's size when it chooses a join.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
