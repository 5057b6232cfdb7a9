"""Spark session helpers.

``build_session`` gives a session tuned for this workload: adaptive query
execution (partition coalescing and skew-join splitting), UTC session time
and no web UI. ``checkpoint_root`` returns the shared folder the cluster
names in ``spark.checkpoint.dir``; jobs that need to cut lineage or keep
streaming state write below it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Wide cleaning projections make inferred constraint sets explode in
    # the optimizer; the filters they would add are not needed here.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(app_name: str = "patrolbook", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with this library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder: on a cluster
    every executor must see the same path, so an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example a distributed file system path)")
    return root.rstrip("/")


def stable(df: DataFrame) -> DataFrame:
    """``df`` computed once and reused by later actions.

    With a checkpoint folder the rows are written there (a reliable
    checkpoint, which also cuts the lineage); otherwise they are persisted
    in memory and on disk, and lost partitions are recomputed.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and read several times, for wide tables: stored as Parquet,
    which is many times smaller than a checkpoint. Without a checkpoint
    folder the rows are persisted."""
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return stable(df)
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
