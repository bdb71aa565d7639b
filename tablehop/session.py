"""Session-level helpers: settings the jobs rely on and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# How many partitions to spread scanned lines over; unset: as the files are split.
SCAN_PARTITIONS_CONF = "tablehop.scan.partitions"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for; callers pass them to their session builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def scanned(df: DataFrame) -> DataFrame:
    """``df`` over as many partitions as ``tablehop.scan.partitions`` asks for, if it is set.

    Per-value typing costs far more than reading. A table kept in a few large files or row
    groups is read by as few tasks; set this to spread its rows over the cluster first.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df


def sized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept, so that Spark plans joins by its true size.

    Spark overestimates the size of a filtered or joined table and then shuffles the
    large side too. With the size known, it broadcasts a table that is small enough. For
    tables of metadata, which are read several times.
    """
    kept = df.cache()
    kept.count()
    return kept


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, set as the context's checkpoint folder.

    It is the one the cluster names in ``spark.checkpoint.dir``. Only a local session
    without that setting (a test run) gets a fresh temporary folder; on a cluster its
    absence is an error, because executors cannot read each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tablehop-checkpoint-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder and read from there."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
