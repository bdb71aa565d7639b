"""Continuous migration of LZO files landing in a partitioned table's directory.

Structured Streaming's file source lists ``<dir>/k1=*/.../*.lzo`` as files arrive and
fills the partition columns from the directory names, so a file that lands late
still goes to its own partition. Each micro-batch is read and checked once and gives two outputs:

* the target: lines that strict typing accepts, typed, as Snappy Parquet partitioned
  by the table's keys;
* the quarantine: the problems of rejected lines, with the column and reason.

Below the keys both are partitioned by ``batch_id``. A batch that is repeated after a
restart replaces its own partitions, so every file counts exactly once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablehop.functions.hive_types import ColumnDef
from tablehop.operators.typing import accepted_rows, mark_problems, rejected_lines
from tablehop.plans.naming import unused_name
from tablehop.session import checkpoint_root
from tablehop.sources.lzo import LZOP_CODEC, glob_escape


# Files of any age count as new: one moved in from elsewhere keeps its old modification time.
# The source remembers the path of every file it has read, about 200 bytes each on the driver.
MAX_FILE_AGE = "36500d"


@dataclass
class LzoStream:
    query: StreamingQuery

    def process_all_available(self) -> None:
        self.query.processAllAvailable()

    def stop(self) -> None:
        self.query.stop()


def read_lzo_stream(spark: SparkSession, location: str, partition_keys: Sequence[str],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of ``*.lzo`` files under ``location``'s key directories."""
    schema = ", ".join(["value STRING"] + [f"`{k}` STRING" for k in partition_keys])
    reader = (spark.readStream.format("text").schema(schema)
              .option("io.compression.codecs", LZOP_CODEC)
              .option("maxFileAge", MAX_FILE_AGE)
              .option("basePath", location.rstrip("/")))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    glob = glob_escape(location.rstrip("/")) + "".join(f"/{k}=*" for k in partition_keys) + "/*.lzo"
    raw = reader.load(glob)
    return raw.select(
        F.col("value").alias("line"),
        F.array(*[F.col(f"`{k}`") for k in partition_keys]).cast("array<string>").alias("part_values"),
        F.col("_metadata.file_path").alias("path"),
    )


def stream_lzo_to_parquet(
    spark: SparkSession,
    location: str,
    columns: Sequence[ColumnDef],
    delimiter: str,
    target_path: str,
    quarantine_path: str,
    checkpoint_path: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> LzoStream:
    """Start the stream; restart with the same ``checkpoint_path`` to resume.

    Without ``checkpoint_path`` the checkpoint lives in the session's shared
    ``spark.checkpoint.dir``, in a folder named after the target, so that a restart of
    the same copy finds it again.
    """
    if checkpoint_path is None:
        digest = hashlib.sha1(target_path.encode("utf-8")).hexdigest()[:16]
        checkpoint_path = os.path.join(checkpoint_root(spark), "lzo-stream", digest)
    keys = [c.name for c in columns if c.is_partition]
    lines = read_lzo_stream(spark, location, keys, max_files_per_trigger)

    batch_column = unused_name("batch_id", [c.name for c in columns])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        marked = mark_problems(batch, columns, delimiter).persist()
        outputs = ((accepted_rows(marked, columns), keys, target_path), (rejected_lines(marked, "path", "line"), [], quarantine_path))
        for rows, partition_keys, path in outputs:
            (rows.withColumn(batch_column, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("compression", "snappy").partitionBy(*partition_keys, batch_column).parquet(path))
        marked.unpersist()

    return LzoStream(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path).start())
