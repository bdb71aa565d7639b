"""Tells downstream jobs when all files of a partition have arrived.

A listing of files is read as a stream whose clock is the files' modification time. A
partition is complete once no file has arrived for some quiet time after its latest one. A
file that comes later reopens it, and it is announced again after the next quiet time.

State per partition is five numbers, however many files it has. A restart from the same
checkpoint goes on where the stream stopped, and the Parquet sink records each batch once, so
no announcement is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablehop.sources.export import select_file_job_files

KEYS = ["db_name", "table_name", "part_json"]
ANNOUNCEMENT = ("db_name string, table_name string, part_json string, revision int, complete_at timestamp_ntz, "
                "n_files long, bytes long")
# latest arrival in microseconds, NULL once announced; files and bytes so far; announcements so far
STATE = "latest long, n_files long, bytes long, revision int"


def merge_spans(spans: np.ndarray, quiet: int) -> np.ndarray:
    """Join spans of arrivals (first, last, files, bytes) that less than ``quiet`` separates, in time order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reached = np.maximum.accumulate(spans[:, 1])
    starts = np.flatnonzero(np.append(True, spans[1:, 0] - reached[:-1] >= quiet))
    return np.column_stack([spans[starts, 0], np.maximum.reduceat(spans[:, 1], starts), np.add.reduceat(spans[:, 2:], starts)])


def announcer(quiet: int):
    """The state function for a quiet time in microseconds."""
    def announce(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, n_files, size, revision = state.get if state.exists else (None, 0, 0, 0)
        spans = np.array([] if latest is None else [latest, latest, 0, 0], dtype=np.int64).reshape(-1, 4)
        if not state.hasTimedOut:
            for rows in batches:
                if len(rows):
                    at = rows["arrived"].to_numpy(np.int64)
                    new = np.column_stack([at, at, np.ones_like(at), rows["size_bytes"].to_numpy(np.int64)])
                    spans = merge_spans(np.vstack([spans, new]), quiet)
        if not len(spans):
            return
        files, sizes = n_files + np.cumsum(spans[:, 2]), size + np.cumsum(spans[:, 3])
        # the last span stays open until its own time has come
        due = len(spans) if state.hasTimedOut else len(spans) - 1
        still_open = None if state.hasTimedOut else int(spans[-1, 1])
        state.update((still_open, int(files[-1]), int(sizes[-1]), revision + due))
        if still_open is not None:
            # a timeout fires when the watermark, 1 ms behind the clock, has passed it
            state.setTimeoutTimestamp(-(-(still_open + quiet) // 1000) - 2)
        if due:
            yield pd.DataFrame({
                "db_name": key[0], "table_name": key[1], "part_json": key[2],
                "revision": np.arange(revision + 1, revision + due + 1, dtype=np.int32),
                "complete_at": (spans[:due, 1] + quiet).astype("datetime64[us]"),
                "n_files": files[:due], "bytes": sizes[:due]})

    return announce


def complete_partitions(files: DataFrame, layout: DataFrame, quiet: timedelta = timedelta(days=2)) -> DataFrame:
    """Announcements for the partitioned tables of ``layout``, from a streaming file listing.

    ``files`` (``file_id, table_id, path, size_bytes, modified_at``) must come in order of
    ``modified_at``; rows of one batch may be mixed. Every row moves the clock, also one of a file that
    belongs to no partition. ``layout`` is that of ``WarehouseExport``. Returns ``db_name, table_name,
    part_values, revision, complete_at, n_files, bytes``: the partition's how-manieth announcement it
    is, its latest arrival plus ``quiet``, and all its files until then.
    """
    # A clock needs a time zone; the times have none and are read as UTC, whatever the session's zone.
    times = files.withColumn("modified_at", F.concat(F.col("modified_at").cast("string"), F.lit("Z")).cast("timestamp"))
    # Metrics see every row, so the selection below cannot move in front of the clock.
    clock = times.withWatermark("modified_at", "1 millisecond").observe("listing", F.max("modified_at").alias("clock"))
    partitioned = layout.where("n_keys > 0")
    arrived = select_file_job_files(clock, partitioned).join(partitioned.select("table_id", "db_name", "table_name"), "table_id")
    announced = (arrived.select("db_name", "table_name", F.to_json("part_values").alias("part_json"), "modified_at",
                                  F.unix_micros("modified_at").alias("arrived"), "size_bytes")
                 .groupBy(*KEYS).applyInPandasWithState(
                     announcer(quiet // timedelta(microseconds=1)), ANNOUNCEMENT, STATE, "append", GroupStateTimeout.EventTimeTimeout))
    return announced.select("db_name", "table_name", F.from_json("part_json", "array<string>").alias("part_values"),
                            "revision", "complete_at", "n_files", "bytes")


def announce_complete_partitions(files: DataFrame, layout: DataFrame, target_path: str, checkpoint_path: str,
                                 quiet: timedelta = timedelta(days=2)) -> StreamingQuery:
    """Write ``complete_partitions`` to a Parquet folder as they fall due; restart with the same paths to go on."""
    return (complete_partitions(files, layout, quiet).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_path).start(target_path))
