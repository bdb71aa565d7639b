"""Verified, all-or-nothing migration of a table to Snappy Parquet.

Two jobs share one sequence:

1. Refuse a target table ``<db>.<table>_snappy`` or a path ``<dest>/<table>_snappy``
   that already exists, before anything is written (so nothing of an earlier run is
   ever touched).
2. Claim the target path with one exclusive create. Of two runs that overlap, one gets it
   and the other is refused; only the owner of the claim ever cleans the path up.
3. Create the target definition from the source's (columns, comments, keys,
   bucketing, table comment) under a unique staging name, at the target path.
4. Write the source rows into it with ``insertInto`` (partitions are registered and
   bucketed files laid out as the definition says), observing the source's row count
   and checksum in the same pass.
5. Read the staging table back through the catalog, in source column order, and
   compare count and checksum.
6. On a match, rename the staging table to the target. On a mismatch or any error,
   drop the staging table, delete the path (both created by this run) and re-raise.
   The caller's session stays open.

The table job (``migrate_table``) reads the source through the catalog; the file job
(``migrate_lzo_files``) reads a directory of LZO files and types them by the catalog
schema, failing on any malformed value. The cost is one pass over the source and one
over the copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablehop.functions.murmur import murmur31
from tablehop.functions.text import DEFAULT_FILE_JOB_DELIM, raw_row_string, split_literal
from tablehop.operators.checksum import (
    CopyMismatchError,
    checksum_aggregates,
    hash_sum,
    row_string,
    table_checksum,
)
from tablehop.operators.typing import apply_table_schema, reject_nested
from tablehop.plans.naming import quote_table, target_path, target_table, unused_name
from tablehop.sinks.parquet import create_parquet_table
from tablehop.sources.catalog import scan_table, table_definition
from tablehop.sources.lzo import count_input_files, scan_lzo_text


class TargetExistsError(RuntimeError):
    """The target table or path exists already; nothing was written."""


class LosslessCheckError(CopyMismatchError):
    """The typed copy does not re-render to the source text's checksum."""


@dataclass
class MigrationReport:
    source: str
    target: str
    location: str
    source_rows: int
    target_rows: int
    source_sum: object
    target_sum: object
    matches: bool
    status: str
    algorithm: str
    files_read: int | None = None
    raw_sum: int | None = None
    typed_sum: int | None = None

    def as_dict(self) -> dict:
        return asdict(self)


# ----- file system and catalog helpers -----

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def same_path(spark: SparkSession, a: str | None, b: str) -> bool:
    """Whether two spellings name the same file system path."""
    def full(path: str) -> str:
        fs, p = _hadoop_path(spark, path)
        return fs.makeQualified(p).toString()

    return a is not None and full(a) == full(b)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; only called for paths this run created."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def refuse_existing_target(spark: SparkSession, target: str, location: str) -> None:
    if table_exists(spark, target):
        raise TargetExistsError(f"target table {target} already exists")
    if path_exists(spark, location):
        raise TargetExistsError(f"target path {location} already exists")


def rollback(spark: SparkSession, tables: list[str], paths: list[str]) -> None:
    """Drop the given tables and delete the given paths (all created by the failed run)."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {quote_table(t)}")
    for p in paths:
        delete_path(spark, p)


def staging_name(target: str, attempt: str) -> str:
    return f"{target}__staging_{attempt}"


def new_attempt() -> str:
    """A name for one run of a job, by which what it creates can be told from anything else."""
    return uuid.uuid4().hex[:12]


def _claim_file(location: str) -> str:
    return f"{location.rstrip('/')}/_claimed"


def claim_path(spark: SparkSession, location: str, attempt: str) -> None:
    """Take ``location`` for one attempt, or raise ``TargetExistsError`` and leave it as it is.

    The claim is a hidden file that holds the attempt's name. The file system creates it
    exclusively, so of several runs with one target only one gets it. A run that comes
    after another has finished finds that run's files next to its own claim.
    """
    fs, claim = _hadoop_path(spark, _claim_file(location))
    try:
        with_claim = fs.create(claim, False)
    except Exception as e:
        raise TargetExistsError(f"another run is writing to {location}") from e
    with_claim.write(bytearray(attempt.encode("utf-8")))
    with_claim.close()
    if len(fs.listStatus(claim.getParent())) > 1:
        fs.delete(claim, False)
        raise TargetExistsError(f"target path {location} already exists")


def is_claimed_by(spark: SparkSession, location: str, attempt: str) -> bool:
    fs, claim = _hadoop_path(spark, _claim_file(location))
    if not fs.exists(claim):
        return False
    stream = fs.open(claim)
    try:
        return bytes(stream.readAllBytes()) == attempt.encode("utf-8")
    finally:
        stream.close()


def release_path(spark: SparkSession, location: str) -> None:
    """Give up this run's claim on ``location``; what was written there stays."""
    fs, claim = _hadoop_path(spark, _claim_file(location))
    fs.delete(claim, False)


# ----- the shared sequence -----

def _publish(
    spark: SparkSession,
    *,
    source: str,
    source_df: DataFrame,
    definition,
    target: str,
    location: str,
    algorithm: str,
    extra_aggregates: list | None = None,
    write_columns: list[str] | None = None,
    files_read: int | None = None,
    lossless: bool = False,
    after_write: Callable[[str], None] | None = None,
    on_staging: Callable[[str], None] | None = None,
    rebalance: bool = False,
    attempt: str | None = None,
) -> MigrationReport:
    keep_claim = attempt is not None
    attempt = attempt or new_attempt()
    staging = staging_name(target, attempt)
    created_tables: list[str] = []
    claim_path(spark, location, attempt)
    try:
        if table_exists(spark, target):  # made since the check before the job
            raise TargetExistsError(f"target table {target} already exists")
        create_parquet_table(spark, staging, definition, location)
        created_tables.append(staging)
        if on_staging is not None:
            on_staging(staging)
        cols = write_columns or [c.name for c in definition.columns]
        obs = Observation(f"migrate_{uuid.uuid4().hex[:8]}")
        aggs = checksum_aggregates(source_df.select(*[F.col(f"`{c}`") for c in cols]), algorithm, cols)
        keys = [k.name for k in definition.partition_keys]
        if rebalance and keys:
            # one shuffle on the partition keys; adaptive execution splits a hot
            # partition over several tasks and merges small ones, so files come out
            # evenly sized instead of one per task and partition
            source_df = source_df.hint("rebalance", *keys)
        # observed after the shuffle: a repeated task before it would be counted twice
        observed = source_df.observe(obs, *aggs, *(extra_aggregates or []))
        observed.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(quote_table(staging))
        seen = obs.get
        if after_write is not None:
            after_write(staging)
        spark.sql(f"REFRESH TABLE {quote_table(staging)}")
        copy = spark.table(quote_table(staging)).select(*[F.col(f"`{c}`") for c in cols])
        got = table_checksum(copy, algorithm, cols).first()
        matches = got["row_count"] == seen["row_count"] and got["hash_sum"] == seen["hash_sum"]
        if not matches:
            raise CopyMismatchError(
                f"{target} does not match {source}: rows {seen['row_count']} vs {got['row_count']}, "
                f"{algorithm} sums {seen['hash_sum']} vs {got['hash_sum']}"
            )
        if lossless and seen["raw_sum"] != seen["typed_sum"]:
            raise LosslessCheckError(
                f"typed rows of {source} re-render differently from the source text: "
                f"raw sum {seen['raw_sum']} vs typed sum {seen['typed_sum']}"
            )
        spark.sql(f"ALTER TABLE {quote_table(staging)} RENAME TO {quote_table(target)}")
        created_tables = [target]
        if not keep_claim:
            release_path(spark, location)
        return MigrationReport(
            source=source, target=target, location=location,
            source_rows=int(seen["row_count"]), target_rows=int(got["row_count"]),
            source_sum=seen["hash_sum"], target_sum=got["hash_sum"], matches=True, status="migrated",
            algorithm=algorithm, files_read=files_read,
            raw_sum=seen.get("raw_sum"), typed_sum=seen.get("typed_sum"),
        )
    except BaseException:
        rollback(spark, created_tables, [location])
        raise


def migrate_table(
    spark: SparkSession,
    dest: str,
    db: str,
    table: str,
    *,
    algorithm: str = "xxh64",
    after_write: Callable[[str], None] | None = None,
    on_staging: Callable[[str], None] | None = None,
    rebalance: bool = False,
    attempt: str | None = None,
) -> MigrationReport:
    """Table job: copy catalog table ``db.table`` to a verified ``<db>.<table>_snappy``.

    The source may be a legacy text table or any other catalog table. The target is
    ``<dest>/<table>_snappy`` (a trailing ``/`` on ``dest`` is ignored). ``after_write``
    runs after the write and before verification, with the staging table's name.
    ``rebalance`` redistributes a partitioned copy by its keys before writing (for
    sources not already laid out by them). With an ``attempt`` name, the staging table
    and the claim on the target path carry it, so that a caller can clean up after a
    run that was stopped; the caller then gives up the claim (``release_path``).
    """
    source = f"{db}.{table}"
    target = target_table(db, table)
    location = target_path(dest, table)
    refuse_existing_target(spark, target, location)
    definition = table_definition(spark, source)
    df = scan_table(spark, source)
    return _publish(spark, source=source, source_df=df, definition=definition, target=target,
                    location=location, algorithm=algorithm, after_write=after_write, on_staging=on_staging,
                    rebalance=rebalance, attempt=attempt)


def migrate_lzo_files(
    spark: SparkSession,
    input_path: str,
    dest: str,
    db: str,
    table: str,
    delimiter: str | None = DEFAULT_FILE_JOB_DELIM,
    *,
    algorithm: str = "xxh64",
    require_lossless_text: bool = False,
    after_write: Callable[[str], None] | None = None,
    on_staging: Callable[[str], None] | None = None,
    partitions: int | None = None,
    attempt: str | None = None,
) -> MigrationReport:
    """File job: copy the LZO files under ``input_path`` into a verified ``<db>.<table>_snappy``.

    Lines are split on the literal ``delimiter`` and typed strictly by the catalog
    schema of ``db.table`` (a malformed value fails the job, naming the column);
    partition keys come from ``k=v`` directory names, registered or not. With
    ``require_lossless_text`` the copy must also re-render to the source text's legacy
    checksum, computed in the same pass as the read. An LZO file is read by one task;
    ``partitions`` deals the lines of large files out to that many tasks before they are typed.
    ``attempt`` is as in ``migrate_table``.
    """
    source = f"{db}.{table}"
    target = target_table(db, table)
    location = target_path(dest, table)
    definition = table_definition(spark, source)
    reject_nested(definition.columns)
    refuse_existing_target(spark, target, location)
    delim = delimiter if delimiter is not None else DEFAULT_FILE_JOB_DELIM
    keys = definition.partition_keys
    lines = scan_lzo_text(spark, input_path.rstrip("/") or "/", [k.name for k in keys])
    files = count_input_files(lines)
    if partitions:
        lines = lines.repartition(partitions)
    split = lines.select("line", "part_values", split_literal(F.col("line"), delim).alias("__fields"))
    names = [c.name for c in definition.columns]
    raw_hash, typed_hash = unused_name("raw_hash", names), unused_name("typed_hash", names)
    if require_lossless_text:
        split = split.withColumn(raw_hash, murmur31(raw_row_string(F.col("__fields"))))
    typed = apply_table_schema(split, definition.columns, fields="__fields", part_values="part_values",
                               mode="strict", keep=[raw_hash] if require_lossless_text else [])
    extra = []
    if require_lossless_text:
        typed = typed.withColumn(typed_hash, murmur31(row_string(typed, [c.name for c in definition.data_columns])))
        extra = [hash_sum(F.col(raw_hash), "murmur31").alias("raw_sum"),
                 hash_sum(F.col(typed_hash), "murmur31").alias("typed_sum")]
    return _publish(spark, source=source, source_df=typed, definition=definition, target=target,
                    location=location, algorithm=algorithm, extra_aggregates=extra,
                    write_columns=[c.name for c in definition.columns], files_read=files,
                    lossless=require_lossless_text, after_write=after_write, on_staging=on_staging, attempt=attempt)


def migrate_with_rollback(spark: SparkSession, job: str, **kwargs) -> MigrationReport:
    """Run the table job (``job="table"``) or the file job (``job="files"``) all-or-nothing.

    Both jobs already roll back on a mismatch or any error: the staging table and the
    target path they created are removed and the error is re-raised; an existing
    target is refused before anything is written. Keyword arguments go to the job.
    """
    if job == "table":
        return migrate_table(spark, **kwargs)
    if job == "files":
        return migrate_lzo_files(spark, **kwargs)
    raise ValueError(f"unknown job {job!r}; expected 'table' or 'files'")
