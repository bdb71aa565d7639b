"""Copies laid out so that filters on either of two columns skip most files.

The rows are cut into strips by the first column and each strip into files by the second,
like a grid. An equality filter on one column then meets one row or one column of the grid.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.operators.checksum import row_hash
from tablehop.plans.migrate import MigrationReport, _publish, refuse_existing_target
from tablehop.plans.naming import quote_ident, quote_table, target_path, target_table, unused_name
from tablehop.sources.catalog import scan_table, table_definition

# Values looked at to place the strips. They only steer the layout: every row is written.
SAMPLE_ROWS = 20_000


def literals(rows: DataFrame, column: str, texts: list[str | None]) -> Column:
    """A short list of a column's values, given as text, as an array of the column's type."""
    kind = rows.select(quote_ident(column)).schema[0].dataType.simpleString()
    return F.lit([t for t in texts if t is not None]).cast(f"array<{kind}>")


def strip_bounds(rows: DataFrame, column: str, strips: int) -> Column:
    """Where each strip but the first begins, from a sample of fixed size."""
    sample = rows.select(F.col(quote_ident(column)).alias("v")).where("v is not null").orderBy(F.rand(7)).limit(SAMPLE_ROWS)
    places = F.sequence(F.lit(1), F.lit(strips - 1))
    bounds = sample.agg(F.array_sort(F.collect_list("v")).alias("v")).select(
        F.transform(places, lambda i: F.get("v", F.floor(i * F.size("v") / strips).cast("int")).cast("string")))
    return literals(rows, column, bounds.first()[0])


def clustered(rows: DataFrame, first: str, second: str, files: int = 64) -> DataFrame:
    """``rows`` in ``files`` partitions that each span a small range of both columns.

    Rows with equal values in both are told apart by their hash, so that a frequent value fills several files, not one.
    """
    strip, tie = unused_name("strip", rows.columns), unused_name("tie", rows.columns)
    a, b = F.col(quote_ident(first)), F.col(quote_ident(second))
    bounds = strip_bounds(rows, first, max(2, isqrt(files)))
    placed = rows.withColumn(strip, F.size(F.filter(bounds, lambda bound: bound <= a))).withColumn(tie, row_hash(rows))
    return placed.repartitionByRange(files, strip, b, a, tie).drop(strip, tie)


def migrate_clustered(spark: SparkSession, dest: str, db: str, table: str, first: str, second: str, files: int = 64) -> MigrationReport:
    """The table job for an unpartitioned table, with its copy arranged for filters on two columns."""
    source, target, location = f"{db}.{table}", target_table(db, table), target_path(dest, table)
    refuse_existing_target(spark, target, location)
    definition = replace(table_definition(spark, source), bucket_cols=[], num_buckets=None)
    if definition.partition_keys:
        raise ValueError(f"{source} is partitioned; its files are arranged by its keys")
    return _publish(spark, source=source, source_df=clustered(scan_table(spark, source), first, second, files),
                    definition=definition, target=target, location=location, algorithm="xxh64")


def filter_shares(copy: DataFrame, columns: list[str]) -> DataFrame:
    """What part of a table's files an equality filter must read: ``col_name, n_files, n_rows, share``.

    A file must be read for a value between its smallest and largest. ``share`` is the mean over all rows with a
    value in the column, NULL if there are none. For copies with a moderate number of files: their ranges are sent to every task.
    """
    def report(name: str) -> DataFrame:
        value = F.col(quote_ident(name))
        ranges = copy.groupBy(F.col("_metadata.file_path")).agg(F.min(value).cast("string"), F.max(value).cast("string")).collect()
        lows, highs = (literals(copy, name, [r[i] for r in ranges]) for i in (1, 2))
        values = copy.groupBy(value.alias("v")).agg(F.count("*").alias("n")).withColumn("known", F.when(F.col("v").isNotNull(), F.col("n")))
        read = F.size(F.filter(lows, lambda low: low <= F.col("v"))) - F.size(F.filter(highs, lambda high: high < F.col("v")))
        return values.agg(
            F.lit(name).alias("col_name"), F.lit(len(ranges)).cast("long").alias("n_files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            (F.sum(read * F.col("known")) / F.nullif(F.sum("known") * len(ranges), F.lit(0))).alias("share"))

    return reduce(DataFrame.unionAll, map(report, columns))


def clustered_copy_report(spark: SparkSession, dest: str, db: str, table: str, first: str, second: str, files: int = 64) -> DataFrame:
    """Migrate a table clustered by two columns and tell how well filters on them skip files."""
    report = migrate_clustered(spark, dest, db, table, first, second, files)
    return filter_shares(spark.table(quote_table(report.target)), [first, second])
