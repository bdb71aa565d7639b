"""Writing Snappy Parquet copies and declaring them in the catalog.

Writes go through Spark's file commit protocol: each task writes under a temporary
attempt directory and only committed attempts are moved into place, so a retried
or speculative task never leaves a duplicate file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablehop.functions.hive_types import ColumnDef
from tablehop.plans.naming import quote_ident, quote_literal, quote_table
from tablehop.sources.catalog import TableDefinition, column_ddl, table_definition

SNAPPY_PROPERTY = ("parquet.compression", "SNAPPY")


def write_snappy_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as unpartitioned Snappy Parquet; refuse an existing path unless ``mode='overwrite'``."""
    (df.write.mode(mode).option("compression", "snappy")
       .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
       .parquet(path))


def write_partitioned_table(
    df: DataFrame,
    path: str,
    partition_keys: Sequence[str],
    *,
    table: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key=value`` directories (one level per key, in order) of Snappy Parquet.

    NULL keys go to ``__HIVE_DEFAULT_PARTITION__`` and values are ``%XX``-escaped as
    Hive does. With ``table`` (a partitioned table defined at ``path``), every written
    partition is then registered in the catalog.
    """
    (df.write.mode(mode).option("compression", "snappy")
       .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
       .partitionBy(*partition_keys).parquet(path))
    if table is not None:
        df.sparkSession.sql(f"ALTER TABLE {quote_table(table)} RECOVER PARTITIONS")


def create_parquet_table(spark: SparkSession, target: str, definition: TableDefinition, location: str) -> list[str]:
    """Create ``target`` with ``definition``'s columns, keys, bucketing and comment as Snappy Parquet."""
    cols = ", ".join(column_ddl(c) for c in definition.columns)
    keys = [c.name for c in definition.partition_keys]
    ddl = f"CREATE TABLE {quote_table(target)} ({cols}) USING parquet "
    if keys:
        ddl += f"PARTITIONED BY ({', '.join(quote_ident(k) for k in keys)}) "
    if definition.bucket_cols and definition.num_buckets:
        ddl += (f"CLUSTERED BY ({', '.join(quote_ident(b) for b in definition.bucket_cols)}) "
                f"INTO {int(definition.num_buckets)} BUCKETS ")
    ddl += f"LOCATION {quote_literal(location)} "
    if definition.comment:
        ddl += f"COMMENT {quote_literal(definition.comment)} "
    ddl += f"TBLPROPERTIES ({quote_literal(SNAPPY_PROPERTY[0])} = {quote_literal(SNAPPY_PROPERTY[1])})"
    spark.sql(ddl)
    return keys


def clone_table_as_parquet(spark: SparkSession, source: str, target: str, location: str) -> list[str]:
    """Create empty ``target`` like ``source`` (columns, comments, keys, bucketing, comment).

    Storage is Parquet with the Snappy property, at ``location``. Returns the
    partition keys in order (empty if none). Identifiers and literals are quoted.
    """
    return create_parquet_table(spark, target, table_definition(spark, source), location)


def register_external_table(spark: SparkSession, name: str, path: str, columns: Sequence[ColumnDef | tuple[str, str]]) -> None:
    """Expose an existing Parquet directory as an unpartitioned external table.

    Dropping the table later leaves the files in place.
    """
    defs = [c if isinstance(c, ColumnDef) else ColumnDef(c[0], c[1]) for c in columns]
    cols = ", ".join(column_ddl(ColumnDef(c.name, c.type_text, c.comment)) for c in defs)
    spark.sql(f"CREATE TABLE {quote_table(name)} ({cols}) USING parquet LOCATION {quote_literal(path)}")
