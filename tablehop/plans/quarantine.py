"""Setting malformed lines aside, so that the rest of a table can migrate."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef
from tablehop.functions.text import split_by_delimiter
from tablehop.operators.typing import apply_table_schema
from tablehop.plans.migrate import delete_path
from tablehop.plans.reports import quarantine_malformed_lines, with_layout
from tablehop.session import checkpoint_root
from tablehop.sinks.parquet import write_snappy_parquet
from tablehop.sources.export import WarehouseExport

TABLES_AT_ONCE = 8
DEALT_PARTITIONS = 200


def set_malformed_lines_aside(spark: SparkSession, export: WarehouseExport | str, folder: str | None = None) -> DataFrame:
    """Write every LZO table's accepted lines, typed, to ``<folder>/<db>.<table>``, and return the rejected ones.

    The problems of rejected lines are written to ``<folder>/quarantine`` first and returned
    from there, one row per problem. A line with any problem is left out of its table's
    rows. Collection columns follow the text SerDe's rules. Without ``folder``, a new one in the
    shared checkpoint folder is used.

    The accepted lines of all tables are dealt out by table in one pass; each table is then
    typed from its own part, which is removed in the end.
    """
    folder = folder or f"{checkpoint_root(spark).rstrip('/')}/quarantine-{uuid.uuid4()}"
    export = WarehouseExport.of(spark, export)
    write_snappy_parquet(quarantine_malformed_lines(spark, export), f"{folder}/quarantine")
    problems = spark.read.parquet(f"{folder}/quarantine")

    accepted = with_layout(export, export.file_job_lines()).join(problems.select("line_id").distinct(), "line_id", "left_anti")
    write_typed_tables(export, accepted, folder)
    return problems


def write_typed_tables(export: WarehouseExport, rows: DataFrame, folder: str) -> None:
    """Type the lines (``table_id, line, part_values``) of all LZO tables and write each to ``<folder>/<db>.<table>``.

    ``repaired`` may hold a line's fields where they are not those that its delimiter gives. Lines are dealt out by
    table as they are, because their fields would take several times the memory.
    """
    spark = export.spark
    repaired = F.col("repaired") if "repaired" in rows.columns else F.lit(None).cast("array<string>")
    rows = rows.select("line", repaired.alias("repaired"), "part_values", "table_id")
    dealt = f"{checkpoint_root(spark).rstrip('/')}/rows-{uuid.uuid4()}"

    def write_table(table: Row) -> None:
        data, keys = (list(zip(table[f"{kind}_names"], table[f"{kind}_types"])) for kind in ("data", "key"))
        columns = [ColumnDef(*c) for c in data] + [ColumnDef(*c, None, True) for c in keys]
        split = split_by_delimiter(F.col("line"), F.lit(table["delimiter"]), export.delimiters())
        own = (spark.read.schema(rows.schema).parquet(dealt).where(F.col("table_id") == table["table_id"])
               .select(F.coalesce("repaired", split).alias("fields"), "part_values"))
        write_snappy_parquet(apply_table_schema(own, columns, mode="lenient", read_nested=True), f"{folder}/{table['db_name']}.{table['table_name']}")

    try:
        # so few partitions get their rows without sorting them first, and adaptive execution splits large tables: no task holds much
        rows.hint("rebalance", DEALT_PARTITIONS, "table_id").write.partitionBy("table_id").parquet(dealt)
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:  # most tables are too small to keep a cluster busy
            list(pool.map(write_table, export.layout.where("kind = 'lzo'").collect()))
    finally:
        delete_path(spark, dealt)
