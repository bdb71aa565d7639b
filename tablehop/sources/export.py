"""A catalog export: the metastore and file listing of a legacy warehouse as tables.

Planning and auditing a migration needs the catalog (tables, columns, partitions),
the listing of every file under each table location, and, for profiling, the raw
lines of the text files as a text reader returns them. A catalog export holds these
as Parquet tables in one directory:

``hive_tables``, ``hive_columns``, ``hive_partitions``
    The metastore: one row per table, declared column and registered partition.
``storage_files``
    One row per file below a table location (data files, sidecars, markers, notes).
``text_lines``
    One row per physical line of a text file, keyed by ``file_id``.
``migration_requests``
    The queue of requested migrations.

``WarehouseExport`` loads them and applies the two file-selection rules of the jobs:
the *file job* reads every ``*.lzo`` file directly in the table location or in a
``k1=v1[/k2=v2]`` chain naming the partition keys in order; the *table job* reads the
data files of the table location or of its registered partitions only.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.functions.hive_types import nested_type_col, normalized_type_col
from tablehop.functions.text import DEFAULT_FIELD_DELIM
from tablehop.session import scanned, sized

# Directory value Hive writes for a NULL partition key.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Class-name fragments that identify a table's storage.
LZO_FORMAT_MARK = "Lzo"
PARQUET_FORMAT_MARK = "Parquet"
TEXT_SERDE_MARK = "LazySimpleSerDe"

EXPORT_TABLES = (
    "hive_tables", "hive_columns", "hive_partitions",
    "storage_files", "text_lines", "migration_requests",
)


def unescape_partition_value(v: Column) -> Column:
    """Directory value to partition value: ``%XX`` decoded, the default name as NULL."""
    decoded = F.coalesce(F.try_url_decode(F.replace(v, F.lit("+"), F.lit("%2B"))), v)
    return F.when(v != F.lit(DEFAULT_PARTITION_NAME), decoded)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def select_file_job_files(files: DataFrame, layout: DataFrame) -> DataFrame:
    """Of a file listing, also a streaming one, the files that the file job reads for the tables of ``layout``.

    Columns as in ``WarehouseExport.file_job_files``.
    """
    f = files.join(layout.select("table_id", "location", "key_names", "n_keys"), "table_id")
    prefix = F.concat(F.col("location"), F.lit("/"))
    rel = F.when(F.col("path").startswith(prefix), F.substr(F.col("path"), F.length(prefix) + 1))
    parts = F.split(rel, "/", -1)
    dirs = F.slice(parts, 1, F.col("n_keys"))
    names_match = F.forall(
        F.zip_with(dirs, F.col("key_names"), lambda p, k: p.startswith(F.concat(k, F.lit("=")))),
        lambda x: F.coalesce(x, F.lit(False)),
    )
    selected = (
        rel.isNotNull()
        & F.col("path").endswith(".lzo")
        & (F.size(parts) == F.col("n_keys") + 1)
        & names_match
    )
    values = F.zip_with(dirs, F.col("key_names"), lambda p, k: unescape_partition_value(F.substr(p, F.length(k) + 2)))
    return f.where(selected).select(
        "file_id", "table_id", "path", "size_bytes", "modified_at",
        values.alias("part_values"), parent_dir(F.col("path")).alias("part_dir"),
    )


class WarehouseExport:
    """Lazily loaded catalog export rooted at ``root`` (one Parquet file per table)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, export: "WarehouseExport | str") -> "WarehouseExport":
        return export if isinstance(export, WarehouseExport) else cls(spark, export)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    # ----- catalog -----

    @cached_property
    def tables(self) -> DataFrame:
        """``hive_tables`` plus ``kind`` (lzo/text/parquet), ``is_text`` and ``delimiter``."""
        t = self.read("hive_tables")
        kind = (
            F.when(F.col("input_format").contains(LZO_FORMAT_MARK), F.lit("lzo"))
            .when(F.col("input_format").contains(PARQUET_FORMAT_MARK), F.lit("parquet"))
            .otherwise(F.lit("text"))
        )
        is_text = F.col("serde").contains(TEXT_SERDE_MARK)
        return t.select(
            "*",
            kind.alias("kind"),
            is_text.alias("is_text"),
            F.when(is_text, F.coalesce(F.col("field_delim"), F.lit(DEFAULT_FIELD_DELIM))).alias("delimiter"),
        )

    @cached_property
    def columns(self) -> DataFrame:
        """Declared columns, one row per (table, position); repeated export rows dropped."""
        return self.read("hive_columns").dropDuplicates(["table_id", "position"])

    @cached_property
    def partitions(self) -> DataFrame:
        return self.read("hive_partitions")

    @cached_property
    def files(self) -> DataFrame:
        return self.read("storage_files")

    @cached_property
    def lines(self) -> DataFrame:
        return scanned(self.read("text_lines"))

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("migration_requests")

    @cached_property
    def layout(self) -> DataFrame:
        """One row per table: its storage and its declared columns as ordered arrays.

        Columns: table_id, db_name, table_name, location, kind, is_text, delimiter,
        bucket_cols, num_buckets, data_names, data_types, key_names, key_types,
        n_columns, n_keys, has_nested.
        """
        cols = self.columns.select(
            "table_id", "position", "col_name", "data_type", "is_partition",
        )
        per_table = cols.groupBy("table_id").agg(
            F.sort_array(F.collect_list(F.struct("position", "col_name", "data_type", "is_partition"))).alias("cols")
        )
        data = F.filter("cols", lambda c: ~c["is_partition"])
        keys = F.filter("cols", lambda c: c["is_partition"])
        per_table = per_table.select(
            "table_id",
            F.transform(data, lambda c: c["col_name"]).alias("data_names"),
            F.transform(data, lambda c: normalized_type_col(c["data_type"])).alias("data_types"),
            F.transform(keys, lambda c: c["col_name"]).alias("key_names"),
            F.transform(keys, lambda c: normalized_type_col(c["data_type"])).alias("key_types"),
            F.exists("cols", lambda c: nested_type_col(c["data_type"])).alias("has_nested"),
        )
        t = self.tables.select(
            "table_id", "db_name", "table_name", "location", "kind", "is_text", "delimiter",
            "bucket_cols", "num_buckets", "table_comment", "input_format",
        )
        out = t.join(per_table, "table_id", "left").select(
            "*",
            F.coalesce(F.size("data_names"), F.lit(0)).alias("n_columns"),
            F.coalesce(F.size("key_names"), F.lit(0)).alias("n_keys"),
        )
        return sized(out)  # one row per table, used by every join below

    @cached_property
    def _delimiters(self) -> list[str]:
        return [r[0] for r in self.tables.where("delimiter IS NOT NULL").select("delimiter").distinct().collect()]

    @cached_property
    def _column_types(self) -> list[str]:
        return [r[0] for r in self.columns.select(normalized_type_col(F.col("data_type"))).distinct().collect()]

    def delimiters(self) -> list[str]:
        """Every effective field delimiter in the catalog (a short list, read once)."""
        return list(self._delimiters)

    def column_types(self) -> list[str]:
        """Every distinct declared type text, for per-type dispatch."""
        return list(self._column_types)

    def table_id(self, qualified: str) -> int:
        db, name = qualified.split(".", 1)
        rows = self.tables.where((F.col("db_name") == db) & (F.col("table_name") == name)).select("table_id").collect()
        if not rows:
            raise ValueError(f"table {qualified} is not in the catalog export")
        return rows[0][0]

    # ----- file selection -----

    def file_job_files(self, kinds: tuple[str, ...] = ("lzo",)) -> DataFrame:
        """Files the file job reads: ``*.lzo`` directly in the location or a key chain.

        Columns: file_id, table_id, path, size_bytes, modified_at, part_values,
        part_dir (the directory holding the file).
        """
        return select_file_job_files(self.files, self.layout.where(F.col("kind").isin(*kinds)))

    def table_job_files(self) -> DataFrame:
        """Data files the table job reads through the catalog.

        Unpartitioned: files directly in the location. Partitioned: files directly in
        a registered partition's location, with that partition's values. LZO tables
        read ``*.lzo`` files; plain-text tables read every non-hidden file.
        """
        lay = self.layout.where(F.col("is_text")).select("table_id", "location", "kind", "n_keys")
        f = self.files.join(lay, "table_id").select(
            "*", parent_dir(F.col("path")).alias("part_dir"), file_name(F.col("path")).alias("name")
        )
        name_ok = F.when(F.col("kind") == "lzo", F.col("name").endswith(".lzo")).otherwise(
            ~F.col("name").startswith("_") & ~F.col("name").startswith(".")
        )
        f = f.where(name_ok)
        flat = f.where((F.col("n_keys") == 0) & (F.col("part_dir") == F.col("location"))).select(
            "file_id", "table_id", "path", "size_bytes", "modified_at",
            F.array().cast("array<string>").alias("part_values"), "part_dir",
        )
        parts = self.partitions.select(
                "table_id",
                F.col("location").alias("part_dir"),
                F.transform("part_values", lambda v: F.when(v != F.lit(DEFAULT_PARTITION_NAME), v)).alias("part_values"),
            )
        keyed = f.where(F.col("n_keys") > 0).join(parts, ["table_id", "part_dir"]).select(
            "file_id", "table_id", "path", "size_bytes", "modified_at", "part_values", "part_dir",
        )
        return flat.unionByName(keyed)

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Lines of the given files: table_id, file_id, line_id, byte_offset, path, line, part_values."""
        sel = sized(files.select("file_id", "path", "part_values"))
        return self.lines.join(sel, "file_id").select(
            "table_id", "file_id", "line_id", "byte_offset", "path", "line", "part_values",
        )

    def file_job_lines(self, kinds: tuple[str, ...] = ("lzo",)) -> DataFrame:
        return self.lines_of(self.file_job_files(kinds))

    def table_job_lines(self) -> DataFrame:
        return self.lines_of(self.table_job_files())
