"""Legacy text tables in a Spark catalog, and reading any catalog table as the table job does.

A warehouse's Hive text tables are declared in Spark's catalog as ``text`` tables over
their directories: the raw ``value`` column plus the partition keys, with the Hive
column list, delimiter and bucketing kept in table properties. ``scan_table`` reads
such a table through the catalog (registered partitions only) and types its lines
with the text SerDe's rules; any other catalog table is read as stored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef, ddl_type, normalize_type, spark_type
from tablehop.functions.text import DEFAULT_FIELD_DELIM, split_literal
from tablehop.operators.typing import apply_table_schema
from tablehop.plans.naming import quote_ident, quote_literal, quote_table
from tablehop.sources.lzo import LZOP_CODEC

PROP_FORMAT = "tablehop.source.format"
PROP_STORAGE = "tablehop.source.storage"
PROP_COLUMNS = "tablehop.source.columns"
PROP_DELIM = "field.delim"
PROP_BUCKET_COLS = "tablehop.source.bucket_cols"
PROP_NUM_BUCKETS = "tablehop.source.num_buckets"
HIVE_TEXT = "hive-text"

_PARTITION_BATCH = 200


@dataclass
class TableDefinition:
    """What a migration needs to know about a catalog table."""

    name: str
    columns: list[ColumnDef]
    location: str | None = None
    comment: str | None = None
    bucket_cols: list[str] = field(default_factory=list)
    num_buckets: int | None = None
    source_format: str = "parquet"
    storage: str | None = None
    delimiter: str | None = None

    @property
    def data_columns(self) -> list[ColumnDef]:
        return [c for c in self.columns if not c.is_partition]

    @property
    def partition_keys(self) -> list[ColumnDef]:
        return [c for c in self.columns if c.is_partition]

    @property
    def is_text(self) -> bool:
        return self.source_format == HIVE_TEXT


def _encode(value) -> str:
    # Hex keeps the JSON readable back: Spark redacts property values that look
    # sensitive (a column named like ``url_path`` matches its pattern).
    return json.dumps(value).encode("utf-8").hex()


def _decode(text: str):
    return json.loads(bytes.fromhex(text).decode("utf-8"))


def _partition_spec(keys: Sequence[ColumnDef], values: Sequence[str | None]) -> str:
    parts = []
    for k, v in zip(keys, values):
        parts.append(f"{quote_ident(k.name)}=" + ("NULL" if v is None else quote_literal(v)))
    return "PARTITION (" + ", ".join(parts) + ")"


def register_text_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: Sequence[ColumnDef],
    *,
    delimiter: str | None = None,
    storage: str = "lzo",
    bucket_cols: Sequence[str] = (),
    num_buckets: int | None = None,
    comment: str | None = None,
    partitions: Iterable[tuple[Sequence[str | None], str]] = (),
) -> None:
    """Declare a Hive text table (LZO or plain text) in the Spark catalog.

    ``partitions`` lists registered partitions as (values in key order, location).
    Only registered partitions are read back, as with a Hive table.
    """
    keys = [c for c in columns if c.is_partition]
    cols = ["value STRING"] + [f"{quote_ident(k.name)} {spark_type(k.type_text)}" for k in keys]
    props = {
        PROP_FORMAT: HIVE_TEXT,
        PROP_STORAGE: storage,
        PROP_COLUMNS: _encode([[c.name, c.type_text, c.comment, c.is_partition] for c in columns]),
        PROP_DELIM: delimiter if delimiter is not None else DEFAULT_FIELD_DELIM,
    }
    if bucket_cols:
        props[PROP_BUCKET_COLS] = _encode(list(bucket_cols))
        props[PROP_NUM_BUCKETS] = str(num_buckets)
    options = f"OPTIONS ('io.compression.codecs' = {quote_literal(LZOP_CODEC)})" if storage == "lzo" else ""
    ddl = (
        f"CREATE TABLE {quote_table(name)} ({', '.join(cols)}) USING text {options} "
        + (f"PARTITIONED BY ({', '.join(quote_ident(k.name) for k in keys)}) " if keys else "")
        + f"LOCATION {quote_literal(location)} "
        + (f"COMMENT {quote_literal(comment)} " if comment else "")
        + "TBLPROPERTIES (" + ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in props.items()) + ")"
    )
    spark.sql(ddl)
    batch: list[str] = []
    for values, loc in partitions:
        batch.append(f"{_partition_spec(keys, values)} LOCATION {quote_literal(loc)}")
        if len(batch) >= _PARTITION_BATCH:
            spark.sql(f"ALTER TABLE {quote_table(name)} ADD IF NOT EXISTS " + " ".join(batch))
            batch = []
    if batch:
        spark.sql(f"ALTER TABLE {quote_table(name)} ADD IF NOT EXISTS " + " ".join(batch))


def _table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(name)}").collect()}


def _describe(spark: SparkSession, name: str) -> tuple[list[tuple[str, str, str | None]], dict[str, str]]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").collect()
    cols: list[tuple[str, str, str | None]] = []
    info: dict[str, str] = {}
    section = "columns"
    for r in rows:
        name_, type_, comment = r["col_name"], r["data_type"], r["comment"]
        if name_.startswith("# Partition"):
            section = "partition"
            continue
        if name_.startswith("# Detailed Table"):
            section = "detail"
            continue
        if name_ == "" or name_.startswith("#"):
            continue
        if section == "columns":
            cols.append((name_, type_, comment))
        elif section == "detail":
            info[name_] = type_
    return cols, info


def table_definition(spark: SparkSession, name: str) -> TableDefinition:
    """The columns, keys, bucketing, comment and storage of a catalog table."""
    props = _table_properties(spark, name)
    described, info = _describe(spark, name)
    location = info.get("Location")
    comment = info.get("Comment")
    if props.get(PROP_FORMAT) == HIVE_TEXT:
        cols = [ColumnDef(n, t, c, bool(p)) for n, t, c, p in _decode(props[PROP_COLUMNS])]
        cols = [c for c in cols if not c.is_partition] + [c for c in cols if c.is_partition]
        nb = props.get(PROP_NUM_BUCKETS)
        return TableDefinition(
            name=name, columns=cols, location=location, comment=comment,
            bucket_cols=_decode(props[PROP_BUCKET_COLS]) if PROP_BUCKET_COLS in props else [],
            num_buckets=int(nb) if nb and nb != "None" else None,
            source_format=HIVE_TEXT, storage=props.get(PROP_STORAGE), delimiter=props.get(PROP_DELIM),
        )
    part_names = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
    cols = [ColumnDef(n, t, c, n in part_names, typed=True) for n, t, c in described]
    cols = [c for c in cols if not c.is_partition] + [c for c in cols if c.is_partition]
    buckets = re.findall(r"`((?:[^`]|``)*)`", info.get("Bucket Columns", ""))
    nb = info.get("Num Buckets")
    return TableDefinition(
        name=name, columns=cols, location=location, comment=comment,
        bucket_cols=[b.replace("``", "`") for b in buckets],
        num_buckets=int(nb) if nb and nb.lstrip("-").isdigit() and int(nb) > 0 else None,
        source_format=(info.get("Provider") or "parquet").lower(),
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table, read through the catalog.

    For a legacy text table: lines of its ``.lzo`` files (or data files of a plain
    text table) in the location or its registered partitions, typed with the text
    SerDe's rules (``\\N`` is NULL, ``''`` stays ``''`` in text columns, unparsable
    values are NULL, extra fields ignored, ``varchar(n)`` truncated), with partition
    columns last. Other tables read exactly as stored.
    """
    d = table_definition(spark, name)
    raw = spark.table(quote_table(name))
    if not d.is_text:
        return raw
    if d.storage == "lzo":
        raw = raw.where(F.col("_metadata.file_name").endswith(".lzo"))
    keys = d.partition_keys
    split = raw.select(
        split_literal(F.col("value"), d.delimiter or DEFAULT_FIELD_DELIM).alias("__fields"),
        *[F.col(quote_ident(k.name)).alias(k.name) for k in keys],
    )
    typed = apply_table_schema(split, d.data_columns, fields="__fields", part_values=None, mode="serde",
                               keep=[quote_ident(k.name) for k in keys])
    return typed.select(*[F.col(quote_ident(c.name)) for c in d.data_columns],
                        *[F.col(quote_ident(k.name)).cast(spark_type(k.type_text)) for k in keys])


def column_ddl(c: ColumnDef) -> str:
    text = f"{quote_ident(c.name)} {c.ddl_type}"
    if c.comment:
        text += f" COMMENT {quote_literal(c.comment)}"
    return text


def hive_type_text(type_text: str) -> str:
    """Catalog type text back in Hive's spelling (``timestamp_ntz`` is Hive's ``timestamp``)."""
    return re.sub(r"timestamp_ntz", "timestamp", normalize_type(type_text))


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns as the catalog describes them (position, type text, comment, key flag)."""
    d = table_definition(spark, name)
    rows = [(i + 1, c.name, hive_type_text(c.type_text), c.comment, c.is_partition) for i, c in enumerate(d.columns)]
    return spark.createDataFrame(
        rows, "position int, col_name string, data_type string, col_comment string, is_partition boolean"
    )
