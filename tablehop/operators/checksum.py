"""Order-independent checksums of tables, and comparing a copy with its source.

Two row hashes, both summed over a table so that row order and file layout do not
matter while duplicates count every time:

``murmur31``
    The legacy check: the row's non-null values as text, joined by ``,``, hashed
    with ``tablehop.functions.murmur.murmur31``. It cannot tell ``(NULL, 'a')`` from
    ``('a', NULL)`` nor ``('a,b', 'c')`` from ``('a', 'b,c')``. Kept for
    compatibility with checksums recorded by earlier migrations.
``xxh64``
    The default: Spark's 64-bit ``xxhash64`` over, for each column, a null flag and
    the value's canonical text. It sees null positions and field boundaries; maps
    hash independently of their entry order. Sums are ``decimal(38,0)``, so they
    never overflow.

Both are built-in aggregates over a projected hash, so a table checksum is a partial
aggregation per task followed by a single-row merge: no shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehop.functions.murmur import murmur31
from tablehop.functions.text import raw_row_string, split_literal
from tablehop.functions.values import value_text

ALGORITHMS = ("xxh64", "murmur31")


class CopyMismatchError(RuntimeError):
    """A copy's row count or checksum differs from its source's."""


def _check_algorithm(algorithm: str) -> None:
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown checksum algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def _fields(df: DataFrame, columns: Sequence[str] | None) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields]
    return [by_name[n] for n in names]


def row_string(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The legacy row string: non-null values as text, in column order, joined by ``,``."""
    parts = []
    for f in _fields(df, columns):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.MapType):
            raise ValueError(f"column {f.name} is a map, which the legacy row string cannot render")
        parts.append(c.cast("array<string>") if isinstance(f.dataType, T.ArrayType) else value_text(c, f.dataType))
    return F.concat_ws(",", *parts) if parts else F.lit("")


def xxh64_of_texts(texts: Sequence[Column]) -> Column:
    """``xxhash64`` over (null flag, text) for each value, in order.

    Hashed as an array of pairs so that the same hash can be taken over a per-row
    array of texts (lines of many tables with different column counts).
    """
    pairs = [F.struct(t.isNull().alias("n"), t.alias("v")) for t in texts]
    return F.xxhash64(F.array(*pairs)) if pairs else F.xxhash64(F.array().cast("array<struct<n:boolean,v:string>>"))


def xxh64_row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    return xxh64_of_texts([value_text(F.col(f"`{f.name}`"), f.dataType) for f in _fields(df, columns)])


def row_hash(df: DataFrame, algorithm: str = "xxh64", columns: Sequence[str] | None = None) -> Column:
    _check_algorithm(algorithm)
    if algorithm == "murmur31":
        return murmur31(row_string(df, columns))
    return xxh64_row_hash(df, columns)


def row_checksum(
    df: DataFrame,
    name: str = "checksum",
    algorithm: str = "murmur31",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``df`` with a per-row checksum column added.

    A source column already called ``name`` is never replaced: that is an error, and
    the caller picks another name.
    """
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists; pass another name for the checksum column")
    return df.withColumn(name, row_hash(df, algorithm, columns))


def hash_sum(hash_col: Column, algorithm: str) -> Column:
    """Sum of row hashes: ``bigint`` for murmur31 (non-negative ints), exact decimal for xxh64."""
    if algorithm == "murmur31":
        return F.coalesce(F.sum(hash_col.cast("bigint")), F.lit(0).cast("bigint"))
    return F.coalesce(F.sum(hash_col.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def checksum_aggregates(df: DataFrame, algorithm: str = "xxh64", columns: Sequence[str] | None = None) -> list[Column]:
    """``row_count`` and ``hash_sum`` aggregate columns, e.g. for ``DataFrame.observe``."""
    h = row_hash(df, algorithm, columns)
    return [F.count(F.lit(1)).alias("row_count"), hash_sum(h, algorithm).alias("hash_sum")]


def table_checksum(df: DataFrame, algorithm: str = "xxh64", columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``hash_sum`` of the table."""
    return df.agg(*checksum_aggregates(df, algorithm, columns))


def raw_text_checksum(lines: DataFrame, delimiter: str, line: str = "line") -> DataFrame:
    """Legacy checksum of untyped lines: missing fields dropped, the rest joined by ``,``."""
    s = raw_row_string(split_literal(F.col(line), delimiter))
    return lines.agg(F.count(F.lit(1)).alias("line_count"), hash_sum(murmur31(s), "murmur31").alias("hash_sum"))


def compare_checksums(
    source: DataFrame,
    target: DataFrame,
    algorithm: str = "xxh64",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row comparing two tables: source/target rows and sums, and ``matches``.

    Both sides are hashed with the source's column order and reduced in one job;
    sums are reported as ``decimal(38,0)`` whatever the algorithm.
    """
    cols = list(columns) if columns is not None else list(source.columns)
    missing = [c for c in cols if c not in target.columns]
    if missing:
        raise CopyMismatchError(f"copy lacks columns {missing}")
    src = source.select(F.lit(0).alias("side"), row_hash(source, algorithm, cols).alias("h"))
    tgt = target.select(F.lit(1).alias("side"), row_hash(target, algorithm, cols).alias("h"))
    both = src.unionByName(tgt)
    s_sum = hash_sum(F.when(F.col("side") == 0, F.col("h")), algorithm).cast("decimal(38,0)")
    t_sum = hash_sum(F.when(F.col("side") == 1, F.col("h")), algorithm).cast("decimal(38,0)")
    out = both.agg(
        F.count_if(F.col("side") == 0).alias("source_rows"),
        F.count_if(F.col("side") == 1).alias("target_rows"),
        s_sum.alias("source_sum"),
        t_sum.alias("target_sum"),
    )
    return out.select(
        "*",
        ((F.col("source_rows") == F.col("target_rows")) & (F.col("source_sum") == F.col("target_sum"))).alias("matches"),
    )


def verify_copy(
    source: DataFrame,
    target: DataFrame,
    algorithm: str = "xxh64",
    columns: Sequence[str] | None = None,
    raise_on_mismatch: bool = True,
) -> dict:
    """Compare ``target`` with ``source``; raise ``CopyMismatchError`` when they differ."""
    row = compare_checksums(source, target, algorithm, columns).first().asDict()
    if raise_on_mismatch and not row["matches"]:
        raise CopyMismatchError(
            f"copy does not match its source: rows {row['source_rows']} vs {row['target_rows']}, "
            f"{algorithm} sums {row['source_sum']} vs {row['target_sum']}"
        )
    return row


def diff_copies(source: DataFrame, target: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between the two tables.

    One row per distinct row (NULL equal to NULL): ``side`` is ``missing`` when the
    source holds more copies and ``extra`` when the copy does, then the row's columns,
    then ``n``, the absolute difference. One shuffle on the row's values, after a
    map-side partial count, so a row repeated very often costs one record per task.
    """
    cols = list(columns) if columns is not None else list(source.columns)
    quoted = [F.col(f"`{c}`") for c in cols]
    tagged = source.select(*quoted, F.lit(1).alias("__d")).unionByName(target.select(*quoted, F.lit(-1).alias("__d")))
    diff = tagged.groupBy(*quoted).agg(F.sum("__d").alias("__d")).where(F.col("__d") != 0)
    return diff.select(
        F.when(F.col("__d") > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        *quoted,
        F.abs(F.col("__d")).cast("bigint").alias("n"),
    )
