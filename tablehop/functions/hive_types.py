"""Hive column type text and its Spark equivalent.

Catalog exports store a column's type as Hive DDL text (``int``, ``varchar(12)``,
``decimal(12,2)``, ``map<string,int>``...). Type text compares case-insensitively and
ignores spaces. ``string``, ``varchar(n)`` and ``char(n)`` become Spark ``string``
(the length stays in the catalog definition), ``timestamp`` becomes
``timestamp_ntz`` because Hive timestamps carry no zone, and everything else keeps
its name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Atomic Hive types a text row can hold, besides decimal(p,s), varchar(n) and char(n).
ATOMIC_TYPES = (
    "tinyint", "smallint", "int", "bigint", "float", "double",
    "boolean", "string", "date", "timestamp",
)
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

_DECIMAL = re.compile(r"^decimal\((\d+),(\d+)\)$")
_SIZED_TEXT = re.compile(r"^(varchar|char)\((\d+)\)$")


def normalize_type(type_text: str) -> str:
    return re.sub(r"\binteger\b", "int", re.sub(r"\s+", "", type_text).lower())


def spark_type(type_text: str) -> str:
    """Spark SQL type name for a Hive type text (recursing into collections)."""
    t = normalize_type(type_text)
    t = re.sub(r"(var)?char\(\d+\)", "string", t)
    t = re.sub(r"timestamp(?!_)", "timestamp_ntz", t)
    if t == "decimal":
        t = "decimal(10,0)"
    return t


def is_nested(type_text: str) -> bool:
    t = normalize_type(type_text)
    return t.startswith(("array<", "map<", "struct<", "uniontype<"))


def text_length_limit(type_text: str) -> int | None:
    m = _SIZED_TEXT.match(normalize_type(type_text))
    return int(m.group(2)) if m else None


def decimal_spec(type_text: str) -> tuple[int, int] | None:
    m = _DECIMAL.match(normalize_type(type_text))
    return (int(m.group(1)), int(m.group(2))) if m else None


def is_text_type(type_text: str) -> bool:
    t = normalize_type(type_text)
    return t == "string" or _SIZED_TEXT.match(t) is not None


def ddl_type(type_text: str) -> str:
    """Type text for a Spark ``CREATE TABLE``: keeps ``varchar(n)``/``char(n)`` lengths."""
    t = normalize_type(type_text)
    return re.sub(r"timestamp(?!_)", "timestamp_ntz", t)


@dataclass(frozen=True)
class ColumnDef:
    """One declared column of a catalog table."""

    name: str
    type_text: str
    comment: str | None = None
    is_partition: bool = False
    typed: bool = False  # ``type_text`` is already Spark's own and is kept exactly

    @property
    def spark_type(self) -> str:
        return self.type_text if self.typed else spark_type(self.type_text)

    @property
    def ddl_type(self) -> str:
        return self.type_text if self.typed else ddl_type(self.type_text)

    @property
    def nested(self) -> bool:
        return is_nested(self.type_text)


# ----- the same mapping as Spark expressions, for catalog exports held in DataFrames -----

def normalized_type_col(type_text: Column) -> Column:
    return F.replace(F.lower(F.regexp_replace(type_text, r"\s+", "")), F.lit("integer"), F.lit("int"))


def spark_type_col(type_text: Column) -> Column:
    t = normalized_type_col(type_text)
    t = F.regexp_replace(t, r"(var)?char\(\d+\)", "string")
    t = F.regexp_replace(t, r"timestamp(?!_)", "timestamp_ntz")
    return F.when(t == F.lit("decimal"), F.lit("decimal(10,0)")).otherwise(t)


def nested_type_col(type_text: Column) -> Column:
    return normalized_type_col(type_text).rlike(r"^(array|map|struct|uniontype)<")
