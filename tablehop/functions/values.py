"""Typing the text fields of a Hive text row, and rendering typed values back to text.

Three reading modes share one set of rules:

``strict``
    The file job's typing: ``''`` and ``\\N`` are NULL; a field that does not parse
    for its column is an error.
``lenient``
    As ``strict``, but a field that does not parse becomes NULL.
``serde``
    What Hive's text SerDe returns to the table job: ``\\N`` is NULL; an empty field
    is ``''`` in text columns and NULL otherwise; an unparsable value is NULL;
    ``varchar(n)`` keeps its first ``n`` characters; collections are read too.

Parsing rules (after trimming spaces from non-text values): integers are an optional
sign and digits within the type's range; ``float``/``double`` are decimal or
scientific notation; ``decimal(p,s)`` is rounded half-up to ``s`` places with at most
``p-s`` integer digits; booleans are ``true``/``false`` in any case; dates are
``yyyy-MM-dd`` and real calendar dates; timestamps are ``yyyy-MM-dd HH:mm:ss`` with up
to six fraction digits; text is kept exactly and ``varchar(n)`` holds at most ``n``
characters. Everything is a Spark SQL expression, so typing stays in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehop.functions.hive_types import (
    INTEGRAL_TYPES,
    decimal_spec,
    is_nested,
    is_text_type,
    normalize_type,
    spark_type,
    text_length_limit,
)
from tablehop.functions.text import COLLECTION_DELIM, MAP_KEY_DELIM, NULL_MARKER, is_null_marker

MODES = ("strict", "lenient", "serde")

INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown typing mode {mode!r}; expected one of {MODES}")


def parse_text(type_text: str, field: Column, mode: str = "lenient") -> Column:
    """Typed value of a present (non-missing) field; NULL when it does not parse."""
    _check_mode(mode)
    t = normalize_type(type_text)
    target = spark_type(t)
    if is_text_type(t):
        limit = text_length_limit(t)
        if limit is None:
            return field
        if mode == "serde":
            return F.substring(field, 1, limit)
        return F.when(F.char_length(field) <= limit, field)
    if is_nested(t):
        if mode != "serde":
            raise ValueError(f"the file job cannot type nested column type {type_text!r}")
        return _parse_collection(t, field)
    v = F.trim(field)
    if t in INTEGRAL_TYPES:
        return F.when(v.rlike(INT_PATTERN), v.try_cast(target))
    if t in ("float", "double"):
        parsed = v.try_cast(target)
        finite = ~parsed.isin(float("inf"), float("-inf"))
        return F.when(v.rlike(NUMBER_PATTERN) & finite, parsed)
    if decimal_spec(t) is not None:
        return F.when(v.rlike(NUMBER_PATTERN), v.try_cast(target))
    if t == "boolean":
        low = F.lower(v)
        return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))
    if t == "date":
        return F.when(v.rlike(DATE_PATTERN), v.try_cast("date"))
    if t == "timestamp":
        return F.when(v.rlike(TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported column type {type_text!r}")


def _parse_collection(t: str, field: Column) -> Column:
    if t.startswith("array<") and t.endswith(">"):
        inner = t[len("array<"):-1]
        items = F.split(field, COLLECTION_DELIM, -1)
        return F.transform(items, lambda x: F.when(x != F.lit(NULL_MARKER), parse_text(inner, x, "serde")))
    if t.startswith("map<") and t.endswith(">"):
        key_t, value_t = t[len("map<"):-1].split(",", 1)
        entries = F.transform(
            F.split(field, COLLECTION_DELIM, -1),
            lambda e: F.struct(
                F.substring_index(e, MAP_KEY_DELIM, 1).alias("k"),
                F.when(F.instr(e, MAP_KEY_DELIM) > 0, F.substr(e, F.instr(e, MAP_KEY_DELIM) + 1)).alias("v"),
            ),
        )
        typed = F.transform(
            entries,
            lambda e: F.struct(
                parse_text(key_t, e["k"], "serde").alias("key"),
                F.when(e["v"].isNotNull() & (e["v"] != F.lit(NULL_MARKER)), parse_text(value_t, e["v"], "serde")).alias("value"),
            ),
        )
        # an entry whose key is missing or malformed has no place in a map; a repeated key keeps its last value
        keyed = F.filter(typed, lambda e: e["key"].isNotNull())
        last = F.filter(
            keyed,
            lambda e, i: ~F.exists(F.slice(keyed, i + 2, F.size(keyed) + 1), lambda o: o["key"] == e["key"]),
        )
        return F.map_from_entries(last)
    raise ValueError(f"unsupported collection type {t!r}")


def field_value(type_text: str, field: Column, mode: str = "lenient") -> Column:
    """Typed value of a raw field (NULL when missing, a null marker, or unparsable)."""
    _check_mode(mode)
    target = spark_type(type_text)
    if mode == "serde":
        missing = field.isNull() | (field == F.lit(NULL_MARKER))
        if not is_text_type(type_text):
            missing = missing | (field == F.lit(""))
    else:
        missing = field.isNull() | is_null_marker(field)
    return F.when(~missing, parse_text(type_text, field, mode)).cast(target)


def is_missing(field: Column) -> Column:
    """File-job notion of a missing value: absent, empty or ``\\N``."""
    return field.isNull() | is_null_marker(field)


def is_malformed(type_text: str, field: Column) -> Column:
    """True when a present field does not parse for its column (file-job rules)."""
    return ~is_missing(field) & parse_text(type_text, field, "lenient").isNull()


def value_text(value: Column, data_type: T.DataType | str) -> Column:
    """Canonical text of a typed value, the form both checksums hash.

    Atomic values print as Spark casts them to string (integers plainly, floating
    point in the JVM's shortest round-trip form, decimals with their scale, dates
    and zone-less timestamps in ISO form). Collections print as JSON, with map
    entries sorted by key so that entry order does not matter.
    """
    if isinstance(data_type, str):
        data_type = T._parse_datatype_string(data_type)
    if isinstance(data_type, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(value)))
    if isinstance(data_type, (T.ArrayType, T.StructType)):
        return F.to_json(value)
    if isinstance(data_type, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


def field_text(value: Column, data_type: T.DataType) -> Column:
    """A typed value as a field of a Hive text line: the way back from ``field_value(..., "serde")``.

    NULL is ``\\N``, also inside arrays and maps; map entries follow the byte order of their
    keys. Hive separates deeper collections by further control characters, which are not supported.
    """
    def element(v: Column, t: T.DataType) -> Column:
        if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            raise ValueError(f"a text line cannot hold {data_type.simpleString()}")
        return F.coalesce(value_text(v, t), F.lit(NULL_MARKER))

    if isinstance(data_type, T.ArrayType):
        text = F.array_join(F.transform(value, lambda v: element(v, data_type.elementType)), COLLECTION_DELIM)
    elif isinstance(data_type, T.MapType):
        entries = F.transform(F.map_entries(value), lambda e: F.struct(
            element(e["key"], data_type.keyType).alias("key"), element(e["value"], data_type.valueType).alias("value")))
        text = F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(e["key"], F.lit(MAP_KEY_DELIM), e["value"])), COLLECTION_DELIM)
    else:
        return element(value, data_type)
    return F.coalesce(text, F.lit(NULL_MARKER))


def canonical_text(type_text: str, field: Column, mode: str = "lenient") -> Column:
    """``value_text`` of ``field_value``: the typed value rendered back to text."""
    return value_text(field_value(type_text, field, mode), spark_type(type_text))


def by_type(type_col: Column, type_texts: Iterable[str], build) -> Column:
    """Dispatch on a per-row type text: ``build(type_text)`` for each type a catalog uses.

    Lets one pass over lines of many tables apply each column's own rule; the list of
    distinct types in a catalog is short, so the CASE stays small. ``type_col`` must
    hold normalized type text (see ``hive_types.normalized_type_col``).
    """
    norm = type_col
    expr = None
    for t in sorted({normalize_type(x) for x in type_texts}):
        branch = build(t)
        expr = F.when(norm == F.lit(t), branch) if expr is None else expr.when(norm == F.lit(t), branch)
    return F.lit(None) if expr is None else expr
