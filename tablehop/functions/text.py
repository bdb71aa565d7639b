"""Splitting delimited text lines into positional fields, and the text null markers.

Legacy Hive text tables store one row per line: the column values joined by a field
delimiter, unquoted and unescaped. ``NULL`` is written as ``\\N``; many writers also
leave a field empty. These helpers stay in Spark SQL expressions so that they run
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text null marker of Hive's text format.
NULL_MARKER = "\\N"
# Hive's default field delimiter (Ctrl-A) when a table declares none.
DEFAULT_FIELD_DELIM = "\x01"
# Separators of collection items and of map keys from values in Hive text rows.
COLLECTION_DELIM = "\x02"
MAP_KEY_DELIM = "\x03"
# Delimiter used by the file-migration job when none is given.
DEFAULT_FILE_JOB_DELIM = ","

_JAVA_REGEX_META = set("\\^$.|?*+()[]{}")


def quote_regex(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly.

    Single characters are escaped with one backslash, which keeps Java's fast,
    non-compiling path for ``String.split``.
    """
    return "".join("\\" + ch if ch in _JAVA_REGEX_META else ch for ch in literal)


def split_literal(line: Column, delimiter: str) -> Column:
    """Cut ``line`` at every occurrence of ``delimiter`` (taken literally); keeps all empties."""
    if delimiter == "":
        raise ValueError("the field delimiter must not be empty")
    return F.split(line, quote_regex(delimiter), -1)


def split_regex(line: Column, pattern: str) -> Column:
    """Split as Java's ``String.split(pattern)``: a regex delimiter, trailing empties removed.

    A line with no match (a blank line included) stays one field holding the whole line.
    """
    parts = F.split(line, pattern, -1)
    last_kept = F.array_max(F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(0)))
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(F.slice(parts, 1, last_kept))


def split_fields(line: Column, delimiter: str = ",", regex: bool = False) -> Column:
    """Positional fields of a line: literal delimiter by default, a Java regex with ``regex``."""
    return split_regex(line, delimiter) if regex else split_literal(line, delimiter)


def _by_delimiter(line: Column, delimiter: Column, delimiters: Iterable[str], splitter) -> Column:
    expr = None
    for d in sorted(set(delimiters)):
        branch = splitter(line, d)
        expr = F.when(delimiter == F.lit(d), branch) if expr is None else expr.when(delimiter == F.lit(d), branch)
    if expr is None:
        return F.lit(None).cast("array<string>")
    return expr


def split_by_delimiter(line: Column, delimiter: Column, delimiters: Iterable[str]) -> Column:
    """Literal split where each row names its delimiter.

    ``delimiters`` lists every value the delimiter column can take (a catalog has few),
    so each branch splits on a constant pattern that is compiled once.
    """
    return _by_delimiter(line, delimiter, delimiters, split_literal)


def split_regex_by_delimiter(line: Column, delimiter: Column, delimiters: Iterable[str]) -> Column:
    """``split_regex`` where each row names its delimiter pattern."""
    return _by_delimiter(line, delimiter, delimiters, split_regex)


def is_null_marker(field: Column) -> Column:
    """True for the two spellings of a missing value: an empty field and exactly ``\\N``."""
    return field.isin("", NULL_MARKER)


def normalize_null_fields(fields: Column) -> Column:
    """Replace ``''`` and ``\\N`` elements by NULL, keeping positions."""
    return F.transform(fields, lambda x: F.when(~is_null_marker(x), x))


def normalize_nulls(fields: Column, null_values: Iterable[str] = ("", NULL_MARKER)) -> Column:
    """Replace the given null spellings by NULL in an array of fields; rows are never dropped."""
    markers = list(null_values)
    return F.transform(fields, lambda x: F.when(~x.isin(*markers), x))


def count_nulls(fields: Column) -> Column:
    return F.size(F.filter(fields, lambda x: x.isNull()))


def raw_row_string(fields: Column) -> Column:
    """The untyped row string: non-missing fields joined by ``,``, whatever the delimiter."""
    return F.array_join(F.filter(fields, lambda x: ~is_null_marker(x)), ",")
