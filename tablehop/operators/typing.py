"""Naming and typing the fields of text lines by a catalog schema.

Two forms of the same rules (see ``tablehop.functions.values``):

* ``apply_table_schema`` types the lines of one table whose schema is known when the
  plan is built: one projection of per-column expressions, compiled by whole-stage
  code generation.
* ``typed_texts`` / ``key_texts`` work on lines of many
  tables at once: each line carries its table's column types as an array (joined
  from the small catalog), and the rules dispatch on the type text per value. That
  keeps catalog-wide profiles to one pass over the lines, with no per-table scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef, is_nested, spark_type
from tablehop.functions.text import is_null_marker, split_literal
from tablehop.functions.values import by_type, canonical_text, field_value, is_malformed, parse_text


class NestedColumnError(ValueError):
    """The file job cannot type collection columns from delimited text."""


MALFORMED_PREFIX = "malformed value for column "
TOO_MANY_FIELDS = "too many fields"


def reject_nested(columns: Sequence[ColumnDef]) -> None:
    nested = [c.name for c in columns if c.nested]
    if nested:
        raise NestedColumnError(f"columns {nested} have collection types, which the file job cannot type")


def partition_value(column: ColumnDef, value: Column, mode: str = "lenient") -> Column:
    """Typed partition value from its (already unescaped) directory text; ``strict`` fails on a malformed one."""
    typed = F.when(value.isNotNull(), parse_text(column.type_text, value, "lenient"))
    if mode == "strict":
        msg = F.concat(F.lit(f"{MALFORMED_PREFIX}{column.name}: '"), value, F.lit("'"))
        typed = F.when(value.isNotNull() & typed.isNull(), F.raise_error(msg)).otherwise(typed)
    return typed.cast(spark_type(column.type_text))


def too_many_fields(fields: Column, n_columns: Column | int) -> Column:
    """True when a field beyond the last column holds something other than a null marker."""
    n = F.lit(n_columns) if isinstance(n_columns, int) else n_columns
    extra = F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(0)))
    return F.exists(extra, lambda x: ~is_null_marker(x))


def first_extra_field(fields: Column, n_columns: Column | int) -> Column:
    n = F.lit(n_columns) if isinstance(n_columns, int) else n_columns
    extra = F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(0)))
    return F.get(F.filter(extra, lambda x: ~is_null_marker(x)), 0)


def apply_table_schema(
    df: DataFrame,
    columns: Sequence[ColumnDef],
    *,
    fields: str | Column = "fields",
    part_values: str | Column | None = "part_values",
    mode: str = "strict",
    keep: Sequence[str] = (),
    read_nested: bool = False,
) -> DataFrame:
    """Name and type positional ``fields`` by ``columns`` (data columns then partition keys).

    Field *i* fills the *i*-th data column; missing fields are NULL. Partition columns
    come from ``part_values`` (directory values in key order). ``mode`` is ``strict``
    (a bad value, also of a partition, or a non-empty extra field fails the job with a
    message naming the column), ``lenient`` (bad values become NULL, extra fields are ignored) or
    ``serde`` (the table job's text SerDe rules). Collection columns are refused outside ``serde``;
    with ``read_nested`` they follow its rules in every mode. ``keep`` names input columns to
    carry in front of the typed ones.
    """
    fields_col = F.col(fields) if isinstance(fields, str) else fields
    data = [c for c in columns if not c.is_partition]
    keys = [c for c in columns if c.is_partition]
    if mode != "serde" and not read_nested:
        reject_nested(data)
    values = [field_value(c.type_text, F.get(fields_col, i), "serde" if c.nested else mode) for i, c in enumerate(data)]
    if mode == "strict":
        # The checks sit in the projection (not a filter) so that they only ever see
        # rows that reach the output: a filter would be pushed below joins and scans.
        checked = []
        for i, (c, v) in enumerate(zip(data, values)):
            msg = F.concat(F.lit(f"{MALFORMED_PREFIX}{c.name}: '"), F.get(fields_col, i), F.lit("'"))
            expr = v if c.nested else F.when(is_malformed(c.type_text, F.get(fields_col, i)), F.raise_error(msg)).otherwise(v)
            if i == 0:
                extra = F.concat(F.lit(f"{TOO_MANY_FIELDS}: '"), first_extra_field(fields_col, len(data)), F.lit("'"))
                expr = F.when(too_many_fields(fields_col, len(data)), F.raise_error(extra)).otherwise(expr)
            checked.append(expr.cast(c.spark_type))
        values = checked
    out = [F.col(k) for k in keep]
    out += [v.alias(c.name) for v, c in zip(values, data)]
    if keys:
        if part_values is None:
            raise ValueError("partition columns need part_values")
        pv = F.col(part_values) if isinstance(part_values, str) else part_values
        out += [partition_value(c, F.get(pv, i), mode).alias(c.name) for i, c in enumerate(keys)]
    return df.select(*out)


def type_lines(
    lines: DataFrame,
    columns: Sequence[ColumnDef],
    delimiter: str,
    *,
    mode: str = "strict",
    line: str = "line",
    part_values: str | None = "part_values",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split ``line`` on the literal ``delimiter`` and type it with ``apply_table_schema``."""
    has_keys = any(c.is_partition for c in columns)
    split = lines.select(*keep, split_literal(F.col(line), delimiter).alias("__fields"),
                         *([F.col(part_values).alias("__parts")] if has_keys and part_values else []))
    return apply_table_schema(
        split, columns, fields="__fields", part_values="__parts" if has_keys else None, mode=mode, keep=keep
    )


def mark_problems(lines: DataFrame, columns: Sequence[ColumnDef], delimiter: str, line: str = "line",
                  part_values: str | None = "part_values") -> DataFrame:
    """Add each line's split ``__fields`` and its ``__problems``: what strict typing would reject.

    A partition value that does not parse is a problem of every line below its directory.
    Collection columns are not checked: their SerDe rules turn what they cannot read into NULL.
    """
    data, keys = ([c for c in columns if c.is_partition == which] for which in (False, True))
    fields = split_literal(F.col(line), delimiter)
    values = [(c, F.get(fields, i), is_malformed(c.type_text, F.get(fields, i))) for i, c in enumerate(data) if not c.nested]
    if part_values is not None:
        texts = [F.get(F.col(part_values), i) for i in range(len(keys))]
        values += [(c, t, t.isNotNull() & partition_value(c, t).isNull()) for c, t in zip(keys, texts)]
    problems = F.filter(
        F.array(
            *[F.struct(F.lit(c.name).alias("col_name"), F.lit("malformed_value").alias("reason"), text.alias("bad_value"), bad.alias("bad"))
              for c, text, bad in values],
            F.struct(F.lit(None).cast("string").alias("col_name"), F.lit("too_many_fields").alias("reason"),
                     first_extra_field(fields, len(data)).alias("bad_value"), too_many_fields(fields, len(data)).alias("bad")),
        ),
        lambda p: p["bad"],
    )
    return lines.select("*", fields.alias("__fields"), problems.alias("__problems"))


def accepted_rows(marked: DataFrame, columns: Sequence[ColumnDef], part_values: str | None = "part_values",
                  keep: Sequence[str] = ()) -> DataFrame:
    """The typed rows of marked lines without problems: ``keep``, then the table's own columns."""
    return apply_table_schema(marked.where(F.size("__problems") == 0), columns, fields="__fields", part_values=part_values,
                              mode="lenient", keep=keep, read_nested=True)


def rejected_lines(marked: DataFrame, *keep: str) -> DataFrame:
    """The problems of marked lines, one row each: ``keep``, then column, reason and value."""
    return marked.where(F.size("__problems") > 0).select(
        *keep, F.inline(F.transform("__problems", lambda p: p.dropFields("bad"))))


def quarantine_lines(
    lines: DataFrame,
    columns: Sequence[ColumnDef],
    delimiter: str,
    *,
    line: str = "line",
    part_values: str | None = "part_values",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (accepted rows typed strictly, rejected lines with their problems).

    A line is rejected when any value, also of its partition, is malformed or a non-empty field lies
    beyond the last column; blank and short lines are accepted.
    """
    marked = mark_problems(lines, columns, delimiter, line, part_values)
    return accepted_rows(marked, columns, part_values, keep), rejected_lines(marked, *keep, line)


# ----- many tables in one pass: per-value dispatch on the column's type text -----

def typed_texts(fields: Column, types: Column, type_texts: Sequence[str], mode: str = "lenient") -> Column:
    """Per data column, the canonical text of the typed value (NULL when missing or bad).

    ``types`` is the line's table column types, in position order; collection columns
    are typed only in ``serde`` mode.
    """
    return F.transform(
        types,
        lambda t, i: by_type(
            t, type_texts,
            lambda tt: (F.lit(None).cast("string") if is_nested(tt) and mode != "serde"
                        else canonical_text(tt, F.get(fields, i), mode)),
        ),
    )


def key_texts(part_values: Column, key_types: Column, type_texts: Sequence[str]) -> Column:
    """Canonical text of each typed partition value."""
    return F.transform(
        key_types,
        lambda t, i: by_type(
            t, type_texts,
            lambda tt: (F.lit(None).cast("string") if is_nested(tt) else
                        F.when(F.get(part_values, i).isNotNull(), canonical_text(tt, F.get(part_values, i), "lenient"))),
        ),
    )
