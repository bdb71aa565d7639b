"""Repair of lines whose fields shifted because a text value holds the delimiter.

Such a line has too many fields. One of its text columns takes several neighbouring
fields, joined by the delimiter; the columns before it keep their fields and those behind
it take theirs from further right. Which column was cut shows in how the values look: each value has
a shape (``Aa a`` for ``John smith``), and the other lines of the table tell how common a shape is
in each column. With the costs of all columns summed from both ends of the line,
each choice costs one addition, and the cheapest one is taken. A choice that leaves a
value malformed is never taken.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehop.functions.hive_types import is_nested
from tablehop.functions.values import by_type, is_malformed
from tablehop.plans.quarantine import write_typed_tables
from tablehop.plans.reports import with_layout
from tablehop.session import checkpoint_root, checkpointed
from tablehop.sources.export import WarehouseExport

TEXT_COLUMN = r"^(string|varchar\(\d+\)|char\(\d+\))$"
IMPOSSIBLE = 1e6
SHAPES = ((r"\p{Lu}\p{L}*", "A"), (r"\p{L}+", "a"), (r"\p{N}+", "0"), (r"\s+", " "), (r"( [Aa])( [Aa])+", "$1~"))


def value_shape(value: Column) -> Column:
    """How a value looks: words, numbers and white space each as one character, and long texts alike. Missing values are empty."""
    shape = F.substring(F.coalesce(value, F.lit("")), 1, 200)
    for pattern, short in SHAPES:
        shape = F.regexp_replace(shape, pattern, short)
    return F.substring(shape, 1, 40)


def repaired_fields(rows: DataFrame, types: list[str]) -> DataFrame:
    """Put the fields of lines with too many of them back into their columns.

    ``rows`` has ``line_id, table_id, fields, n_columns, delimiter, data_names`` and ``data_types``; ``types``
    lists the types in use. Returns ``line_id, col_name, value`` and the whole line's ``fields``. A line that fits in no way
    gives no row.
    """
    intact = rows.where("size(fields) <= n_columns").select("table_id", F.posexplode("fields").alias("pos", "field"))
    shapes = intact.groupBy("table_id", "pos", value_shape(F.col("field")).alias("shape")).agg(F.count("*").alias("times"))
    shapes = checkpointed(shapes.withColumn("total", F.sum("times").over(Window.partitionBy("table_id", "pos"))))

    broken = rows.where("size(fields) > n_columns").withColumn("extra", F.expr("size(fields) - n_columns"))
    places = broken.select("line_id", "table_id", "fields", "extra", "delimiter", F.posexplode("data_types").alias("pos", "t"))
    pos, extra = F.col("pos"), F.col("extra")
    cut = F.slice("fields", pos + 1, extra + 1)
    joined = F.call_function("array_join", cut, F.col("delimiter"))
    fits = {"before": (F.get("fields", pos),) * 2, "cut": (joined, F.array_join(cut, " ")), "behind": (F.get("fields", pos + extra),) * 2}
    choices = places.select("line_id", "table_id", "pos", "t", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), text.alias("text"), looks.alias("looks")) for side, (text, looks) in fits.items()])))
    malformed = by_type(F.col("t"), [t for t in types if not is_nested(t)], lambda t: is_malformed(t, F.col("text")))
    impossible = F.coalesce(malformed, F.lit(False)) | ((F.col("side") == "cut") & ~F.col("t").rlike(TEXT_COLUMN))
    totals = shapes.select("table_id", "pos", "total").distinct()
    known = (choices.withColumn("shape", value_shape(F.col("looks"))).join(shapes.drop("total"), ["table_id", "pos", "shape"], "left")
             .join(totals, ["table_id", "pos"], "left"))
    rarity = F.log((F.coalesce("total", F.lit(0)) + 1) / (F.coalesce("times", F.lit(0)) + 0.1))
    costs = known.groupBy("line_id", "pos").pivot("side", ["before", "cut", "behind"]).agg(
        F.first(F.when(impossible, IMPOSSIBLE).otherwise(rarity)))
    in_order = Window.partitionBy("line_id").orderBy("pos")
    earlier, later = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    total = F.col("cut") + F.coalesce(F.sum("before").over(earlier), F.lit(0)) + F.coalesce(F.sum("behind").over(later), F.lit(0))
    best = costs.select("line_id", "pos", total.alias("cost")).groupBy("line_id").agg(F.min(F.struct("cost", "pos")).alias("best"))
    chosen = broken.join(best.where(F.col("best.cost") < IMPOSSIBLE).select("line_id", "best.pos"), "line_id")
    return chosen.select(
        "line_id", F.get("data_names", pos).alias("col_name"), joined.alias("value"),
        F.concat(F.slice("fields", 1, pos), F.array(joined), F.slice("fields", pos + extra + 2, F.size("fields"))).alias("fields"))


def repair_shifted_fields(spark: SparkSession, export: WarehouseExport | str, lines: DataFrame | None = None,
                          folder: str | None = None) -> DataFrame:
    """Repair the lines of all LZO tables without collection columns, write all lines typed, and return the repairs.

    ``lines`` (``line_id, table_id, line, part_values``) are by default those that the file job reads.
    Each table's rows go to ``<folder>/<db>.<table>``, by default a new folder in the shared
    checkpoint folder. Returns ``line_id, col_name, value`` for each repaired line: the column
    that was cut, and its value with the delimiter in it. Lines that fit their columns stay as they are; a line that
    cannot be repaired keeps its first fields.
    """
    export = WarehouseExport.of(spark, export)
    rows = with_layout(export, export.file_job_lines() if lines is None else lines).where("not has_nested")
    repairs = checkpointed(repaired_fields(rows, export.column_types()))
    broken = F.coalesce(F.size("fields") > F.col("n_columns"), F.lit(False))
    rows = rows.select("line_id", "table_id", "line", "part_values", broken.alias("broken"))
    fitted = rows.where("not broken").unionByName(  # most lines need no join
        rows.where("broken").join(repairs.select("line_id", F.col("fields").alias("repaired")), "line_id", "left"), allowMissingColumns=True)
    write_typed_tables(export, fitted, folder or f"{checkpoint_root(spark).rstrip('/')}/repaired-{uuid.uuid4()}")
    return repairs.select("line_id", "col_name", "value")
