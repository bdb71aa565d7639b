"""Documents whose lines name several licences, to be reviewed before they are used.

Most lines name no licence. One pattern of all names finds the few that may, and only
those are searched place by place, so that a name inside a longer one can be told apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehop.session import scanned

LINE_END = r"\r\n|\n|\r"
WORD_CHARACTER = r"[\p{L}\p{N}]"


def tidy(text: Column) -> Column:
    """Lower case, with each run of white space as one space."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", " ")


def names_in(line: Column, names: list[str]) -> Column:
    """The names that a tidied line holds as whole words, without those that lie inside a longer name found there."""
    longest_first = "|".join(re.escape(name) for name in sorted(names, key=lambda name: (-len(name), name)))
    start = rf"^({longest_first})(?!{WORD_CHARACTER})"
    found = F.transform(F.sequence(F.lit(1), F.length(line)), lambda at: F.struct(
        at.alias("at"), F.when(~F.substr(line, at - 1, F.lit(1)).rlike(WORD_CHARACTER) | (at == 1),
                               F.regexp_extract(F.substr(line, at), start, 1)).alias("name")))
    found = F.filter(found, lambda f: f["name"] != "")
    outer = F.filter(found, lambda f: ~F.exists(found, lambda o: (
        (o["at"] < f["at"]) & (o["at"] + F.length(o["name"]) >= f["at"] + F.length(f["name"])))))
    return F.transform(outer, lambda f: f["name"])


def notice_conflicts(documents: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each licence of every document that names two or more: ``doc_id, license, first_line, n_lines``.

    ``documents`` has ``doc_id`` and ``text``, ``names`` has ``license`` and ``name``, a short list. Lines count from 1, blank
    ones included; a name that is wrapped over two lines is not seen. Letter case and the width of white space do not
    matter. A null or empty text names nothing.
    """
    known = names.select("license", F.trim(tidy(F.col("name"))).alias("name")).where("name != ''").distinct()
    spelt = sorted({r["name"] for r in known.collect()})
    if not spelt:
        return documents.limit(0).select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_line"), F.lit(0).alias("n_lines"))
    any_name = "|".join(map(re.escape, spelt))
    lines = documents.select("doc_id", F.posexplode(F.split("text", LINE_END)).alias("at", "line"))
    lines = lines.select("doc_id", (F.col("at") + 1).alias("number"), tidy(F.col("line")).alias("line")).where(F.col("line").rlike(any_name))
    named = lines.select("doc_id", "number", F.explode(names_in(F.col("line"), spelt)).alias("name")).join(known, "name")
    per_licence = named.groupBy("doc_id", "license").agg(
        F.min("number").cast("int").alias("first_line"), F.count_distinct("number").cast("int").alias("n_lines"))
    counted = per_licence.withColumn("licences", F.count("*").over(Window.partitionBy("doc_id")))
    return counted.where("licences > 1").drop("licences")


def license_notice_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence conflicts in ``source_documents`` by the names in ``license_names``."""
    documents = scanned(spark.read.parquet(f"{tables_dir}/source_documents.parquet"))
    return notice_conflicts(documents, spark.read.parquet(f"{tables_dir}/license_names.parquet"))
