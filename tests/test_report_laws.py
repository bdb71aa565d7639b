"""Catalog-wide reports against per-table computations and their stated laws, on the odd data."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablehop.operators.checksum import table_checksum
from tablehop.plans import reports as R
from tablehop.sources.export import WarehouseExport


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data")
    return WarehouseExport(spark, path)


def _text_tables(exp, kinds=("lzo", "text"), nested=False):
    lay = exp.layout.where(F.col("kind").isin(*kinds) & F.col("is_text"))
    if not nested:
        lay = lay.where(~F.col("has_nested"))
    return [f"{r['db_name']}.{r['table_name']}" for r in lay.collect()]


def test_table_checksums_match_per_table_typing(spark, odd):
    report = {(r["db_name"], r["table_name"]): (r["row_count"], r["hash_sum"]) for r in R.table_checksum(spark, odd).collect()}
    strong = {(r["db_name"], r["table_name"]): (r["row_count"], r["hash_sum"]) for r in R.table_checksum_xxh64(spark, odd).collect()}
    for name in _text_tables(odd):
        rows = R.table_rows(spark, odd, name)
        m = table_checksum(rows, "murmur31").first()
        x = table_checksum(rows, "xxh64").first()
        key = tuple(name.split("."))
        assert report[key] == (m["row_count"], m["hash_sum"]), name
        assert strong[key] == (x["row_count"], x["hash_sum"]), name


def test_partition_sums_add_up_to_the_table(spark, odd):
    whole = {(r["db_name"], r["table_name"]): (r["row_count"], r["hash_sum"]) for r in R.table_checksum(spark, odd).collect()}
    parts = R.checksum_per_partition(spark, odd).groupBy("db_name", "table_name").agg(
        F.sum("row_count").alias("n"), F.sum("hash_sum").alias("h")).collect()
    assert parts
    for r in parts:
        assert whole[(r["db_name"], r["table_name"])] == (r["n"], r["h"])


def test_strong_partition_sums_add_up_to_the_table(spark, odd):
    whole = {(r["db_name"], r["table_name"]): (r["row_count"], r["hash_sum"]) for r in R.table_checksum_xxh64(spark, odd).collect()}
    parts = R.checksum_per_partition_xxh64(spark, odd).groupBy("db_name", "table_name").agg(
        F.sum("row_count").alias("n"), F.sum("hash_sum").alias("h")).collect()
    assert parts
    for r in parts:
        assert whole[(r["db_name"], r["table_name"])] == (r["n"], r["h"])


def test_file_sums_add_up_to_the_table(spark, odd):
    per_table = {(r["db_name"], r["table_name"]): (r["line_count"], r["hash_sum"]) for r in R.raw_text_checksum(spark, odd).collect()}
    names = {r["table_id"]: (r["db_name"], r["table_name"]) for r in odd.layout.collect()}
    files = R.raw_checksum_per_file(spark, odd).groupBy("table_id").agg(F.sum("line_count").alias("n"), F.sum("hash_sum").alias("h"))
    got = {names[r["table_id"]]: (r["n"], r["h"]) for r in files.collect()}
    assert got == per_table


def test_duplicate_counts_match_grouping_typed_rows(spark, odd):
    report = {(r["db_name"], r["table_name"]): r for r in R.duplicate_row_report(spark, odd).collect()}
    for name in _text_tables(odd, kinds=("lzo",)):
        typed = R.typed_lines(odd, name, "lenient", keep=())
        copies = Counter(tuple(r) for r in typed.collect())
        r = report[tuple(name.split("."))]
        assert (r["n_rows"], r["n_distinct"], r["max_copies"]) == (
            sum(copies.values()), len(copies), max(copies.values(), default=0)), name


def test_lossless_flags_match_per_table_rendering(spark, odd):
    from tablehop.functions.murmur import murmur31
    from tablehop.functions.text import raw_row_string, split_literal
    from tablehop.operators.checksum import row_string

    report = {(r["db_name"], r["table_name"]): r for r in R.lossless_text_check(spark, odd).collect()}
    for name in _text_tables(odd, kinds=("lzo",)):
        cols = [c for c in R.table_columns(odd, name) if not c.is_partition]
        delim = R._table_delimiter(odd, name)
        typed = R.typed_lines(odd, name, "lenient", keep=("line_id", "line"))
        data = [c.name for c in cols]
        both = typed.select(raw_row_string(split_literal(F.col("line"), delim)).alias("raw"),
                            row_string(typed, data).alias("typed"))
        changed = both.where(F.col("raw") != F.col("typed")).count()
        r = report[tuple(name.split("."))]
        assert r["changed_lines"] == changed and r["lossless"] == (changed == 0), name


def test_quarantine_agrees_with_the_malformed_counts(spark, odd):
    q = R.quarantine_malformed_lines(spark, odd).where(F.col("reason") == "malformed_value")
    per_col = {(r["table_id"], r["col_name"]): r["count"] for r in q.groupBy("table_id", "col_name").count().collect()}
    names = {(r["db_name"], r["table_name"]): r["table_id"] for r in odd.layout.collect()}
    summary = R.parse_error_summary(spark, odd).collect()
    for r in summary:
        tid = names[(r["db_name"], r["table_name"])]
        assert per_col.get((tid, r["col_name"]), 0) == r["n_malformed"]
        assert r["n_null"] + r["n_malformed"] <= r["n_lines"]


def test_rows_are_told_apart_by_short_digests(spark):
    rows = [["a", "b"], ["ab"], ["ab", ""], ["ab", None], ["", "ab"], [None, "ab"], ["1:a"], ["-"], [None], [""], [], ["a" * 10_000]]
    digests = [r[0] for r in spark.createDataFrame([(r,) for r in rows * 2], "texts array<string>").select(R.row_digest(F.col("texts"))).collect()]
    assert len(set(digests)) == len(rows) and {len(d) for d in digests} == {32}
