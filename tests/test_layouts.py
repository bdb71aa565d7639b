"""United, clustered and profiled tables, over small made-up tables."""

import os
import tempfile

import numpy as np
import pytest
from tablehop.plans import clustering, profiles


@pytest.fixture()
def dest(spark):
    spark.sql("DROP DATABASE IF EXISTS lay CASCADE")
    spark.sql("CREATE DATABASE lay")
    yield tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("DROP DATABASE IF EXISTS lay CASCADE")


@pytest.fixture()
def split_tables(spark, dest):
    spark.sql("CREATE TABLE lay.a (id INT, Source_Table STRING) USING parquet")
    spark.sql("CREATE TABLE lay.b (ID INT, source_table STRING, y INT) USING parquet PARTITIONED BY (y)")
    spark.sql("CREATE TABLE lay.c (id INT, source_table STRING, y STRING, m INT) USING parquet PARTITIONED BY (y, m)")
    spark.sql("CREATE TABLE lay.d (id INT, source_table STRING) USING parquet")
    spark.sql("CREATE TABLE lay.other (source_table STRING, id INT) USING parquet")
    spark.sql("INSERT INTO lay.a VALUES (1, 'x'), (1, 'x'), (NULL, NULL)")
    spark.sql("INSERT INTO lay.b VALUES (2, '', 2025), (3, 'z', NULL)")
    spark.sql("INSERT INTO lay.c VALUES (4, 'w', 'old', 7)")
    return [f"lay.{t}" for t in ("other", "d", "c", "b", "a")]


def test_filters_on_either_column_skip_most_files(spark, dest):
    hits = spark.range(6000).selectExpr(
        "id", "if(id % 5 = 0, null, concat('s', hash(id div 3)))  s", "timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, 0, 0, 0, pmod(hash(id, 1), 90000)) t")
    hits.union(hits.limit(50)).write.saveAsTable("lay.hits")
    report = {r["col_name"]: r for r in clustering.clustered_copy_report(spark, dest, "lay", "hits", "t", "s").collect()}
    copy = spark.table("lay.hits_snappy")
    assert copy.exceptAll(spark.table("lay.hits")).isEmpty()
    files = [spark.read.parquet(f).collect() for f in copy.inputFiles()]
    files = [f for f in files if f]
    for name in ("t", "s"):
        ranges = [(min(v), max(v)) for f in files if (v := [r[name] for r in f if r[name] is not None])]
        values = [r[name] for f in files for r in f if r[name] is not None]
        share = np.mean([sum(low <= v <= high for low, high in ranges) for v in values]) / len(files)
        got = report[name]
        assert (got["n_files"], got["n_rows"]) == (len(files), 6050) and 48 <= len(files) <= 64
        assert got["share"] == pytest.approx(share) and share <= 0.3


def test_clustering_a_table_without_values(spark, dest):
    spark.sql("CREATE TABLE lay.none (a INT, b STRING) USING parquet")
    spark.sql("CREATE TABLE lay.nulls (a INT, b STRING) USING parquet")
    spark.sql("INSERT INTO lay.nulls VALUES (NULL, NULL), (NULL, NULL)")
    for table, n in (("none", 0), ("nulls", 2)):
        rows = clustering.clustered_copy_report(spark, dest, "lay", table, "a", "b").collect()
        assert [(r["col_name"], r["n_rows"], r["share"]) for r in rows] == [("a", n, None), ("b", n, None)]


def test_merged_profiles_stay_within_their_errors(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id % 40 day", "hash(id) % 9000 meter", "if(id % 40 = 39, null, pow(pmod(hash(id, 2), 10000), 2)) kwh")
    profiles.store_profiles(rows, ["day"], "meter", "kwh", f"{tmp_path}/p")
    stored = spark.read.parquet(f"{tmp_path}/p")
    assert stored.count() == 40
    data = rows.toPandas()
    for width in (1, 13, 40):
        sets = data.groupby(data["day"] // width)
        for r in profiles.merged_profiles(stored, (stored["day"] / width).cast("long"), [0.5, 0.95]).collect():
            mine = sets.get_group(r["partition_set"])
            values = mine["kwh"].dropna()
            assert r["n_rows"] == len(mine) and abs(r["n_distinct"] / mine["meter"].nunique() - 1) <= 0.05
            if values.empty:
                assert r["quantiles"] is None
                continue
            for q, got in zip((0.5, 0.95), r["quantiles"]):
                assert np.quantile(values, q - 0.01, method="inverted_cdf") <= got <= np.quantile(values, q + 0.01, method="inverted_cdf")
