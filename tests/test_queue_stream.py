import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef
from tablehop.sinks.parquet import register_external_table, write_snappy_parquet
from tablehop.sources.catalog import register_text_table
from tablehop.streaming.lzo_stream import stream_lzo_to_parquet
from tests.test_migrate import _write_lzo

COLS = [ColumnDef("id", "int"), ColumnDef("v", "string")]


@pytest.fixture()
def queue_env(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("a", "b"):
        _write_lzo(spark, os.path.join(root, "src", t), "p.lzo", ["1,x", "2,y"])
    spark.sql("DROP DATABASE IF EXISTS q1 CASCADE")
    spark.sql("CREATE DATABASE q1")
    for t in ("a", "b"):
        register_text_table(spark, f"q1.{t}", os.path.join(root, "src", t), COLS, delimiter=",")
    dest = os.path.join(root, "dest")
    # made-up requests: a repeat, an unknown table, and one delivered twice
    rows = [
        (1, datetime(2026, 1, 1), "ops", "table", None, dest, " Q1 ", "a", None),
        (2, datetime(2026, 1, 2), "ops", "files", os.path.join(root, "src", "b") + "/", dest, "q1", "b", ","),
        (3, datetime(2026, 1, 3), "ops", "table", None, dest, "q1", "a", None),
        (4, datetime(2026, 1, 4), "ops", "table", None, dest, "q1", "nope", None),
        (4, datetime(2026, 1, 4), "ops", "table", None, dest, "q1", "nope", None),
    ]
    reqs = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, requested_by string, job string, "
                                       "input_path string, dest string, db_name string, table_name string, delimiter string")
    yield root, reqs
    spark.sql("DROP DATABASE IF EXISTS q1 CASCADE")


def _statuses(df):
    return {r["request_id"]: r["status"] for r in df.collect()}


class _Stop(BaseException):
    """Stands for the process dying in the middle of a write."""


def test_stream_counts_each_file_once_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "src")
    _write_lzo(spark, os.path.join(src, "dt=2026-01-01"), "a.lzo", ["1,x", "bad,y", "2,z"])
    _write_lzo(spark, os.path.join(src, "dt=2026-01-02"), "b.lzo", ["3,w", "4,v,extra"])
    _write_lzo(spark, os.path.join(src, "dt=2026-01-01"), "late.lzo", ["5,u"])
    landing = os.path.join(root, "landing")
    cols = COLS + [ColumnDef("dt", "string", None, True)]
    args = (landing, cols, ",", os.path.join(root, "t"), os.path.join(root, "q"), os.path.join(root, "cp"))

    def land(rel):
        os.makedirs(os.path.dirname(os.path.join(landing, rel)), exist_ok=True)
        shutil.copy(os.path.join(src, rel), os.path.join(landing, rel))

    land("dt=2026-01-01/a.lzo")
    s = stream_lzo_to_parquet(spark, *args)
    s.process_all_available()
    s.stop()
    land("dt=2026-01-02/b.lzo")
    land("dt=2026-01-01/late.lzo")
    s = stream_lzo_to_parquet(spark, *args)
    s.process_all_available()
    s.stop()
    target = spark.read.schema("id int, v string, dt string").parquet(os.path.join(root, "t"))
    assert sorted((r["id"], r["dt"]) for r in target.collect()) == [
        (1, "2026-01-01"), (2, "2026-01-01"), (3, "2026-01-02"), (5, "2026-01-01")]
    bad = spark.read.parquet(os.path.join(root, "q"))
    assert sorted((r["reason"], r["bad_value"]) for r in bad.collect()) == [
        ("malformed_value", "bad"), ("too_many_fields", "extra")]


def test_stream_quarantines_a_malformed_partition_value(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    for directory, line in (("year=2025", "1,x"), ("year=2025x", "2,y"), ("year=__HIVE_DEFAULT_PARTITION__", "3,z")):
        _write_lzo(spark, os.path.join(landing, directory), "p.lzo", [line])
    cols = COLS + [ColumnDef("tags", "array<int>"), ColumnDef("year", "int", None, True)]
    s = stream_lzo_to_parquet(spark, landing, cols, ",", os.path.join(root, "t"), os.path.join(root, "q"), os.path.join(root, "cp"))
    s.process_all_available()
    s.stop()
    target = spark.read.schema("id int, v string, year int").parquet(os.path.join(root, "t"))
    assert sorted((r["id"], r["year"] or 0) for r in target.collect()) == [(1, 2025), (3, 0)]
    assert [(r["col_name"], r["bad_value"], r["line"]) for r in spark.read.parquet(os.path.join(root, "q")).collect()] == [("year", "2025x", "2,y")]


def test_external_table_over_existing_files_survives_a_drop(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "o'brien", "t")
    df = spark.createDataFrame([(1, "a"), (2, None)], "order int, v string")
    write_snappy_parquet(df, path)
    with pytest.raises(Exception):
        write_snappy_parquet(df, path)
    spark.sql("CREATE DATABASE IF NOT EXISTS ext1")
    spark.sql("DROP TABLE IF EXISTS ext1.`order`")
    register_external_table(spark, "ext1.order", path, [("order", "int"), ("v", "string")])
    assert sorted(tuple(r) for r in spark.table("ext1.`order`").collect()) == [(1, "a"), (2, None)]
    spark.sql("DROP TABLE ext1.`order`")
    assert any(f.endswith(".parquet") for f in os.listdir(path))
    assert all(".snappy." in f for f in os.listdir(path) if f.endswith(".parquet"))
