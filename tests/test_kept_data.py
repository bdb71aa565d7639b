"""Jobs keep rows, types and tables that they could lose: late files, clashing names, others' copies."""

import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef
from tablehop.plans import migrate as M
from tablehop.sources.catalog import register_text_table, scan_table, table_definition
from tablehop.streaming.lzo_stream import stream_lzo_to_parquet
from tests.test_migrate import _write_lzo


@pytest.fixture()
def db(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("DROP DATABASE IF EXISTS kept CASCADE")
    spark.sql(f"CREATE DATABASE kept LOCATION '{root}/kept.db'")
    yield root
    spark.sql("DROP DATABASE IF EXISTS kept CASCADE")


def test_stream_reads_files_of_any_age_and_keeps_a_path_column(spark, db):
    cols = [ColumnDef("path", "string"), ColumnDef("batch_id", "int"), ColumnDef("dt", "string", None, True)]
    landing = os.path.join(db, "landing")
    args = (landing, cols, ",", os.path.join(db, "t"), os.path.join(db, "q"), os.path.join(db, "cp"))
    _write_lzo(spark, os.path.join(landing, "dt=a"), "1.lzo", ["new,1"])
    s = stream_lzo_to_parquet(spark, *args)
    s.process_all_available()
    _write_lzo(spark, os.path.join(db, "other"), "2.lzo", ["old,2", "old,x"])
    old = time.time() - 10 * 86_400
    os.utime(os.path.join(db, "other", "2.lzo"), (old, old))
    os.makedirs(os.path.join(landing, "dt=b"))
    os.rename(os.path.join(db, "other", "2.lzo"), os.path.join(landing, "dt=b", "2.lzo"))
    s.process_all_available()
    s.stop()
    rows = spark.read.schema("path string, batch_id int, dt string").parquet(os.path.join(db, "t")).collect()
    assert sorted((r["path"], r["batch_id"], r["dt"]) for r in rows) == [("new", 1, "a"), ("old", 2, "b")]
    assert [r["bad_value"] for r in spark.read.parquet(os.path.join(db, "q")).collect()] == ["x"]


def test_typed_tables_keep_their_types_and_rows(spark, db):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = ("id int, seen timestamp, local timestamp_ntz, info struct<UserId:bigint,IntegerPart:int>, tags array<float>, "
              "attrs map<string,struct<A:int>>, code varchar(4), day date")
    at = datetime(2026, 1, 2, 3, 4, 5)
    rows = [(1, at, at, (7, 1), [1.5, None], {"k": (1,), "j": None}, "ab", at.date()), (2, None, None, None, None, None, None, None)] * 2
    spark.sql(f"CREATE TABLE kept.typed ({schema.replace('info struct', 'info STRUCT')}) USING parquet PARTITIONED BY (day)")
    spark.createDataFrame(rows, schema.replace("varchar(4)", "string")).write.insertInto("kept.typed")
    r = M.migrate_table(spark, os.path.join(db, "out"), "kept", "typed")
    assert r.matches and r.target_rows == 4
    source, copy = table_definition(spark, "kept.typed"), table_definition(spark, "kept.typed_snappy")
    assert [(c.name, c.type_text) for c in copy.columns] == [(c.name, c.type_text) for c in source.columns]
    assert spark.table("kept.typed_snappy").schema == spark.table("kept.typed").schema
    assert sorted(map(str, spark.table("kept.typed_snappy").collect())) == sorted(map(str, spark.table("kept.typed").collect()))


def test_file_job_takes_any_column_name_and_rejects_a_malformed_partition(spark, db):
    names = ["line", "path", "value", "part_values", "raw_hash", "typed_hash"]
    cols = [ColumnDef(n, "string") for n in names] + [ColumnDef("year", "int", None, True)]
    src = os.path.join(db, "src")
    _write_lzo(spark, os.path.join(src, "year=2025"), "p.lzo", ["a,b,c,d,e,f"])
    register_text_table(spark, "kept.names", src, cols, delimiter=",")
    r = M.migrate_lzo_files(spark, src, os.path.join(db, "out"), "kept", "names", require_lossless_text=True, partitions=3)
    assert r.matches and tuple(spark.table("kept.names_snappy").first()) == ("a", "b", "c", "d", "e", "f", 2025)
    spark.sql("DROP TABLE kept.names_snappy")
    _write_lzo(spark, os.path.join(src, "year=2025x"), "p.lzo", ["a,b,c,d,e,f"])
    with pytest.raises(Exception, match="malformed value for column year"):
        M.migrate_lzo_files(spark, src, os.path.join(db, "out2"), "kept", "names")
    assert not spark.catalog.tableExists("kept.names_snappy") and not os.path.exists(os.path.join(db, "out2", "names_snappy"))


def test_typed_map_keys_never_stop_a_scan(spark, db):
    src = os.path.join(db, "maps")
    _write_lzo(spark, src, "p.lzo", ["1,x\x03a\x021\x03b\x0201\x03c\x022\x03d", "2,\\N", "3,y\x03a"])
    register_text_table(spark, "kept.maps", src, [ColumnDef("id", "int"), ColumnDef("m", "map<int,string>")], delimiter=",")
    rows = {r["id"]: r["m"] for r in scan_table(spark, "kept.maps").collect()}
    assert rows == {1: {1: "c", 2: "d"}, 2: None, 3: {}}


def test_bucketed_copy_keeps_its_buckets(spark, db):
    src = os.path.join(db, "buckets")
    _write_lzo(spark, src, "p.lzo", [f"{i},v{i % 3}" for i in range(40)])
    register_text_table(spark, "kept.b", src, [ColumnDef("id", "int"), ColumnDef("v", "string")], delimiter=",", bucket_cols=["id"], num_buckets=8)
    M.migrate_table(spark, os.path.join(db, "out"), "kept", "b")
    d = table_definition(spark, "kept.b_snappy")
    assert (d.bucket_cols, d.num_buckets) == (["id"], 8)
    grouped = spark.table("kept.b_snappy").groupBy("id").agg(F.count("*").alias("n"))
    assert grouped.count() == 40 and "Exchange hashpartitioning(id" not in grouped._jdf.queryExecution().executedPlan().toString()
