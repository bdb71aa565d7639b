import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef
from tablehop.operators.checksum import CopyMismatchError
from tablehop.operators.typing import NestedColumnError
from tablehop.plans import migrate as M
from tablehop.sources.catalog import register_text_table, scan_table, table_definition
from tablehop.sources.lzo import LZOP_CODEC, NoInputFilesError, scan_lzo_text


def _write_lzo(spark, directory, name, lines):
    """Write ``lines`` as one LZO text file ``directory/name``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    df.coalesce(1).orderBy("i").select("value").write.option("compression", LZOP_CODEC).text(tmp + "/out")
    part = [f for f in os.listdir(tmp + "/out") if f.startswith("part-") and f.endswith(".lzo")][0]
    os.makedirs(directory, exist_ok=True)
    os.rename(os.path.join(tmp, "out", part), os.path.join(directory, name))


@pytest.fixture()
def warehouse(spark):
    """A made-up warehouse: one flat and one partitioned LZO table, with sidecars and markers."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flat = os.path.join(root, "wh", "db1.db", "order")
    _write_lzo(spark, flat, "part-0.lzo", ["1,a,2026-01-01,1.5", "2,,2026-01-02,\\N", "", "2,,2026-01-02,\\N"])
    _write_lzo(spark, flat, "part-1.lzo", ["3,c,2026-01-03,10000000.0"])
    open(os.path.join(flat, "part-1.lzo.index"), "wb").write(b"\x00" * 8)
    open(os.path.join(flat, "_SUCCESS"), "w").close()
    open(os.path.join(flat, "notes.txt"), "w").write("not data\n")
    parted = os.path.join(root, "wh", "db1.db", "events")
    _write_lzo(spark, os.path.join(parted, "dt=2026-01-01", "region=a%2Fb"), "p.lzo", ["10|x", "11|y"])
    _write_lzo(spark, os.path.join(parted, "dt=__HIVE_DEFAULT_PARTITION__", "region=n"), "p.lzo", ["12|z"])
    _write_lzo(spark, os.path.join(parted, "dt=2026-01-02", "region=s"), "p.lzo", ["13|w"])
    spark.sql("DROP DATABASE IF EXISTS db1 CASCADE")
    spark.sql("CREATE DATABASE db1")
    register_text_table(spark, "db1.order", flat,
                        [ColumnDef("order", "int", "order number"), ColumnDef("checksum", "varchar(3)"),
                         ColumnDef("placed", "date"), ColumnDef("total", "double")],
                        delimiter=",", comment="made-up table")
    register_text_table(spark, "db1.events", parted,
                        [ColumnDef("id", "bigint"), ColumnDef("v", "string"),
                         ColumnDef("dt", "string", "load date", True), ColumnDef("region", "string", None, True)],
                        delimiter="|",
                        partitions=[(["2026-01-01", "a/b"], os.path.join(parted, "dt=2026-01-01", "region=a%2Fb")),
                                    ([None, "n"], os.path.join(parted, "dt=__HIVE_DEFAULT_PARTITION__", "region=n"))])
    yield root
    spark.sql("DROP DATABASE IF EXISTS db1 CASCADE")


def test_scan_reads_only_lzo_files_with_partition_values(spark, warehouse):
    flat = os.path.join(warehouse, "wh", "db1.db", "order")
    lines = scan_lzo_text(spark, flat)
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        ["1,a,2026-01-01,1.5", "2,,2026-01-02,\\N", "", "2,,2026-01-02,\\N", "3,c,2026-01-03,10000000.0"])
    parted = scan_lzo_text(spark, os.path.join(warehouse, "wh", "db1.db", "events"), ["dt", "region"])
    assert sorted((r["line"], tuple(r["part_values"])) for r in parted.collect()) == [
        ("10|x", ("2026-01-01", "a/b")), ("11|y", ("2026-01-01", "a/b")), ("12|z", (None, "n")), ("13|w", ("2026-01-02", "s"))]
    with pytest.raises(NoInputFilesError):
        scan_lzo_text(spark, os.path.join(warehouse, "nothing-here"))


def test_scan_table_reads_registered_partitions_only(spark, warehouse):
    rows = scan_table(spark, "db1.events").collect()
    assert sorted((r["id"], r["dt"], r["region"]) for r in rows) == [(10, "2026-01-01", "a/b"), (11, "2026-01-01", "a/b"), (12, None, "n")]
    flat = scan_table(spark, "db1.order")
    assert flat.count() == 5 and flat.where(F.col("checksum") == "").count() == 2


def test_table_job_copies_keywords_and_refuses_a_rerun(spark, warehouse):
    dest = os.path.join(warehouse, "out", "o'brien") + "/"
    r = M.migrate_table(spark, dest, "db1", "order")
    assert r.matches and r.location == os.path.join(warehouse, "out", "o'brien", "order_snappy")
    copy = spark.table("db1.order_snappy")
    assert copy.columns == ["order", "checksum", "placed", "total"] and copy.count() == 5
    d = table_definition(spark, "db1.order_snappy")
    assert d.comment == "made-up table" and d.columns[0].comment == "order number"
    assert d.columns[1].type_text == "varchar(3)"
    files_before = sorted(os.listdir(r.location))
    with pytest.raises(M.TargetExistsError):
        M.migrate_table(spark, dest, "db1", "order")
    assert sorted(os.listdir(r.location)) == files_before and spark.table("db1.order_snappy").count() == 5


def test_file_job_partitioned_copy_registers_every_directory(spark, warehouse):
    loc = os.path.join(warehouse, "wh", "db1.db", "events")
    r = M.migrate_lzo_files(spark, loc + "/", os.path.join(warehouse, "out"), "db1", "events", "|")
    assert r.files_read == 3 and r.source_rows == 4 and r.matches
    parts = {(x["dt"], x["region"]): x["n"] for x in
             spark.table("db1.events_snappy").groupBy("dt", "region").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert parts == {("2026-01-01", "a/b"): 2, (None, "n"): 1, ("2026-01-02", "s"): 1}


def test_mismatch_rolls_back_only_what_the_run_made(spark, warehouse):
    dest = os.path.join(warehouse, "out2")

    def damage(staging):
        f = sorted(spark.table(staging).inputFiles())[0]
        os.remove(f.replace("file://", "").replace("file:", ""))

    with pytest.raises(CopyMismatchError):
        M.migrate_table(spark, dest, "db1", "order", after_write=damage)
    assert not spark.catalog.tableExists("db1.order_snappy")
    assert not os.path.exists(os.path.join(dest, "order_snappy"))
    assert scan_table(spark, "db1.order").count() == 5
    assert [t.name for t in spark.catalog.listTables("db1") if "staging" in t.name] == []


def test_lossless_check_rolls_back_rerendered_numbers(spark, warehouse):
    loc = os.path.join(warehouse, "wh", "db1.db", "order")
    with pytest.raises(M.LosslessCheckError):
        M.migrate_lzo_files(spark, loc, os.path.join(warehouse, "out3"), "db1", "order", require_lossless_text=True)
    assert not os.path.exists(os.path.join(warehouse, "out3", "order_snappy"))
    r = M.migrate_lzo_files(spark, loc, os.path.join(warehouse, "out3"), "db1", "order")
    assert r.source_rows == 5


def test_file_job_rejects_nested_schema_before_reading(spark, warehouse):
    spark.sql("DROP TABLE IF EXISTS db1.tags")
    register_text_table(spark, "db1.tags", os.path.join(warehouse, "missing"),
                        [ColumnDef("id", "int"), ColumnDef("t", "array<string>")])
    with pytest.raises(NestedColumnError):
        M.migrate_lzo_files(spark, os.path.join(warehouse, "missing"), os.path.join(warehouse, "out4"), "db1", "tags")
    assert not os.path.exists(os.path.join(warehouse, "out4"))


def test_rebalanced_partitioned_copy_verifies(spark, warehouse):
    r = M.migrate_table(spark, os.path.join(warehouse, "out5"), "db1", "events", rebalance=True)
    assert r.matches and r.target_rows == 3
    keys = sorted((x["dt"], x["region"]) for x in spark.table("db1.events_snappy").select("dt", "region").distinct().collect()
                  if x["dt"] is not None)
    assert keys == [("2026-01-01", "a/b")]


def test_migrate_with_rollback_dispatches_both_jobs(spark, warehouse):
    r = M.migrate_with_rollback(spark, "table", dest=os.path.join(warehouse, "out6"), db="db1", table="order")
    assert r.matches
    with pytest.raises(ValueError):
        M.migrate_with_rollback(spark, "other")


def test_lines_of_one_large_file_are_typed_by_several_tasks(spark, warehouse):
    source = os.path.join(warehouse, "big")
    _write_lzo(spark, source, "p.lzo", [f"{i},v{i}" for i in range(5000)])
    register_text_table(spark, "db1.big", source, [ColumnDef("id", "int"), ColumnDef("v", "string")], delimiter=",")
    r = M.migrate_lzo_files(spark, source, os.path.join(warehouse, "out7"), "db1", "big", partitions=4)
    assert r.files_read == 1 and r.matches and len(spark.table("db1.big_snappy").inputFiles()) == 4  # each task writes one file


def test_files_read_per_table(spark, warehouse):
    from tablehop.sources.lzo import scan_lzo_tables

    base = os.path.join(warehouse, "wh", "db1.db")
    lines, files = scan_lzo_tables(spark, [(1, os.path.join(base, "order"), []),
                                           (2, os.path.join(base, "events"), ["dt", "region"]),
                                           (3, os.path.join(base, "absent"), [])])
    assert files == {1: 2, 2: 3, 3: 0}
    assert {r["table_id"]: r["count"] for r in lines.groupBy("table_id").count().collect()} == {1: 5, 2: 4}


def test_many_files_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"part-{i}.lzo").touch()
    context, setting = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    context.setJobGroup("listing", "listing")
    try:
        assert len(scan_lzo_text(spark, str(tmp_path)).inputFiles()) == 60
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism
    assert spark.conf.get(setting) == before
