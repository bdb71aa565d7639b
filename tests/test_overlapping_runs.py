"""Of two migrations of one table that overlap, one publishes its copy and the other is refused."""

import os
import tempfile

import pytest

from tablehop.functions.hive_types import ColumnDef
from tablehop.plans import migrate as M
from tablehop.sources.catalog import register_text_table
from tests.test_migrate import _write_lzo

LINES = ["1,a", "2,b", "3,c", "4,d", "5,e"]


@pytest.fixture()
def source(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_lzo(spark, os.path.join(root, "src"), "p.lzo", LINES)
    spark.sql("DROP DATABASE IF EXISTS overlap CASCADE")
    spark.sql("CREATE DATABASE overlap")
    register_text_table(spark, "overlap.t", os.path.join(root, "src"), [ColumnDef("id", "int"), ColumnDef("v", "string")], delimiter=",")
    yield root
    spark.sql("DROP DATABASE IF EXISTS overlap CASCADE")


def _job(spark, root, kind, **options):
    if kind == "table":
        return M.migrate_table(spark, os.path.join(root, "out"), "overlap", "t", **options)
    return M.migrate_lzo_files(spark, os.path.join(root, "src"), os.path.join(root, "out"), "overlap", "t", ",", **options)


def _published(spark, root):
    assert sorted(tuple(r) for r in spark.table("overlap.t_snappy").collect()) == [(i, v) for i, v in zip(range(1, 6), "abcde")]
    assert [t.name for t in spark.catalog.listTables("overlap") if "staging" in t.name] == []
    assert not [f for f in os.listdir(os.path.join(root, "out", "t_snappy")) if "_claimed" in f]


@pytest.mark.parametrize("kind", ["table", "files"])
def test_a_run_that_finishes_between_check_and_write_keeps_its_copy(spark, source, monkeypatch, kind):
    real, other = M._publish, []

    def publish(*args, **options):  # the first run has checked its target and written nothing yet
        monkeypatch.setattr(M, "_publish", real)
        other.append(_job(spark, source, kind))
        return real(*args, **options)

    monkeypatch.setattr(M, "_publish", publish)
    with pytest.raises(M.TargetExistsError):
        _job(spark, source, kind)
    assert other[0].matches
    _published(spark, source)


def test_a_run_that_starts_during_a_write_is_refused(spark, source, monkeypatch):
    real = M.refuse_existing_target

    def second(staging):
        monkeypatch.setattr(M, "refuse_existing_target", lambda *a: None)  # as if it had checked before the first run began
        with pytest.raises(M.TargetExistsError):
            _job(spark, source, "table")
        monkeypatch.setattr(M, "refuse_existing_target", real)

    assert _job(spark, source, "table", after_write=second).matches
    _published(spark, source)


def test_a_dropped_table_leaves_its_files_to_their_owner(spark, source):
    _job(spark, source, "table")
    spark.sql("DROP TABLE overlap.t_snappy")  # the files of an external table stay
    files = sorted(os.listdir(os.path.join(source, "out", "t_snappy")))
    with pytest.raises(M.TargetExistsError):
        M.claim_path(spark, os.path.join(source, "out", "t_snappy"), "late")
    assert sorted(os.listdir(os.path.join(source, "out", "t_snappy"))) == files
