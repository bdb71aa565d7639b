import pytest
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef, spark_type
from tablehop.functions.murmur import murmur31
from tablehop.operators.checksum import raw_text_checksum, row_string, table_checksum
from tablehop.operators.typing import NestedColumnError, quarantine_lines, type_lines

F1 = [ColumnDef("id", "int"), ColumnDef("big", "bigint"), ColumnDef("ratio", "float"),
      ColumnDef("amount", "double"), ColumnDef("name", "string")]
F1_LINES = ["1,10000000000,0.5,10.5,alice", "2,\\N,1.25,,bob", "3,-7,\\N,7.25,", "4,8", ""]
F1_SUMS = [851351589, 54030323, 190525468, 2139985501, 377927480]


def _lines(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id int, line string")


def test_basic_types_nulls_and_short_rows(spark):
    typed = type_lines(_lines(spark, F1_LINES), F1, ",", mode="strict", part_values=None, keep=["line_id"])
    rows = typed.orderBy("line_id").collect()
    assert rows[1]["big"] is None and rows[1]["amount"] is None and rows[1]["name"] == "bob"
    assert rows[3]["ratio"] is None and rows[4]["id"] is None
    cols = [c.name for c in F1]
    sums = [r[0] for r in typed.orderBy("line_id").select(murmur31(row_string(typed, cols))).collect()]
    assert sums == F1_SUMS
    assert table_checksum(typed.drop("line_id"), "murmur31").first()["hash_sum"] == 3613820361
    assert raw_text_checksum(_lines(spark, F1_LINES), ",").first()["hash_sum"] == 3613820361


def test_numbers_that_print_differently_after_parsing(spark):
    cols = [ColumnDef("id", "int"), ColumnDef("amount", "double")]
    lines = ["1,1.50", "007,2.5", "+5,3", "6,10000000.0"]
    typed = type_lines(_lines(spark, lines), cols, ",", part_values=None)
    assert table_checksum(typed, "murmur31").first()["hash_sum"] == 4954732424
    assert raw_text_checksum(_lines(spark, lines), ",").first()["hash_sum"] == 3149488374


@pytest.mark.parametrize("line,column", [("x,1.0", "id"), ("4.7,1.0", "id"), ("2147483648,1.0", "id"),
                                         ("1,abc", "amount"), ("1,2.0,extra", None)])
def test_strict_typing_fails_naming_the_column(spark, line, column):
    cols = [ColumnDef("id", "int"), ColumnDef("amount", "double")]
    typed = type_lines(_lines(spark, [line]), cols, ",", part_values=None)
    with pytest.raises(Exception) as err:
        typed.collect()
    msg = str(err.value)
    assert (f"column {column}" in msg) if column else ("too many fields" in msg)


def test_lenient_typing_nulls_bad_values_and_ignores_empty_extras(spark):
    cols = [ColumnDef("id", "int"), ColumnDef("amount", "double")]
    lines = ["x,1.0", "4.7,1.0", "2147483648,1.0", "1,abc", "1,2.0,extra", "1,2.0,,\\N", " 12 ,1e3"]
    typed = type_lines(_lines(spark, lines), cols, ",", mode="lenient", part_values=None, keep=["line_id"])
    got = [(r["id"], r["amount"]) for r in typed.orderBy("line_id").collect()]
    assert got == [(None, 1.0), (None, 1.0), (None, 1.0), (1, None), (1, 2.0), (1, 2.0), (12, 1000.0)]
    strict = type_lines(_lines(spark, ["1,2.0,,\\N"]), cols, ",", part_values=None)
    assert strict.collect()[0]["amount"] == 2.0


def test_other_types_keep_their_declared_types(spark):
    cols = [ColumnDef("t", "tinyint"), ColumnDef("s", "smallint"), ColumnDef("b", "boolean"),
            ColumnDef("d", "decimal(9,2)"), ColumnDef("dt", "date"), ColumnDef("ts", "timestamp"), ColumnDef("v", "string")]
    line = "1,2,true,12.30,2020-01-02,2020-01-02 03:04:05.12,ab"
    typed = type_lines(_lines(spark, [line]), cols, ",", part_values=None)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [spark_type(c.type_text) for c in cols]
    assert table_checksum(typed, "murmur31").first()["hash_sum"] == 146935027


def test_calendar_dates_booleans_and_varchar_limits(spark):
    cols = [ColumnDef("d", "date"), ColumnDef("b", "boolean"), ColumnDef("v", "varchar(3)")]
    lines = ["2026-02-30,TRUE,abc", "2026-02-28,yes,abcd", "2026-2-1,False,ab"]
    typed = type_lines(_lines(spark, lines), cols, ",", mode="lenient", part_values=None, keep=["line_id"])
    got = [(str(r["d"]) if r["d"] else None, r["b"], r["v"]) for r in typed.orderBy("line_id").collect()]
    assert got == [(None, True, "abc"), ("2026-02-28", None, None), (None, False, "ab")]
    serde = type_lines(_lines(spark, ["2026-01-01,true,abcd"]), cols, ",", mode="serde", part_values=None)
    assert serde.first()["v"] == "abc"


def test_file_job_rejects_collections_before_reading(spark):
    cols = [ColumnDef("id", "int"), ColumnDef("tags", "array<string>")]
    with pytest.raises(NestedColumnError):
        type_lines(_lines(spark, ["1,a"]), cols, ",", part_values=None)


def test_serde_reads_collections(spark):
    cols = [ColumnDef("id", "int"), ColumnDef("tags", "array<string>"), ColumnDef("attrs", "map<string,int>")]
    line = "1|a\x02b|k\x031\x02j\x03x\x02k\x032"
    typed = type_lines(_lines(spark, [line]), cols, "|", mode="serde", part_values=None)
    r = typed.first()
    assert r["tags"] == ["a", "b"] and r["attrs"] == {"k": 2, "j": None}


def test_quarantine_sets_aside_only_bad_lines(spark):
    cols = [ColumnDef("id", "int"), ColumnDef("amount", "double")]
    lines = ["1,1.0", "x,abc", "2,2.0,extra", "", "3"]
    accepted, rejected = quarantine_lines(_lines(spark, lines), cols, ",", part_values=None, keep=["line_id"])
    assert sorted(r["line_id"] for r in accepted.collect()) == [0, 3, 4]
    bad = sorted((r["line_id"], r["col_name"], r["reason"], r["bad_value"]) for r in rejected.collect())
    assert bad == [(1, "amount", "malformed_value", "abc"), (1, "id", "malformed_value", "x"),
                   (2, None, "too_many_fields", "extra")]
