import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablehop.functions.text import normalize_null_fields, raw_row_string, split_literal, split_regex


def _split(spark, lines, delim):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r[0] for r in df.select(split_literal(F.col("line"), delim)).collect()]


def test_literal_split_keeps_empties_and_reads_pipe_literally(spark):
    got = _split(spark, ["a|b||", "|x", "", "no-delim", '"a|b"'], "|")
    assert got == [["a", "b", "", ""], ["", "x"], [""], ["no-delim"], ['"a', 'b"']]


def test_multi_char_delimiter_scans_without_overlap(spark):
    assert _split(spark, ["a:::b", "::", "a::b::"], "::") == [["a", ":b"], ["", ""], ["a", "b", ""]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="ab ,\\N\t", max_size=5), min_size=1, max_size=5), min_size=1, max_size=8),
       st.sampled_from([",", "\t", "|", "::", "\x01", ";"]))
def test_join_gives_back_the_line(spark, rows, delim):
    lines = [delim.join(r) for r in rows]
    fields = _split(spark, lines, delim)
    assert [delim.join(f) for f in fields] == lines


def _java_split(line, pattern):
    # Java String.split(regex): zero-width match at 0 gives no leading empty, trailing empties dropped
    if line == "":
        return [""]
    parts, pos = [], 0
    for m in re.finditer(pattern, line):
        if m.end() == 0:
            continue
        if m.start() == m.end() and m.start() >= len(line):
            continue
        parts.append(line[pos:m.start()])
        pos = m.end()
    if not parts:
        return [line]
    parts.append(line[pos:])
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_regex_split_matches_java_semantics(spark):
    cases = [("a,b,,", ","), (",,,", ","), ("", ","), ("abc", "|"), ("a|b", "\\|"), ("x::y::", "::"), ("plain", ";")]
    df = spark.createDataFrame(cases, "line string, pat string")
    for line, pat in cases:
        row = df.where((F.col("line") == line) & (F.col("pat") == pat)).select(split_regex(F.col("line"), pat)).first()
        assert row[0] == _java_split(line, pat), (line, pat)


def test_null_markers_become_null_in_place(spark):
    df = spark.createDataFrame([(["1", "", "\\N", " \\N", "NULL", "\\n"],)], "f array<string>")
    assert df.select(normalize_null_fields(F.col("f"))).first()[0] == ["1", None, None, " \\N", "NULL", "\\n"]


def test_raw_row_string_drops_markers_and_rejoins_with_commas(spark):
    df = spark.createDataFrame([(["a", "", "\\N", "b"],), ([""],)], "f array<string>")
    assert [r[0] for r in df.select(raw_row_string(F.col("f"))).collect()] == ["a,b", ""]


def test_split_fields_and_configurable_null_markers(spark):
    from tablehop.functions.text import normalize_nulls, split_fields

    df = spark.createDataFrame([("a|b||NULL",)], "line string")
    assert df.select(split_fields(F.col("line"), "|")).first()[0] == ["a", "b", "", "NULL"]
    assert df.select(split_fields(F.col("line"), "\\|", regex=True)).first()[0] == ["a", "b", "", "NULL"]
    got = df.select(normalize_nulls(split_fields(F.col("line"), "|"), ["NULL"])).first()[0]
    assert got == ["a", "b", "", None]
