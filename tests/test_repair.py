from types import SimpleNamespace

from tablehop.plans.quarantine import write_typed_tables
from tablehop.plans.repair import repaired_fields

NAMES, TYPES = ["id", "name", "mail", "note", "amount"], ["int", "string", "varchar(20)", "string", "double"]
# Made-up rows of two tables with the same columns; the second has its own delimiter.
INTACT = [f"{i},{first} {last},{first.lower()}@example.org,{note},{i}.5" for i, (first, last, note) in enumerate(
    [("Ann", "Lee", "called twice about it"), ("Bob", "Ray", ""), ("Cleo", "Fox", "no answer"), ("Dan", "Orr", "will write"),
     ("Eve", "Poe", "asked for a new date")] * 6)]


def _rows(spark, lines, delimiter=",", table=1):
    rows = [(1000 * table + i, table, line.split(delimiter), len(NAMES), delimiter, NAMES, TYPES) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, table_id long, fields array<string>, n_columns int, delimiter string, "
                                       "data_names array<string>, data_types array<string>")


def test_cut_values_return_to_their_column(spark):
    broken = ["7,Ann,Lee,ann@example.org,no answer,1.5", "8,Bob Ray,bob@example.org,called twice,about it,2.5",
              "9,Cleo Fox,cleo@example.org,called,twice,about it,3.5", "10,Dan Orr,dan@example.org,\\N,4,5", "11,a,b,c,d,e,f,g"]
    other = [line.replace(",", "::") for line in INTACT] + ["7::Eve::Poe::eve@example.org::::1.5"]
    rows = _rows(spark, INTACT + broken + ["12,short"]).unionByName(_rows(spark, other, "::", 2))
    got = {r["line_id"]: r for r in repaired_fields(rows, TYPES).collect()}
    first = 1000 + len(INTACT)
    assert {i: (r["col_name"], r["value"]) for i, r in got.items() if i != first + 3} == {
        first: ("name", "Ann,Lee"), first + 1: ("note", "called twice,about it"), first + 2: ("note", "called,twice,about it"),
        2000 + len(INTACT): ("name", "Eve::Poe")}
    for i, line in enumerate(broken[:4]):
        fields = got[first + i]["fields"]
        assert len(fields) == len(NAMES) and ",".join(fields) == line
    assert first + 4 not in got  # its last field is no number, whatever is joined


def test_without_broken_lines_there_is_no_repair(spark):
    assert repaired_fields(_rows(spark, INTACT), TYPES).collect() == []


def test_lines_are_typed_by_their_delimiter_or_their_repaired_fields(spark, tmp_path):
    columns = {"data_names": ["id", "v"], "data_types": ["int", "string"], "key_names": ["k"], "key_types": ["string"]}
    tables = [dict(columns, table_id=i, db_name="d", table_name=f"t{i}", kind="lzo", delimiter=d) for i, d in ((1, ","), (2, "::"))]
    layout = spark.createDataFrame(tables, "table_id long, db_name string, table_name string, kind string, delimiter string, data_names array<string>, "
                                           "data_types array<string>, key_names array<string>, key_types array<string>")
    export = SimpleNamespace(spark=spark, layout=layout, delimiters=lambda: [",", "::"])
    lines = spark.createDataFrame([(1, "1,a", None, ["x"]), (1, "2,b,c", ["2", "b,c"], ["x"]), (2, "3::d,e", None, [None])],
                                  "table_id long, line string, repaired array<string>, part_values array<string>")

    def written(rows, name):
        write_typed_tables(export, rows, str(tmp_path / name))
        return [sorted(map(tuple, spark.read.parquet(str(tmp_path / name / t)).collect())) for t in ("d.t1", "d.t2")]

    assert written(lines, "repaired") == [[(1, "a", "x"), (2, "b,c", "x")], [(3, "d,e", None)]]
    assert written(lines.drop("repaired"), "plain") == [[(1, "a", "x"), (2, "b", "x")], [(3, "d,e", None)]]
