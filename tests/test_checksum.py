from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablehop.operators.checksum import CopyMismatchError, diff_copies, row_checksum, table_checksum, verify_copy


def _sums(df):
    m, x = table_checksum(df, "murmur31").first(), table_checksum(df, "xxh64").first()
    return (m["row_count"], m["hash_sum"]), (x["row_count"], x["hash_sum"])


@pytest.mark.parametrize("src,dst,murmur_same,xxh_same", [
    ([(None, "a")], [("a", None)], True, False),
    ([("a,b", "c")], [("a", "b,c")], True, False),
    ([(None, None)], [("", None)], True, False),
    ([("a", "b"), ("c", "d")], [("c", "d"), ("a", "b")], True, True),
    ([("a", "b"), ("c", "d")], [("a", "b")], False, False),
    ([("a", "b")], [("a", "b"), ("a", "b")], False, False),
    ([("a", "b")], [("a", "x")], False, False),
])
def test_blind_spots_of_the_legacy_checksum(spark, src, dst, murmur_same, xxh_same):
    s = spark.createDataFrame(src, "a string, b string")
    d = spark.createDataFrame(dst, "a string, b string")
    (ms, xs), (md, xd) = _sums(s), _sums(d)
    assert (ms == md) is murmur_same
    assert (xs == xd) is xxh_same


def test_xxh64_ignores_partitioning_and_map_entry_order(spark):
    df = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").cast("string").alias("v"))
    a = table_checksum(df.repartition(1)).first()
    b = table_checksum(df.repartition(13, "v").orderBy(F.rand(1))).first()
    assert a == b
    m1 = spark.sql("select map('k', 1, 'j', 2) as m")
    m2 = spark.sql("select map('j', 2, 'k', 1) as m")
    assert table_checksum(m1).first() == table_checksum(m2).first()


def test_empty_table_sums_to_zero(spark):
    df = spark.createDataFrame([], "a int")
    for algo in ("murmur31", "xxh64"):
        r = table_checksum(df, algo).first()
        assert r["row_count"] == 0 and r["hash_sum"] == 0


def test_checksum_column_never_replaces_a_source_column(spark):
    df = spark.createDataFrame([(1, "x")], "id int, checksum string")
    with pytest.raises(ValueError):
        row_checksum(df)
    assert row_checksum(df, name="row_hash").columns == ["id", "checksum", "row_hash"]


def test_verify_copy_raises_on_mismatch(spark):
    s = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    assert verify_copy(s, s.orderBy(F.desc("id")))["matches"]
    with pytest.raises(CopyMismatchError):
        verify_copy(s, s.limit(1))


def test_diff_matches_a_brute_force_count(spark):
    src = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, None)]
    dst = [(1, "a"), (2, None), (2, None), (3, "c"), (4, "d"), (None, None)]
    s = spark.createDataFrame(src, "id int, v string")
    d = spark.createDataFrame(dst, "id int, v string")
    got = {(r["side"], r["id"], r["v"], r["n"]) for r in diff_copies(s, d).collect()}
    cs, cd = Counter(src), Counter(dst)
    want = set()
    for row in set(cs) | set(cd):
        k = cs[row] - cd[row]
        if k:
            want.add(("missing" if k > 0 else "extra", row[0], row[1], abs(k)))
    assert got == want
