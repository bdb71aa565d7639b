from hypothesis import given, settings
from hypothesis import strategies as st

from tablehop.functions.murmur import murmur31, murmur31_array, murmur31_py

# Known values of the legacy 31-bit string hash.
VECTORS = {
    "": 377927480,
    "a": 1454233463,
    "ab": 1952917200,
    "abc": 112296173,
    "1,alice,10.5": 1289128348,
    "héllo": 1530185394,
    "\U0001F600": 505616009,
}


def test_vectors_numpy_and_python():
    got = murmur31_array(list(VECTORS))
    assert list(got) == list(VECTORS.values())
    assert [murmur31_py(s) for s in VECTORS] == list(VECTORS.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=30))
def test_vectorised_matches_scalar(strings):
    assert list(murmur31_array(strings)) == [murmur31_py(s) for s in strings]


def test_udf_in_spark_keeps_nulls(spark):
    df = spark.createDataFrame([(k,) for k in VECTORS] + [(None,)], "s string")
    rows = df.select("s", murmur31("s").alias("h")).collect()
    got = {r["s"]: r["h"] for r in rows}
    assert got[None] is None
    assert {k: got[k] for k in VECTORS} == VECTORS
