from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tablehop.llm import url_filters

DAY = datetime(2026, 1, 1)
CAPTURES = "page_id long, url string, fetched_at timestamp, host string, domain string"
CHANGES = "list string, domain string, changed_at timestamp, active boolean, note string"


def test_hosts_and_domains(spark):
    urls = {"http://User:pw@WWW.Example.com:80/a?b#c": "www.example.com", "https://example.com.": "example.com", "no url": None,
            "": None, None: None, "http://": None, "ftp://a.b/c@d": "a.b", "http://x?y@z": "x",
            "http://u@[2001:DB8::1]:80/a": "[2001:db8::1]", "http://[::1": None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filters.host_of(F.col("url")).alias("h")).collect()
    assert {r["url"]: r["h"] for r in rows} == urls
    assert spark.range(1).select(url_filters.domains_of(F.lit("a.b.com"))).first()[0] == ["a.b.com", "b.com", "com"]


def test_verdicts_equal_a_replay_of_the_list(spark):
    # made-up hosts and list entries, with repeated and contradicting changes
    rng = np.random.default_rng(4)
    domains = ["a.com", "b.a.com", "c.b.a.com", "d.org", "org", "e.net"]
    changes = [(f"list{rng.integers(2)}", str(rng.choice(domains)), DAY + timedelta(days=int(rng.integers(30))), bool(rng.integers(2))) for _ in range(60)]
    captures = [(i, f"http://{rng.choice(['x.', ''])}{rng.choice(domains)}/p{i}", DAY + timedelta(days=int(rng.integers(-2, 33)))) for i in range(300)]
    captures += [(300, None, DAY), (301, "http://a.com/", None), (302, "http://a.com/", DAY), (302, "http://a.com/", DAY)]

    def active_lists(host, at):
        found = set()
        for name, domain in {c[:2] for c in changes}:
            if at and host and (host == domain or host.endswith("." + domain)):
                past = [(c[2], c[3]) for c in changes if c[:2] == (name, domain) and c[2] <= at]
                if past and max(past)[1]:
                    found.add(name)
        return sorted(found)

    frame = spark.createDataFrame([(*c, "x", "y") for c in captures], CAPTURES)
    listed = spark.createDataFrame([(*c, "n") for c in changes] + [(None, "a.com", DAY, True, ""), ("list0", "a.com", None, True, "")], CHANGES)
    got = url_filters.filter_captures(frame, listed).collect()
    assert len(got) == len(captures)
    for r in got:
        host = (r["capture"]["url"] or "").removeprefix("http://").split("/")[0]
        assert r["lists"] == active_lists(host, r["capture"]["fetched_at"]) and r["blocked"] == bool(r["lists"])
    assert 20 < sum(r["blocked"] for r in got) < 280


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.com", DAY, "", "")], CAPTURES)
    none = spark.createDataFrame([], CHANGES)
    assert url_filters.filter_captures(captures, none).first()["blocked"] is False
    assert url_filters.filter_captures(captures.limit(0), none).collect() == []


def test_captures_below_one_domain_are_spread(spark):
    # made-up captures: all below com, most of one host
    n = 20_000
    url = F.when(F.col("id") % 4 == 0, F.concat(F.lit("http://h"), "id", F.lit(".com/"))).otherwise("http://big.com/")
    captures = spark.range(n).select(F.col("id").alias("page_id"), url.alias("url"), F.timestamp_add("SECOND", "id", F.lit(DAY)).alias("fetched_at"))
    changes = spark.createDataFrame([("l", "com", DAY + timedelta(seconds=n // 2), True, "")], CHANGES)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        judged = url_filters.filter_captures(captures, changes)
        assert judged.where("blocked").count() == n // 2
        groups = captures.select(F.pmod(F.xxhash64(url_filters.host_of(F.col("url")), "fetched_at"), F.lit(url_filters.SPREAD)).alias("g"))
        assert max(r["count"] for r in groups.groupBy("g").count().collect()) < 2 * n / url_filters.SPREAD
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
