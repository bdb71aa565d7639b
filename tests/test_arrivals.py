"""Announcements of complete partitions, from a small made-up listing and from a whole export."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablehop.sources.export import WarehouseExport
from tablehop.streaming.arrivals import announce_complete_partitions

LISTING = "file_id long, table_id long, path string, size_bytes long, modified_at timestamp_ntz"
LAYOUT = "table_id long, db_name string, table_name string, location string, key_names array<string>, n_keys int"
START = datetime(2026, 3, 1)


def announced(spark, folder, layout, deliveries, restart_after):
    """Deliver listings one by one, restarting the stream after the given ones; the rows after each."""
    schema, seen = deliveries[0].schema, []

    def start():
        listing = spark.readStream.schema(schema).parquet(f"{folder}/listing")
        return announce_complete_partitions(listing, layout, f"{folder}/out", f"{folder}/checkpoint")

    deliveries[0].limit(0).write.parquet(f"{folder}/listing")
    query = start()
    for i, rows in enumerate(deliveries):
        rows.write.mode("append").parquet(f"{folder}/listing")
        query.processAllAvailable()
        seen.append(sorted(tuple(map(str, r)) for r in spark.read.parquet(f"{folder}/out").collect()) if i else None)
        if i in restart_after:
            query.stop()
            query = start()
    query.stop()
    return seen


@pytest.mark.parametrize("restart_after", [(), (0, 1, 2, 3)])
def test_late_files_reopen_a_partition(spark, tmp_path, restart_after):
    layout = spark.createDataFrame([(1, "d", "t", "/w/t", ["k"], 1), (2, "d", "flat", "/w/flat", [], 0)], LAYOUT)

    def listing(*files):
        return spark.createDataFrame([(i, t, p, 10, START + timedelta(days=d)) for i, (t, p, d) in enumerate(files)], LISTING)

    a, b, null = "/w/t/k=a%2Fb/1.lzo", "/w/t/k=b/1.lzo", "/w/t/k=__HIVE_DEFAULT_PARTITION__/1.lzo"
    seen = announced(spark, str(tmp_path), layout, [
        listing((1, a, 1), (1, a, 0), (1, "/w/t/k=a%2Fb/1.lzo.index", 2)),
        listing((1, a, 2), (1, b, 2)),                        # as late as the clock, which is not too late
        listing((2, "/w/flat/1.lzo", 4)),                     # another table's file moves the clock: both are due
        listing((1, a, 4), (1, null, 4), (1, null, 6)),       # exactly when it was complete: opens again
        listing((1, b, 7.5), (2, "/w/flat/2.lzo", 7.5)),
    ], restart_after)

    def row(value, revision, day, n):
        return ("d", "t", str([value]), str(revision), str(START + timedelta(days=day)), str(n), str(10 * n))

    first = sorted([row("a/b", 1, 4, 3), row("b", 1, 4, 1)])
    assert seen[1] == []
    assert seen[2] == first
    assert seen[3] == sorted([*first, row("a/b", 2, 6, 4), row(None, 1, 6, 1)])
    assert seen[4] == seen[3]


def test_whole_listing_agrees_with_a_plain_loop(spark, sf001, tmp_path):
    export = WarehouseExport(spark, sf001)
    start, end = export.files.agg(F.min("modified_at"), F.max("modified_at")).first()
    step = (end - start) / 3
    cuts = [start, start + step, start + 2 * step, end + timedelta(seconds=1)]
    deliveries = [export.files.where(F.col("modified_at").between(lo, hi) & (F.col("modified_at") < hi)) for lo, hi in zip(cuts, cuts[1:])]
    lzo = export.layout.where("kind = 'lzo'")
    got = announced(spark, str(tmp_path), lzo, deliveries, (1,))[-1]

    names = {r["table_id"]: (r["db_name"], r["table_name"]) for r in lzo.where("n_keys > 0").collect()}
    arrivals = {}
    for f in export.file_job_files().collect():
        if f["table_id"] in names:
            arrivals.setdefault((*names[f["table_id"]], str(f["part_values"])), []).append((f["modified_at"], f["size_bytes"]))
    want = []
    for key, files in arrivals.items():
        files.sort()
        revision = 0
        for i, (at, _) in enumerate(files):
            due = at + timedelta(days=2)
            if due <= (files[i + 1][0] if i + 1 < len(files) else end):
                revision += 1
                want.append((*key, str(revision), str(due), str(i + 1), str(sum(s for _, s in files[:i + 1]))))
    assert want and got == sorted(want)
