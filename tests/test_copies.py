"""Bulk runs over a small made-up warehouse, and what can be done with the copies afterwards."""

import os
import tempfile

import pytest
from tablehop.plans.quarantine import set_malformed_lines_aside

TABLES = [("c1", "flat"), ("c1", "parted"), ("c1", "none"), ("c2", "flat")]


def test_accepted_lines_are_written_without_the_rejected_ones(spark, sf001, tmp_path):
    problems = set_malformed_lines_aside(spark, sf001, str(tmp_path))
    bad = problems.select("table_id", "line_id").distinct().groupBy("table_id").count().collect()
    assert bad
    from tablehop.plans.reports import typed_lines
    from tablehop.sources.export import WarehouseExport

    export = WarehouseExport(spark, sf001)
    names = {r["table_id"]: f"{r['db_name']}.{r['table_name']}" for r in export.layout.collect()}
    nested = export.layout.where("has_nested and kind = 'lzo'").first()
    written = spark.read.parquet(f"{tmp_path}/{names[nested['table_id']]}")
    assert written.count() > 0 and {"array", "map"} & {f.dataType.typeName() for f in written.schema}
    for r in bad[:2]:
        name = names[r["table_id"]]
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == typed_lines(export, name, "lenient").count() - r["count"]
