import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from tablehop.plans import reports as R
from tablehop.plans.oracle import ORACLE_SQL

REPORTS = {"preview_table": "preview_table_query", "scan_table": "table_rows",
           "apply_table_schema_lenient": "apply_table_schema_lenient_query",
           "apply_table_schema": "apply_table_schema_query"}
EXPORT_TABLES = ("hive_tables", "hive_columns", "hive_partitions", "storage_files", "text_lines", "migration_requests")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


LIBRARY_REPORTS = sorted(n for n in ORACLE_SQL if hasattr(R, REPORTS.get(n, n)) or n == "scan_table")


@pytest.mark.parametrize("name", LIBRARY_REPORTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_check_sql(spark, data_dir, name, folder):
    sf_dir = os.path.join(data_dir, folder)
    if folder == "odd" and "murmur31" in ORACLE_SQL[name]:
        pytest.skip("the SQL form of the hash is slow; it is checked on sf0.001")
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} data")
    if name == "scan_table":
        df = R.table_rows(spark, sf_dir, "weblogs.app_events")
    else:
        df = getattr(R, REPORTS.get(name, name))(spark, sf_dir)
    cols, want = _duck(sf_dir, ORACLE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want)
