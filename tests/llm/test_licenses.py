import pytest
from pyspark.sql import functions as F

from tablehop.llm import licenses


@pytest.mark.parametrize(("a", "b", "same"), [
    ("Released under the MIT License.", "licensed under  the MIT LICENCE", True),
    ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, v3", False),
    ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v 3", True),
    ("Copyright (c) 2020 Someone\n" + licenses.MIT, licenses.MIT.lower().replace("\n", " "), True),
    ("© 2021 X\nText", "text", True),
    ("Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", False),
])
def test_canonical_forms(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(*[licenses.canonical(F.col(c)) for c in "ab"]).first()
    assert (row[0] == row[1]) is same


def test_entire_texts_and_lines_are_looked_up(spark):
    rows = [(1, "Copyright 2020 A\n\n" + licenses.MIT), (2, "Intro.\nReleased under the MIT License.\r\nLicensed under CC BY 4.0.\nEnd"),
            (3, "We released it under the MIT License, more or less."), (4, None), (5, ""), (None, "Released under the MIT License."),
            (6, "x " * 20_000), (2, "other"), (5, ""), (7, "Copyright 1999")]
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "doc_id long, text string, license string, digest int")
    got = sorted(((r["doc_id"] or 0, r["license"], r["notices"]) for r in licenses.scan_licenses(docs, licenses.known_notices(spark)).collect()),
                 key=str)
    assert got == sorted([(0, "MIT", ["MIT"]), (1, "MIT", []), (2, None, ["CC-BY-4.0", "MIT"]), (2, None, []), (3, None, []), (4, None, []),
                          (5, None, []), (5, None, []), (6, None, []), (7, None, [])], key=str)


def test_every_known_notice_is_found_once(spark):
    known = licenses.known_notices(spark)
    forms = known.select("license", licenses.canonical(F.col("text")).alias("c")).collect()
    assert all(r["c"] for r in forms) and len({r["c"] for r in forms}) == len({tuple(r) for r in forms})
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(empty, known).collect() == []


def test_licences_are_found_as_projects_ship_them(spark):
    # made-up holders around real licence texts
    bsd = licenses.BSD_CONDITIONS + licenses.BSD_ENDORSEMENT + licenses.BSD_DISCLAIMER
    stored = {name: text for name, text in reversed(licenses.known_texts()) if len(text) > 5000}
    shipped = [
        ("MIT", "MIT License\n\nCopyright (c) 2024 X\n\n" + licenses.MIT),
        ("MIT", "The MIT License (MIT)\n\nCopyright © 2019-2024 X, Inc. All rights reserved.\n\n" + licenses.MIT),
        ("MIT", "Copyright (c) 2024 X\nAll rights reserved.\n\n" + licenses.MIT),
        ("MIT", "(c) 2024 X. Released under the MIT License."),
        ("ISC", "ISC License\nCopyright 2020 by X <x@example.org>\n" + licenses.ISC),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright The X Authors.\n" + bsd),
        ("BSD-3-Clause", bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("of the copyright holder nor", "of X nor")),
        ("BSD-2-Clause", "Copyright (c) 2024, X\n" + licenses.BSD_CONDITIONS + licenses.BSD_DISCLAIMER.replace("HOLDER OR", "OWNER OR")),
        ("Apache-2.0", stored["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2024 X")),
        ("Apache-2.0", stored["Apache-2.0"].split("   APPENDIX")[0]),
        *[(name, text.upper()) for name, text in stored.items()],
        (None, "MIT License"), (None, licenses.MIT[:-20]), (None, bsd + "\nBut not on Sundays."), (None, "(c) 2024 X. Released."),
    ]
    assert {"GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in shipped}
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(shipped)], "doc_id long, text string")
    known = licenses.known_notices(spark)
    found = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(docs, known).collect()}
    assert [found[i] for i in range(len(shipped))] == [name for name, _ in shipped]
    forms = known.select("license", licenses.canonical(F.col("text")).alias("form")).collect()
    for r in docs.select("doc_id", licenses.canonical(F.col("text")).alias("form")).collect():
        assert found[r["doc_id"]] == min((k["license"] for k in forms if k["form"] == r["form"]), default=None)
