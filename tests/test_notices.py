import re
from collections import defaultdict

from tablehop.plans import notices


def plain_conflicts(docs, names):
    """By definition: look for every name at every place of every line."""
    out = []
    for doc, text in docs:
        lines = defaultdict(set)
        for number, line in enumerate(re.split(r"\r\n|\n|\r", text or ""), 1):
            line = re.sub(r"\s+", " ", line.lower())
            found = set()
            for licence, name in names:
                name = re.sub(r"\s+", " ", name.lower()).strip()
                for at in range(len(line) - len(name) + 1):
                    around = line[at - 1:at] + line[at + len(name):at + len(name) + 1]
                    if line.startswith(name, at) and not any(c.isalnum() for c in around):
                        found.add((at, at + len(name), licence))
            for a, b, licence in found:
                if not any(c <= a and b <= d and (c, d) != (a, b) for c, d, _ in found):
                    lines[licence].add(number)
        if len(lines) > 1:
            out += [(doc, licence, min(at), len(at)) for licence, at in lines.items()]
    return sorted(out)


# Made-up notices.
NAMES = [("MIT", "MIT License"), ("MIT", "Expat"), ("CC-BY", "Creative Commons Attribution"), ("CC-BY-NC", "Creative Commons Attribution-NonCommercial"),
         ("A+", "C++ Licence (v1.0)"), ("É", "Licence publique Équitable"), ("X", "License of X")]
DOCS = [
    (1, "Under the MIT License.\nAlso  creative\tCOMMONS   attribution\r\n\r\nExpat, Expat"),
    (2, "MIT License\nexpat"),
    (3, "creative commons attribution-noncommercial and mit license"),
    (4, "creative commons attribution-noncommercial; Creative Commons Attribution, MIT LicenseX xExpat"),
    (5, "MIT\nLicense Creative Commons\nAttribution"),
    (6, None), (7, ""), (8, "c++ licence (v1.0) licence publique ÉQUITABLE\rmit license of x"),
    (9, "MIT License of X, MIT License"), (10, "MIT License of X, MIT License"),
]


def test_conflicts_equal_a_search_of_every_place(spark, sf001):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, license string")
    names = spark.createDataFrame(NAMES, "license string, name string")
    got = sorted(map(tuple, notices.notice_conflicts(docs, names).collect()))
    assert got == plain_conflicts(DOCS, NAMES) and {r[0] for r in got} == {1, 3, 4, 8, 9, 10}
    assert notices.notice_conflicts(docs, names.limit(0)).collect() == []


def test_conflicts_in_the_given_tables(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/source_documents.parquet").select("doc_id", "text").collect()]
    names = [tuple(r) for r in spark.read.parquet(f"{sf001}/license_names.parquet").select("license", "name").collect()]
    got = sorted(map(tuple, notices.license_notice_conflicts(spark, sf001).collect()))
    assert got and got == plain_conflicts(docs, names)
