"""Licence detection: texts are brought to a canonical form and looked up by digest.

Two texts have the same canonical form if they differ only in case, punctuation, white
space, a title line, copyright statements and equivalent spellings. The known texts are
given as a table. The built-in ones are ``KNOWN_NOTICES``, common one-line notices and short
licences, and the longer licences in the folder ``license_texts``.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence text: each is replaced by the second form.
EQUIVALENT = {
    "neither the names? of [^.]{1,100}? nor the names of its contributors": "neither the name of the holder nor the names of its contributors",
    "acknowledgement": "acknowledgment", "analogue": "analog", "and or": "or", "authorisation": "authorization", "centre": "center",
    "copyright (?:owners?|holders)": "copyright holder", "regents": "copyright holder", "favour": "favor", "fulfil": "fulfill", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "licence": "license", "licenced": "licensed", "noncommercial": "non commercial",
    "organisation": "organization", "per cent": "percent", "programme": "program", "sub license": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "distributed under": "licensed under", "released under": "licensed under",
    "available under": "licensed under", "version": "v", "creative commons": "cc",
}

# Words that open a notice without changing what it says.
OPENINGS = r"^(?:(?:this|the) (?:work|software|file|project|document|text|code) is |(?:this|the) )"
# A copyright statement at the start of a line, up to the line's end or to a sentence that grants something.
COPYRIGHT = (r"^\W*(?:copyright\s*(?:\(c\)|©|\d{4}|by\b|[\[<{:]|the\b[^.]*\bauthors\b)|©|\(c\)\s*(?:copyright|\d{4}|[\[<{])).*?"
             r"(?:$|[.;,–-]\s+(?=(?:this|licensed|released|distributed|available|permission|redistribution|published|use of)\b))")
# A plain first line that only names the licence.
TITLE = r"^(?!.*\b(?:under|is|this)\b)(?:\S+ ){0,7}licen[sc]e(?: \S+){0,3}$"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

KNOWN_NOTICES = [
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]


def plain_lines(text: Column) -> Column:
    """The text's lines in lower case, words set apart by one space, without copyright statements."""
    return F.transform(F.split(F.lower(text), r"\R"), lambda line: F.regexp_replace(
        F.trim(F.regexp_replace(F.regexp_replace(line, COPYRIGHT, ""), r"[^\p{L}\p{N}]+", " ")), "^all rights reserved$", ""))


def respelled(plain: Column) -> Column:
    """A plain line or text in one spelling, without opening words."""
    spaced = F.concat(F.lit(" "), plain, F.lit(" "))
    changed = reduce(lambda t, pair: F.regexp_replace(t, f"(?<= ){pair[0]}(?= )", pair[1]), EQUIVALENT.items(), spaced)
    return F.regexp_replace(F.when(spaced.rlike(f" (?:{'|'.join(EQUIVALENT)}) "), F.trim(changed)).otherwise(plain), OPENINGS, "")


def whole(lines: Column) -> Column:
    """Plain lines as one text, without a title before it."""
    text = F.array_join(F.filter(lines, lambda line: line != ""), "\n")
    title, rest = F.substring_index(text, "\n", 1), F.regexp_replace(text, r"^[^\n]*\n", "")
    return F.replace(F.when(title.rlike(TITLE), rest).otherwise(text), F.lit("\n"), F.lit(" "))


def canonical(text: Column) -> Column:
    """The form in which texts are compared: see the module's description."""
    return respelled(whole(plain_lines(text)))


def known_texts() -> list[tuple[str, str]]:
    """The built-in licence texts and notices, in the forms in which projects ship them.

    Lists may have bullets for numbers, and the advice on how to apply a licence may be missing after its terms.
    """
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir()]
    texts = KNOWN_NOTICES + sorted(stored)
    bullets = [(name, re.sub(r"(?m)^\d\. ", "* ", text)) for name, text in KNOWN_NOTICES if "\n1. " in text]
    end = "END OF TERMS AND CONDITIONS"
    terms = [(name, text.split(end)[0] + tail) for name, text in stored if end in text for tail in ("", end)]
    return texts + bullets + terms


def known_notices(spark: SparkSession) -> DataFrame:
    """``known_texts`` as a table: ``license, text``."""
    return spark.createDataFrame(known_texts(), "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every text of ``docs``, and every line of it, among the ``known`` licence texts.

    Returns one row per row of ``docs``: ``doc_id``, ``license`` (that of the entire text,
    else null) and ``notices`` (sorted licences of which a line is an entire notice). A
    line is looked up like a text of its own, and so is nothing shorter: a licence's name
    inside a sentence is no match. Where known texts agree, the first licence by name counts.
    Null and empty texts match nothing.
    """
    licenses = (known.select("license", canonical(F.col("text")).alias("form")).where("license is not null and form != ''")
                .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = texts.select("doc_id", "text_hash", plain_lines(F.col("text")).alias("lines"))
    parts = F.concat(F.array(F.struct(whole(F.col("lines")).alias("part"), F.lit(True).alias("entire"))),
                     F.transform("lines", lambda line: F.struct(line.alias("part"), F.lit(False).alias("entire"))))
    found = (lines.select("doc_id", "text_hash", F.inline_outer(parts)).where("part != ''")
             .withColumn("digest", F.coalesce(F.sha2(respelled(F.col("part")), 256), F.lit(""))).join(licenses, "digest")
             .groupBy("doc_id", "text_hash")
             .agg(F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
                  F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("notices")))
    left, right = texts.drop("text").alias("t"), found.alias("f")
    same = F.expr("t.doc_id <=> f.doc_id and t.text_hash = f.text_hash")
    return left.join(right, same, "left").select("t.doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of the ``documents`` table, by entire text and by line."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), known_notices(spark))
