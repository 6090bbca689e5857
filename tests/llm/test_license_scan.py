import random
import re

from ledgerlens.llm.license_scan import STATEMENTS, license_statements


def test_statements_are_found_wherever_they_stand(spark):
    rng = random.Random(12)
    words = ["licensed", "under", "the", "general", "work", "public", "stone", "version", "and", "of"]
    docs, want = [], set()
    for i in range(220):
        own = rng.choices(words, k=rng.choice([0, 3, 90]))
        license_, statement = STATEMENTS[i % len(STATEMENTS)]
        at = rng.randint(0, len(own))
        own[at:at] = [statement.upper() if i % 2 else statement.replace(" ", "\n") + "."]
        docs.append((i, " ".join(own), "x"))
        want.add((i, license_, statement))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " ".join(words * 30), "x"), (1003, "the license", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, license string")
    statements = spark.createDataFrame([*STATEMENTS, ("none", None), ("short", "a b")], "license string, statement string")
    got = license_statements(table, statements).collect()
    assert {(r.doc_id, r.license, r.statement) for r in got} == want and len(got) == len(want)
    assert license_statements(table.limit(0), statements).count() == 0
    assert license_statements(table, statements.limit(0)).count() == 0


def test_versions_and_conditions_are_told_apart(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation; either version 2 of the License, or (at your option) any later version": {"GPL-2.0"},
        "Text and images: licensed under CC BY-NC-SA 4.0, see below": {"CC-BY-NC-SA-4.0"},
        "licensed under cc by-nd 3.0": {"CC-BY-ND-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "This work is licensed under the GNU General Public License, version 7.": set(),
        "Licensed under CC BY 4.0. Code is released under the MIT License.": {"CC-BY-4.0", "MIT"},
    }
    docs = spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")
    found = license_statements(docs, spark.createDataFrame(STATEMENTS, "license string, statement string")).collect()
    assert {text: {r.license for r in found if r.doc_id == i} for i, text in enumerate(cases)} == cases


def shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def test_documents_equal_a_plain_search(spark, small_root):
    """Every statement against the whole of every text, which is short enough to hold one of each at most."""
    table = spark.read.parquet(f"{small_root}/documents.parquet")
    found = license_statements(table, spark.createDataFrame(STATEMENTS, "license string, statement string"))
    want = set()
    for row in table.collect():
        have = shingles(row.text or "")
        want |= {(row.doc_id, license_) for license_, statement in STATEMENTS if shingles(statement) <= have}
    assert {(r.doc_id, r.license) for r in found.collect()} == want and want
