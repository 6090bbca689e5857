"""Find licence statements in texts, with DataFrame functions only.

Texts are cut into overlapping windows of words.  The smallest hash of a
window's shingles, under several hash functions, retrieves the templates with
a window that has the same smallest hash in the same band.  Half of a
template's shingles in one window already give one equal band in a thousand
misses or better, and long templates have windows that lie in them whole.
The share of the template's shingles that the text has around the window then
decides.

Notices of related licences differ in a word or two, such as the version.  So
the text must also have every shingle that tells a template from a similar one
of another licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8    #: words
STEP = 4      #: words from one window to the next
SHINGLE = 3   #: words
BANDS = 16
PERCENT = 80
IN_WINDOW = WINDOW - SHINGLE + 1  #: shingles

#: Public licence statements as they are put on works, by licence.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: The GNU licences have the same two notices, with their own name and version.
GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
for _license, _name, _version in GNU:
    STATEMENTS += [
        (_license, f"This work is licensed under the GNU {_name} Public License, version {_version}"),
        (_license, f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License"),
    ]
#: So have the Creative Commons licences, which combine these conditions.
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
for _short, _name in CREATIVE_COMMONS:
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        STATEMENTS += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}"),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License"),
        ]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")


def _shingles(words: Column) -> Column:
    """A hash of every run of ``SHINGLE`` words, in order; with fewer words, none."""
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    hashed = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    return F.when(F.size(words) >= SHINGLE, hashed).otherwise(F.array().cast("array<bigint>"))


def _windows(texts: DataFrame, step: int, around: int) -> DataFrame:
    """One row per window of the column shingles, with columns near and w0, w1, ...

    near holds the window's shingles and up to ``around`` more on either side,
    so a row stays small however long its text is.  w0, w1, ... are the
    window's own shingles; one at a text's end repeats its first.
    """
    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(step)))

    def window(start: Column) -> Column:
        low = F.greatest(start - around, F.lit(0))
        near = F.slice("shingles", low + 1, start - low + IN_WINDOW + around)
        return F.struct((start - low).alias("at"), near.alias("near"))

    texts = texts.withColumn("window", F.explode(F.transform(starts, window))).drop("shingles")
    texts = texts.select("*", "window.near", F.col("window.at").alias("at")).drop("window")
    own = {f"w{i}": F.coalesce(F.get("near", F.col("at") + i), F.get("near", "at")) for i in range(IN_WINDOW)}
    return texts.withColumns(own).drop("at")


def _bands() -> Column:
    """The smallest of a window's shingles under every hash function."""
    return F.array(*[F.least(*[F.xxhash64(F.lit(k), f"w{i}") for i in range(IN_WINDOW)]) for k in range(BANDS)])


def _telling(known: DataFrame) -> DataFrame:
    """For each statement, its shingles that a similar statement of another licence lacks."""
    mine = known.select("license", "statement", "own", F.explode("own").alias("shingle"))
    others = known.select(F.col("license").alias("_license"), F.col("own").alias("other"), F.explode("own").alias("shingle"))
    similar = mine.join(others, "shingle").where(F.col("license") != F.col("_license"))
    similar = similar.groupBy("license", "statement", "own", "other").agg(F.count("*").alias("n")).where(F.col("n") * 2 >= F.size("own"))
    lacking = F.flatten(F.collect_list(F.array_except("own", "other")))
    return similar.groupBy("license", "statement").agg(F.array_distinct(lacking).alias("telling"))


def license_statements(
    docs: DataFrame, statements: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which licence statements every text holds: ``id_col``, license, statement, containment.

    ``statements`` has columns license and statement; each should have at
    least ``SHINGLE`` words, shorter ones match nothing.  Case, punctuation and
    line breaks do not matter.  A statement is held when ``PERCENT`` of its
    distinct three-word shingles lie within its length around one window, those
    that tell it from similar statements of other licences among them.
    Null and empty texts hold none; a repeated row gives its results once.
    An empty table gives an empty result.
    """
    known = statements.select("license", "statement", _words(F.col("statement")).alias("words"))
    known = known.select("license", "statement", _shingles(F.col("words")).alias("shingles"))
    known = known.withColumn("own", F.array_distinct("shingles"))
    longest = known.agg(F.max(F.size("shingles"))).first()[0] or 0
    known = known.join(_telling(known), ["license", "statement"], "left")
    known = known.withColumn("telling", F.coalesce("telling", F.array().cast("array<bigint>")))
    index = _windows(known, 1, 0)
    index = index.select("license", "statement", "own", "telling", F.explode(_bands()).alias("band")).distinct()
    rows = index.collect()  # a few for every word of the statements
    listed = list({row.band for row in rows})
    index = docs.sparkSession.createDataFrame(rows, index.schema)

    texts = docs.select(F.col(id_col).alias("_id"), _words(F.col(text_col)).alias("words"))
    texts = _windows(texts.select("_id", _shingles(F.col("words")).alias("shingles")), STEP, longest)
    texts = texts.select("_id", "near", _bands().alias("bands"))
    hits = texts.select("_id", "near", F.explode(F.filter("bands", lambda band: band.isin(listed))).alias("band"))
    return (
        hits.join(F.broadcast(index), "band")
        .withColumn("containment", F.size(F.array_intersect("own", "near")) / F.size("own"))
        .where((100 * F.col("containment") >= PERCENT) & (F.size(F.array_except("telling", "near")) == 0))
        .groupBy(F.col("_id").alias(id_col), "license", "statement")
        .agg(F.max("containment").alias("containment"))
    )
