"""Find license notices in whole texts with built-in column functions only.

Overlapping windows of a text are compared with license templates by MinHash
bands, and every template that a window retrieves is verified by the share of
its shingles that the text has there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: A window as similar as two texts that share 80 of 120 shingles is retrieved with a probability of 0.999.
BANDS, ROWS = 12, 2
#: Windows start this many times within their own length.
WINDOWS_PER_LENGTH = 6

#: Notices by which works name their license, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    *(
        (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License.")
        for version, area, kinds in (
            ("4.0", "International", ("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
            ("3.0", "Unported", ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
        )
        for code in kinds
        for name in ["-".join({"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}[c] for c in code.split("-"))]
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    *(
        (f"{code}-{spdx}", f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License")
        for code, name, spdx, version in (
            ("GPL", "General", "2.0", "2"), ("GPL", "General", "3.0", "3"), ("LGPL", "Lesser General", "2.1", "2.1"),
            ("LGPL", "Lesser General", "3.0", "3"), ("AGPL", "Affero General", "3.0", "3"),
        )
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    # Short notices.
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License."),
    ("BSD-2-Clause", "under the BSD 2-Clause License."),
    ("BSD-3-Clause", "under the BSD 3-Clause License."),
    # Titles of full license texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "CC0 1.0 Universal Statement of Purpose"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
)
#: A source file's own statement of its license, one or several joined by operators.
DECLARED = r"(?<![A-Za-z0-9])(?i:SPDX-License-Identifier):\x20*([A-Za-z0-9.+-]+(?:\x20+(?:OR|AND|WITH)\x20+[A-Za-z0-9.+-]+)*)"
FOUND = "array<struct<license:string,containment:double,start:int>>"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def shingles(of: Column) -> Column:
    """Hashes of every run of five words; a shorter text is one shingle."""
    count = F.greatest(F.size(of) - SHINGLE_WORDS + 1, F.least(F.size(of), F.lit(1)))
    return F.transform(F.slice(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.lit(1), count), lambda i: F.xxhash64(F.slice(of, i, F.lit(SHINGLE_WORDS))))


def permuted(of: Column) -> Column:
    """The shingles under each of the MinHash permutations."""
    return F.array(*(F.transform(of, lambda h: F.xxhash64(h, F.lit(k))) for k in _permutations()))


def _permutations() -> range:
    return range(BANDS * ROWS)


def bands(hashed: Column, start: Column, length: int) -> Column:
    """Band keys of the window of ``length`` shingles at ``start``, counted from 1."""
    least = [F.array_min(F.slice(hashed[k], start, F.lit(length))) for k in _permutations()]
    return F.array(*(F.xxhash64(F.lit(b), *least[b * ROWS : (b + 1) * ROWS]) for b in range(BANDS)))


def required_word(text: str) -> str:
    """A word without which too few of a template's shingles can occur: the longest one."""
    split = re.findall("[a-z0-9]+", text.lower())
    runs = [split[i : i + SHINGLE_WORDS] for i in range(max(1, len(split) - SHINGLE_WORDS + 1))]
    return max((w for w in split if sum(w in r for r in runs) > (1 - MIN_CONTAINMENT) * len(runs)), key=len)


def version_runs(name: str, text: str) -> list[int]:
    """Places of a template's shingles that have a number of the license's version."""
    split, version = re.findall("[a-z0-9]+", text.lower()), re.findall("[0-9]+", name)
    return [i for i in range(max(1, len(split) - SHINGLE_WORDS + 1)) if set(version) & set(split[i : i + SHINGLE_WORDS])]


def template_index(spark: SparkSession, templates) -> list[tuple[str, list[int], list[int], list[int]]]:
    """(license, distinct shingles, those with its version, band keys) of each template, hashed as texts are."""
    rows = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(templates)], "i int, license string, text string")
    hashed = rows.withColumn("every", shingles(words(F.col("text")))).withColumn("own", F.array_distinct("every")).withColumn("all", permuted(F.col("own")))
    longest = max(len(t.split()) for _, t in templates)
    return [(r.license, r.own, [r.every[i] for i in version_runs(r.license, r.text)], r.keys) for r in hashed.withColumn("keys", bands(F.col("all"), F.lit(1), 2 * longest)).orderBy("i").collect()]


def declared(text: Column) -> Column:
    """The licenses that a text names in identifier lines, each with the place of its line's first word."""
    lines = F.regexp_extract_all(text, F.lit(DECLARED), F.lit(0))
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(DECLARED), F.lit(1)).alias("license"),
        F.transform(lines, lambda x: F.size(words(x))).alias("own"),
        F.slice(F.transform(F.split(text, DECLARED, -1), lambda x: F.size(words(x))), F.lit(1), F.size(lines)).alias("before"),
    )
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), FOUND).alias("found")),
        lambda s, p: F.struct(
            (s["at"] + p["before"] + p["own"]).alias("at"),
            F.concat(s["found"], F.array(F.struct(p["license"].alias("license"), F.lit(1.0).alias("containment"), (s["at"] + p["before"]).alias("start")))).alias("found"),
        ),
        lambda s: s["found"],
    )


def find_licenses(docs: DataFrame, templates=TEMPLATES, text: str = "text") -> DataFrame:
    """Add ``licenses``: the license notices that a text has, one entry per template, then its identifier lines.

    Each has the license, the highest share of the template's shingles found
    in one place (1 for an identifier line), and that place's first word. Null and empty texts have
    none; repeated rows are each scanned; a column named ``licenses`` is
    replaced.
    """
    index = template_index(docs.sparkSession, templates)
    # Only windows with one of these words can reach the least containment.
    required = sorted({required_word(t) for _, t in templates})
    whole = F.col(f"`{text}`")
    own, hashed = F.col("_shingles"), F.col("_hashed")
    marked = (
        docs.withColumn("_words", F.when(whole.rlike("(?i)" + "|".join(required)), words(whole)))
        .withColumn("_near", places_of("_words", required))
        .withColumn("_shingles", F.when(F.size("_near") > 0, shingles(F.col("_words"))))
        .withColumn("_hashed", F.when(F.size("_shingles") > 0, permuted(own)))
    )
    none = F.from_json(F.lit("[]"), FOUND)
    lengths = sorted({len(s) for _, s, _, _ in index})
    for n in lengths:
        marked = marked.withColumn(f"_windows{n}", F.when(hashed.isNotNull(), windows(own, hashed, F.col("_near"), n)))
    matches = F.concat(*(F.array(best_match(own, F.col(f"_windows{len(s)}"), name, s, version, keys)) for name, s, version, keys in index))
    verified = F.filter(matches, lambda m: m["containment"] >= MIN_CONTAINMENT)
    temporary = ["_words", "_near", "_shingles", "_hashed", *(f"_windows{n}" for n in lengths)]
    notices = F.when(hashed.isNotNull(), verified.cast(FOUND)).otherwise(none)
    lines = F.when(whole.rlike(DECLARED), declared(whole)).otherwise(none)
    return marked.withColumn("licenses", F.concat(notices, lines)).drop(*temporary)


def places_of(of: str, wanted: list[str]) -> Column:
    """Positions, counted from 1, of certain words in an array of words."""
    numbered = F.transform(of, lambda w, i: F.when(w.isin(wanted), i + 1))
    return F.filter(numbered, lambda i: i.isNotNull())


def windows(own: Column, hashed: Column, near: Column, length: int) -> Column:
    """(start, band keys) of a text's windows of ``length`` shingles that have a word at one of the places ``near``."""
    step = max(1, length // WINDOWS_PER_LENGTH)

    def around(p: Column) -> Column:
        """Numbers of the windows that hold the word at ``p``."""
        first = F.greatest(F.floor((p - length - SHINGLE_WORDS) / step) + 1, F.lit(0))
        last = F.floor((F.least(p, F.size(own)) - 1) / step)
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    held = F.transform(F.array_distinct(F.flatten(F.transform(near, around))), lambda i: (i * step + 1).cast("int"))
    return F.transform(held, lambda s: F.struct(s.alias("start"), bands(hashed, s, length).alias("keys")))


def best_match(own: Column, places: Column, name: str, template: list[int], version: list[int], keys: list[int]) -> Column:
    """The place near a retrieved window that has most of a template's shingles, and all with its version."""
    n = len(template)
    wanted, bound = F.array(*map(F.lit, template)), F.array(*map(F.lit, keys))

    def verify(p: Column) -> Column:
        first = F.greatest(p["start"] - n // 2, F.lit(1))
        common = F.array_intersect(wanted, F.slice(own, first, F.lit(2 * n)))
        share = F.size(common) / F.lit(n)
        if version:
            share = F.when(F.size(F.array_except(F.array(*map(F.lit, version)), common)) == 0, share).otherwise(0.0)
        return F.struct(share.alias("containment"), (-first).alias("before"))

    best = F.array_max(F.transform(F.filter(places, lambda p: F.arrays_overlap(p["keys"], bound)), verify))
    return F.struct(F.lit(name).alias("license"), best["containment"].alias("containment"), (-best["before"] - 1).alias("start"))
