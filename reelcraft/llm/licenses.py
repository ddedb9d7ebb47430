"""Find licence texts and notices: windows of words compared with known ones by the Dice coefficient over word pairs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
          "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_NAMED = "This work is licensed under the GNU {0}, version {1}."

# Notices and standard headers by SPDX identifier, as they stand in works that carry them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("GPL-3.0-only", _NAMED.format("General Public License", 3)),
    ("GPL-2.0-only", _NAMED.format("General Public License", 2)),
    ("LGPL-3.0-only", _NAMED.format("Lesser General Public License", 3)),
    ("LGPL-2.1-only", _NAMED.format("Lesser General Public License", 2.1)),
    ("AGPL-3.0-only", _NAMED.format("Affero General Public License", 3)),
    ("GPL-3.0-or-later", _LATER.format("General Public License", 3)),
    ("GPL-2.0-or-later", _LATER.format("General Public License", 2)),
    ("LGPL-3.0-or-later", _LATER.format("Lesser General Public License", 3)),
    ("LGPL-2.1-or-later", _LATER.format("Lesser General Public License", 2.1)),
    ("AGPL-3.0-or-later", _LATER.format("Affero General Public License", 3)),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v1.0 which accompanies this distribution"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *[(f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
]

WORD = r"[\p{L}\p{N}]+"
GRID = 16  # windows for a long template start at every sixteenth of its length
COMMON = set("""
    a about after all also an and any are as at be been before but by can could do does each either even every for from further
    get give given had has have he her his how i if in into is it its made make making may means more most must my need new no
    nor not of on one only or other our out part she should so some such than that the their them then there these they this
    those through to under up us use used using was we were what when where which who will with within without would you your
""".split())


def full_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in lower case and without punctuation."""
    return _let(_words(text), lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.lit(0), F.size(w) - 1)), F.slice(w, 2, F.size(w)),
                                                   lambda a, b: F.hash(a, b)))


def telling_words(words: list[str], spare: int, known: set[str]) -> set[str]:
    """Words that stand in more than ``spare`` of the distinct pairs, rare ones and those in ``known`` first."""
    left, chosen = set(zip(words, words[1:])), set()
    target = len(left) - spare
    while len(left) >= target:
        count = Counter(w for pair in left for w in set(pair))
        word = max(count, key=lambda w: (w not in COMMON, w in known, len(w) > 3, count[w], w))
        chosen.add(word)
        left = {p for p in left if word not in p}
    return chosen


def _apart(ranked: Column) -> Column:
    """The windows that overlap none before them in the order given."""
    return F.aggregate(ranked, F.filter(ranked, lambda w: F.lit(False)), lambda kept, w: F.when(
        F.exists(kept, lambda k: (-k["back"] < w["end"]) & (-w["back"] < k["end"])), kept).otherwise(F.concat(kept, F.array(w))))


def _window(pairs: Column, t: Column, start: Column, end: Column) -> Column:
    """The comparison of a template with the pairs from ``start`` (from 1) up to ``end`` (exclusive)."""
    return _let(F.slice(pairs, start, end - start), lambda part: _let(F.size(F.array_intersect(t["pairs"], part)), lambda shared: F.struct(
        shared.alias("shared"), (2 * shared / (F.size(t["pairs"]) + F.size(F.array_distinct(part)))).alias("score"),
        t["license"].alias("license"), (-start).alias("back"), end.alias("end"))))


def _loose(edge: Column, t: Column, least: float) -> Column:
    """How many pairs to cut from the front of ``edge`` for the highest coefficient."""
    start = F.struct(F.lit(0).alias("i"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("low"), F.lit(0).alias("cut"))

    def step(s: Column, pair: Column) -> Column:
        return _let(s["sum"] + F.when(F.array_contains(t["pairs"], pair), 2 - least).otherwise(-least), lambda total: F.struct(
            (s["i"] + 1).alias("i"), total.alias("sum"), F.least(total, s["low"]).alias("low"),
            F.when(total < s["low"], s["i"] + 1).otherwise(s["cut"]).alias("cut")))

    return F.aggregate(edge, start, step, lambda s: s["cut"])


def _matches(pairs: Column, t: Column, least: float) -> Column:
    """Windows that match one template, none overlapping another.

    Those for a long template start at steps and wherever its first pair stands, so
    that texts which adjoin are told apart."""
    n, step = F.size(pairs), t["step"]
    shared = lambda start, length: F.size(F.array_intersect(t["pairs"], F.slice(pairs, start, length)))
    grid = F.sequence(F.lit(1), F.greatest(F.lit(1), n), step)
    opening = F.filter(F.transform(pairs, lambda p, i: F.when(p == t["pairs"][0], i + 1)), lambda i: i.isNotNull())
    starts = F.filter(F.when(step > 1, F.array_union(grid, opening)).otherwise(grid), lambda a: shared(a, t["widest"]) >= t["needed"])
    windows = F.flatten(F.transform(starts, lambda a: F.transform(
        F.array_distinct(F.transform(F.array_append(F.sequence(t["needed"], t["widest"], step), t["length"]), lambda size: F.least(a + size, n + 1))),
        lambda end: _window(pairs, t, a, end))))
    by_score = lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).otherwise(b["back"] - a["back"])
    best = _let(F.array_sort(F.filter(windows, lambda w: w["score"] >= t["floor"]), by_score), _apart)

    def tight(w: Column) -> Column:
        edge = F.least(2 * step, w["end"] + w["back"])
        return _window(pairs, t, -w["back"] + _loose(F.slice(pairs, -w["back"], edge), t, least),
                       w["end"] - _loose(F.reverse(F.slice(pairs, w["end"] - edge, edge)), t, least))

    return F.filter(F.when(step > 1, F.transform(best, tight)).otherwise(best), lambda w: w["score"] >= least)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licence texts and notices: ``doc_id``, ``line`` where it starts (from 0), ``license`` and ``score``.

    Each template is compared with windows of about its own length, which run
    across line breaks and start anywhere in a line.  The coefficient is twice
    the number of shared distinct word pairs over the number of distinct pairs
    in both.  Of overlapping matches, the one that shares the most pairs stays;
    of equal ones, the best score, then the last by identifier.  Null or empty
    texts have no notice.
    """
    spark = docs.sparkSession
    notices = NOTICES + full_texts() if notices is None else notices
    known = spark.createDataFrame(notices, "license string, notice string")
    known = known.select("license", _words(F.col("notice")).alias("words"), _pairs(F.col("notice")).alias("pairs")).collect()
    templates, telling = [], set()
    for r in (r for r in known if r.pairs):
        distinct, step = list(dict.fromkeys(r.pairs)), max(1, len(r.pairs) // GRID)
        needed = math.ceil(len(distinct) * least / (2 - least) - 1e-9)
        widest = math.ceil(len(r.pairs) * (2 - least) / least) + 2 * (step - 1)
        telling |= telling_words(r.words, len(distinct) - needed, telling)
        values = {"license": F.lit(r.license), "needed": F.lit(needed), "widest": F.lit(widest), "step": F.lit(step),
                  "length": F.lit(len(r.pairs)),
                  "floor": F.lit(least if step == 1 else 0.9 * least),
                  "pairs": F.split(F.lit(" ".join(map(str, distinct))), " ").cast("array<int>")}
        templates.append(F.struct(*[v.alias(k) for k, v in values.items()]))
    some = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, sorted(telling)))})(?![\p{{L}}\p{{N}}])"
    found = _let(_pairs(F.col("text")), lambda pairs: _let(F.sort_array(F.flatten(F.transform(
        F.filter(F.array(*templates), lambda t: (F.size(pairs) >= t["needed"]) & (
            F.size(F.array_intersect(t["pairs"], pairs)) >= t["needed"])),
        lambda t: _matches(pairs, t, least))), asc=False), _apart))
    line_of_word = F.flatten(F.transform(F.split(F.lower("text"), "\n"), lambda x, i: F.array_repeat(i, F.regexp_count(x, F.lit(WORD)))))
    return (docs.select("doc_id", "text").where(F.lower("text").rlike(some))
            .select("doc_id", "text", F.explode(found).alias("best"))
            .select("doc_id", F.element_at(line_of_word, -F.col("best.back")).alias("line"), "best.license", "best.score"))


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence texts and notices in all documents, at a coefficient of 0.8 or more."""
    return find_licenses(docs)
