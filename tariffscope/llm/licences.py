"""Finding licence notices in texts.

Each line of a text, and the text as a whole, is normalised to lower-case words
and compared with notice templates by the Dice coefficient over the sets of
neighbouring word pairs: twice the common pairs over the sum of both set sizes.

The coefficient can't exceed twice the smaller size over the sum, so a line is compared only with
templates of similar size, and most lines with none.

Notices that are wrapped over lines or stand within longer ones, and full licence texts,
are found as runs of words.  Each template has some telling pairs; where a text holds one, the run of the
template's size that would have the pair in the same place is compared with it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least coefficient of a hit.
THRESHOLD = 0.8
# Usual wordings of licence notices; version numbers are words of their own.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Proprietary": ["All rights reserved."],
}
RESERVED = "Proprietary"
# Full texts, named after their licences.
FULL_TEXTS = Path(__file__).with_name("licence_texts")
# A template with more telling pairs than this is looked for only in texts that share enough of its pairs.
TELLING = 40


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Set of neighbouring word pairs."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def template_pairs(templates: dict[str, list[str]]) -> list[tuple[str, list[str]]]:
    """Each template's licence and set of pairs."""
    made = []
    for name, wordings in templates.items():
        for wording in wordings:
            words = "".join(c if c.isalnum() else " " for c in wording.lower()).split()
            made.append((name, sorted({" ".join(p) for p in zip(words, words[1:])})))
    return made


def full_texts() -> dict[str, list[str]]:
    return {path.stem: [path.read_text(encoding="utf-8")] for path in sorted(FULL_TEXTS.glob("*.txt"))}


def pairs_in_order(wording: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in wording.lower()).split()
    return [" ".join(p) for p in zip(words, words[1:])]


def telling_pairs(pairs: list[str], threshold: float) -> list[str]:
    """Pairs that occur once in a template, from all its parts; of each part the longest, as long pairs are rare.

    There are more of them than a hit can lack.
    """
    count = min(len(pairs), int(len(pairs) * 2 * (1 - threshold)) + 1)
    parts = [pairs[len(pairs) * i // count : len(pairs) * (i + 1) // count] for i in range(count)]
    single = [[p for p in part if pairs.count(p) == 1] for part in parts]
    return [max(part, key=len) for part in single if part]


def notice_runs(lines: Column, templates: dict[str, list[str]], threshold: float) -> Column:
    """Runs of words like a template: ``array<struct<common, score, licence, start, end, line, last>>``.

    Of runs that overlap, the one with the most common pairs stays.
    """
    listed = lambda pairs: F.split(F.lit("|".join(pairs)), r"\|")
    known = [(name, pairs_in_order(wording)) for name, wordings in templates.items() for wording in wordings]
    telling = [telling_pairs(pairs, threshold) for _, pairs in known]
    every = listed(sorted({p for own in telling if len(own) <= TELLING for p in own}))
    # Common pairs without which no run can reach the threshold.
    needed = [int(len(set(own)) * threshold / (2 - threshold)) for _, own in known]
    fewest = min((n for n, marks in zip(needed, telling) if len(marks) > TELLING), default=2**31 - 1)
    kind = "array<struct<common:int,score:double,licence:string,start:int,end:int,line:int,last:int>>"
    none = F.expr(f"cast(array() as {kind})")

    def search(text: Column) -> Column:
        pairs, at_line = text["pairs"], text["at_line"]
        placed = F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at")))

        def runs(places: Column, name: str, own: list[str], marks: list[str]) -> Column:
            different = listed(sorted(set(own)))
            starts = F.array_distinct(F.transform(
                F.filter(places, lambda p: F.array_contains(listed(marks), p["pair"])),
                lambda p: F.greatest(p["at"] + 1 - F.array_position(listed(own), p["pair"]).cast("int"), F.lit(0)),
            ))

            def compare(start: Column) -> Column:
                run = F.array_distinct(F.slice(pairs, start + 1, F.lit(len(own))))
                common = F.size(F.array_intersect(run, different))
                end = F.least(start + len(own), F.size(pairs))
                return F.struct(
                    common.alias("common"), (2.0 * common / (F.size(run) + len(set(own)))).alias("score"), F.lit(name).alias("licence"),
                    start.alias("start"), end.alias("end"), F.get(at_line, start).alias("line"), F.get(at_line, end).alias("last"),
                )

            return F.filter(F.transform(starts, compare), lambda r: r["score"] >= threshold)

        def found(places: Column) -> Column:
            each = []
            for (name, own), marks, least in zip(known, telling, needed):
                if len(marks) <= TELLING:
                    each.append(runs(places, name, own, marks).cast(kind))
                else:
                    shared = F.size(F.array_intersect(pairs, listed(sorted(set(own)))))
                    alike = F.when(F.size(pairs) >= least, shared).otherwise(0) >= least
                    each.append(F.when(alike, runs(placed, name, own, marks).cast(kind)).otherwise(none))
            return F.concat(*each)

        return F.transform(F.array(F.filter(placed, lambda p: F.array_contains(every, p["pair"]))), found)[0]

    def beaten(run: Column, runs: Column) -> Column:
        rank = lambda r: F.struct(r["common"], r["score"], r["licence"], -r["start"])
        return F.exists(runs, lambda r: (r["start"] < run["end"]) & (run["start"] < r["end"]) & (rank(r) > rank(run)))

    words = F.flatten(lines)
    pairs = F.transform(F.array(words), lambda w: F.slice(
        F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)), 1, F.greatest(F.size(w) - 1, F.lit(0))
    ))[0]
    at_line = F.flatten(F.transform(lines, lambda w, i: F.array_repeat(i + 1, F.size(w))))
    runs = F.transform(F.array(pairs), lambda p: F.when(
        F.arrays_overlap(p, every) | (F.size(p) >= fewest), F.transform(F.array(F.struct(p.alias("pairs"), at_line.alias("at_line"))), search)[0]
    ).otherwise(none))
    return F.transform(runs, lambda all_: F.filter(all_, lambda r: ~beaten(r, all_)))[0]


def best_licence(pairs: Column, templates: list[tuple[str, list[str]]], threshold: float) -> Column:
    """The most similar licence as ``struct<score, licence>``, or null below ``threshold``.

    Equal scores go to the licence that comes last by name.
    """
    scores = []
    for name, own in templates:
        # Dice >= t needs at least t / (2 - t) of the other side's size.
        ratio = threshold / (2 - threshold)
        near = F.size(pairs).between(int(len(own) * ratio), int(len(own) / ratio) + 1)
        common = F.size(F.array_intersect(pairs, F.array(*map(F.lit, own))))
        score = F.when(near, 2.0 * common / (F.size(pairs) + len(own)))
        scores.append(F.when(score >= threshold, F.struct(score.alias("score"), F.lit(name).alias("licence"))))
    return F.array_max(F.array(*scores))


def find_licences(
    docs: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``notices``: ``array<struct<line, licence, score>>``, the hits of a text in order.

    Lines count from 1.  The text as a whole, where it has several lines, is line 0.  A notice
    over several lines, or within a longer one, has the line where it starts.  Reserved rights are
    no notice beside a licence, whose copyright line often says the same.  A null or empty
    text has no notices.  A column of ``docs`` named ``notices`` is replaced.
    """
    wordings = templates or {name: TEMPLATES.get(name, []) + full_texts().get(name, []) for name in TEMPLATES | full_texts()}
    known = template_pairs(templates or TEMPLATES)
    ratio = threshold / (2 - threshold)
    fewest = int(min(len(own) for _, own in known) * ratio)
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), normal_words)

    def judge(words: Column, line: Column) -> Column:
        # The pairs are bound to a name here, so that they are made once and not for every template.
        best = F.transform(F.array(word_pairs(words)), lambda pairs: best_licence(pairs, known, threshold))[0]
        hit = F.when(F.size(words) > fewest, best)
        return F.when(
            hit.isNotNull(), F.struct(line.alias("line"), hit["licence"].alias("licence"), hit["score"].alias("score"))
        )

    def notices(lines: Column) -> Column:
        whole = F.when(F.size(lines) > 1, F.flatten(lines)).otherwise(F.expr("cast(array() as array<string>)"))
        single = F.filter(F.transform(F.concat(F.array(whole), lines), judge), lambda n: n.isNotNull())
        runs = notice_runs(lines, wordings, threshold)

        def merged(both: Column) -> Column:
            # A run that a line, or the whole text, already stands for isn't named twice.
            told = lambda r: F.exists(both["single"], lambda n: (n["licence"] == r["licence"]) & ((n["line"] == 0) | n["line"].between(r["line"], r["last"])))
            more = F.transform(F.filter(both["runs"], lambda r: ~told(r)), lambda r: F.struct(r["line"].alias("line"), r["licence"].alias("licence"), r["score"].alias("score")))
            return F.when(F.size(more) > 0, F.array_sort(F.concat(both["single"], more))).otherwise(both["single"])

        def licensed(found: Column) -> Column:
            other = lambda n: n["licence"] != RESERVED
            return F.when(F.exists(found, other), F.filter(found, other)).otherwise(found)

        found = F.transform(F.array(F.struct(single.alias("single"), runs.alias("runs"))), merged)
        return F.transform(found, licensed)[0]

    return docs.withColumn("notices", F.transform(F.array(lines), notices)[0])
