"""Find licence notices in documents by Dice similarity to licence templates.

Notices stand on a line of their own, spread over the lines of a paragraph, or amid
other words.

Each line and each paragraph of several lines is normalised to lower-case words
and compared with the templates by the Dice coefficient of their word pairs,
``2 * shared / (own + template's)``. Two sets can only reach the threshold if
their sizes are close enough, so a passage is compared with the templates inside
its size bounds and most passages with none.

For notices amid other words, every place where a template's first three words stand
opens a window of the template's length, across lines and sentences, which is
compared in the same way. Full licence texts are also looked for by three words further
on, so that one with a changed opening is found. All steps are Spark expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import narrow

_GNU = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
        "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
# Notices and file headers that refer to a licence, by SPDX identifier where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", _GNU.format("This program", ";", "General", ";", "2")),
    ("LGPL-2.1", _GNU.format("This library", ";", "Lesser General", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("This program", ":", "Lesser General", ",", "3")),
    ("LGPL-3.0", _GNU.format("This library", ":", "Lesser General", ",", "3")),
    ("AGPL-3.0", _GNU.format("This program", ":", "Affero General", ",", "3")),
    ("all-rights-reserved", "All rights reserved."),
]

# Identifiers and names of licences, and the short forms in which texts refer to them.
LICENSE_NAMES = [
    ("Apache-2.0", "Apache 2.0"), ("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("0BSD", "Zero-Clause BSD"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("MPL-2.0", "MPL 2.0"), ("GPL-2.0", "GPL 2.0"),
    ("GPL-3.0", "GPL 3.0"), ("LGPL-2.1", "LGPL 2.1"), ("LGPL-3.0", "LGPL 3.0"), ("AGPL-3.0", "AGPL 3.0"), ("CC0-1.0", "CC0 1.0"),
    ("Unlicense", "Unlicense"),
]
SHORT_FORMS = [("SPDX-License-Identifier: {}", 0)] + [
    (f"{verb} under the {{}} license", 1) for verb in ("distributed", "licensed", "released", "available", "published")
]
# Places of the words, counted from the start, by which a full licence text is looked for.
ANCHORS = (0, 12, 30)
# Texts at least this similar are always compared together, so that the right one is named.
ALIKE = 0.6


def short_notices() -> list[tuple[str, str]]:
    """Short references to every licence of ``LICENSE_NAMES``."""
    return [(names[0], form.format(names[use])) for form, use in SHORT_FORMS for names in LICENSE_NAMES]


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Names and full texts of common licences, without copyright lines: the files of ``license_texts``."""
    return tuple((path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template, normalised as passages are."""
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _passages(text: Column) -> Column:
    """Every line, and every paragraph that has more than one."""
    paragraphs = F.split(text, r"\n[ \t\r]*\n")
    return F.concat(F.split(text, "\n"), F.filter(paragraphs, lambda p: F.instr(F.trim(p), "\n") > 0))


def _normalised(text: Column) -> Column:
    """Lower-case words with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _once(value: Column) -> Column:
    """``value``, computed once per row.

    A plain column would be copied into every later expression that names it, and
    into functions over arrays, which compute it again for each element.
    """
    return F.explode(F.array(value))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id, passage, license, dice``: every passage with its most similar notice at or above ``threshold``.

    Of equally similar notices, the one with the last name in order is given.
    A passage's pairs count as often as they occur, shared ones once. Null texts and
    passages of fewer than two words match nothing.
    """
    templates = [(name, pairs) for name, text in notices or NOTICES if (pairs := word_pairs(text))]
    sizes = [len(pairs) for _, pairs in templates]
    reach = (2 - threshold) / threshold + 1e-9  # the larger passage has at most this many times the pairs of the smaller
    known = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("n"), F.array(*map(F.lit, pairs)).alias("pairs"))
        for name, pairs in templates
    ])
    rows = narrow(docs, "doc_id", "text").select("doc_id", F.explode(_passages(F.col("text"))).alias("passage"))
    words = F.split(_normalised(F.col("passage")), " ")
    rows = rows.where((F.size(words) - 1).between(max(1, min(sizes) / reach), max(sizes) * reach))
    rows = rows.select("doc_id", "passage", _once(words).alias("words")).withColumn("n", F.size("words") - 1)
    pairs = F.zip_with(F.slice("words", 1, F.col("n")), F.slice("words", 2, F.col("n")), lambda a, b: F.concat_ws(" ", a, b))
    rows = rows.select("doc_id", "passage", "n", _once(pairs).alias("pairs"))
    near = F.filter(known, lambda t: (t["n"] <= F.col("n") * reach) & (F.col("n") <= t["n"] * reach))
    scores = F.transform(near, lambda t: F.struct(
        (2 * F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / (t["n"] + F.col("n"))).alias("dice"), t["license"].alias("license")
    ))
    best = rows.select("doc_id", "passage", _once(F.array_max(scores)).alias("best")).where(F.col("best.dice") >= threshold)
    return best.select("doc_id", "passage", "best.license", "best.dice")


def enclosed_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id, license, dice, way``: notices anywhere in a text, whatever words stand around them.

    One row for every place where three words of a template stand that it is looked for by, if the
    words around them reach ``threshold`` with such a template or one much like it; the most similar one is
    given. ``way`` numbers the three words, as a text can be found by several. Unless ``notices``
    are given, short references and full licence texts are templates too.
    """
    templates = [
        (name, _words(text), word_pairs(text), 0, _words(text)[:3])
        for name, text in notices or [*NOTICES, *short_notices()] if len(_words(text)) > 2
    ]
    texts = [] if notices else [(name, _words(text), word_pairs(text)) for name, text in license_texts()]
    alike = lambda a, b: 2 * len(set(a) & set(b)) / (len(a) + len(b)) > ALIKE
    templates += [
        (name, words, pairs, at, own[at : at + 3])
        for _, own, own_pairs in texts for at in ANCHORS for name, words, pairs in texts if alike(own_pairs, pairs)
    ]
    openers = sorted({" ".join(opener) for *_, opener in templates})
    known = F.array(*[
        F.struct(
            F.lit(name).alias("license"), F.lit(" ".join(opener[:2])).alias("first"), F.lit(" ".join(opener[1:])).alias("second"),
            F.lit(at).alias("anchor"), F.lit(openers.index(" ".join(opener))).alias("way"),
            F.lit(len(words) - 1).alias("length"), F.lit(len(pairs)).alias("n"), F.split(F.lit("|".join(pairs)), "[|]").alias("pairs"),
        )
        for name, words, pairs, at, opener in templates
    ])
    rows = narrow(docs, "doc_id", "text").select("doc_id", _once(_normalised(F.col("text"))).alias("text"))
    rows = rows.where(F.col("text").rlike(rf"(?<![^ ])(?:{'|'.join(openers)})(?![^ ])"))
    rows = rows.select("doc_id", _once(F.split("text", " ")).alias("words")).withColumn("n", F.size("words") - 1)
    pairs = F.zip_with(F.slice("words", 1, F.col("n")), F.slice("words", 2, F.col("n")), lambda a, b: F.concat_ws(" ", a, b))
    rows = rows.select("doc_id", _once(pairs).alias("pairs"))
    pair = lambda at: F.get(F.col("pairs"), at - 1)
    firsts = sorted({" ".join(opener[:2]) for *_, opener in templates})
    places = F.filter(F.sequence(F.lit(1), F.size("pairs") - 1), lambda at: pair(at).isin(firsts))

    def dice(template: Column, at: Column) -> Column:
        window = F.array_distinct(F.slice("pairs", F.greatest(at - template["anchor"], F.lit(1)), template["length"]))
        return 2 * F.size(F.array_intersect(template["pairs"], window)) / (template["n"] + F.size(window))

    def best(at: Column) -> Column:
        opened = F.filter(known, lambda t: (t["first"] == pair(at)) & (t["second"] == pair(at + 1)))
        return F.array_max(F.transform(opened, lambda t: F.struct(
            dice(t, at).alias("dice"), t["license"].alias("license"), t["way"].alias("way")
        )))

    found = rows.select("doc_id", F.explode(F.transform(places, best)).alias("best")).where(F.col("best.dice") >= threshold)
    return found.select("doc_id", "best.license", "best.dice", "best.way")


def document_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id, licenses, n_notices, best_dice`` for every row of ``docs``.

    ``licenses`` lists the document's licences in order of name and is empty
    without a notice. Most notices are found in several ways, as a passage and amid the text, so
    ``n_notices`` takes the largest count of one way for each licence. Rows that share
    an id share their notices.
    """
    passages = license_notices(docs, notices, threshold).select("doc_id", "license", "dice", F.lit(-1).alias("way"))
    ways = passages.unionByName(enclosed_notices(docs, notices, threshold)).groupBy("doc_id", "license", "way").agg(
        F.count(F.lit(1)).alias("n"), F.max("dice").alias("dice")
    )
    counted = ways.groupBy("doc_id", "license").agg(F.max("n").alias("n"), F.max("dice").alias("dice"))
    found = counted.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.sum("n").alias("n_notices"), F.max("dice").alias("best_dice")
    )
    return narrow(docs, "doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "best_dice",
    )
