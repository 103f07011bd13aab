"""Find licence notices in texts by the Dice coefficient of their word bigrams with licence templates.

Every run of words of about a template's length is compared, so a notice may stand alone,
inside a sentence or wrap over lines.  Two sets of bigrams can only reach a coefficient when
neither is much larger than the other, so templates out of these bounds are passed over.  All
of it is one projection of built-in functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import documents

SIMILARITY = 0.8
#: Words too common to tell a notice from other texts.
COMMON_WORDS = set("a all and any be by for free in is of on or that the this to under use with you".split())
#: Words that tell licences with the same phrases apart.  A run of words must hold those of its template
#: and no others, as "licensed under the terms of the" alone is similar to a notice of any licence.
NAMING_WORDS = sorted(
    "1 2 3 4 affero agpl apache bsd cc cc0 commons gnu gpl isc lesser lgpl mit mozilla mpl nc nd noderivatives noncommercial sa sharealike unlicense zero".split()
)

#: Licences by SPDX identifier, with the names that notices give them.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
}
#: Ways to say that something is under a licence.
NOTICES = ["Released under the {}.", "This project is licensed under the {}.", "This work is licensed under the {}.", "This project is licensed under the terms of the {}.", "Licensed under the {}."]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Notices and parts of licence texts, each with the SPDX identifier of its licence.
TEMPLATES = [
    *((licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in [*NAMES, "CC0-1.0", "Unlicense"]),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for kind, name in CREATIVE_COMMONS.items()),
    *((licence, FREE_SOFTWARE.format(*names[0].split(", version "))) for licence, names in NAMES.items() if "GNU" in names[0]),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    # Both BSD texts begin like this; the longer one goes on with a third condition.
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: A licence whose text holds all of another one's, which is then not reported beside it.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def template_bigrams(text: str) -> list[str]:
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def telling_words(bigrams: list[str], similarity: float) -> set[str]:
    """Words of which every text similar to a template has at least one.

    A similar text lacks only so many of the template's bigrams; these words, the longest
    first and common ones last, stand in more than that.
    """
    lacking = len(bigrams) - math.ceil(similarity * len(bigrams) / (2 - similarity) - 1e-9)
    chosen: set[str] = set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if sum(not chosen.isdisjoint(b.split()) for b in bigrams) > lacking:
            break
        chosen.add(word)
    return chosen


def words_of(text: Column) -> Column:
    """The words in lower case; words are runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def successive(words: Column) -> Column:
    """The pairs of successive words, in order."""
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def dice(unit: Column, template: Column) -> Column:
    """A struct of the coefficient of two sets of bigrams and the template's licence."""
    common = F.size(F.array_intersect(unit, template["pairs"]))
    return F.struct((2.0 * common / (F.size(unit) + F.size(template["pairs"]))).alias("dice"), template["licence"].alias("licence"))


def compare_runs(text: Column, known: Column, pairs: list[str]) -> Column:
    """The coefficients of runs of words with templates of about their length.

    The most similar run begins and ends with bigrams of the template, so only such runs
    are compared, and only those with enough of these bigrams in between.
    """
    naming = F.array(*map(F.lit, NAMING_WORDS))

    def of_template(words: Column, successors: Column, places: Column, t: Column) -> Column:
        def from_place(first: Column, k: Column) -> Column:
            ends = F.filter(F.slice(places, k + t["least"], t["most"]), lambda last: last - first < t["most"])
            named = F.filter(ends, lambda last: F.array_intersect(naming, F.slice(words, first + 1, last - first + 2)) == t["names"])
            return F.transform(F.transform(named, lambda last: F.array_distinct(F.slice(successors, first + 1, last - first + 1))), lambda unit: dice(unit, t))

        return F.flatten(F.transform(places, from_place))

    def of_words(words: Column, successors: Column) -> Column:
        hits = F.filter(F.transform(successors, lambda pair, i: F.struct(i.alias("place"), pair.alias("pair"))), lambda h: h["pair"].isin(pairs))

        def of_hits(hits: Column) -> Column:
            def compare(t: Column) -> Column:
                places = F.transform(F.filter(hits, lambda h: F.array_contains(t["pairs"], h["pair"])), lambda h: h["place"])
                return bound(places, lambda places: of_template(words, successors, places, t))

            # Only templates whose naming words all occur can match.
            said = F.array_intersect(naming, words)
            possible = bound(said, lambda said: F.filter(known, lambda t: F.size(F.array_except(t["names"], said)) == 0))
            return F.flatten(F.transform(possible, compare))

        return bound(hits, of_hits)

    return bound(words_of(text), lambda words: bound(successive(words), lambda successors: of_words(words, successors)))


def find_licences(text: Column, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> Column:
    """The licences that a text names: structs of ``dice`` and ``licence``, most similar first, one per licence."""
    kind = "array<struct<dice:double,licence:string>>"
    smallest, largest = similarity / (2 - similarity), (2 - similarity) / similarity
    sets = [(licence, template_bigrams(template), sorted(set(NAMING_WORDS).intersection(template_words(template)))) for licence, template in templates]
    words = sorted({word for _, pairs, _ in sets for word in telling_words(pairs, similarity)})
    known = F.array(
        *(
            F.struct(
                F.lit(licence).alias("licence"),
                F.array(*map(F.lit, pairs)).alias("pairs"),
                F.array(*map(F.lit, names)).cast("array<string>").alias("names"),
                F.lit(math.ceil(len(pairs) * smallest - 1e-9)).alias("least"),
                F.lit(math.floor(len(pairs) * largest + 1e-9)).alias("most"),
            )
            for licence, pairs, names in sets
        )
    )
    runs = compare_runs(text, known, sorted({pair for _, pairs, _ in sets for pair in pairs}))

    def best(similar: Column) -> Column:
        names = F.array_distinct(F.transform(similar, lambda f: f["licence"]))
        for longer, shorter in INCLUDES.items():
            names = F.when(F.array_contains(names, longer), F.array_remove(names, shorter)).otherwise(names)
        return F.transform(names, lambda n: F.element_at(F.filter(similar, lambda f: f["licence"] == n), 1))

    similar = F.sort_array(F.filter(runs, lambda f: f["dice"] >= similarity), asc=False)
    return F.when(text.rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"), bound(similar, best).cast(kind)).otherwise(F.array().cast(kind))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the most similar ``licence`` and its ``dice``, and all ``licences`` found.

    Texts without a notice, null and empty ones have a null licence.  "All rights reserved." grants
    no licence and is not reported.  Null ids and repeated rows
    are kept as they are, other columns are ignored, and no row leaves its partition.
    """
    found = docs.select("doc_id", find_licences(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("found"))
    return found.select("doc_id", F.get("found", F.lit(0))["licence"].alias("licence"), F.get("found", F.lit(0))["dice"].alias("dice"), F.col("found.licence").alias("licences"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licences(documents(spark, tables))
