"""Licence notices in text, by word-bigram similarity to known templates."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
#: Notices, and sentences of licence texts, by licence (SPDX identifiers where there is one).
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "The MIT License (MIT)",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        GNU_NOTICE.format(work="program", name="General Public License", version=3),
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        GNU_NOTICE.format(work="program", name="General Public License", version=2),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        GNU_NOTICE.format(work="library", name="Lesser General Public License", version=3),
    ],
    "LGPL-2.1": [GNU_NOTICE.format(work="library", name="Lesser General Public License", version=2.1)],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        GNU_NOTICE.format(work="program", name="Affero General Public License", version=3),
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License", "BSD 3-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved"],
}
# Before each passage stands the number of its line, between two control characters.
MARK = "\x02[0-9]+\x03"
SENTENCE_START = r"(?<=[.!?])\s+(?=[A-Z(©])"
# Lines without a letter or digit, as in comment blocks, count as blank.
PARAGRAPH_END = f"\n(?:{MARK}[^A-Za-z0-9\n\x02]*\n)++"
SENTENCE_END = f"\x01|{PARAGRAPH_END}|(?<=[.!?:])[ \t\r]*\n(?={MARK}[^A-Za-z0-9\n\x02]*[A-Z0-9])"


def words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words of lower-cased text; punctuation separates words."""

    def pairs(parts: Column) -> Column:
        count = F.greatest(F.size(parts) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(parts, 1, count), F.slice(parts, 2, count), lambda a, b: F.concat_ws(" ", a, b)))

    return bind(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != ""), pairs)


def passages(text: Column) -> Column:
    """The lines, sentences and paragraphs of a text, each once and after its mark."""

    def mark(at: Column) -> Column:
        return F.concat(F.lit("\x02"), (at + 1).cast("string"), F.lit("\x03"))

    def cut(lines: Column) -> Column:
        marked = F.transform(lines, lambda line, at: F.concat(mark(at), line))
        starts = F.transform(lines, lambda line, at: F.concat(mark(at), F.regexp_replace(line, F.lit(SENTENCE_START), F.concat(F.lit("\x01"), mark(at)))))
        sentences = F.split(F.array_join(starts, "\n"), SENTENCE_END)
        return F.array_distinct(F.concat(marked, sentences, F.split(F.array_join(marked, "\n"), PARAGRAPH_END)))

    return bind(F.split(F.translate(text, "\x01\x02\x03", "   "), "\n"), cut)


def telling_bigrams(templates: list[list[str]], low: float) -> list[str]:
    """Bigrams of which every passage that matches a template holds one at least.

    ``templates`` are lists of bigrams. A match holds at least the share ``low`` of its template's
    t bigrams, say n, so it cannot miss any t - n + 1 of them. Those chosen for another template come
    first, then the longest, which are the rarest as a rule.
    """
    chosen = set()
    for pairs in sorted(templates, key=len):
        spare = len(pairs) - math.ceil(len(pairs) * low - 1e-9) + 1
        chosen.update(sorted(pairs, key=lambda p: (p not in chosen, -len(p), p))[:spare])
    return sorted(chosen)


def holds_any(text: Column, bigrams: list[str]) -> Column:
    """Whether a text has one of the bigrams; most texts are settled by their single words."""
    parts = [b.split() for b in bigrams]
    uses = Counter(w for pair in parts for w in pair)
    words = {max(pair, key=lambda w: (len(w), -uses[w], w)) for pair in parts}
    word = F.arrays_overlap(F.split(F.lower(text), "[^a-z0-9]+"), F.array(*map(F.lit, sorted(words))))
    return F.when(word, F.arrays_overlap(word_bigrams(text), F.array(*map(F.lit, bigrams)))).otherwise(False)


def license_notices(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    least_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    search_all: bool = False,
) -> DataFrame:
    """Lines, sentences and paragraphs of whole texts that match a licence template.

    Sentences and paragraphs may run over several lines; a paragraph ends at a blank line.
    Such a passage matches when the Dice coefficient of its word bigrams and a template's reaches
    ``least_dice``. With t bigrams in the template, that needs between t * d / (2 - d) and
    t * (2 - d) / d in the passage, so a template is compared only with those of such a size; and
    only texts and passages with a bigram that no match can miss are compared at all
    (``search_all`` compares every one, with the same result). Templates of one word match nothing.

    Returns the id column, ``line_no`` (from 1) where the passage begins, ``license`` (the
    most similar; ties take the first name in order), ``dice`` and ``line``, the passage. Of
    passages that begin on one line and match one licence, the most similar is returned; one that
    only matches for a later, closer notice of the same licence in it is left out. Null and empty
    texts have no rows, repeated rows have theirs each, and other columns are not read.
    """
    low, high = least_dice / (2 - least_dice), (2 - least_dice) / least_dice
    known, fewest = [], math.inf
    for name, notices in sorted(templates.items()):
        for notice in notices:
            w = words(notice)
            pairs = sorted({f"{a} {b}" for a, b in zip(w, w[1:])})
            if not pairs:
                continue
            sizes = math.ceil(len(pairs) * low - 1e-9), math.floor(len(pairs) * high + 1e-9)
            known.append((name, pairs, sizes))
            fewest = min(fewest, sizes[0])

    def best(bigrams: Column) -> Column:
        size, scores = F.size(bigrams), []
        for place, (name, pairs, sizes) in enumerate(known):
            common = F.size(F.array_intersect(bigrams, F.array(*map(F.lit, pairs))))
            dice = F.when(size.between(*sizes), 2 * common / (size + len(pairs)))
            scores.append(F.struct(dice.alias("dice"), F.lit(-place).alias("place"), F.lit(name).alias("license")))
        return F.array_max(F.array(*scores))

    def place(x: Column) -> Column:
        first, last = (F.regexp_extract(x["passage"], f"{start}\x02([0-9]+)", 1).cast("int") for start in ("", "(?s).*"))
        line = F.regexp_replace(x["passage"], MARK, "")
        return F.struct(first.alias("line_no"), x["best"]["license"].alias("license"), (-x["best"]["dice"]).alias("far"), last.alias("last"), line.alias("line"))

    def innermost(found: Column) -> Column:
        def holds(x: Column) -> Column:
            return F.exists(found, lambda y: (y["license"] == x["license"]) & y["line_no"].between(x["line_no"] + 1, x["last"]) & (y["far"] <= x["far"]))

        return F.filter(found, lambda x: (x["last"] == x["line_no"]) | ~holds(x))

    def closest(found: Column) -> Column:
        def new(x: Column, at: Column) -> Column:
            before = F.get(found, at - 1)
            return (at == 0) | (before["line_no"] != x["line_no"]) | (before["license"] != x["license"])

        return F.filter(found, new)

    text, telling = F.col(text_col).cast("string"), telling_bigrams([pairs for _, pairs, _ in known], low)
    if not search_all:
        docs = docs.where(holds_any(text, telling))

    def compare(bigrams: Column) -> Column:
        if search_all:
            return best(bigrams)
        return F.when(F.arrays_overlap(bigrams, F.array(*map(F.lit, telling))), best(bigrams))

    # A passage of b bigrams has b + 1 words and b separators at least, after a mark of three characters or more.
    fit = F.filter(passages(text), lambda p: F.length(p) >= 2 * fewest + 4)
    judged = F.transform(fit, lambda p: F.struct(bind(word_bigrams(F.regexp_replace(p, MARK, "")), compare).alias("best"), p.alias("passage")))
    found = F.transform(F.filter(judged, lambda x: x["best"]["dice"] >= least_dice), place)
    matched = docs.select(F.col(id_col), F.explode_outer(bind(bind(F.array_sort(found), innermost), closest)).alias("best"))
    # A plain explode would have the optimiser put the whole search in a filter before it as well.
    matched = matched.where(F.col("best").isNotNull())
    return matched.select(id_col, "best.line_no", "best.license", (-F.col("best.far")).alias("dice"), "best.line")
