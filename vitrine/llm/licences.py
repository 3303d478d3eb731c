"""Licence notices in texts, found by their likeness to templates.

Texts are read sentence by sentence, and a sentence that is wrapped over several
lines by every run of its lines. Lines name a licence when the Dice coefficient of
their word bigrams and those of one of the licence's templates is high enough. The
coefficient can't be high if one side has far more bigrams than the other, so
lines are compared only with templates near their size.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices and opening sentences of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
]
SENTENCE_END = r"(?<=[.!?:])\s+|\n+"
SENTENCE_MARKS = ".", "!", "?", ":"
LEAST_DICE = 0.8
MATCH = "struct<dice: double, lines: int, start: int, licence: string>"


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def anchor_words(templates: list[list[str]], least_dice: float) -> list[str]:
    """Strings of which a sentence that is similar enough to some template must hold one.

    The coefficient asks for a least number of shared bigrams, so words are taken
    from each template until fewer than that are left without any of them: long
    words first, and those that many templates have.
    """
    common = Counter(w for bigrams in templates for w in {w for b in bigrams for w in b.split()})
    anchors: set[str] = set()
    for bigrams in templates:
        for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (len(w) < 7, -common[w], -len(w), w)):
            if sum(anchors.isdisjoint(b.split()) for b in bigrams) < len(bigrams) * least_dice / (2 - least_dice):
                break
            anchors.add(word)
    return sorted(w for w in anchors if not any(a in w for a in anchors - {w}))


def _bigrams(words: F.Column) -> F.Column:
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    both = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), following,
                      lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(both)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_dice: float = LEAST_DICE) -> DataFrame:
    """One row per sentence, or lines of one, of a document (doc_id, text) that read like a licence notice.

    Returns doc_id, place (number of the sentence, from 0, where every new line
    counts as one), licence (of the most similar template, the first by name
    among equals), dice and sentence. Of runs of lines that overlap, the most
    similar one is given. Case and punctuation don't count. NULL and empty texts have no sentences, and
    repeated rows are each reported. The templates are few and part of the
    query, so documents are read once and not shuffled.
    """
    known = [(licence, template_bigrams(text)) for licence, text in templates]
    # With a and b bigrams the coefficient is at most 2 * min(a, b) / (a + b).
    least, most = (lambda n: n * least_dice / (2 - least_dice)), (lambda n: n * (2 - least_dice) / least_dice)
    sizes = [len(b) for _, b in known]
    words_of = lambda c: F.split(F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " ")), " ")

    anchors = anchor_words([b for _, b in known], least_dice)
    # As the one element of an array, the lower-cased text is made once for all anchors.
    anchored = lambda c: F.exists(F.array(F.lower(c)), lambda low: reduce(or_, (low.contains(a) for a in anchors)))
    # Every line starts with its number; an empty line parts the sentences.
    numbered = F.transform(F.split("text", SENTENCE_END), lambda line, i: F.concat(
        i.cast("string"), F.lit(" "), line, F.when(F.substring(line, -1, 1).isin(*SENTENCE_MARKS), "\n").otherwise("")))
    unnumbered = lambda line: F.substr(line, F.instr(line, " ") + 1)
    sentences = docs.where(anchored("text")).select("doc_id", F.explode(F.split(F.array_join(numbered, "\n"), "\n\n")).alias("_lines"))
    split = sentences.where(anchored("_lines")).withColumn("_lines", F.split(F.rtrim("_lines", F.lit("\n")), "\n")).withColumn(
        "_words", F.transform("_lines", lambda line: F.array_remove(words_of(unnumbered(line)), "")))

    # A function of a value that is made once, as the one element of an array.
    once = lambda value, function: F.transform(F.array(value), function)[0]
    alike = lambda bigrams: F.least(*(F.when(F.size(bigrams).between(least(len(b)), most(len(b))), F.struct(
        (-2 * F.size(F.array_intersect(bigrams, F.array(*map(F.lit, b)))) / (F.size(bigrams) + len(b))).alias("dice"),
        F.lit(licence).alias("licence"))) for licence, b in known))
    # Lines with twice as many words as the longest notice may have bigrams only repeat themselves.
    most_words = int(2 * most(max(sizes)))

    def lines_from(start: F.Column) -> F.Column:
        """How many lines from ``start`` on can be one notice."""
        sums = F.aggregate(F.slice("_words", start, most_words), F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")),
                           lambda held, line: F.struct(
                               (held.lines + (held.words + F.size(line) <= most_words).cast("int")).alias("lines"),
                               (held.words + F.size(line)).alias("words")))
        return F.greatest(sums.lines, F.lit(1))

    def matches_from(start: F.Column) -> F.Column:
        return F.transform(F.sequence(F.lit(1), lines_from(start)), lambda lines: once(
            once(once(F.flatten(F.slice("_words", start, lines)), _bigrams), alike),
            lambda best: F.when(best.dice <= -least_dice, F.struct(
                best.dice.alias("dice"), lines.alias("lines"), start.alias("start"), best.licence.alias("licence")))))

    matches = F.array_compact(F.flatten(F.transform(F.sequence(F.lit(1), F.size("_lines")), matches_from)))
    apart = F.aggregate(F.array_sort(matches.cast(f"array<{MATCH}>")), F.array().cast(f"array<{MATCH}>"), lambda kept, m: F.when(
        F.exists(kept, lambda k: (m.start < k.start + k.lines) & (k.start < m.start + m.lines)), kept).otherwise(
        F.concat(kept, F.array(m))))
    found = F.transform(apart, lambda m: F.struct(
        F.substring_index(F.get("_lines", m.start - 1), " ", 1).cast("int").alias("place"), m.licence.alias("licence"),
        (-m.dice).alias("dice"),
        F.array_join(F.transform(F.slice("_lines", m.start, m.lines), unnumbered), "\n").alias("sentence")))
    return split.select("doc_id", F.inline(found))
