"""Licence statements in documents by Dice similarity with templates.

Lines and paragraphs are normalised to lower-case words and compared with licence
texts by their word bigrams. Two passages of a and b bigrams can only reach a
coefficient d if min(a, b) / max(a, b) is at least d / (2 - d), so most passages
and templates are ruled out by counting words. A bigram that a passage repeats
counts each time in its size and once as shared.

A statement may also share its line with other text. Words that are rare outside
licences (anchors) are therefore laid over the same words of each template, and the
run of words under the template is compared with it. All of it is column
expressions in the scan that reads the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import table_path

SIMILAR = 0.75
ANCHORS = ("apache cc commons copyright gnu granted licence licenced license licensed mozilla permission permitted redistribute "
           "redistribution reserved rights waived").split()

# Licence identifiers and the statements that declare them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your "
                 "option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                 "option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                 "option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("proprietary", "All rights reserved."),
]


def normalised(text: str | Column) -> Column:
    """Lower-case text with everything but letters, digits and line breaks as single spaces."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def bigrams(words: str | Column) -> Column:
    """Distinct pairs of neighbouring words."""
    n = F.size(words) - 1
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b)))


def template_rows(spark: SparkSession, templates: list[tuple[str, str]]) -> list[tuple[str, list[str], list[str]]]:
    """Licence, words and distinct word bigrams of every template."""
    table = (spark.range(1).select(F.explode(F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                                                       for name, text in templates))).alias("t"))
             .select("t.licence", F.split(F.trim(normalised(F.col("t.text"))), " ").alias("words")))
    return [tuple(row) for row in table.select("licence", "words", bigrams("words").alias("bigrams")).collect()]


def anchor_places(rows: list[tuple[str, list[str], list[str]]]) -> dict[str, list[tuple[int, int]]]:
    """Template and place of each anchor; a template without anchors has all its words as such."""
    places: dict[str, list[tuple[int, int]]] = {}
    for k, (_, words, _) in enumerate(rows):
        rare = set(ANCHORS) & set(words) or set(words)
        for at, word in enumerate(words):
            if word in rare:
                places.setdefault(word, []).append((k, at))
    return places


def statements_within(words: str, passages: str, rows: list[tuple[str, list[str], list[str]]], similar: float) -> Column:
    """Runs of `words` that are similar to a template of their length, the best of those that overlap.

    Runs inside one of the `passages` that is similar to a template itself are left out.
    """
    templates = F.array(*(F.struct(F.lit(len(own)).alias("size"), F.array(*map(F.lit, pairs)).alias("pairs")) for _, own, pairs in rows))
    places = F.create_map(*(x for word, found in anchor_places(rows).items() for x in (
        F.lit(word), F.array(*(F.struct(F.lit(k).alias("k"), F.lit(at).alias("at")) for k, at in found)))))

    def dice(run: Column, pairs: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(bigrams(run), pairs)) / (F.size(run) - 1 + F.size(pairs))

    def laid(anchor: Column) -> Column:
        def run(place: Column) -> Column:
            first = anchor["at"] - place["at"]
            start, end = F.greatest(first, F.lit(0)), F.least(first + templates[place["k"]]["size"], F.size(words))
            score = F.when(end - start > 1, dice(F.slice(words, start + 1, end - start), templates[place["k"]]["pairs"])).otherwise(0.0)
            return F.struct(score.alias("score"), (-start).alias("before"), start.alias("start"), end.alias("end"))

        return F.filter(F.transform(places[anchor["word"]], run), lambda r: r["score"] >= similar)

    def add(kept: Column, run: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(run)))

    def reported(passage: Column) -> Column:
        own = F.split(passage, " ")
        return F.exists(templates, lambda t: (F.size(own) > 1) & (dice(own, t["pairs"]) >= similar))

    anchors = F.filter(F.transform(words, lambda word, at: F.when(F.map_contains_key(places, word), F.struct(word.alias("word"), at.alias("at")))),
                       lambda anchor: anchor.isNotNull())
    best = F.aggregate(F.sort_array(F.flatten(F.transform(anchors, laid)), asc=False),
                       F.array().cast("array<struct<score:double,before:int,start:int,end:int>>"), add)
    texts = F.array_distinct(F.transform(best, lambda r: F.array_join(F.slice(words, r["start"] + 1, r["end"] - r["start"]), " ")))
    whole = F.transform(passages, lambda p: F.regexp_replace(F.trim(p), "[ \n]+", " "))
    return F.filter(texts, lambda text: ~F.exists(whole, lambda p: F.contains(p, text) & reported(p)))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Passages of `docs` (doc_id, text) that state a licence.

    A passage is a line, a paragraph, or a statement within one that has other text
    too. Returns doc_id, licence, score (the Dice coefficient) and the normalised
    passage, one row for each distinct passage with its most similar template, ties to
    the first licence by name. Null and empty texts have none; other columns are
    ignored and repeated rows repeat theirs.
    """
    rows = template_rows(docs.sparkSession, templates)
    ratio = similar / (2 - similar)
    fewest, most = min(len(pairs) for *_, pairs in rows) * ratio, max(len(pairs) for *_, pairs in rows) / ratio
    text = normalised(F.coalesce("text", F.lit("")))
    passages = F.array_union(F.split("text", "\n"), F.split("text", r"\n\s*\n"))
    anchored = F.col("text").rlike(rf"(?:^|[ \n])(?:{'|'.join(anchor_places(rows))})(?:[ \n]|$)")
    within = F.when(F.col("all_words").isNotNull(), statements_within("all_words", "passages", rows, similar)).otherwise(F.array().cast("array<string>"))
    # An exploded value is computed once, however often later steps use it.
    words = (docs.select("doc_id", F.explode(F.array(text)).alias("text"))
             .select("doc_id", F.explode(F.array(F.struct(passages.alias("passages"), F.when(anchored, F.split(F.trim("text"), "[ \n]+")).alias("all_words")))).alias("t"))
             .select("doc_id", "t.*")
             .select("doc_id", F.explode(F.transform(F.array_union("passages", within), lambda p: F.split(F.trim(p), "[ \n]+"))).alias("words"))
             .filter((F.size("words") - 1).between(fewest, most)))
    pairs = words.select("doc_id", "words", F.explode(F.array(bigrams("words"))).alias("bigrams"))
    n = F.size("words") - 1

    def compared(licence: str, template: list[str]) -> Column:
        shared = F.size(F.array_intersect("bigrams", F.array(*map(F.lit, template))))
        score = F.when(n.between(len(template) * ratio, len(template) / ratio), 2.0 * shared / (n + len(template))).otherwise(0.0)
        return F.struct(score.alias("score"), F.lit(licence).alias("licence"))

    scores = F.array(*(compared(licence, pairs) for licence, _, pairs in sorted(rows, key=lambda row: (row[0], row[2]), reverse=True)))
    # The largest score wins; among equals the last element, which is the first by name.
    best = F.aggregate(scores, F.struct(F.lit(0.0).alias("score"), F.lit("").alias("licence")),
                       lambda a, b: F.when(b["score"] >= a["score"], b).otherwise(a))
    return (pairs.select("doc_id", "words", F.explode(F.array(best)).alias("best")).filter(F.col("best.score") >= similar)
            .select("doc_id", "best.licence", "best.score", F.array_join("words", " ").alias("passage")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all `documents`."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
