"""Licence notices in texts, by a passage classifier trained on known notices.

Features are all word n-grams of a passage, wherever they stand and whatever they
say.  A multinomial logistic regression gives each family a probability; how sure it
must be is calibrated on sentences that it never saw, which speak of licences without
granting one.  A passage counts only if it also holds enough of a template of its
family, so texts that hold too little of every template drop out early.  All work on
the corpus is DataFrame functions.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import row_key, stored
from quarry.sources.tables import read_table

UNKNOWN = "unknown"

#: Usual notices of each family; the last entry holds texts about licences and rights that grant none of them.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later",
        "Released under the GPL license, version 2 or later.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "Licensed under the LGPL, version 2.1 or later.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "Licensed under the AGPL, version 3.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, v. 2.0.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
        "Released into the public domain under the CC0 1.0 Universal license.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    UNKNOWN: (
        "All rights reserved. No part of this text may be copied without written permission of the author.",
        "She passed the test and got her driving license in the spring.",
        "The restaurant lost its license to serve wine last year.",
        "The warranty covers parts and labour for two years from the date of purchase.",
        "You need the permission of the owner to enter the garden.",
        "Copyright law differs between countries and has changed many times.",
        "The software is licensed to the customer under a separate agreement with the vendor.",
        "Parking is permitted on the left side of the road.",
        "Redistribution of wealth was the main subject of the debate.",
        "The gnu is a large antelope, and Apache is also the name of a people.",
        "The copyright of the photographs remains with the museum.",
        "He applied for a fishing license and paid the fee in cash.",
        "The warranty is void if the seal has been broken.",
        "Ask for permission before you copy material from this site.",
        "The license of the station expires at the end of next year.",
        "Smoking is not permitted in this building.",
        "The company licensed its brand to a maker of toys.",
        "An agreement on the use of the commons was reached by the villages.",
        "The court found that the copyright had been infringed.",
        "The driver could not show a valid license to the officer.",
    ),
}

LONGEST_FEATURE = 4
#: Variants of each template to learn from, and the share of their words that is left out.
VARIANTS = 40
LEFT_OUT_PERCENT = 10


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _starting_at(words: Column, at: Column) -> list[Column]:
    """The sequences of one to four words from ``at`` on, NULL where the words end before."""
    return [
        F.when(at + width <= F.size(words), F.concat_ws(" ", *(F.get(words, at + k) for k in range(width))))
        for width in range(1, LONGEST_FEATURE + 1)
    ]


def features_of(words: Column) -> Column:
    """Distinct sequences of one to four neighbouring words."""

    def all_of(given: Column) -> Column:
        grams = F.transform(given, lambda _, at: F.array(*_starting_at(given, at)))
        return F.array_distinct(F.array_compact(F.flatten(grams)))

    # The one-element array has the words worked out once, not for each sequence.
    return F.transform(F.array(words), all_of)[0]


def _constant_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table written into the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


@dataclass(frozen=True)
class LicenceModel:
    """Families, their intercepts, the features, a row of weights for each, and the least probability to trust."""

    families: list[str]
    intercepts: list[float]
    features: list[str]
    weights: DataFrame
    least_probability: float


def templates(spark: SparkSession) -> DataFrame:
    """``template, family, text`` of all known notices."""
    texts = [(family, text) for family, notices in TEMPLATES.items() for text in notices]
    rows = [{"template": i, "family": family, "text": text} for i, (family, text) in enumerate(texts)]
    return _constant_rows(spark, rows, "template:int,family:string,text:string")


def train(spark: SparkSession) -> LicenceModel:
    """Fit the classifier on variants of the templates with words left out.

    Every third sentence of the unknown class is kept out of the fit, with all its
    variants.  A notice must be surer than the classifier is of any of those.
    Words that are neighbours only because one between them was left out make no
    feature.
    """
    families = list(TEMPLATES)
    number = F.array_position(F.array(*(F.lit(f) for f in families)), F.col("family")) - 1
    words = words_of(F.col("text"))
    kept = F.filter(
        words, lambda w, i: (F.col("variant") == 0) | (F.pmod(F.hash("variant", i), F.lit(100)) >= LEFT_OUT_PERCENT)
    )
    examples = (
        templates(spark)
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
        .select("template", number.cast("double").alias("label"), F.array_intersect(features_of(kept), features_of(words)).alias("grams"))
        .coalesce(1)
        .cache()
    )
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2.0).fit(examples)
    vectors = counter.transform(examples)
    unknown = families.index(UNKNOWN)
    unseen = (F.col("label") == unknown) & (F.col("template") % 3 == 0)
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=50).fit(vectors.where(~unseen))
    licensed = F.array_max(F.slice(vector_to_array("probability"), 1, unknown))
    doubt = model.transform(vectors.where(unseen)).agg(F.max(licensed)).first()[0]
    examples.unpersist()
    by_feature = model.coefficientMatrix.toArray().T.tolist()
    rows = [{"gram": g, "w": w} for g, w in zip(counter.vocabulary, by_feature, strict=True)]
    return LicenceModel(
        families,
        model.interceptVector.toArray().tolist(),
        counter.vocabulary,
        stored(_constant_rows(spark, rows, "gram:string,w:array<double>"), "licence-weights"),
        max(0.5, doubt),
    )


def known_sequences(text: Column, features: list[str]) -> Column:
    """Where ``features`` stand in a text: ``lines, found``, the latter an array of ``first, last, gram``.

    ``first`` and ``last`` number the lines that a sequence starts and ends on.
    Lines without words, such as bare comment marks, do not count.
    """
    single = sorted({word for gram in features for word in gram.split(" ")})
    bare = F.transform(F.split(text, "[\r\n]+"), lambda line: F.regexp_replace(line, r"(?i)^\s*(?:rem|dnl)\s", ""))
    lines = F.filter(F.transform(bare, words_of), lambda words: F.size(words) > 0)

    def found(lines: Column) -> Column:
        words = F.flatten(lines)
        line_of = F.flatten(F.transform(lines, lambda words, i: F.array_repeat(i, F.size(words))))
        placed = F.transform(F.array(F.struct(words.alias("words"), line_of.alias("line"))), in_words)[0]
        return F.struct(F.size(lines).alias("lines"), placed.alias("found"))

    def in_words(text: Column) -> Column:
        def placed(at: Column, widths: slice) -> Column:
            grams = list(enumerate(_starting_at(text.words, at)))[widths]
            return F.array(
                *(
                    F.struct(text.line[at].alias("first"), F.get(text.line, at + more).alias("last"), gram.alias("gram"))
                    for more, gram in grams
                )
            )

        starts = F.array_compact(F.transform(text.words, lambda word, at: F.when(word.isin(single), at)))
        # Longer sequences are put together only where the next word is in some feature, too.
        go_on = F.filter(starts, lambda at: F.get(text.words, at + 1).isin(single))
        grams = F.concat(
            F.flatten(F.transform(starts, lambda at: placed(at, slice(1)))),
            F.flatten(F.transform(go_on, lambda at: placed(at, slice(1, None)))),
        )
        return F.filter(grams, lambda x: x.gram.isin(features))

    # The one-element arrays have the lines and words worked out once.
    return F.transform(F.array(lines), found)[0]


def passages_around(first: Column, last: Column, lines: Column) -> Column:
    """Passages of a text of so many ``lines`` that hold the lines ``first`` to ``last``: an array of ``first, last``.

    Passages are single lines and joined neighbouring ones.  Joined are 2, 4, 8
    ... lines, each half over the one before, up to twice the words of the
    longest template, so every notice lies whole in one of them however it is
    wrapped.
    """
    longest = max(len(re.findall("[A-Za-z0-9]+", notice)) for notices in TEMPLATES.values() for notice in notices)
    found = []
    for width in (1 << k for k in range((2 * longest - 1).bit_length() + 1)):
        step = max(1, width // 2)
        newest = first - first % step
        # The last passage of a width is the first that reaches the end of the text.
        stop = F.greatest(F.lit(0), lines - (width if width < 3 else step + 1))
        for at in (newest, newest - step)[: width]:
            holds = (at >= 0) & (at <= stop) & (at + width > last) & (lines > width // 2)
            found.append(F.when(holds, F.struct(at.alias("first"), (F.least(at + width, lines) - 1).alias("last"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def _fewest_words(words: list[str], n_features: float) -> int:
    """How many different ``words`` of a notice it takes, at least, for so many of its features."""
    held = 0
    for count, (_, times) in enumerate(Counter(words).most_common(), 1):
        held += times
        # No places have more sequences than those in one row.
        if sum(max(0, held - width) for width in range(LONGEST_FEATURE)) >= n_features:
            return count
    return len(words) + 1


def licence_passages(docs: DataFrame, model: LicenceModel, least_match: float = 0.5) -> DataFrame:
    """``row, first, last, family, probability, matched`` of all passages that grant a known licence.

    ``row`` is the :func:`row_key` of the document.  ``first`` and ``last`` number the lines that have words, from 0; passages
    may overlap.  ``matched`` is the share of the features of the closest
    template that the passage holds.
    """
    place = ["row", "first", "last"]
    known = templates(docs.sparkSession).where(F.col("family") != UNKNOWN)
    words = words_of(F.col("text"))
    known = known.select("template", "family", words.alias("words"), features_of(words).alias("g"))
    asked = [
        {"g": row["g"], "words": sorted(set(row["words"])), "fewest": _fewest_words(row["words"], least_match * len(row["g"]))}
        for row in known.collect()
    ]
    asked = F.from_json(F.lit(json.dumps(asked)), "array<struct<g:array<string>,words:array<string>,fewest:int>>")
    single = F.lit(sorted({word for gram in model.features for word in gram.split(" ")}))

    # No passage holds more of a template than its whole text: neither words nor, looked at only where those suffice, features.
    def has_words(said: Column) -> Column:
        return F.exists(asked, lambda t: F.size(F.array_intersect(t.words, said)) >= t.fewest)

    def has_features(text: Column) -> Column:
        def enough(found: Column) -> Column:
            return F.exists(asked, lambda t: F.size(F.array_intersect(t.g, found)) >= least_match * F.size(t.g))

        return F.exists(F.array(F.array_distinct(text.found.gram)), enough)

    lines = (
        docs.where(F.exists(F.array(F.array_intersect(single, words_of(F.col("text")))), has_words))
        .select(
            row_key().alias("row"),
            F.explode(F.filter(F.array(known_sequences(F.col("text"), model.features)), has_features)).alias("t"),
        )
        .select("row", "t.lines", F.inline("t.found"))
        .select("row", "gram", F.inline(passages_around(F.col("first"), F.col("last"), F.col("lines"))))
        .distinct()
    )
    lines = stored(lines, "licence-features")
    count = len(model.families)
    sums = lines.join(model.weights, "gram").groupBy(*place).agg(
        *(F.sum(F.col("w")[i]).alias(f"s{i}") for i in range(count))
    )
    power = [F.exp(F.col(f"s{i}") + model.intercepts[i]) for i in range(count)]
    chances = F.array(*(F.struct((p / sum(power)).alias("p"), F.lit(f).alias("f")) for p, f in zip(power, model.families)))
    likely = (
        sums.select(*place, F.array_max(chances).alias("best"))
        .where((F.col("best.f") != UNKNOWN) & (F.col("best.p") >= model.least_probability))
        .select(*place, F.col("best.f").alias("family"), F.col("best.p").alias("probability"))
    )
    known = known.select("template", "family", F.size("g").alias("size"), F.explode("g").alias("gram"))
    return (
        lines.join(likely, place)
        .join(known, ["gram", "family"])
        .groupBy(*place, "family", "probability", "template", "size")
        .agg((F.count(F.lit(1)) / F.col("size")).alias("share"))
        .groupBy(*place, "family", "probability")
        .agg(F.max("share").alias("matched"))
        .where(F.col("matched") >= least_match)
    )


def licensed(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, licences, n_notices`` of every document.

    ``licences`` lists the families found, sorted; it is empty for null and
    empty texts and where no notice is.  Rows that share an id or have none are
    told apart by their text.  ``n_notices`` counts passages of a family that do
    not overlap.
    """
    # Those that end first are the most passages without a common line.
    ends = F.array_sort(F.collect_set(F.struct("last", (-F.col("first")).alias("back"))))
    start = F.struct(F.lit(-1).alias("reach"), F.lit(0).cast("long").alias("n"))

    def count(done: Column, passage: Column) -> Column:
        new = F.struct(passage["last"].alias("reach"), (done.n + 1).alias("n"))
        return F.when(-passage.back > done.reach, new).otherwise(done)

    found = (
        licence_passages(docs.select("doc_id", "text"), model)
        .groupBy("row", "family")
        .agg(ends.alias("ends"))
        .select("row", "family", F.aggregate("ends", start, count, lambda done: done.n).alias("n"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("family")).alias("found"), F.sum("n").alias("n"))
    )
    found = stored(found, "licences-found")
    return docs.select("doc_id", row_key().alias("row")).join(found, "row", "left").select(
        "doc_id",
        F.coalesce("found", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n", F.lit(0).cast("long")).alias("n_notices"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence families granted in each document of the corpus."""
    return licensed(read_table(spark, root, "documents"), train(spark))
