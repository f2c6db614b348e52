"""Finds licence notices: a trained paragraph classifier, confirmed against known notices.

A logistic regression over word n-grams names the licence family of each paragraph, or
"unknown". Its threshold is set on paragraphs without a notice. A family then counts only if
the paragraph also has most of the words of one of that family's known notices.

A notice may be wrapped over several lines. So besides single lines, the classifier also reads
stretches of joined lines. It reads only those that have a word without which no known notice
can be confirmed; such words are rare in most texts.

The expression after an SPDX tag may name several licences. Each is judged by itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import documents, stored

UNKNOWN = "unknown"
# Common notices of each licence family.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "Boost": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
# The name that an SPDX tag gives each family; versions count only where the family has one.
SPDX_NAMES = {
    "AGPL": "AGPL",
    "Apache-2.0": "Apache-2.0",
    "BSD": "BSD",
    "Boost": "BSL-1.0",
    "CC-BY": "CC-BY-4.0",
    "CC-BY-NC": "CC-BY-NC-4.0",
    "CC-BY-SA": "CC-BY-SA-4.0",
    "GPL": "GPL",
    "ISC": "ISC",
    "LGPL": "LGPL",
    "MIT": "MIT",
    "MPL-2.0": "MPL-2.0",
}
SPDX_TAG = "SPDX-License-Identifier: "
_SPDX_NAME = r"(?:\(\s*)*[a-z0-9][a-z0-9.+-]*(?:\s*\))*"
SPDX_EXPRESSION = rf"(?i){SPDX_TAG.strip()}\s*({_SPDX_NAME}(?:\s+(?:and|or|with)\s+{_SPDX_NAME})*)"
# Pairs of words that say that a licence does not hold ("t" is what is left of "isn't").
DENIALS = [f"{no} {verb}" for no in ("not", "t", "never", "longer") for verb in ("licensed", "released", "distributed", "available", "covered", "published")]
FAMILIES = sorted(NOTICES)  # a family's label is its place here; the last label is "unknown"
SAMPLED_DOCUMENTS = 2_000  # whose paragraphs serve as examples without a notice
SAMPLED_PARAGRAPHS = 8_000
NOTICE_WORDS = "(?i)licen[sc]e|copyright|permission|redistribut|creative commons"
# Words of notices that many other texts have too, so they are poor signs of a notice.
COMMON_WORDS = set("a and any as be by can code copy file following form free found general in is it library may met not of or person program provided public purpose software source terms that the this to under use version with without work you".split())
NO_WORD = r"[^\p{L}\p{N}]+"
LEAST_PROBABILITY = 0.5
LEAST_SHARE = 0.7  # of a known notice's word pairs
FEATURES = 1 << 16


def words_of(text: str) -> Column:
    """Lower-case words and numbers of a paragraph."""
    return F.filter(F.split(F.lower(text), NO_WORD), lambda x: x != "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id and words of every paragraph (line) that has any."""
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("paragraph"))
    return lines.select("doc_id", words_of("paragraph").alias("words")).where(F.size("words") > 0)


def telling_words(notice: list[str]) -> set[str]:
    """Words of a notice of which any text with enough of its word pairs has one."""
    pairs = set(zip(notice, notice[1:], strict=False))
    chosen: set[str] = set()
    for word in sorted(set(notice), key=lambda x: (x in COMMON_WORDS, -len(x), x)):
        if sum(chosen.isdisjoint(pair) for pair in pairs) < LEAST_SHARE * len(pairs):
            break
        chosen.add(word)
    return chosen


def tagged_licences(line: Column) -> Column:
    """The line without its SPDX expression, then each licence of that expression as a tag of its own."""
    expression = F.regexp_replace(F.regexp_extract(line, SPDX_EXPRESSION, 1), r"(?i)\s+with\s+[a-z0-9.+-]+", "")
    tags = F.transform(F.split(expression, r"(?i)\s+(?:and|or)\s+"), lambda x: F.concat(F.lit(SPDX_TAG), x))
    rest = F.array(F.regexp_replace(line, SPDX_EXPRESSION, " "))
    return F.when(line.rlike(SPDX_EXPRESSION), F.concat(rest, tags)).otherwise(F.array(line))


def passages(docs: DataFrame) -> DataFrame:
    """doc_id, block and words of every line and stretch of lines that may hold a notice.

    A block lies between blank lines. The words of its lines are joined and cut into stretches
    that overlap by the longest notice, so each notice is whole in one of them. A stretch
    (``joined``) is trimmed to what could be of a notice, with just one word before it. Lines
    and stretches without any telling word are left out: no notice could be confirmed there.
    """
    known = [row["notice"] for row in _notices(docs.sparkSession).collect()]
    pairs = F.array(*map(F.lit, sorted({f"{a} {b}" for x in known for a, b in zip(x, x[1:], strict=False)})))
    telling = sorted(set().union(*map(telling_words, known)))
    has_telling = lambda words: F.arrays_overlap(words, F.array(*map(F.lit, telling)))
    may_hold = lambda text: has_telling(F.split(F.lower(text), NO_WORD))
    step = max(map(len, known))
    blocks = (
        docs.where(may_hold("text"))
        .select("doc_id", F.posexplode(F.split("text", r"\n[^\p{L}\p{N}\n]*\n")).alias("block", "text"))
        .where(may_hold("text"))
    )
    lines = (
        blocks.select("doc_id", "block", F.explode(F.split("text", "\n")).alias("line"))
        .where(may_hold("line"))
        .select("doc_id", "block", F.explode(tagged_licences(F.col("line"))).alias("line"))
        .select("doc_id", "block", F.lit(False).alias("joined"), words_of("line").alias("words"))
    )
    # The word before a notice stays, since it may deny it.
    of_notice = F.transform("words", lambda x, i: F.array_contains(pairs, F.concat_ws(" ", x, F.get("words", i + 1))))
    first, last = F.greatest(F.array_position("of_notice", True) - 1, F.lit(1)), F.size("words") - F.array_position(F.reverse("of_notice"), True) + 2
    trimmed = F.slice("words", first.cast("int"), (last - first + 1).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - step, F.lit(1)), F.lit(step))
    stretches = (
        blocks.select("doc_id", "block", words_of("text").alias("all"))
        .select("doc_id", "block", F.explode(F.transform(starts, lambda i: F.slice("all", i, 2 * step))).alias("words"))
        .where(has_telling("words"))
        .withColumn("of_notice", of_notice)
        .where(F.array_contains("of_notice", True))
        .select("doc_id", "block", F.lit(True).alias("joined"), trimmed.alias("words"))
    )
    return lines.unionByName(stretches).where(F.size("words") > 0)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(i, text) for i, family in enumerate(FAMILIES) for text in [*NOTICES[family], f"License-Identifier: {SPDX_NAMES[family]}"]]
    return spark.createDataFrame(rows, "label int, notice string").select("label", words_of("notice").alias("notice"))


def _pairs(words: str) -> Column:
    """The distinct pairs of neighbouring words."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b)))


def with_grams(rows: DataFrame) -> DataFrame:
    """Adds ``grams``: the words and the pairs of neighbouring words."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows).withColumn("grams", F.concat("words", "pairs"))


def examples(docs: DataFrame) -> DataFrame:
    """Labelled training paragraphs.

    Paragraphs of a bounded sample of documents that mention no licence are "unknown"; half
    of them also come with a notice added, labelled with its family.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where(~F.col("text").rlike(NOTICE_WORDS))
    plain = paragraphs(sample).withColumn("hash", F.xxhash64("words")).dropDuplicates(["hash"])
    plain = plain.orderBy("hash").limit(SAMPLED_PARAGRAPHS).select("words", "hash")
    notices = _notices(docs.sparkSession)
    known = [row.asDict() for row in notices.collect()]
    number = F.pmod("hash", F.lit(2 * len(known))).cast("int")  # the upper half gets no notice
    known_rows = docs.sparkSession.createDataFrame([(i, x["label"], x["notice"]) for i, x in enumerate(known)], "number int, label int, notice array<string>")
    joined = plain.withColumn("number", number).join(F.broadcast(known_rows), "number", "left")
    unknown = F.lit(len(FAMILIES))
    mixed = joined.select(
        F.concat(F.slice("words", 1, F.pmod("hash", F.lit(20)).cast("int")), F.coalesce("notice", F.array().cast("array<string>"))).alias("words"),
        F.coalesce("label", unknown).alias("label"),
        "hash",
    )
    whole = plain.select("words", unknown.alias("label"), "hash")
    alone = notices.select(F.col("notice").alias("words"), "label", F.lit(0).cast("long").alias("hash"))
    return mixed.unionByName(whole).unionByName(alone)


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the least probability at which a family is believed.

    A fifth of the examples is kept back: the threshold lies above every probability that a
    paragraph without a notice reaches there.
    """
    rows = stored(examples(docs), "licence-examples")
    kept_back = F.pmod(F.shiftright("hash", 8), F.lit(5)) == 1
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    regression = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-4)
    model = Pipeline(stages=[features, regression]).fit(with_grams(rows.where(~kept_back)))
    plain = model.transform(with_grams(rows.where(kept_back & (F.col("label") == len(FAMILIES)))))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(FAMILIES)))
    reached = plain.agg(F.max(best)).first()[0] or 0.0
    return model, max(LEAST_PROBABILITY, min(reached, 0.95))


def license_notices(docs: DataFrame) -> DataFrame:
    """For each row id of ``docs`` (doc_id, text): licences, the families found in its notices.

    Also returns n_paragraphs (lines with words), n_notices and the highest probability of a
    confirmed notice (null without one). Every line that is a notice counts; where none of a
    family is one by itself, a notice over several lines counts once between blank lines. Rows that share an id count as one document; a null or empty text has
    no paragraphs and no licences.
    """
    model, threshold = train(docs)
    chance = vector_to_array("probability")
    # Stored on both sides of the model: Spark would move later filters below it and work out words and chances again for each mention.
    to_score = stored(passages(docs), "licence-passages")
    scored = (
        model.transform(with_grams(to_score))
        .select("doc_id", "block", "joined", "words", F.col("prediction").cast("int").alias("label"), F.array_max(chance).alias("probability"))
        .withColumn("label", F.when(F.col("probability") >= threshold, F.col("label")).otherwise(len(FAMILIES)))
    )
    scored = stored(scored, "scored-passages")
    notices = _notices(docs.sparkSession).groupBy("label").agg(F.collect_list(_pairs("notice")).alias("notices"))
    share = F.array_max(
        F.transform("notices", lambda notice: F.size(F.array_intersect(_pairs("words"), notice)) / F.size(notice))
    )
    family = F.element_at(F.array(*map(F.lit, [*FAMILIES, UNKNOWN])), F.col("label") + 1)
    denied = F.arrays_overlap(_pairs("words"), F.array(*map(F.lit, DENIALS)))
    confirmed = F.coalesce((F.col("label") < len(FAMILIES)) & (share >= LEAST_SHARE) & ~denied, F.lit(False))
    by_block = (
        scored.join(F.broadcast(notices), "label", "left")
        .withColumn("notice", confirmed)
        .where("notice")
        .groupBy("doc_id", "block", family.alias("family"))
        .agg(F.greatest(F.count_if(~F.col("joined")), F.lit(1)).alias("n_notices"), F.max("probability").alias("probability"))
    )
    by_document = by_block.groupBy("doc_id").agg(
        F.sum("n_notices").alias("n_notices"),
        F.array_sort(F.collect_set("family")).alias("licenses"),
        F.max("probability").alias("probability"),
    )
    none = F.lit(0).cast("long")
    lines = F.regexp_count("text", F.lit(r"[\p{L}\p{N}][^\n]*")).cast("long")
    all_documents = docs.groupBy("doc_id").agg(F.sum(lines).alias("n_paragraphs"))
    return all_documents.join(by_document, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_paragraphs", none).alias("n_paragraphs"),
        F.coalesce("n_notices", none).alias("n_notices"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        "probability",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence families that each document's notices name."""
    return license_notices(documents(spark, sf_dir, "doc_id", "text"))
