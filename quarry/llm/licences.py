"""Licence notices in text, found by a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs names the
licence family of each paragraph, or says that it is none.  It is trained here:
on the notices below, alone and beside ordinary words, against a bounded sample
of the corpus's own paragraphs.  The probability from which a family counts is
calibrated on sampled paragraphs that training hasn't seen, and a prediction
stands only if the paragraph also holds most of one of the family's notices.
All of it is DataFrame functions and MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import tables

#: The usual short notices of each licence family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
FAMILIES = ["none", *NOTICES]
#: Word pairs that tell families with alike notices apart: a notice without one that the paragraph has doesn't fit it.
TELLING = [
    *(" ".join(codes) for codes in permutations(("by", "nc", "nd", "sa"), 2)),
    "attribution noncommercial", "attribution noderivatives", "attribution noderivs", "attribution sharealike",
    "noncommercial noderivatives", "noncommercial noderivs", "noncommercial sharealike",
    "gnu affero", "gnu lesser", "gnu library", "gnu free",
]
PLACES = 1 << 14
#: Documents whose paragraphs stand for ordinary text in training and calibration, at most.
SAMPLE_DOCUMENTS = 400
#: Share of a notice's word pairs that a paragraph must hold.
OVERLAP = 0.7


@dataclass(frozen=True)
class LicenceModel:
    """The fitted classifier and the probability from which a family counts."""

    classifier: LogisticRegressionModel
    least: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str) -> Column:
    return F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, lines, text, words) for each line of a document; a null text has one empty line.

    A sentence that is wrapped over several lines has a further row, with all of
    them joined: it goes on until a line ends in a full stop or a blank one comes.
    paragraph is the first line's number from 0, and lines how many there are.

    The words come out of the generator with the line: later filters then work
    on them as they are, where Spark would otherwise split the text anew.
    """
    filled = lambda line: line.rlike(r"[\p{L}\p{N}]")
    stops = lambda line: F.substring(line, -8, 8).rlike(r"[.!?][^\p{L}\p{N}]*$")
    row = lambda text, first, count: F.struct(first.alias("paragraph"), count.alias("lines"), text.alias("text"), _words(text).alias("words"))
    goes_on = lambda line, i: filled(line) & ~stops(line) & F.coalesce(filled(F.get("all_lines", i + 1)), F.lit(False))
    split = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("all_lines"))
    ends = split.withColumn("ends", F.filter(F.transform("all_lines", lambda line, i: F.when(~goes_on(line, i), i)), lambda i: i.isNotNull()))
    first = lambda k: F.coalesce(F.get("ends", k - 1) + 1, F.lit(0))
    spans = F.filter(F.transform("ends", lambda end, k: F.struct(first(k).alias("first"), (end - first(k) + 1).alias("count"))), lambda span: span["count"] > 1)
    joined = F.transform(spans, lambda span: row(F.array_join(F.slice("all_lines", span["first"] + 1, span["count"]), " "), span["first"], span["count"]))
    single = F.transform("all_lines", lambda line, i: row(line, i, F.lit(1)))
    return ends.select("doc_id", F.explode(F.concat(single, joined)).alias("line")).select("doc_id", "line.*")


def _featured(rows: DataFrame) -> DataFrame:
    worded = rows.withColumn("pairs", _pairs("words")).withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(numFeatures=PLACES, binary=True, inputCol="terms", outputCol="features").transform(worded)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(i, family, text) for i, (family, text) in enumerate((f, t) for f, texts in NOTICES.items() for t in texts)]
    return spark.createDataFrame(rows, "notice int, family string, notice_text string")


def fit(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LicenceModel:
    """Train on the notices and on the paragraphs of the documents with the smallest hashed ids."""
    notices = _notices(docs.sparkSession)
    chosen = docs.select("doc_id").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample_documents)
    ordinary = paragraphs(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).filter("lines = 1")
    # Sampled paragraphs that speak of licences aren't ordinary text.
    ordinary = ordinary.filter(~F.arrays_overlap("words", F.array(*map(F.lit, ("licensed", "license", "licence", "rights", "copyright", "permission"))))).dropDuplicates(["text"]).withColumn("place", F.xxhash64("text")).cache()
    count = sum(map(len, NOTICES.values()))
    beside = ordinary.withColumn("notice", F.pmod("place", F.lit(count)).cast("int")).join(F.broadcast(notices), "notice")
    few = F.array_join(F.slice(F.split("text", " "), 1, F.pmod(F.shiftright("place", 8), F.lit(12)).cast("int")), " ")
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1
    known = notices.select(label.alias("label"), F.col("notice_text").alias("text")).union(beside.select(label, F.concat_ws(" ", few, "notice_text")))
    train = known.union(ordinary.filter("pmod(place, 4) != 0").select(F.lit(0.0), "text"))
    classifier = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25).fit(_featured(train.withColumn("words", _words(F.col("text")))).select("label", "features"))
    unseen = classifier.transform(_featured(ordinary.filter("pmod(place, 4) = 0")).select("features"))
    highest = unseen.agg(F.max(1 - vector_to_array("probability")[0])).first()[0]
    ordinary.unpersist()
    return LicenceModel(classifier, max(0.5, min(0.95, highest or 0.0)))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap) for each paragraph with a licence notice.

    paragraph counts lines from 0; a notice wrapped over several lines has the
    number of the first line of its sentence.  family is `unknown` where the classifier
    sees a licence but no notice of the family it names is in the paragraph, or
    the paragraph has words that tell it from that family (TELLING).  Null and
    empty texts have no paragraphs with notices, very long ones are read whole,
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    scored = model.classifier.transform(_featured(paragraphs(docs.select("doc_id", "text"))).select("doc_id", "paragraph", "lines", "pairs", "features"))
    chance = vector_to_array("probability")
    likely = scored.filter("prediction != 0").select("doc_id", "paragraph", "lines", "pairs", chance[F.col("prediction").cast("int")].alias("probability"), F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1).alias("named"))
    notices = _notices(docs.sparkSession).withColumn("notice_words", _words(F.col("notice_text"))).withColumn("notice_pairs", F.array_distinct(_pairs("notice_words")))
    notices = notices.groupBy(F.col("family").alias("named")).agg(F.collect_list("notice_pairs").alias("notices"))
    telling = F.array_intersect("pairs", F.array(*map(F.lit, TELLING)))
    fits = lambda pairs: F.size(F.array_except(telling, pairs)) == 0
    held = F.transform("notices", lambda pairs: F.when(fits(pairs), F.size(F.array_intersect(pairs, "pairs")) / F.size(pairs)).otherwise(0.0))
    compared = likely.filter(F.col("probability") >= model.least).join(F.broadcast(notices), "named").withColumn("overlap", F.array_max(held))
    family = F.when(F.col("overlap") >= OVERLAP, F.col("named")).otherwise("unknown")
    found = compared.select("doc_id", F.struct("paragraph", "lines", family.alias("family"), "probability", "overlap").alias("notice"))
    # Of a wrapped notice and its single lines, the one that names the family counts.
    found = found.filter("notice.lines = 1 or notice.family != 'unknown'").groupBy("doc_id").agg(F.collect_list("notice").alias("all_found"))
    holds = lambda long, line: (long["lines"] > 1) & (line["lines"] == 1) & line["paragraph"].between(long["paragraph"], long["paragraph"] + long["lines"] - 1)
    told = lambda x: F.exists("all_found", lambda y: (holds(y, x) & (x["family"] == "unknown")) | (holds(x, y) & (x["family"] == y["family"])))
    return found.select("doc_id", F.explode(F.filter("all_found", lambda x: ~told(x))).alias("notice")).select("doc_id", "notice.paragraph", "notice.family", "notice.probability", "notice.overlap")


def documents_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents table."""
    docs = tables.load(spark, sf_dir, "documents")
    return find_licences(docs, fit(docs))
