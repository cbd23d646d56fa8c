"""Licence notices in documents, by a trained classifier of sentences and lines.

A logistic regression over word n-grams learns licence families from their
usual notices, and an unknown class from ordinary paragraphs that use the same
words.  The least probability to accept is set on unknown paragraphs held out
from training.  A prediction counts as confirmed when the paragraph also holds
most words of one of the family's notices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CONFIRMED = 0.7
# Words that name a licence, or that a notice without a name opens with; other sentences are not looked at.
LICENCE_WORDS = (
    r"(?i)licen[cs]|copyright|copyleft|permission|warrant|public\s+domain|spdx|redistribut|creative\s+commons|\bcc[\s-]?(?:by|0)"
    r"|\b[al]?gpl|\bgnu\b|\bmit\b|\bbsd\b|\bmpl\b|apache|mozilla|source\s+code\s+form"
)
# The number of the line stands between these two before the part of a sentence that is on it.
LINE, PART = "\x01", "\x02"
_OPENING = r"[^\p{L}\p{N}\x01]*\p{Lu}"
SENTENCE_END = rf"(?<=[.!?][\"')\]]{{0,2}})[ \t]+(?={_OPENING})"
# Marked text is cut before a part that opens a sentence, and at lines without a letter or digit.
BREAK = (
    rf"(?<=[.!?][\"')\]]{{0,2}}\s{{0,4}})(?=\x01[0-9]+\x02{_OPENING})"
    r"|\x01[0-9]+\x02[^\p{L}\p{N}\x01]*(?=\x01|$)"
)

# Usual notices of each family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "GPL-2.0": [
        "This program is licensed under the GNU General Public License, version 2.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or any later version.",
    ],
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or any later version.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "EPL-2.0": ["This program is made available under the terms of the Eclipse Public License, version 2.0."],
    "CC0": ["To the extent possible under law, the author has dedicated this work to the public domain under the CC0 license."],
}
# Identifiers that source files name each family by, after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "Apache-2.0": ["Apache-2.0"],
    "MIT": ["MIT"],
    "GPL-3.0": ["GPL-3.0-only", "GPL-3.0-or-later"],
    "GPL-2.0": ["GPL-2.0-only", "GPL-2.0-or-later"],
    "AGPL-3.0": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "MPL-2.0": ["MPL-2.0"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "ISC": ["ISC"],
    "EPL-2.0": ["EPL-2.0"],
    "CC0": ["CC0-1.0"],
}
for _family, _names in IDENTIFIERS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names]
# Ordinary paragraphs with the same words, and notices of licences that are no family here; every third is held out to set the least probability.
ORDINARY = [
    "She renewed her driving licence at the office on Monday.",
    "The restaurant lost its license to sell alcohol.",
    "You need written permission from your parents to join the trip.",
    "The washing machine comes with a two year warranty.",
    "A new copyright law was debated in parliament this week.",
    "The pilot licence requires forty hours of flight.",
    "All software needs a valid license key before it starts.",
    "He asked for permission to leave early.",
    "The warranty does not cover damage caused by water.",
    "Copyright 2020 Example Publishing House, all rights reserved.",
    "Fishing without a licence is not allowed here.",
    "The version of the song in the public domain is older.",
    "The city will license street musicians from May.",
    "Please read the general terms of the warranty.",
    "The software company lost the copyright case.",
    "This software is licensed under the terms of a commercial license agreement, version 3.",
    "You may not redistribute or modify this program without a paid license from the company.",
    "Use of this library is subject to the terms of the license agreement between you and the vendor.",
    "This program is proprietary and may be used only under the terms of your commercial license.",
    "You may not copy, modify or distribute the software except as the license agreement permits.",
    "This work is licensed to you, not sold, under the terms published by the company.",
    "The library lends books and films to anyone who has a reader's permission.",
    "A license agreement between the two companies covers the library and its documentation.",
    "The vendor grants one license for each computer that runs this program.",
    "Any use of this product is subject to the terms of the vendor's license.",
    "The work is licensed for use in schools only.",
    "Each user needs a license for the library from the vendor.",
]


def words_of(text: Column) -> Column:
    """Lower-case words, with the dots of version numbers."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.array_remove(F.split(F.trim(plain), " +"), "")


def _examples(spark: SparkSession) -> DataFrame:
    """Notices and ordinary paragraphs, whole and with each word left out once.

    A notice that reads like another family's once a word is left out, such as
    one without "Affero", is no example of its own family.
    """
    rows = []
    for family, notices in NOTICES.items():
        rows += [(notice, family, False) for notice in notices]
    rows += [(paragraph, UNKNOWN, i % 3 == 2) for i, paragraph in enumerate(ORDINARY)]
    whole = spark.createDataFrame(rows, "paragraph string, family string, held_out boolean").withColumn(
        "words", words_of(F.col("paragraph"))
    )
    left_out = F.explode(F.sequence(F.lit(0), F.size("words")))
    examples = whole.select("family", "held_out", "words", left_out.alias("without")).select(
        "family", "held_out", (F.col("without") == 0).alias("entire"), F.filter("words", lambda word, i: i + 1 != F.col("without")).alias("words")
    )
    families = F.size(F.collect_set("family").over(Window.partitionBy("words")))
    return examples.withColumn("families", families).where("entire or families = 1").select("family", "held_out", "words")


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families in the order of its classes, and the least probability to accept."""
    families = [UNKNOWN, *NOTICES]
    known = F.array(*[F.lit(family) for family in families])
    examples = _examples(spark).withColumn("label", (F.array_position(known, F.col("family")) - 1).cast("double")).cache()
    steps = Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
            CountVectorizer(inputCol="grams", outputCol="features", binary=True),
            LogisticRegression(regParam=0.002, maxIter=60, family="multinomial"),
        ]
    )
    model = steps.fit(examples.where("not held_out"))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    strangest = model.transform(examples.where("held_out")).agg(F.max(best)).first()[0]
    examples.unpersist()
    return model, families, min(0.9, max(0.5, strangest))


def _passages(docs: DataFrame) -> DataFrame:
    """Sentences that may hold a notice, and the lines of those that go over several.

    Returns ``doc_id``, ``sentence`` (a number of its own), ``whole`` (false
    for a line of a longer sentence), ``paragraph`` (number of its first line)
    and ``words``.
    """
    mark = lambda i: F.concat(F.lit(LINE), i, F.lit(PART))
    numbered = F.transform(
        F.split(F.translate("text", LINE + PART, "  "), "\n"),
        lambda line, i: F.concat(mark(i), F.regexp_replace(line, F.lit(SENTENCE_END), mark(i))),
    )
    sentences = (
        docs.where(F.col("text").rlike(LICENCE_WORDS))
        .select("doc_id", F.explode(F.split(F.array_join(numbered, ""), BREAK)).alias("marked"))
        .withColumn("plain", F.regexp_replace("marked", r"\x01[0-9]+\x02", " "))
        .where(F.col("plain").rlike(LICENCE_WORDS))
        .withColumn("sentence", F.monotonically_increasing_id())
    )
    parts = F.filter(F.split("marked", LINE), lambda part: part.rlike(LICENCE_WORDS))
    first = F.regexp_extract("marked", r"\x01([0-9]+)\x02", 1)
    whole = F.struct(F.lit(True).alias("whole"), first.alias("paragraph"), F.col("plain").alias("passage"))
    lines = F.transform(
        parts,
        lambda part: F.struct(
            F.lit(False).alias("whole"), F.substring_index(part, PART, 1).alias("paragraph"), F.substring_index(part, PART, -1).alias("passage")
        ),
    )
    several = F.size(F.split("marked", LINE)) > 2
    pieces = F.when(several, F.concat(F.array(whole), lines)).otherwise(F.array(whole))
    return sentences.select("doc_id", "sentence", F.inline(pieces)).select(
        "doc_id", "sentence", "whole", F.col("paragraph").cast("int").alias("paragraph"), words_of(F.col("passage")).alias("words")
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices: one row per sentence or line that names a licence family.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    sentence may go over several lines, up to a line without a letter or
    digit; its lines are then judged too, as a notice need not end in a full
    stop.  Where both name the same family, the lines give the rows unless
    the whole sentence holds more of a notice than each of them.  Returns
    ``doc_id``, ``paragraph`` (number of the notice's first line, from 0),
    ``family``, ``probability``, ``likeness`` (share of the words of the
    family's closest notice that the passage has) and ``confirmed``, true from
    a likeness of 0.7.

    Passages of the unknown class, or less probable than the least
    probability, give no row; neither do null or empty texts.  Repeated rows
    and repeated notices give a row each.
    """
    model, families, least = train(docs.sparkSession)
    chance = vector_to_array("probability")
    known = F.array(*[F.lit(family) for family in families])
    passage = ["doc_id", "sentence", "whole", "paragraph"]
    scored = model.transform(_passages(docs)).select(
        *passage, "words", known[F.col("prediction").cast("int")].alias("family"), F.array_max(chance).alias("probability")
    )
    # How much of the family's notices a passage holds: the words of the longest confirmed one, then the best share.
    held = F.lit(None)
    for family, notices in NOTICES.items():
        found = []
        for notice in notices:
            common = F.size(F.array_intersect("words", words_of(F.lit(notice))))
            share = common / F.size(F.array_distinct(words_of(F.lit(notice))))
            found.append(F.struct(F.when(share >= CONFIRMED, common).otherwise(0).alias("common"), share.alias("share")))
        longest, closest = F.array_max(F.array(*found))["common"], F.array_max(F.array(*[one["share"] for one in found]))
        held = F.when(F.col("family") == family, F.struct(longest.alias("common"), closest.alias("share"))).otherwise(held)
    named = scored.where((F.col("family") != UNKNOWN) & (F.col("probability") >= least)).select(
        *passage, "family", "probability", held.alias("held")
    )
    same = Window.partitionBy("sentence", "family")
    of_whole = F.max(F.when(F.col("whole"), F.col("held"))).over(same)
    of_lines = F.max(F.when(~F.col("whole"), F.col("held"))).over(same)
    return (
        named.withColumn("as_whole", F.coalesce(of_whole > of_lines, of_whole.isNotNull()))
        .where(F.col("whole") == F.col("as_whole"))
        .withColumn("likeness", F.col("held.share"))
        .select("doc_id", "paragraph", "family", "probability", "likeness", (F.col("likeness") >= CONFIRMED).alias("confirmed"))
    )
