"""Licence notices in documents, by an exact set-similarity join.

A notice template is a set of words, and so is each block of a text: a line, alone and with
as many of the words after it as the longest notice has, so that wrapped notices are found.
A block matches when it holds ``CONTAINMENT`` of a template's words.  Words are ordered by
how often lines hold them, rarest first; a block that holds k of n words must hold one of the
n - k + 1 rarest, so only those prefixes are joined, and only texts with one are cut into blocks.

Besides, the places of a few fixed phrases are counted in every whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.tables import broadcast_if_small, read_documents
from quizlens.llm.word_columns import BETWEEN_WORDS, lower_ascii, row_key, word_array
from quizlens.plans.output import cut

CONTAINMENT = 0.8

# Phrases whose every place counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual wordings of one-line licence notices, the sentences by which whole licence texts are
# known, and SPDX lines, with the labels they give.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "this project is licensed under the terms of the MIT License"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("bsd", "distributed under the BSD License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "available under the Creative Commons Attribution-ShareAlike License"),
    ("cc0", "dedicated to the public domain under CC0 1.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License, version 3"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("reserved", "copyright, all rights reserved"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("apache-2.0", "SPDX-License-Identifier: Apache"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mpl-2.0", "SPDX-License-Identifier: MPL"),
]

# Words that lead up to a licence's name and do not tell which one it is.
LEADING = "a available dedicated distributed is licensed of project released subject terms the this to under".split()


def notice_templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(template, label, length, least, words): the set of each notice and how many of its words must match."""
    rows = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "template int, label string, text string")
    words = word_array(lower_ascii(F.col("text")))
    return rows.select("template", "label", F.size(words).alias("length"), F.array_distinct(words).alias("words")).withColumn("least", F.ceil(F.size("words") * CONTAINMENT - 1e-9).cast("int"))


def text_blocks(docs: DataFrame, vocabulary: list[str], reach: int) -> DataFrame:
    """(key, held): the words of ``vocabulary`` in each line, and in each line with the ``reach`` words after it."""
    lines = F.filter(F.transform(F.split(lower_ascii(F.col("text")), "\n"), word_array), lambda words: F.size(words) > 0)
    # a row of its own keeps the lines from being split again for each block
    whole = docs.select("key", F.explode(F.array(lines)).alias("lines"))
    held = lambda words: F.array_sort(F.array_intersect(words, F.lit(vocabulary)))

    def blocks(words: Column, at: Column) -> Column:
        after = F.transform(F.slice("lines", at + 2, F.lit(reach)), lambda line: F.slice(line, 1, reach))
        return F.array(held(words), held(F.concat(words, F.slice(F.flatten(after), 1, reach))))

    return whole.select("key", F.explode(F.flatten(F.transform("lines", blocks))).alias("held")).distinct()


def matching_notices(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(key, label, containment) of the notices in each block of a text.

    Of two notices in a block, one is left out when the other holds all its words besides
    ``LEADING`` and more, or the same ones and is closer to its template.
    """
    vocabulary = cut(templates.select(F.explode("words").alias("term")).distinct())
    docs = docs.select(row_key().alias("key"), "text")
    lines = docs.select("key", F.explode(F.split(lower_ascii(F.col("text")), "\n")).alias("text"))
    words = lines.select("key", F.explode(F.array_distinct(word_array(F.col("text")))).alias("term"))
    lines = cut(words.join(F.broadcast(vocabulary), "term").groupBy("key", "term").agg(F.count("*").alias("lines")))

    frequency = vocabulary.join(lines.groupBy("term").agg(F.sum("lines").alias("lines")), "term", "left")
    rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("lines", F.lit(0)).alias("lines"), "term")))
    ranked = templates.select("template", "label", "least", "words", F.explode("words").alias("term")).join(F.broadcast(frequency), "term")
    ranked = ranked.groupBy("template", "label", "least", "words").agg(rarity.alias("by"))
    prefix = F.slice("by.term", F.lit(1), F.size("by") - F.col("least") + 1)
    prefixes = cut(ranked.select("template", "label", "least", "words", F.explode(prefix).alias("term")))

    near = cut(lines.join(F.broadcast(prefixes.select("term").distinct()), "term", "left_semi").select("key").distinct())
    reach = templates.agg(F.max("length")).first()[0] or 1
    blocks = text_blocks(docs.join(broadcast_if_small(near), "key", "left_semi"), [r.term for r in vocabulary.collect()], reach)
    pairs = blocks.select("*", F.explode("held").alias("term")).join(F.broadcast(prefixes), "term")
    shared = F.array_intersect("held", "words")
    pairs = pairs.where((F.size("held") >= F.col("least")) & (F.size(shared) >= F.col("least")))
    match = F.struct((F.size(shared) / F.size("words")).alias("containment"), F.size("words").alias("words"), "label")
    names = F.array_except(shared, F.lit(LEADING))
    found = pairs.groupBy("key", "held").agg(F.collect_set(F.struct(names.alias("names"), match.alias("match"))).alias("found"))

    def covers(b: Column, a: Column) -> Column:
        more = F.size(b["names"]) > F.size(a["names"])
        return (F.size(F.array_except(a["names"], b["names"])) == 0) & (more | (F.size(b["names"]) == F.size(a["names"])) & (b["match"] > a["match"]))

    kept = F.filter("found", lambda a: ~F.exists("found", lambda b: covers(b, a)))
    return found.select("key", F.explode(kept).alias("own")).select("key", "own.match.label", "own.match.containment")


def _gaps(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("  "), F.lit(" ")))


def phrase_places(docs: DataFrame) -> DataFrame:
    """Add n_words, n_base, first_word, last_word and base labels of ``PHRASES`` to documents.

    Words stand between double spaces here, so a phrase with a space on both sides is found
    at word borders only, and phrases that follow each other do not share a space.
    """
    spaced = F.regexp_replace(F.concat(F.lit(" "), lower_ascii(F.coalesce("text", F.lit(""))), F.lit(" ")), BETWEEN_WORDS, "  ")
    found = docs.select("doc_id", row_key().alias("key"), spaced.alias("spaced")).withColumn("n_words", (_gaps(F.col("spaced")) - 1).cast("long"))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        words = phrase.split()
        wanted = f" {'  '.join(words)} "
        has = F.contains("spaced", F.lit(wanted))
        left = F.octet_length(F.replace("spaced", F.lit(wanted), F.lit("")))
        places.append(F.when(has, (F.octet_length("spaced") - left) / len(wanted)).otherwise(0))
        firsts.append(F.when(has, _gaps(F.substring_index("spaced", wanted, 1))))
        lasts.append(F.when(has, F.col("n_words") - _gaps(F.substring_index("spaced", wanted, -1)) - len(words)))
        labels.append(F.when(has, F.lit(label)))
    return found.select(
        "doc_id", "key", "n_words", sum(places).cast("long").alias("n_base"), F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"), F.array_compact(F.array(*labels)).alias("found"),
    )


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices of documents (doc_id, text), a row per document.

    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and last_word (the
    smallest and largest word number at which one starts, else null), base_labels, labels
    (with those of all notices; both distinct, sorted, joined by commas) and score: 1 with a phrase, else the best containment of a notice, else 0.  A-Z count as a-z, and a
    null text is empty.  Repeated rows are kept and get the same findings.
    """
    templates = cut(notice_templates(docs.sparkSession, notices))
    notices_found = matching_notices(docs, templates).groupBy("key").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    every = phrase_places(docs).join(notices_found, "key", "left")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return every.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("found")).alias("base_labels"),
        joined(F.concat("found", F.coalesce("more", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every text of ``documents``."""
    return scan_licenses(read_documents(spark, data_dir))
