"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  All but the last return
the columns of ``documents``, and each works on what the one before it has kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.byte_bpe import encode_texts, read_vocabulary
from quizlens.llm.contamination import drop_contaminated
from quizlens.llm.language_id import DIMENSIONS, UNKNOWN, language_prototypes, predict_language
from quizlens.llm.near_duplicates import near_duplicate_groups
from quizlens.llm.quality import learn_quality, score_quality
from quizlens.llm.tables import read_documents, read_text_table
from quizlens.plans.output import cut


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that lack it, and drop those without text or letters.

    Languages are learned from the documents that name theirs.  Where none does, all texts
    with a letter stay as they are.
    """
    prototypes = language_prototypes(docs)
    found = predict_language(docs, prototypes or {"any": np.ones(DIMENSIONS)}).where(F.col("lang_pred") != UNKNOWN)
    named = found.withColumn("lang", F.coalesce("lang", "lang_pred")) if prototypes else found
    return named.select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk; it learns from ``labels``.

    Without labels of both kinds nothing can be told apart, and every document stays.
    """
    labels = read_text_table(spark, sf_dir, "labels")
    trees = learn_quality(docs, labels)
    if not trees.value.any():
        return docs
    return score_quality(docs, trees).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near-duplicates.

    Documents are near-duplicates when they share 80 % of their five-word shingles.  Rows
    that repeat a doc_id are one document.
    """
    groups = near_duplicate_groups(docs, shingle_words=5)
    dropped = groups.where("not kept").select("doc_id").distinct()
    rows = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return rows.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(rows.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` item."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes at which tokens end: doc_id, n_tokens, ids, ends."""
    return encode_texts(docs, read_vocabulary())


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is a table in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
