"""Language identification with hyperdimensional profiles.

Every letter of Unicode has a random vector of signs of its own.  A run of three letters binds its letters'
vectors, each rotated by its place, by multiplication; a text bundles its runs by addition.
A language's prototype bundles the texts known to be in it, and a text is given the
language whose prototype is at the smallest angle.  What all prototypes have in common says
nothing about the language, so their mean is taken off both sides first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.tables import read_documents
from quizlens.llm.text_arrays import mix, parts

DIMENSIONS = 2048
PART_BYTES = 1 << 18
PART_ROWS = 500
PART_RUNS = 2048
# All letters of Unicode lie below this power of two, so a run of three fits into 54 bits.
LETTER_BITS = 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, and 0 where it is no letter."""
    letters = np.zeros(0x110000, np.int32)
    for code in range(1 << LETTER_BITS):
        if (char := chr(code)).isalpha():
            letters[code] = ord(char.lower()[0])
    return letters


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vectors of runs of three letters; a gap between words counts as letter 0."""
    letter = (1 << LETTER_BITS) - 1
    own, at = np.unique(np.concatenate([runs >> 2 * LETTER_BITS, runs >> LETTER_BITS & letter, runs & letter]), return_inverse=True)
    # each letter has hashed numbers of its own, and every bit of theirs is a sign
    numbers = own.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    signs = np.unpackbits(mix(numbers).view(np.uint8), axis=1).astype(np.int8) * 2 - 1
    first, second, third = at.reshape(3, -1)
    return np.roll(signs, 2, 1)[first] * np.roll(signs, 1, 1)[second] * signs[third]


def text_vectors(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first, last, whether each has a letter, and the unit vector of each."""
    for part in parts(column, PART_BYTES, PART_ROWS):
        rows = part.last - part.first
        codes = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = np.searchsorted(np.flatnonzero((part.data & 0xC0) != 0x80), part.offsets)
        letters = _letters()[codes].astype(np.int64)
        text = np.repeat(np.arange(rows), np.diff(begins))
        has_letter = np.zeros(rows, bool)
        has_letter[text[letters > 0]] = True
        # one gap stands between two words, however long it is
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (text[1:] != text[:-1])
        letters, text = letters[keep], text[keep]
        # a gap before and after each text, so that one letter makes a run too
        at = np.arange(len(text)) + 2 * text + 1
        line, owner = np.zeros(len(text) + 2 * rows, np.int64), np.zeros(len(text) + 2 * rows, np.int64)
        line[at] = letters
        counts = np.bincount(text, minlength=rows)
        owner = np.repeat(np.arange(rows), counts + 2)
        run = line[:-2] << 2 * LETTER_BITS | line[1:-1] << LETTER_BITS | line[2:]
        same = (owner[2:] == owner[:-2]) & (line[1:-1] > 0)
        pairs, times = np.unique(owner[:-2][same] << 3 * LETTER_BITS | run[same], return_counts=True)
        runs, place = np.unique(pairs & (1 << 3 * LETTER_BITS) - 1, return_inverse=True)
        vectors = np.zeros((rows, DIMENSIONS), np.float32)
        for low in range(0, len(runs), PART_RUNS):
            own = (place >= low) & (place < low + PART_RUNS)
            table = np.zeros((rows, min(PART_RUNS, len(runs) - low)), np.float32)
            table[pairs[own] >> 3 * LETTER_BITS, place[own] - low] = times[own]
            vectors += table @ _run_vectors(runs[low : low + PART_RUNS]).astype(np.float32)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        yield part.first, part.last, has_letter, vectors


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Learn from (text, lang): one vector of 16 KB for each language, null languages left out.

    Tasks add up their own texts; what reaches the driver grows with the number of
    languages alone.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, has_letter, vectors in text_vectors(batch.column("text")):
                for lang in set(langs[first:last][has_letter]):
                    chosen = (langs[first:last] == lang) & has_letter
                    sums[lang] = sums.get(lang, 0) + vectors[chosen].sum(0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])], ["lang", "sums"])

    sums = labelled.where("lang is not null").select("text", "lang").mapInArrow(bundle, "lang string, sums array<double>")
    totals = sums.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("v")).select("lang", "v.total").collect()
    return {r.lang: (v := np.array(r.total)) / max(np.linalg.norm(v), 1e-9) for r in sorted(rows, key=lambda r: r.lang)}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score to documents; all other columns stay as they are.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, or where
    no language is known.  The score is 1 where the text points exactly as the prototype
    does and 0 where it points the other way.  On a tie the first language by name wins.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    middle = np.mean(list(prototypes.values()), 0) if len(prototypes) > 1 else np.zeros(DIMENSIONS)
    targets = np.array([v - middle for v in prototypes.values()]).reshape(-1, DIMENSIONS)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, has_letter, vectors in text_vectors(batch.column(0)):
                best, score = np.full(last - first, len(targets)), np.zeros(last - first)
                if len(targets):
                    vectors = vectors - middle
                    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    cosines = vectors @ targets.T
                    best = np.where(has_letter, cosines.argmax(1), len(targets))
                    score = np.where(has_letter, (1 + cosines.max(1)) / 2, 0).clip(0, 1)
                own = [c.slice(first, last - first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(score)], [f"c{i}" for i in range(len(own) + 2)])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept)]
    schema = ", ".join([*fields, f"c{len(kept)} string", f"c{len(kept) + 1} double"])
    return docs.select(F.col("text").alias("_text"), *kept).mapInArrow(run, schema).toDF(*kept, "lang_pred", "score")


def remainder(key: str, parts: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo the number of folds; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", remainder("doc_id", 4) == 2)
    prototypes = language_prototypes(docs.where(~F.col("held_out")))
    return predict_language(docs.drop("lang"), prototypes).select("doc_id", "held_out", "lang_pred", "score")
