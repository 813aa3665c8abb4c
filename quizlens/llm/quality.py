"""Text quality from document statistics, by histogram gradient-boosted trees.

Statistics of whole texts are computed as arrays in Spark tasks.  Trees are grown on a
bounded sample of labelled documents, whose statistics fit the driver, and flattened into
arrays: a complete tree's node i has children 2i+1 and 2i+2, so a whole batch walks down
all trees with a few array lookups a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.language_id import remainder
from quizlens.llm.tables import read_documents, read_text_table
from quizlens.llm.text_arrays import parts, span_hashes, words

STATISTICS = [
    "log_bytes", "log_words", "word_bytes", "upper_share", "digit_share", "mark_share", "other_share",
    "line_share", "distinct_share", "top_word_share", "repeat_share", "long_word_share", "marked_word_share",
]
SAMPLE_ROWS = 20_000
BINS, DEPTH, TREES, RATE, LEAST_ROWS = 64, 4, 60, 0.2, 10


def _kinds() -> np.ndarray:
    """For each byte: is it A-Z, a digit, an ASCII mark, beyond ASCII, a line feed?"""
    b = np.arange(256)
    upper, digit = (b >= 65) & (b <= 90), (b >= 48) & (b <= 57)
    mark = (b > 32) & (b < 127) & ~upper & ~digit & ~((b >= 97) & (b <= 122))
    return np.array([upper, digit, mark, b >= 128, b == 10])


def text_statistics(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """For runs of rows: first, last, and their ``STATISTICS``; a null or empty text has zeros."""
    kinds = _kinds()
    for part in parts(column):
        rows, size = part.last - part.first, np.diff(part.offsets)
        w = words(part)
        counts, lengths = np.diff(w.rows), w.ends - w.starts
        text = np.repeat(np.arange(rows), counts)
        per_text = lambda values: np.bincount(text, values, rows)
        byte_sums = np.zeros((len(kinds), len(part.data) + 1), np.int64)
        for i, kind in enumerate(kinds):
            np.cumsum(kind[part.data], out=byte_sums[i, 1:])
        shares = np.diff(byte_sums[:, part.offsets]) / np.maximum(size, 1)
        hashes = span_hashes(part, w.starts, w.ends)
        order = np.lexsort((hashes, text))
        h, t = hashes[order], text[order]
        first = np.ones(len(h), bool)
        first[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
        runs = np.diff(np.append(np.flatnonzero(first), len(h)))
        top = np.zeros(rows)
        np.maximum.at(top, t[first], runs)
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        ends_in_mark = kinds[2][part.data[w.ends - 1]] if len(w.ends) else np.zeros(0)
        n = np.maximum(counts, 1)
        yield part.first, part.last, np.column_stack([
            np.log1p(size), np.log1p(counts), per_text(lengths) / n, *shares,
            np.bincount(t[first], minlength=rows) / n, top / n, per_text(again) / n, per_text(lengths > 25) / n, per_text(ends_in_mark) / n,
        ])


class Trees(NamedTuple):
    """Boosted trees as arrays: bin edges, and for each tree and node a statistic, a bin and a value."""

    edges: np.ndarray
    statistic: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        return 1 / (1 + np.exp(-self.margin(to_bins(rows, self.edges))))

    def margin(self, binned: np.ndarray) -> np.ndarray:
        out = np.full(len(binned), self.base)
        each = np.arange(len(binned))
        for statistic, bins, value in zip(self.statistic, self.bin, self.value):
            node = np.zeros(len(binned), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (binned[each, statistic[node]] > bins[node])
            out += value[node]
        return out


def to_bins(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T)]).astype(np.uint8)


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit boosted trees with logistic loss; rows of one label give a constant score."""
    nodes = 2 ** (DEPTH + 1) - 1
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((len(STATISTICS), BINS - 1))
    rate = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate / (1 - rate)))
    trees = Trees(edges, np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), 255), np.zeros((TREES, nodes)), base)
    if not len(rows) or labels.min() == labels.max():
        return trees
    binned = to_bins(rows, edges)
    margin = np.full(len(rows), base)
    flat = binned + np.arange(binned.shape[1]) * BINS
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                own = np.flatnonzero(node == at)
                if len(own) < 2 * LEAST_ROWS:
                    continue
                cells, size = flat[own].ravel(), binned.shape[1]
                sums = [np.bincount(cells, np.repeat(x, size), size * BINS).reshape(size, BINS).cumsum(1) for x in (slope[own], bend[own], np.ones(len(own)))]
                (g, h, n), (total_g, total_h) = sums, (slope[own].sum(), bend[own].sum())
                gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                gain[(n < LEAST_ROWS) | (len(own) - n < LEAST_ROWS)] = 0
                if gain.max() > 1e-6:
                    trees.statistic[tree, at], trees.bin[tree, at] = np.unravel_index(gain.argmax(), gain.shape)
            node = 2 * node + 1 + (binned[np.arange(len(rows)), trees.statistic[tree, node]] > trees.bin[tree, node])
        value = np.bincount(node, slope, nodes) / (np.bincount(node, bend, nodes) + 1) * RATE
        trees.value[tree] = value
        margin += value[node]
    return trees


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees on (doc_id, text) and (doc_id, quality 0 or 1).

    ``sample_rows`` bounds the labelled documents that are used: those of the smallest
    hashed ids.  Labels other than 0 and 1 are left out, and of a document's repeated labels
    the largest counts.  Without labels every score is one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows in text_statistics(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("quality")[first:last], pa.array(rows.tolist(), pa.list_(pa.float64()))], ["quality", "rows"])

    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").mapInArrow(run, "quality int, rows array<double>").collect()
    found.sort()
    return grow_trees(np.array([r.rows for r in found]).reshape(-1, len(STATISTICS)), np.array([r.quality for r in found], float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add score (0 to 1, the probability of label 1) and predicted (1 from 0.5 on) to documents.

    All other columns and all rows stay; a null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows in text_statistics(batch.column(0)):
                own = [c.slice(first, last - first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(trees.score(rows))], [f"c{i}" for i in range(len(own) + 1)])

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    fields = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept)]
    scored = docs.select(F.col("text").alias("_text"), *kept).mapInArrow(run, ", ".join([*fields, f"c{len(kept)} double"])).toDF(*kept, "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of them is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", remainder("doc_id", 3) == 1)
    trees = learn_quality(docs.where(~F.col("held_out")), read_text_table(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1))
    return score_quality(docs, trees).select("doc_id", "held_out", "score", "predicted")
