"""Scoring texts with an interpolated modified Kneser-Ney bigram model counted in Spark.

Tokens are hashed words and one end per text.  Tasks count the pairs of their texts and
send them, packed, to shards by hash; each shard adds them up and stores sorted arrays of
hashes and counts as files in the shared folder.  Scoring tasks map these files into
memory, so a worker holds only the pages it touches however large the model is, and all
workers of a machine share them.

A pair is stored as two 32-bit word hashes, multiplied by an odd number: this spreads the
pairs of a frequent word over all shards and can be undone.  Words of equal 32-bit hash
share their statistics as contexts and continuations; their counts stay apart, as single
words are kept by 64-bit hashes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.language_id import remainder
from quizlens.llm.tables import read_documents
from quizlens.llm.text_arrays import parts, span_hashes, words
from quizlens.plans.output import cut
from quizlens.session import run_folder

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
SPREAD = 0xD1342543DE82EF95
UNSPREAD = np.uint64(pow(SPREAD, -1, 1 << 64))
CHUNK_TOKENS = 3_000_000
SHARD_BYTES = 16 << 20


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first, last, token hashes, the hashes before them, and each row's first token."""
    for part in parts(column):
        w = words(part)
        rows = w.rows + np.arange(len(w.rows))
        tokens = np.full(rows[-1], END)
        inside = np.ones(len(tokens), bool)
        inside[rows[1:] - 1] = False
        tokens[inside] = span_hashes(part, w.starts, w.ends)
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[rows[:-1]] = START
        yield part.first, part.last, tokens, before, rows


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return ((before >> np.uint64(32) << np.uint64(32)) | (tokens >> np.uint64(32))) * np.uint64(SPREAD)


def _shards(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first, axis=0, dtype=np.int64)


def _send(keys: np.ndarray, values: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each shard that sorted keys fall into."""
    bounds = np.searchsorted(_shards(keys, bits), np.arange((1 << bits) + 1))
    own = np.flatnonzero(np.diff(bounds))
    pack = lambda a: pa.array([a[bounds[i] : bounds[i + 1]].tobytes() for i in own], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pack(keys), pack(values.astype(np.uint32))], ["shard", "keys", "counts"])


def _count(docs: DataFrame, bits: int, in_pairs: bool) -> DataFrame:
    """Counts of words or of pairs, added up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, tokens, before, _ in _tokens(batch.column("text")):
                held.append(_pairs(before, tokens) if in_pairs else tokens)
                size += len(tokens)
                if size >= CHUNK_TOKENS:
                    yield _send(*np.unique(np.concatenate(held), return_counts=True), bits)
                    held, size = [], 0
        if held:
            yield _send(*np.unique(np.concatenate(held), return_counts=True), bits)

    # a row without keys for each shard, so that every shard is stored and a missing file is an error
    shards = docs.sparkSession.range(1 << bits).select("id", F.lit(b""), F.lit(b""))
    return docs.select("text").mapInArrow(run, "shard long, keys binary, counts binary").union(shards)


def _word_facts(keys: np.ndarray, columns: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct words and their five statistics, summed a column at a time; other columns are zero."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    facts = np.zeros((len(first), 5), np.uint32)
    for column, ones in columns.items():
        facts[:, column] = np.add.reduceat(ones[order], first, dtype=np.uint32) if len(first) else 0
    return keys[first], facts


def _gather(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return read("keys", np.uint64), read("counts", np.uint32).reshape(-1, width)


def _store(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays as files; a repeated task replaces them whole, with the same content."""
    for kind, array in arrays.items():
        draft = f"{folder}/{uuid.uuid4().hex}"
        with open(draft, "wb") as file:
            np.save(file, array)
        os.replace(draft, f"{folder}/{name}-{kind}.npy")


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


class Model(NamedTuple):
    """Where a model's arrays are, and its totals."""

    folder: str
    bits: int
    tokens: int
    words: int
    texts: int
    pair_counts: tuple[int, ...]
    word_counts: tuple[int, ...]
    continuations: int


def _shared_folder(spark: SparkSession) -> str:
    url = urlparse(run_folder(spark, "ngram-models"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"a memory-mapped model needs a shared folder that workers can open, not {url.scheme}:")
    os.makedirs(url.path)
    return url.path


def train(docs: DataFrame) -> Model:
    """Count a model over all texts of ``docs``; a null text is empty."""
    size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    bits = max(1, ((size[1] or 0) // SHARD_BYTES).bit_length())
    folder = _shared_folder(docs.sparkSession)

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store a shard's pairs; send on what they say of each word."""
        keys, counts = _add_up(*_gather(table, 1))
        counts = counts[:, 0]
        _store(folder, f"pairs-{table['shard'][0].as_py()}", keys=keys, counts=counts.astype(np.min_scalar_type(counts.max(initial=0))))
        keys = keys * UNSPREAD
        contexts = _word_facts(keys >> np.uint64(32) << np.uint64(32), {k: np.minimum(counts, 3) == k for k in (1, 2, 3)})
        continued = _word_facts(keys << np.uint64(32), {4: np.ones(len(keys), bool)})
        sent = [_send(*facts, bits) for facts in (contexts, continued)]
        totals = pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([b""]), pa.array([np.array(_counts_of_counts(counts), np.int64).tobytes()])], sent[0].schema.names)
        return pa.Table.from_batches([*sent, totals])

    def store_words(table: pa.Table) -> pa.Table:
        """Store a shard's words with their counts, context and continuation statistics."""
        is_fact = table["fact"].to_numpy(zero_copy_only=False).astype(bool)
        keys, counts = _add_up(*_gather(table.filter(pa.array(~is_fact)), 1))
        fact_keys, facts = _add_up(*_gather(table.filter(pa.array(is_fact)), 5))
        rows = np.zeros((len(keys), 5), np.int64)
        if len(fact_keys):
            short = keys >> np.uint64(32) << np.uint64(32)
            at = np.minimum(np.searchsorted(fact_keys, short), len(fact_keys) - 1)
            rows = np.where((fact_keys[at] == short)[:, None], facts[at], 0)
        rows[:, 0] = counts[:, 0] if len(counts) else 0
        _store(folder, f"words-{table['shard'][0].as_py()}", keys=keys, facts=rows)
        start = fact_keys == (START >> np.uint64(32) << np.uint64(32))
        out = [rows[:, 0].sum(), len(keys), rows[:, 4].sum(), *_counts_of_counts(rows[:, 4]), *(facts[start].sum(0)[1:4] if start.any() else (0, 0, 0))]
        return pa.table({"totals": pa.array([[int(x) for x in out]], pa.list_(pa.int64()))})

    packed = "shard long, keys binary, counts binary"
    facts = cut(_count(docs, bits, True).groupBy("shard").applyInArrow(store_pairs, packed))
    pair_counts = sum((np.frombuffer(r.counts, np.int64) for r in facts.where("shard < 0").select("counts").toLocalIterator()), np.zeros(4, np.int64))
    both = _count(docs, bits, False).withColumn("fact", F.lit(False)).union(facts.where("shard >= 0").withColumn("fact", F.lit(True)))
    totals = both.groupBy("shard").applyInArrow(store_words, "totals array<long>")
    sums = totals.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    sums = [n for _, n in sorted(sums)] or [0] * 10
    np.save(f"{folder}/start.npy", np.array([size[0], *sums[7:]]))
    return Model(folder, bits, sums[0], sums[1], size[0], tuple(int(x) for x in pair_counts), tuple(sums[3:7]), sums[2])


def discounts(n: tuple[int, ...]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the counts of counts."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    by = [i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else 0.5 * i for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), i) for i, d in enumerate(by, 1))])


class Scorer:
    """Looks tokens up in a model's memory-mapped arrays."""

    def __init__(self, model: Model):
        self.model, self.open = model, {}
        self.pair_discounts, self.word_discounts = discounts(model.pair_counts), discounts(model.word_counts)
        self.start = np.load(f"{model.folder}/start.npy")
        n = np.array(model.word_counts[:2])
        self.spared = self.word_discounts[1:] @ [*n, max(model.words - n.sum(), 0)]

    def _array(self, name: str) -> np.ndarray:
        if name not in self.open:
            self.open[name] = np.load(f"{self.model.folder}/{name}.npy", mmap_mode="r")
        return self.open[name]

    def find(self, kind: str, wanted: np.ndarray, values: str, width: int) -> np.ndarray:
        """Rows of values for keys, zeros for unknown ones."""
        keys, back = np.unique(wanted, return_inverse=True)
        out = np.zeros((len(keys), width), np.int64)
        shards = _shards(keys, self.model.bits)
        bounds = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(keys))
        for a, b in zip(bounds[:-1], bounds[1:]):
            known = self._array(f"{kind}-{shards[a]}-keys")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                hit = known[at] == keys[a:b]
                out[a:b][hit] = self._array(f"{kind}-{shards[a]}-{values}")[at[hit]].reshape(-1, width)
        return out[back]

    def score(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, base log10 probability and model log10 probability of each token."""
        m = self.model
        own = self.find("words", tokens, "facts", 5)
        context = np.empty_like(own)
        context[1:] = own[:-1]
        context[before == START] = [*self.start, 0]
        pair = self.find("pairs", _pairs(before, tokens), "counts", 1)[:, 0]
        base = np.log10((own[:, 0] + 0.5) / (m.tokens + 0.5 * (m.words + 1)))
        after = own[:, 4]
        single = np.full(len(tokens), 1 / (m.words + 1))
        if m.continuations:
            single = (after - self.word_discounts[np.minimum(after, 3)] + self.spared / (m.words + 1)) / m.continuations
        spared = context[:, 1:4] @ self.pair_discounts[1:]
        total = np.maximum(context[:, 0], 1)
        seen = (np.maximum(pair - self.pair_discounts[np.minimum(pair, 3)], 0) + spared * single) / total
        return own[:, 0], base, np.log10(np.where((context[:, 0] > 0) & (spared > 0), seen, single))


@lru_cache(maxsize=2)
def scorer(model: Model) -> Scorer:
    """One set of mapped files for all tasks of a Python worker."""
    return Scorer(model)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score documents (doc_id, text) with a model.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one-half single words), score (the model) and perplexity.
    Scores are sums of log10 probabilities.  A null text is empty and has its end alone.
    Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scorer(model)
        for batch in batches:
            for first, last, tokens, before, rows in _tokens(batch.column("text")):
                counts, base, score = own.score(tokens, before)
                per_text = lambda x: np.add.reduceat(x, rows[:-1])
                n, total = np.diff(rows), per_text(score)
                columns = [n, per_text((counts > 0).astype(np.int64)), np.full(last - first, model.tokens), per_text(base), total, 10 ** (-total / n)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], *map(pa.array, columns)], [f"c{i}" for i in range(7)])

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    schema = "c0 long, c1 long, c2 long, c3 long, c4 double, c5 double, c6 double"
    return docs.select("doc_id", "text").mapInArrow(run, schema).toDF(*names)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 5) == 1, F.lit(False))
    scores = score_texts(docs, train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
