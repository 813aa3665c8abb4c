"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of word shingles.  Its signature has ``LANES`` MinHash values; two
documents of similarity J agree in each lane with probability J.  The signature is split
into chunks so that two signatures within ``2 * CHUNKS - 1`` differing lanes have, by the
pigeonhole principle, a chunk with one error at most.  Every chunk is therefore indexed
under each of its versions with one lane left out: all pairs within that distance share
an index entry.  Further pairs that share one are tested too, which only adds links.

Each candidate is decided on the full shingle sets.  Big groups of copies never turn into
all their pairs:

1. documents with equal sets are one class, represented by its smallest id;
2. in each index entry the members are tested against one of them, and confirmed links
   merge classes into groups;
3. entries that still hold several groups are tested exhaustively, but only members
   outside the entry's largest group against the rest, as packed blocks of sets; a task
   sees two blocks of bounded size and returns confirmed links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.components import connected
from quizlens.llm.tables import broadcast_if_small, read_documents
from quizlens.llm.text_arrays import mix, parts, shingles, span_hashes, words
from quizlens.plans.output import cut

CHUNKS = 8
CHUNK_LANES = 4
LANES = CHUNKS * CHUNK_LANES
BLOCK_SHINGLES = 200_000


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int, int, list[np.ndarray]]]:
    for batch in batches:
        for part in parts(batch.column("text")):
            w = words(part)
            found, rows = shingles(span_hashes(part, w.starts, w.ends), w.rows, size)
            sets = []
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                s = np.sort(found[a:b])
                sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) > 1 else s)
            yield batch, part.first, part.last, sets


def _signatures(size: int):
    """(doc_id, n_shingles, set_hash, index entries) of each text."""
    odd = mix(np.arange(1, LANES + 1, dtype=np.uint64))
    factors, flips = (odd >> np.uint64(32)).astype(np.uint32) | np.uint32(1), odd.astype(np.uint32)

    def run(batches):
        for batch, first, last, sets in _sets(batches, size):
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            flat = np.concatenate([sets[i] for i in full]) if len(full) else np.zeros(0, np.uint64)
            begins = np.concatenate([[0], np.cumsum(counts[full])[:-1]]).astype(np.int64)
            lanes = np.zeros((LANES, len(full)), np.uint64)
            low = (flat >> np.uint64(16)).astype(np.uint32)
            set_hash = np.zeros(len(sets), np.uint64)
            if len(full):
                for i in range(LANES):
                    lanes[i] = np.minimum.reduceat(low * factors[i] ^ flips[i], begins)
                set_hash[full] = mix(np.add.reduceat(mix(flat), begins))
            entries = np.zeros((LANES, len(full)), np.uint64)
            for i in range(LANES):
                chunk = i // CHUNK_LANES * CHUNK_LANES
                entries[i] = i + 1
                for j in range(chunk, chunk + CHUNK_LANES):
                    if j != i:
                        entries[i] = mix(entries[i] * np.uint64(0xD6E8FEB86659FD93) + lanes[j])
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, LANES, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[first:last],
                    pa.array(counts, pa.int64()),
                    pa.array(set_hash.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(entries.T.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_hash", "entries"],
            )

    return run


def _packed(size: int):
    """(doc_id, shingles): the sorted distinct shingle hashes as bytes."""

    def run(batches):
        for batch, first, last, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"]
            )

    return run


def _enough(shared, a, b, percent: int):
    """Whether sets of sizes a and b that share so many shingles reach the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def _confirm(percent: int):
    """Keep pairs (a, b) whose sets reach the similarity."""

    def run(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                s, t = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                s, t = (s, t) if len(s) < len(t) else (t, s)
                shared = np.count_nonzero(t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s)
                kept.append(bool(_enough(shared, len(s), len(t), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _members(column: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    m = column.values
    ids, groups = (m.field(k).to_numpy(zero_copy_only=False) for k in ("rep", "component"))
    entries = np.array([x.values.to_numpy() for x in m.field("entries")])
    return ids, groups, entries, [np.frombuffer(x.as_buffer(), np.uint64) for x in m.field("shingles")]


def _between_groups(percent: int):
    """Links between two packed blocks of an index entry whose members are in different groups.

    A pair is tested in the first of the entries that it shares, and in no other.
    """

    def run(batches):
        for batch in batches:
            a, b = [], []
            for slot, left, right in zip(batch.column("slot").to_pylist(), batch.column("outside"), batch.column("members")):
                ids, groups, entries, sets = _members(left)
                other_ids, other_groups, other_entries, other_sets = _members(right)
                sizes = np.array([len(s) for s in other_sets])
                begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                flat = np.concatenate(other_sets)
                known = np.unique(np.concatenate(sets))
                places = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                places[known[places] != flat] = len(known)
                for x, group, own, s in zip(ids, groups, entries, sets):
                    test = (other_groups != group) & (100 * np.minimum(sizes, len(s)) >= percent * np.maximum(sizes, len(s)))
                    test &= ~(other_entries[:, :slot] == own[:slot]).any(1)
                    if not test.any():
                        continue
                    mark = np.zeros(len(known) + 1, np.int32)
                    mark[np.searchsorted(known, s)] = 1
                    shared = np.add.reduceat(mark[places], begins)
                    found = other_ids[test & _enough(shared, sizes, len(s), percent)]
                    a += [x] * len(found)
                    b += found.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets reach ``percent`` similarity.

    Returns a row per document: doc_id, n_shingles, component_id (the smallest doc_id that
    can be reached over links) and kept (whether that is its own id).  A-Z count as a-z;
    words are runs of characters other than ASCII white space.  A text with fewer words
    than a shingle is one shingle; a null text or one without words is linked with nothing.
    Repeated rows are copies of each other; a row without doc_id is linked with nothing,
    has no component and is kept.
    """
    schema = "doc_id long, n_shingles long, set_hash long, entries array<long>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut(docs.mapInArrow(_signatures(shingle_words), schema))
    own_class = ["set_hash", "n_shingles"]
    reps = cut(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*own_class)
        .agg(F.min("doc_id").alias("rep"), F.min_by("entries", "doc_id").alias("entries"))
    )

    indexed = reps.select("rep", F.posexplode("entries").alias("slot", "entry"))
    shared = indexed.groupBy("slot", "entry").agg(F.count("*").alias("n"), F.min("rep").alias("centre")).where("n > 1")
    members = cut(indexed.join(shared.drop("n"), ["slot", "entry"]))

    involved = cut(members.select("rep").distinct())
    sets = cut(
        docs.join(broadcast_if_small(involved.withColumnRenamed("rep", "doc_id")), "doc_id", "left_semi")
        .mapInArrow(_packed(shingle_words), "doc_id long, shingles binary").withColumnRenamed("doc_id", "rep")
        .dropDuplicates(["rep"])
    )
    pairs = members.where("rep != centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    first_links = cut(
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .where(F.least(F.length("set_a"), F.length("set_b")) * 100 >= F.greatest(F.length("set_a"), F.length("set_b")) * percent)
        .mapInArrow(_confirm(percent), "a long, b long")
    )
    merged = cut(connected(first_links))

    # every pair with an entry's centre has been tested already
    grouped = members.where("rep != centre").drop("centre").join(merged.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    per_group = grouped.groupBy("slot", "entry", "component").agg(F.count("*").alias("n"))
    unsettled = per_group.groupBy("slot", "entry").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("n", "component")).alias("largest")).where("groups > 1")
    rest = cut(grouped.join(unsettled.drop("groups"), ["slot", "entry"]))
    full = rest.join(sets, "rep").join(reps.select("rep", "entries"), "rep")
    weight = rest.join(sets.select("rep", (F.length("shingles") / 8).alias("size")), "rep").groupBy("slot", "entry").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    full = full.join(weight, ["slot", "entry"]).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    member = F.collect_list(F.struct("rep", "component", "entries", "shingles"))
    blocks = full.groupBy("slot", "entry", "block").agg(member.alias("members"))
    outside = full.where("component != largest").groupBy("slot", "entry", "block").agg(member.alias("outside"))
    more_links = outside.drop("block").join(blocks.drop("block"), ["slot", "entry"]).mapInArrow(_between_groups(percent), "a long, b long")

    groups = connected(first_links.union(more_links))
    classes = reps.select(*own_class, "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.select(*own_class, F.coalesce("component", "rep").alias("component_id"))
    found = signed.drop("entries").join(classes, own_class, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 80 % of their four-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)
