"""Exact nearest vectors by inner product: columnar branch and bound in Spark tasks.

Vectors lie in vertical blocks, one array per dimension.  A query adds up its products a
few dimensions at a time.  After each step the lengths of what remains bound every final
score from both sides (Cauchy-Schwarz), and candidates that can no longer reach the k-th
best lower bound are squeezed out of the block.  The scores of the rest are exact.

Every block of queries meets every block of candidates through a join on block numbers,
so the work spreads over tasks of one size however the vectors are distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlens.llm.tables import read_text_table
from quizlens.plans.output import cut

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
STEP = 8


def _pack(batches):
    """One row for all vectors of a partition: how many, their ids, their columns, and the bytes of a component."""
    ids, vectors = [], []
    for batch in batches:
        ids += batch.column("vec_id").to_pylist()
        vectors += [np.asarray(v.values) for v in batch.column("vector")]
    if ids:
        order = np.argsort(ids, kind="stable")
        columns = np.zeros((max(map(len, vectors)), len(ids)), np.int64)
        for at, i in enumerate(order):
            columns[: len(vectors[i]), at] = vectors[i]
        size = next(s for s in (2, 4, 8) if s == 8 or np.array_equal(columns.astype(f"i{s}"), columns))
        blobs = [np.array(ids, np.int64)[order].tobytes(), columns.astype(f"i{size}").tobytes()]
        fields = [pa.array([len(ids)]), *(pa.array([x], pa.binary()) for x in blobs), pa.array([size])]
        yield pa.RecordBatch.from_arrays(fields, ["n", "ids", "columns", "size"])


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    blocks = max(1, -(-vectors.count() // size))
    packed = vectors.repartition(blocks).mapInArrow(_pack, "n long, ids binary, columns binary, size long")
    numbered = packed.withColumn("block", F.spark_partition_id())
    return cut(numbered), blocks


def _unpack(n: pa.Scalar, ids: pa.Scalar, columns: pa.Scalar, size: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(columns.as_buffer(), f"i{size.as_py()}").reshape(-1, n.as_py())
    return np.frombuffer(ids.as_buffer(), np.int64), columns.astype(np.int64)


def _lengths_after(columns: np.ndarray) -> np.ndarray:
    """At row i the length of each vector without its first i steps of dimensions."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, len(columns), STEP), axis=0)
    left = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.concatenate([left[1:], np.zeros((1, columns.shape[1]))])) * (1 + 1e-9)


def best_in_block(query_ids, queries, ids, columns, k: int):
    """(query_id, vec_id, score) of each query's k best in a block, ties to the smaller id."""
    size = max(len(queries), len(columns))
    queries, columns = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (queries, columns))
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(columns).max(initial=0)) * size
    kind = np.float64 if limit < 2**53 else object  # whole numbers stay exact either way
    left, queries_left = _lengths_after(columns), _lengths_after(queries)
    queries, columns = queries.astype(kind), columns.astype(kind)
    out = []
    for at, query_id in enumerate(query_ids.tolist()):
        alive = np.flatnonzero(ids != query_id)
        whole, scores, block = len(alive) == len(ids), np.zeros(len(alive), kind), columns
        if not whole:
            block = columns[:, alive]
        for step, low in enumerate(range(0, size, STEP)):
            scores = scores + queries[low : low + STEP, at] @ block[low : low + STEP]
            if len(alive) <= k or low + STEP >= size:
                continue
            slack = queries_left[step, at] * left[step, alive] + 1
            lowest = np.partition((scores - slack).astype(np.float64), len(alive) - k)[len(alive) - k]
            keep = (scores + slack).astype(np.float64) >= lowest
            if keep.mean() < 0.7:
                alive, scores, block = alive[keep], scores[keep], block[:, keep]
        order = np.lexsort((ids[alive], -scores.astype(np.float64) if kind is object else -scores))[:k]
        out += [(query_id, int(ids[alive[i]]), int(min(max(scores[i], -(2**63)), 2**63 - 1))) for i in order]
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding.  Components become floor(256 * x), and scores are
    whole numbers.  Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id, and fewer rows where there are fewer others.  Vectors that are null or hold a
    null or non-finite component take no part, nor do rows without vec_id; an empty vector
    scores 0 with all, as missing components count as 0.  Rows that repeat a vec_id are one
    vector (the smallest).  Scores beyond 64 bits are cut to the largest.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    clean = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    least = clean.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max(is_query).alias("is_query"))
    clean = cut(least.select("vec_id", "is_query", whole.alias("vector")))
    candidates, blocks = _blocks(clean, BLOCK_VECTORS)
    queries, _ = _blocks(clean.where("is_query"), BLOCK_QUERIES)
    meetings = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    packed = ["n", "ids", "columns", "size"]

    def search(batches):
        for batch in batches:
            found = []
            for row in zip(*(batch.column(x) for x in (*(f"q_{x}" for x in packed), *packed))):
                found += best_in_block(*_unpack(*row[:4]), *_unpack(*row[4:]), k)
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    # Every block of candidates gets a copy of all queries.  Spark takes that side for as small as one
    # copy, and would broadcast it; shuffled, no machine holds more than a few blocks at a time.
    meetings = meetings.select("block", *(F.col(x).alias(f"q_{x}") for x in packed)).repartition(4 * blocks, "block")
    pairs = meetings.hint("merge").join(candidates.repartition(4 * blocks, "block"), "block")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for each one whose vec_id is divisible by 50."""
    return nearest_vectors(read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
