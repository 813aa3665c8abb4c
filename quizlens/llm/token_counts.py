"""Token counts of the documents in flat token files that have no index.

A file is one run of token ids, with a separator id after each document.  Files are read in
blocks of equal size, each by its own task, and a vectorised comparison finds the
separators.  A document can span blocks: a prefix scan over the blocks' last separators
tells each block where the document that it begins with has started.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def _open(path: str) -> pa.NativeFile:
    """Open a file of any file system that Arrow knows; Spark writes file:/ with one slash."""
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def count_document_tokens(spark: SparkSession, path: str, separator: int, *, id_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of each document in the files below ``path``.

    ``id_type`` is the numpy type of an id.  Returns path, document (from 0 in each file),
    start (its first token's place in the file), n_tokens without the separator, and closed:
    false for tokens after a file's last separator.  An empty document counts 0 tokens, and
    an empty file has none.  Bytes after the last whole id are not a token.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", F.floor(F.col("length") / width).alias("tokens"))
    files = files.where("tokens > 0")
    begins = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))
    blocks = files.select("path", "tokens", F.explode(begins).alias("begin")).repartition("path", "begin")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    data = file.read_at(min(block_tokens, row["tokens"] - row["begin"]) * width, row["begin"] * width)
                found = np.flatnonzero(np.frombuffer(data, id_type) == separator) + row["begin"]
                rows = [[row["path"]], [row["tokens"]], [row["begin"]], [found]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:3]] + [pa.array(rows[3], pa.list_(pa.int64()))], ["path", "tokens", "begin", "ends"])

    found = blocks.mapInArrow(find, "path string, tokens long, begin long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    is_last = F.col("begin") + block_tokens >= F.col("tokens")
    stitched = found.select(
        "path", "ends", "tokens", is_last.alias("is_last"),
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
    )
    ends = F.when(F.col("is_last"), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("before"), "ends")
    each = stitched.select("path", "documents", "tokens", "is_last", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(ends.alias("end"), starts.alias("start"))).alias("at", "span"))
    each = each.select(
        "path", (F.col("documents") + F.col("at")).alias("document"), (F.col("span.start") + 1).alias("start"),
        (F.col("span.end") - F.col("span.start") - 1).alias("n_tokens"), (F.col("at") < F.col("n")).alias("closed"),
    )
    return each.where("n_tokens is not null and (closed or n_tokens > 0)")
