"""Text files of any size as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlens.plans.output import cut


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) of the text files in a path, folders below it included; lines count from 1.

    Spark cuts large files into blocks.  Lines are numbered within their block and moved on by
    the lines of the blocks before it, so no task holds a whole file.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    numbered = cut(lines.withColumn("number", F.row_number().over(Window.partitionBy("file", "block").orderBy("place"))))
    blocks = numbered.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = numbered.join(blocks.select("file", "block", before.alias("before")), ["file", "block"])
    return placed.select("file", (F.col("before") + F.col("number")).alias("line_no"), "line")
