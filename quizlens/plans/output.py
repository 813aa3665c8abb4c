"""Writing result tables below the shared folder and reading them back.

A job writes each table once into its own folder and returns a DataFrame that reads
the written files, which also cuts the lineage of long plans.  Nothing is overwritten:
a folder that already holds a finished table (``_SUCCESS``) is reused, and an
unfinished one is left alone in favour of a new attempt folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# CSV that reads back equal: null is an empty field and empty text a pair of quotes, quotes are
# doubled, spaces stay, quoted fields can hold line breaks, and times keep their microseconds.
# Only a null in a table of one column is lost: its line is empty, and readers skip empty lines.
_CSV_BOTH = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_WRITE = _CSV_BOTH | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# An empty field takes the null value; it must differ from empty text, and from any text there is.
_CSV_READ = _CSV_BOTH | {"multiLine": True, "nullValue": "\0null\0"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the finished table of ``path``: itself or a later attempt."""
    fs, _ = _hadoop_fs(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path.rstrip("/")
    if fs.exists(new_path(f"{path}/_SUCCESS")):
        return path
    attempts = fs.globStatus(new_path(f"{path}-attempt-*/_SUCCESS")) or []
    return min((a.getPath().getParent().toString() for a in attempts), default=None)


def is_complete(spark: SparkSession, path: str) -> bool:
    return finished(spark, path) is not None


def write_table(df: DataFrame, path: str, *, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder, as Parquet or as CSV with a header; returns the folder actually written."""
    spark = df.sparkSession
    target = path
    if exists(spark, target):
        if done := finished(spark, target):
            return done
        target = f"{path.rstrip('/')}-attempt-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**_CSV_WRITE).csv(target)
    else:
        writer.parquet(target)
    return target


def read_back(spark: SparkSession, path: str, schema=None, *, fmt: str = "parquet") -> DataFrame:
    """Read a finished table, wherever its finished attempt is."""
    path = finished(spark, path) or path
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**_CSV_READ).csv(path)
    return reader.parquet(path)


def materialize(df: DataFrame, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (unless already finished there) and read it back."""
    written = write_table(df, path, fmt=fmt)
    return read_back(df.sparkSession, written, df.schema, fmt=fmt)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and continue from the written copy.

    Used after a large plan collapses to a small table (one row per question, say) that
    several later steps read: they then start from the saved rows instead of re-running
    the plan, and the saved rows survive the loss of an executor.  Unlike an eager
    ``checkpoint()``, the plan runs once.
    """
    from quizlens.session import shared_dir

    spark = df.sparkSession
    return materialize(df, f"{shared_dir(spark)}/quizlens/cuts/{uuid.uuid4().hex}")
