"""Answer logs kept as CSV or TSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from quizlens.sources.uploads import MISSING_TOKENS, epoch_millis, number_field


def read_log_file(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """The answer log in a CSV or TSV file, or in a folder of such files with equal headers.

    The header names the six log columns in any order and case; more columns are left out.
    Without ``sep``, names ending in ``.tsv`` or ``.txt`` are read with tabs.  Fields are
    typed as in uploads; a missing-value token or a field that fails its type is null.
    """
    if sep is None:
        sep = "\t" if path.lower().endswith((".tsv", ".txt")) else ","
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    names = {c.strip().lower(): c for c in raw.columns}
    if absent := [c for c in LOG_COLUMNS if c not in names]:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    text = raw.select(*[F.col(f"`{names[c]}`").alias(c) for c in LOG_COLUMNS])
    text = text.select(*[F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) for c in LOG_COLUMNS])
    typed = {"timestamp": epoch_millis, "solving_id": number_field, "elapsed_time": number_field}
    return text.select(*[
        (typed[f.name](F.col(f.name)) if f.name in typed else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in LOG_SCHEMA
    ])
