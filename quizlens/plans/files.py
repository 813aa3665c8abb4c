"""Jobs on uploaded files: a question-difficulty table for each, and a profile of files with any columns.

For scoring, all files of a folder go through one plan in which every statistic is grouped by file: the
time limit, the answer key, and the means and deviations behind the scores.  So a file gets
the values that it would get alone, whatever lies beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.stats import quantile
from quizlens.operators import cleaning as CL
from quizlens.operators.training import run_parallel
from quizlens.plans.cleaning import _KEEP_FIRST, _to_seconds
from quizlens.plans.output import cut, materialize, write_table
from quizlens.plans.scoring import BASIC_COLUMNS
from quizlens.session import run_folder, use_utc
from quizlens.sources import uploads as UP
from quizlens.sources.inferred import header_columns, profile_columns, split_lines, typed_table
from quizlens.sources.lines import read_numbered_lines
from quizlens.sources.tables import LOG_COLUMNS

SECONDS = "elapsed_time_seconds"


def clean_files(rows: DataFrame) -> DataFrame:
    """Basic cleaning of answer rows (file and the log's columns), each file with its own time limit."""
    df = CL.drop_missing(_to_seconds(rows.select("file", *LOG_COLUMNS)))
    df = CL.dedupe(df, ["file", *CL.ANSWER_KEY], "first", _KEEP_FIRST)
    df = cut(CL.filter_range(df, SECONDS, low=1.0))
    limits = df.groupBy("file").agg(quantile(SECONDS, 0.99).alias("limit"))
    return df.join(limits, "file").where(F.col(SECONDS) <= F.col("limit")).drop("limit")


def score_cleaned_files(cleaned: DataFrame) -> DataFrame:
    """Question statistics and difficulty of cleaned rows, for each file by its own answer key."""
    seconds, question = F.col(SECONDS), ["file", "question_id"]
    votes = cleaned.groupBy(*question, "user_answer").agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.groupBy(*question).agg(F.max("votes").alias("votes"))
    stats = cleaned.groupBy(*question).agg(
        F.count(F.lit(1)).alias("attempts"), F.avg(seconds).alias("avg_time"), quantile(seconds, 0.5).alias("median_time"),
        F.coalesce(F.stddev_samp(seconds), F.lit(0.0)).alias("time_std"),
    )
    stats = cut(stats.join(votes, question).withColumn("success_rate", F.col("votes") / F.col("attempts")))
    both = {"success": "success_rate", "time": "avg_time"}
    spread = stats.groupBy("file").agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(name) for name, c in both.items()])

    def z(name: str) -> Column:
        return F.when(F.col(f"{name}.std") == 0, 0.0).otherwise((F.col(both[name]) - F.col(f"{name}.mean")) / F.col(f"{name}.std"))

    scored = stats.join(spread, "file").withColumns({"success_z": z("success"), "time_z": z("time")})
    return scored.withColumn("difficulty", F.col("time_z") - F.col("success_z")).select("file", *BASIC_COLUMNS)


def score_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Score every CSV or TSV answer file in a path and export the results as CSV.

    ``out_dir`` gets the folders ``cleaned`` and ``scored`` (CSV with headers) and
    ``quarantine`` (lines that cannot be parsed, with their file, number and reason).  Returns the
    exported scores: file and the columns of basic scoring, one row per file and question.  A
    file without usable rows has none.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "score_files")
    lines = read_numbered_lines(spark, path).withColumnRenamed("file", "upload_id")
    parsed = cut(UP.parse_uploads(lines)).withColumnRenamed("upload_id", "file")
    write_table(parsed.where("reason is not null").select("file", "line_no", "line", "reason"), f"{out_dir}/quarantine")
    cleaned = materialize(clean_files(parsed.where("reason is null")), f"{out_dir}/cleaned", fmt="csv")
    return materialize(score_cleaned_files(cleaned), f"{out_dir}/scored", fmt="csv")


def profile_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read CSV and TSV files with any columns, and describe each column of each file.

    Returns file, column_no, column, data_type, rows, missing and distinct.  ``out_dir`` gets
    ``quarantine`` (lines with a wrong number of fields) and below ``tables`` one typed table for
    each layout, that is for all files with the same columns and types.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "profile_files")
    lines = cut(read_numbered_lines(spark, path))
    parsed = cut(split_lines(lines))
    write_table(parsed.where("reason is not null").select("file", "line_no", "line", "reason"), f"{out_dir}/quarantine")
    rows = parsed.where("reason is null").select("file", "line_no", "fields")
    profile = materialize(profile_columns(header_columns(lines), rows), f"{out_dir}/profile")

    ordered = F.array_sort(F.collect_list(F.struct("column_no", "column", "data_type")))
    layouts = profile.groupBy("file").agg(ordered.alias("by")).select("file", F.col("by.column").alias("names"), F.col("by.data_type").alias("types"))
    layouts = layouts.withColumn("layout", F.hex(F.xxhash64("names", "types")))
    rows.join(layouts.select("file", "layout"), "file").write.partitionBy("layout").parquet(f"{out_dir}/rows")
    by_layout = spark.read.schema("file string, line_no long, fields array<string>, layout string").parquet(f"{out_dir}/rows")

    def write(layout) -> None:
        own = by_layout.where(F.col("layout") == layout.layout)
        write_table(typed_table(own, layout.names, layout.types), f"{out_dir}/tables/{layout.layout}")

    run_parallel([lambda one=one: write(one) for one in layouts.select("layout", "names", "types").distinct().collect()])
    return profile
