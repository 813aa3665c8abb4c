"""Declared schemas and readers for the answer log and its settings tables.

Every table is read with a declared schema, so a scan never infers types and only the
columns a plan uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six columns of a raw answer log, in their stored order.
LOG_COLUMNS = ["timestamp", "solving_id", "question_id", "user_answer", "elapsed_time", "user_id"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("solving_id", T.LongType()),
        T.StructField("question_id", T.StringType()),
        T.StructField("user_answer", T.StringType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("user_id", T.StringType()),
    ]
)

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("uploaded_by", T.StringType()),
        T.StructField("file_bytes", T.LongType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CLEANING_STEPS_SCHEMA = T.StructType(
    [
        T.StructField("recipe_id", T.LongType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("param", T.DoubleType()),
        T.StructField("param2", T.DoubleType()),
        T.StructField("outlier_action", T.StringType()),
    ]
)

TRAINING_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("cv_folds", T.IntegerType()),
        T.StructField("scale_features", T.BooleanType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("n_classes", T.IntegerType()),
        T.StructField("target_method", T.StringType()),
        T.StructField("success_weight", T.DoubleType()),
        T.StructField("time_weight", T.DoubleType()),
        T.StructField("min_attempts", T.IntegerType()),
    ]
)

SCHEMAS = {
    "answer_log": LOG_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "cleaning_steps": CLEANING_STEPS_SCHEMA,
    "training_configs": TRAINING_CONFIGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_key(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Names the present content of some tables: their files' paths, sizes and times of change.

    Jobs that reuse finished work keep it under this key, so changed input starts afresh.
    """
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for name in names:
        path = new_path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return "\n".join(found)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "answer_log")
