"""Jobs over the raw answer log: profiles, fills, de-duplication and outlier handling.

Each job takes the folder holding the tables and returns a DataFrame; none of them
alters the stored log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import cleaning as CL
from quizlens.operators import outliers as OL
from quizlens.operators import profile as PR
from quizlens.plans.cleaning import clean_strict
from quizlens.plans.sql_common import STRICT_CTE, with_ctes
from quizlens.session import use_utc
from quizlens.sources.tables import LOG_COLUMNS, read_answer_log


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_answer_log(spark, data_dir)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First n rows of the log in log order."""
    return PR.preview(_raw(spark, data_dir), n, CL.LOG_ORDER)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.dataset_overview(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_profile(_raw(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Column profile with HyperLogLog++ distinct counts, for logs too large to count exactly."""
    return PR.column_profile(_raw(spark, data_dir), approx=True, rsd=rsd)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missing_report(_raw(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_roles(_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows as whole-row copies and as repeats of the answer key."""
    raw = _raw(spark, data_dir)
    return PR.duplicate_count(raw).unionByName(PR.duplicate_count(raw, CL.ANSWER_KEY))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe() of the numeric columns of the strictly cleaned log."""
    return PR.describe(clean_strict(_raw(spark, data_dir)))


def impute_numeric(spark: SparkSession, data_dir: str, method: str = "median") -> DataFrame:
    """Fill missing answer times with their median (or mean); the time becomes double."""
    out = CL.impute(_raw(spark, data_dir), ["elapsed_time"], method)
    return out.withColumn("elapsed_time", F.col("elapsed_time").cast("double")).select(*LOG_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.impute(_raw(spark, data_dir), ["user_answer"], "mode")


def impute_constant(spark: SparkSession, data_dir: str, value: float = 0) -> DataFrame:
    return CL.impute(_raw(spark, data_dir), None, "constant", value=value)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.impute(_raw(spark, data_dir), ["elapsed_time"], "ffill", order_by=CL.LOG_ORDER)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.impute(_raw(spark, data_dir), ["elapsed_time"], "bfill", order_by=CL.LOG_ORDER)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.dedupe(_raw(spark, data_dir), CL.ANSWER_KEY, "last", ["solving_id", "elapsed_time", "user_answer"])


def drop_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.dedupe(_raw(spark, data_dir), CL.ANSWER_KEY, "none")


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR (k 1.5), z-score (k 3) and percentile (0.99) bounds of raw answer times."""
    return OL.outlier_bounds_table(_raw(spark, data_dir), "elapsed_time")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return OL.outlier_report(_raw(spark, data_dir), "elapsed_time")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return OL.treat_outliers(_raw(spark, data_dir), "elapsed_time", "iqr", 1.5, "remove")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return OL.treat_outliers(_raw(spark, data_dir), "elapsed_time", "iqr", 1.5, "cap")


def replace_outliers(spark: SparkSession, data_dir: str, stat: str = "median") -> DataFrame:
    return OL.treat_outliers(_raw(spark, data_dir), "elapsed_time", "iqr", 1.5, stat)


# -- reference SQL (DuckDB, tables as views) stating what the jobs above return -----

_LOG_ORDER_SQL = ('"timestamp" NULLS FIRST, user_id NULLS FIRST, question_id NULLS FIRST, solving_id NULLS FIRST, '
                  'elapsed_time NULLS FIRST, user_answer NULLS FIRST')

PREVIEW_ROWS_SQL = f"SELECT * FROM answer_log ORDER BY {_LOG_ORDER_SQL} LIMIT 10"

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS rows, 6::BIGINT AS columns,
  (count(*) FILTER (WHERE "timestamp" IS NULL) + count(*) FILTER (WHERE solving_id IS NULL)
 + count(*) FILTER (WHERE question_id IS NULL) + count(*) FILTER (WHERE user_answer IS NULL)
 + count(*) FILTER (WHERE elapsed_time IS NULL) + count(*) FILTER (WHERE user_id IS NULL))::BIGINT AS missing_cells
FROM answer_log"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
    f"count(DISTINCT \"{c}\") AS \"distinct\" FROM answer_log"
    for c, t in [("timestamp", "bigint"), ("solving_id", "bigint"), ("question_id", "string"),
                 ("user_answer", "string"), ("elapsed_time", "bigint"), ("user_id", "string")]
)

MISSING_REPORT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
    f"round(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) AS percent FROM answer_log"
    for c in ["timestamp", "solving_id", "question_id", "user_answer", "elapsed_time", "user_id"]
) + ") WHERE missing > 0"

COLUMN_ROLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {num} AS is_numeric, "
    + ("true" if not num else f"count(DISTINCT \"{c}\") <= 20") + " AS is_categorical, "
    f"{'time' in c or 'date' in c} AS is_time_candidate, count(DISTINCT \"{c}\") AS \"distinct\" FROM answer_log"
    for c, num in [("timestamp", True), ("solving_id", True), ("question_id", False), ("user_answer", False),
                   ("elapsed_time", True), ("user_id", False)]
)

DUPLICATE_COUNT_SQL = """
SELECT 'all' AS subset, (SELECT count(*) FROM answer_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM answer_log)) AS surplus
UNION ALL
SELECT 'user_id,question_id,timestamp', (SELECT count(*) FROM answer_log)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, question_id, "timestamp" FROM answer_log))"""

IMPUTE_NUMERIC_SQL = """
SELECT "timestamp", solving_id, question_id, user_answer,
  coalesce(CAST(elapsed_time AS DOUBLE), (SELECT quantile_cont(elapsed_time, 0.5) FROM answer_log)) AS elapsed_time, user_id
FROM answer_log"""

IMPUTE_MODE_SQL = """
WITH m AS (SELECT user_answer AS v FROM answer_log WHERE user_answer IS NOT NULL
           GROUP BY user_answer ORDER BY count(*) DESC, user_answer LIMIT 1)
SELECT "timestamp", solving_id, question_id, coalesce(user_answer, (SELECT v FROM m)) AS user_answer, elapsed_time, user_id
FROM answer_log"""

IMPUTE_CONSTANT_SQL = """
SELECT coalesce("timestamp", 0) AS "timestamp", coalesce(solving_id, 0) AS solving_id,
  coalesce(question_id, '0') AS question_id, coalesce(user_answer, '0') AS user_answer,
  coalesce(elapsed_time, 0) AS elapsed_time, coalesce(user_id, '0') AS user_id
FROM answer_log"""

FORWARD_FILL_SQL = f"""
SELECT "timestamp", solving_id, question_id, user_answer,
  last_value(elapsed_time IGNORE NULLS) OVER (ORDER BY {_LOG_ORDER_SQL}
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed_time, user_id
FROM answer_log"""

BACKWARD_FILL_SQL = f"""
SELECT "timestamp", solving_id, question_id, user_answer,
  first_value(elapsed_time IGNORE NULLS) OVER (ORDER BY {_LOG_ORDER_SQL}
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS elapsed_time, user_id
FROM answer_log"""

DEDUPE_KEEP_LAST_SQL = """
SELECT "timestamp", solving_id, question_id, user_answer, elapsed_time, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, question_id, "timestamp"
    ORDER BY solving_id DESC NULLS LAST, elapsed_time DESC NULLS LAST, user_answer DESC NULLS LAST) AS rn
  FROM answer_log) WHERE rn = 1"""

DROP_REPEATED_KEYS_SQL = """
SELECT "timestamp", solving_id, question_id, user_answer, elapsed_time, user_id FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, question_id, "timestamp") AS n FROM answer_log) WHERE n = 1"""

_BOUNDS_CTE = """
WITH s AS (
  SELECT quantile_cont(elapsed_time, 0.25) AS q1, quantile_cont(elapsed_time, 0.75) AS q3,
    avg(elapsed_time) AS m, stddev_samp(elapsed_time) AS sd, min(elapsed_time) AS lo, max(elapsed_time) AS hi,
    quantile_cont(elapsed_time, 0.01) AS p01, quantile_cont(elapsed_time, 0.99) AS p99, count(elapsed_time) AS n
  FROM answer_log),
b AS (
  SELECT 'iqr' AS method, 1.5::DOUBLE AS k, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n FROM s
  UNION ALL
  SELECT 'zscore', 3.0::DOUBLE, CASE WHEN sd IS NULL OR sd = 0 THEN lo ELSE m - 3 * sd END,
                        CASE WHEN sd IS NULL OR sd = 0 THEN hi ELSE m + 3 * sd END, n FROM s
  UNION ALL
  SELECT 'percentile', 0.99::DOUBLE, p01, p99, n FROM s)"""

OUTLIER_BOUNDS_SQL = _BOUNDS_CTE + "\nSELECT method, k, lower, upper FROM b"

OUTLIER_REPORT_SQL = _BOUNDS_CTE + """
SELECT method, lower, upper,
  (SELECT count(*) FROM answer_log a WHERE a.elapsed_time < b.lower OR a.elapsed_time > b.upper) AS outliers,
  100.0 * (SELECT count(*) FROM answer_log a WHERE a.elapsed_time < b.lower OR a.elapsed_time > b.upper) / n AS percent
FROM b"""

REMOVE_OUTLIERS_SQL = _BOUNDS_CTE + """
SELECT a.* FROM answer_log a, b WHERE b.method = 'iqr' AND a.elapsed_time BETWEEN b.lower AND b.upper"""

CAP_OUTLIERS_SQL = _BOUNDS_CTE + """
SELECT a."timestamp", a.solving_id, a.question_id, a.user_answer,
  CASE WHEN a.elapsed_time < b.lower THEN b.lower WHEN a.elapsed_time > b.upper THEN b.upper
       ELSE CAST(a.elapsed_time AS DOUBLE) END AS elapsed_time, a.user_id
FROM answer_log a, b WHERE b.method = 'iqr'"""

REPLACE_OUTLIERS_SQL = _BOUNDS_CTE + """
SELECT a."timestamp", a.solving_id, a.question_id, a.user_answer,
  CASE WHEN a.elapsed_time < b.lower OR a.elapsed_time > b.upper
       THEN (SELECT quantile_cont(elapsed_time, 0.5) FROM answer_log) ELSE CAST(a.elapsed_time AS DOUBLE) END AS elapsed_time,
  a.user_id
FROM answer_log a, b WHERE b.method = 'iqr'"""

DESCRIBE_COLUMNS_SQL = with_ctes(STRICT_CTE, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM strict"
    for c in ["solving_id", "elapsed_time_seconds"]))
