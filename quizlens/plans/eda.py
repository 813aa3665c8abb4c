"""Exploration jobs over the cleaned log, and the full exploration report.

The user, question, correlation and pivot analyses use rows of at most 120 s, which
leaves out answers left open far longer than any real attempt; hourly counts,
quantiles and answer shares use all cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions import columns as C
from quizlens.operators import correlation as CO
from quizlens.operators import explore as EX
from quizlens.operators import profile as PR
from quizlens.plans.cleaning import clean_basic, clean_strict
from quizlens.plans.output import write_table
from quizlens.session import run_folder, use_utc
from quizlens.sources.tables import read_answer_log

# Columns of the correlation matrices and scatter plots.
CORRELATION_COLUMNS = ["elapsed_time_seconds", "hour", "solving_id"]
SHORT_SECONDS = 120.0


def strict_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_strict(read_answer_log(spark, data_dir))


def short_answers(cleaned: DataFrame, limit: float = SHORT_SECONDS) -> DataFrame:
    return cleaned.where(F.col("elapsed_time_seconds") <= limit)


def with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", C.utc_hour("timestamp"))


def eda_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean, max and min seconds of the basic-cleaned log."""
    use_utc(spark)
    return EX.time_summary(clean_basic(read_answer_log(spark, data_dir)))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.calendar_parts(strict_log(spark, data_dir))


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.activity_by_hour(strict_log(spark, data_dir))


def time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.quantile_table(strict_log(spark, data_dir), "elapsed_time_seconds", (0.9, 0.95, 0.99))


def approx_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return EX.approx_quantile_table(strict_log(spark, data_dir), "elapsed_time_seconds", (0.5, 0.9, 0.95, 0.99), accuracy)


def approx_question_median_time(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact attempts and a Greenwald-Khanna median per question, in one aggregation."""
    x = F.col("elapsed_time_seconds")
    return strict_log(spark, data_dir).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.percentile_approx(x, 0.5, accuracy).alias("approx_median")
    )


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.distribution_stats(strict_log(spark, data_dir))


def time_histogram(spark: SparkSession, data_dir: str, bins: int = 200) -> DataFrame:
    return EX.histogram(strict_log(spark, data_dir), "elapsed_time_seconds", bins)


def density_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return EX.histogram(strict_log(spark, data_dir), "elapsed_time_seconds", bins, density=True)


def question_means(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("question_id").agg(F.avg("elapsed_time_seconds").alias("mean_time"))


def question_time_kde(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Scott-bandwidth density of per-question mean time over short answers."""
    return EX.kde(question_means(short_answers(strict_log(spark, data_dir))), "mean_time", grid)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.box_stats(strict_log(spark, data_dir), "elapsed_time_seconds", by="user_answer")


def violin_stats(spark: SparkSession, data_dir: str, column: str = "elapsed_time_seconds", grid: int = 200) -> DataFrame:
    """Silverman-bandwidth density curve of a column, each point carrying the box statistics."""
    cleaned = strict_log(spark, data_dir)
    curve = EX.kde(cleaned, column, grid, bandwidth="silverman")
    box = EX.box_stats(cleaned, column).drop("group").select(F.struct("*")).scalar()
    fields = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    return curve.select(F.lit(column).alias("column"), "point", "x", "density",
                        *[box.getField(f).alias(f) for f in fields])


def answer_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.value_counts(strict_log(spark, data_dir), "user_answer")


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return EX.top_categories(strict_log(spark, data_dir), "question_id", n)


def grouped_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.grouped_aggregate(strict_log(spark, data_dir), "question_id", "elapsed_time_seconds")


def _correlation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_hour(short_answers(strict_log(spark, data_dir))).select(*CORRELATION_COLUMNS)


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.pearson_matrix(_correlation_input(spark, data_dir), CORRELATION_COLUMNS)


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.spearman_matrix(_correlation_input(spark, data_dir), CORRELATION_COLUMNS)


def kendall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.kendall_matrix(_correlation_input(spark, data_dir), CORRELATION_COLUMNS)


def trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.trendline(short_answers(strict_log(spark, data_dir)), "solving_id", "elapsed_time_seconds")


def pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.pair_points(_correlation_input(spark, data_dir), CORRELATION_COLUMNS)


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.line_series(strict_log(spark, data_dir), "timestamp", "elapsed_time_seconds")


def user_profile_segments(spark: SparkSession, data_dir: str, activity_cuts=(30, 100, 500),
                          speed_cuts=(20, 30)) -> DataFrame:
    return EX.user_segments(short_answers(strict_log(spark, data_dir)), activity_cuts, speed_cuts)


def top_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return EX.top_users(EX.user_profile(short_answers(strict_log(spark, data_dir))), n)


def user_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.segment_crosstab(user_profile_segments(spark, data_dir))


def user_attempts_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    return EX.histogram(user_profile_segments(spark, data_dir), "attempts", bins)


def slowest_questions(spark: SparkSession, data_dir: str, min_count: int = 5, n: int = 10) -> DataFrame:
    return EX.slowest_questions(short_answers(strict_log(spark, data_dir)), min_count, n)


def day_hour_mean_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.day_hour_pivot(short_answers(strict_log(spark, data_dir)), "mean")


def day_hour_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.day_hour_pivot(short_answers(strict_log(spark, data_dir)), "count")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.daily_activity(strict_log(spark, data_dir))


def report_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The named tables of the exploration report over one cleaned log."""
    short = short_answers(cleaned)
    corr_in = with_hour(short).select(*CORRELATION_COLUMNS)
    segments = EX.user_segments(short)
    return {
        "describe": PR.describe(cleaned),
        "describe_users": PR.describe(EX.user_profile(short), ["attempts", "avg_time"]),
        "describe_questions": PR.describe(question_means(short), ["mean_time"]),
        "activity_by_hour": EX.activity_by_hour(cleaned),
        "time_quantiles": EX.quantile_table(cleaned, "elapsed_time_seconds"),
        "time_histogram": EX.histogram(cleaned, "elapsed_time_seconds", 200),
        "short_time_histogram": EX.histogram(short, "elapsed_time_seconds", 100),
        "question_time_kde": EX.kde(question_means(short), "mean_time", 200),
        "answer_value_counts": EX.value_counts(cleaned, "user_answer"),
        "pearson_correlation": CO.pearson_matrix(corr_in, CORRELATION_COLUMNS),
        "top_users": EX.top_users(EX.user_profile(short)),
        "user_segments": segments,
        "user_attempts_histogram": EX.histogram(segments, "attempts", 100),
        "user_speed_histogram": EX.histogram(segments, "avg_time", 50),
        "user_segment_crosstab": EX.segment_crosstab(segments),
        "slowest_questions": EX.slowest_questions(short),
        "day_hour_mean_pivot": EX.day_hour_pivot(short, "mean"),
        "day_hour_count_pivot": EX.day_hour_pivot(short, "count"),
    }


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table over the strictly cleaned log, which is written once and
    shared by all of them; returns one row per table with its row count and folder."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "eda_report")
    cleaned_path = write_table(clean_strict(read_answer_log(spark, data_dir)), f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(cleaned_path)
    rows = []
    for name, table in report_tables(cleaned).items():
        path = write_table(table, f"{out_dir}/{name}")
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


# -- reference SQL (DuckDB, tables as views) stating what the jobs above return -----

def _sql(select: str, ctes: str = "", base: str = "strict") -> str:
    """``base`` cleaned-log CTEs, then extra CTEs (each starting with a comma), then the query."""
    from quizlens.plans.sql_common import BASIC_CTE, STRICT_CTE

    return "WITH " + (BASIC_CTE if base == "basic" else STRICT_CTE).strip() + ctes + "\n" + select


EDA_TIME_SUMMARY_SQL = _sql("""SELECT count(*) AS rows, avg(elapsed_time_seconds) AS avg_time,
  max(elapsed_time_seconds) AS max_time, min(elapsed_time_seconds) AS min_time FROM basic""", base="basic")

CALENDAR_PARTS_SQL = _sql("""SELECT *, hour("timestamp") AS hour, dayname("timestamp") AS day_name,
  CAST("timestamp" AS DATE) AS date FROM strict""")

ACTIVITY_BY_HOUR_SQL = _sql('SELECT hour("timestamp") AS hour, count(*) AS count FROM strict GROUP BY 1')

TIME_QUANTILES_SQL = _sql("\nUNION ALL\n".join(
    f"SELECT {p} AS prob, quantile_cont(elapsed_time_seconds, {p}) AS value FROM strict" for p in (0.9, 0.95, 0.99)))

DISTRIBUTION_STATS_SQL = _sql("""SELECT count(elapsed_time_seconds) AS n, avg(elapsed_time_seconds) AS mean,
  quantile_cont(elapsed_time_seconds, 0.5) AS median, stddev_samp(elapsed_time_seconds) AS std,
  skewness(elapsed_time_seconds) AS skewness FROM strict""")


def _histogram(source: str, column: str, bins: int, density: bool = False, ctes: str = "") -> str:
    dens = ", count::DOUBLE / (n * (upper - lower)) AS density" if density else ""
    return _sql(f"""SELECT bin, lower, upper, count{dens} FROM (
  SELECT g.bin, lower, upper, n, coalesce(cnt, 0)::BIGINT AS count FROM g LEFT JOIN c USING (bin))""", ctes + f""",
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(v) AS n
      FROM (SELECT CAST({column} AS DOUBLE) AS v FROM {source}) WHERE v IS NOT NULL),
c AS (SELECT least({bins - 1}, floor((CAST({column} AS DOUBLE) - lo) / ((hi - lo) / {bins})))::INT AS bin, count(*) AS cnt
      FROM {source}, r WHERE {column} IS NOT NULL GROUP BY 1),
g AS (SELECT i::INT AS bin, lo + i * (hi - lo) / {bins} AS lower, lo + (i + 1) * (hi - lo) / {bins} AS upper, n
      FROM range({bins}) t(i), r)""")


TIME_HISTOGRAM_SQL = _histogram("strict", "elapsed_time_seconds", 200)
DENSITY_HISTOGRAM_SQL = _histogram("strict", "elapsed_time_seconds", 30, density=True)

_SEGMENT_CTES = """,
prof AS (SELECT user_id, count(*) AS attempts, avg(elapsed_time_seconds) AS avg_time FROM short
         WHERE user_id IS NOT NULL GROUP BY user_id),
seg AS (SELECT user_id, attempts, avg_time,
  CASE WHEN attempts < 30 THEN 'Casual' WHEN attempts < 100 THEN 'Normal' WHEN attempts < 500 THEN 'Heavy'
       ELSE 'Extreme' END AS attempt_segment,
  CASE WHEN avg_time < 20 THEN 'Fast' WHEN avg_time < 30 THEN 'Normal' ELSE 'Slow' END AS speed_segment FROM prof)"""

USER_PROFILE_SEGMENTS_SQL = _sql("SELECT * FROM seg", _SEGMENT_CTES)
USER_SEGMENT_CROSSTAB_SQL = _sql("""SELECT attempt_segment, speed_segment, count(*) AS users,
  count(*) / sum(count(*)) OVER () AS share FROM seg GROUP BY 1, 2""", _SEGMENT_CTES)
USER_ATTEMPTS_HISTOGRAM_SQL = _histogram("seg", "attempts", 100, ctes=_SEGMENT_CTES)

QUESTION_TIME_KDE_SQL = _sql("""SELECT point, x, sum(exp(-pow(x - v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, m, s GROUP BY point, x, n, h""", """,
m AS (SELECT question_id, avg(elapsed_time_seconds) AS v FROM short GROUP BY question_id),
s AS (SELECT count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM m),
g AS (SELECT i::INT AS point, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x FROM range(200) t(i), s)""")

BOX_STATS_SQL = _sql("""SELECT q.g AS user_answer, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN grp ON q.g IS NOT DISTINCT FROM grp.g GROUP BY q.g, n, q1, median, q3""", """,
grp AS (SELECT user_answer AS g, elapsed_time_seconds AS v FROM strict WHERE user_answer IS NOT NULL
        UNION ALL SELECT NULL, elapsed_time_seconds FROM strict),
q AS (SELECT g, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM grp GROUP BY g)""")

ANSWER_VALUE_COUNTS_SQL = _sql("""SELECT user_answer, count(*) AS count,
  count(*) / sum(count(*)) OVER () AS share FROM strict WHERE user_answer IS NOT NULL GROUP BY user_answer""")

TOP_CATEGORIES_SQL = _sql("""SELECT row_number() OVER (ORDER BY count DESC, question_id) AS rank, question_id, count,
  count / sum(count) OVER () AS share FROM (
  SELECT question_id, count(*) AS count FROM strict WHERE question_id IS NOT NULL GROUP BY 1
  ORDER BY count DESC, question_id LIMIT 10)""")

GROUPED_AGGREGATE_SQL = _sql("""SELECT question_id, avg(elapsed_time_seconds) AS mean_time,
  coalesce(sum(elapsed_time_seconds), 0) AS sum_time, count(elapsed_time_seconds) AS count_time,
  quantile_cont(elapsed_time_seconds, 0.5) AS median_time FROM strict WHERE question_id IS NOT NULL GROUP BY 1""")

_CORR_CTES = """,
ci AS (SELECT elapsed_time_seconds, CAST(hour("timestamp") AS DOUBLE) AS hour, CAST(solving_id AS DOUBLE) AS solving_id
       FROM short)"""
_PAIRS = [(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS]


def _matrix(expr: str, name: str, source: str = "ci", ctes: str = _CORR_CTES) -> str:
    body = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x_col, '{b}' AS y_col, " + (
            f"CASE WHEN min({a}) < max({a}) THEN 1.0 END" if a == b else expr.format(x=a, y=b)) + f" AS {name} FROM {source}"
        for a, b in _PAIRS)
    return _sql(body, ctes)


PEARSON_CORRELATION_SQL = _matrix("CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({x}, {y}) END", "r")

_RANK_CTES = _CORR_CTES + ",\nrk AS (SELECT " + ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in CORRELATION_COLUMNS
) + " FROM ci)"

SPEARMAN_CORRELATION_SQL = _matrix("CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({x}, {y}) END", "r",
                                   "rk", _RANK_CTES)

TRENDLINE_SQL = _sql("""SELECT regr_count(elapsed_time_seconds, solving_id) AS n,
  regr_slope(elapsed_time_seconds, solving_id) AS slope, regr_intercept(elapsed_time_seconds, solving_id) AS intercept,
  pow(corr(elapsed_time_seconds, solving_id), 2) AS r2 FROM short""")

PAIR_POINTS_SQL = _sql("\nUNION ALL\n".join(
    f"SELECT '{a}' AS x_col, '{b}' AS y_col, {a} AS x, {b} AS y FROM ci WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS if a != b), _CORR_CTES)

LINE_SERIES_SQL = _sql("""SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, elapsed_time_seconds) AS position,
  "timestamp" AS x, elapsed_time_seconds AS y FROM strict""")

TOP_USERS_SQL = _sql("""SELECT row_number() OVER (ORDER BY attempts DESC, user_id) AS rank, user_id, attempts FROM (
  SELECT user_id, count(*) AS attempts FROM short WHERE user_id IS NOT NULL GROUP BY 1
  ORDER BY attempts DESC, user_id LIMIT 10)""")

SLOWEST_QUESTIONS_SQL = _sql("""SELECT row_number() OVER (ORDER BY mean_time DESC, question_id) AS rank, * FROM (
  SELECT question_id, avg(elapsed_time_seconds) AS mean_time, quantile_cont(elapsed_time_seconds, 0.5) AS median_time,
         count(*) AS count FROM short GROUP BY 1 HAVING count(*) >= 5 ORDER BY mean_time DESC, question_id LIMIT 10)""")


def _pivot(stat: str) -> str:
    if stat == "mean":
        cells = ", ".join(f'avg(elapsed_time_seconds) FILTER (WHERE h = {h}) AS "{h}"' for h in range(24))
    else:
        cells = ", ".join(
            f'CASE WHEN count(*) FILTER (WHERE h = {h}) > 0 THEN count(*) FILTER (WHERE h = {h}) END AS "{h}"'
            for h in range(24))
    days = ", ".join(f"('{d}', {i})" for i, d in enumerate(C.WEEKDAYS))
    return _sql("SELECT d.day_name, w.* EXCLUDE (day_name) FROM (VALUES " + days
                + ") AS d(day_name, o) LEFT JOIN w USING (day_name) ORDER BY o", f""",
p AS (SELECT dayname("timestamp") AS day_name, hour("timestamp") AS h, elapsed_time_seconds FROM short),
w AS (SELECT day_name, {cells} FROM p GROUP BY day_name)""")


DAY_HOUR_MEAN_PIVOT_SQL = _pivot("mean")
DAY_HOUR_COUNT_PIVOT_SQL = _pivot("count")

DAILY_ACTIVITY_SQL = _sql("""SELECT CAST("timestamp" AS DATE) AS date, count(*) AS answers,
  count(DISTINCT user_id) AS users, count(DISTINCT question_id) AS questions,
  avg(elapsed_time_seconds) AS mean_time FROM strict GROUP BY 1""")
