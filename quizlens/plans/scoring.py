"""Question scoring jobs: answer keys, question features, difficulty scores and classes,
answer-level interaction features, and their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlens.operators import features as FE
from quizlens.operators import metrics as ME
from quizlens.operators import splits as SP
from quizlens.plans.cleaning import clean_basic, clean_capped, clean_strict
from quizlens.plans.output import cut, materialize, write_table
from quizlens.session import run_folder, use_utc
from quizlens.sources.tables import read_answer_log, read_table

BASIC_COLUMNS = ["question_id", "attempts", "success_rate", "avg_time", "median_time", "time_std",
                 "success_z", "time_z", "difficulty"]
FULL_COLUMNS = ["question_id", "attempts", "success_rate", "avg_time", "median_time", "time_std",
                "log_attempts", "time_skew", "relative_time_variance", "success_z", "time_z", "difficulty",
                "difficulty_class"]
APP_COLUMNS = ["config_id", "question_id", "attempts", "success_rate", "avg_time", "median_time", "time_std",
               "min_time", "max_time", "time_range", "log_attempts", "time_skew", "relative_time_variance",
               "difficulty", "difficulty_class"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_answer_log(spark, data_dir)


# -- presets over a cleaned log ------------------------------------------------

def score_basic(cleaned: DataFrame) -> DataFrame:
    """Function-API scoring: no floor, no classes; the std of a one-row question is 0."""
    q = cut(FE.question_features(cleaned, fill_std=0.0))
    q = FE.difficulty(FE.z_scores(q), "composite", 1.0, 1.0)
    return q.select(*BASIC_COLUMNS)


def score_with_floor(cleaned: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Batch-script scoring up to the rounded difficulty, over questions with enough rows.

    The floor applies after the per-question aggregation, which equals filtering rows
    first (each question's statistics depend on its own rows only) without a semi-join.
    """
    q = cut(FE.question_features(cleaned)).where(F.col("attempts") >= min_attempts)
    q = FE.derive_features(q, ("log_attempts", "time_skew", "relative_time_variance"))
    q = FE.difficulty(FE.z_scores(q), "composite", 1.0, 1.0)
    return q.withColumn("difficulty", F.round("difficulty", 9))


def score_three_classes(cleaned: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Scores with three quantile classes, Medium still present."""
    q = FE.quantile_classes(score_with_floor(cleaned, min_attempts), "difficulty", 3)
    return cut(q.select(*FULL_COLUMNS))


def score_full(cleaned: DataFrame, min_attempts: int = 10) -> DataFrame:
    return FE.keep_extreme_classes(score_three_classes(cleaned, min_attempts))


def score_threshold(cleaned: DataFrame, threshold: float = 1.0, min_attempts: int = 10) -> DataFrame:
    return FE.threshold_classes(score_with_floor(cleaned, min_attempts), "difficulty", threshold).select(*FULL_COLUMNS)


def floor_report(cleaned: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Questions before and after the floor, rows kept and removed, and the success rate
    of the kept rows under the majority-vote key."""
    per_q = FE.question_features(cleaned).join(
        FE.key_from_votes(FE.vote_counts(cleaned)).select("question_id", "key_votes"), "question_id", "left")
    kept = F.col("attempts") >= min_attempts
    return per_q.agg(
        F.count(F.lit(1)).alias("questions_before"),
        F.count_if(kept).alias("questions_after"),
        F.coalesce(F.sum(F.when(kept, F.col("attempts"))), F.lit(0)).cast("long").alias("rows_kept"),
        F.coalesce(F.sum(F.when(~kept, F.col("attempts"))), F.lit(0)).cast("long").alias("rows_removed"),
        (F.sum(F.when(kept, F.coalesce("key_votes", F.lit(0)))) / F.sum(F.when(kept, F.col("attempts")))).alias("success_rate"),
    )


# Fractions j/k of every class count 2-5, in one list so one percentile call serves all.
_FRACTIONS = sorted({j / k for k in range(2, 6) for j in range(1, k)})


def _edges_for(k: F.Column, q: F.Column) -> F.Column:
    pick = {kk: F.array(*[q[_FRACTIONS.index(j / kk)] for j in range(1, kk)]) for kk in range(2, 6)}
    expr = F.when(k == 2, pick[2])
    for kk in range(3, 6):
        expr = expr.when(k == kk, pick[kk])
    return expr


def score_for_configs(cleaned: DataFrame, configs: list[dict]) -> DataFrame:
    """Score once per training configuration, in one plan.

    The per-question statistics are computed once; each question row is then repeated
    for every configuration (a handful of fixed settings), and z-scores and class edges
    are grouped by ``config_id``.
    """
    base = cut(FE.question_features(cleaned, extras=True))
    base = FE.derive_features(base)
    settings = F.array(*[
        F.struct(F.lit(int(c["config_id"])).cast("long").alias("config_id"),
                 F.lit(int(c["min_attempts"])).alias("_floor"), F.lit(c["target_method"]).alias("_method"),
                 F.lit(c.get("success_weight")).cast("double").alias("_ws"),
                 F.lit(c.get("time_weight")).cast("double").alias("_wt"),
                 F.lit(int(c["n_classes"])).alias("_k"))
        for c in configs
    ])
    x = base.select("*", F.inline(settings)).where(F.col("attempts") >= F.col("_floor"))
    z = x.groupBy("config_id").agg(
        F.avg("success_rate").alias("_ms"), F.stddev_pop("success_rate").alias("_ss"),
        F.avg("avg_time").alias("_mt"), F.stddev_pop("avg_time").alias("_st"),
    )
    x = x.join(z, "config_id")
    success_z = F.when(F.col("_ss") == 0, 0.0).otherwise((F.col("success_rate") - F.col("_ms")) / F.col("_ss"))
    time_z = F.when(F.col("_st") == 0, 0.0).otherwise((F.col("avg_time") - F.col("_mt")) / F.col("_st"))
    d = (F.when(F.col("_method") == "composite", -F.col("_ws") * success_z + F.col("_wt") * time_z)
         .when(F.col("_method") == "success", 1.0 - F.col("success_rate"))
         .otherwise(time_z))
    x = x.withColumn("difficulty", F.round(d, 9))
    edges = x.groupBy("config_id").agg(F.percentile("difficulty", F.array(*[F.lit(f) for f in _FRACTIONS])).alias("_q"))
    x = x.join(edges, "config_id").withColumn("_edges", _edges_for(F.col("_k"), F.col("_q")))
    idx = F.size(F.filter(F.col("_edges"), lambda e: e < F.col("difficulty")))
    labels = F.slice(F.array(*[F.lit(v) for v in FE.DIFFICULTY_LABELS]), 1, F.col("_k"))
    x = x.withColumn("difficulty_class", F.when(F.col("difficulty").isNotNull(), F.element_at(labels, idx + 1)))
    return x.select(*APP_COLUMNS)


def training_configs(spark: SparkSession, data_dir: str) -> list[dict]:
    """The saved training configurations: a small fixed settings table, read on the driver."""
    rows = read_table(spark, data_dir, "training_configs").orderBy("config_id").collect()
    return [r.asDict() for r in rows]


# -- jobs ----------------------------------------------------------------------

def answer_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Majority-vote key per question over the basic-cleaned log; writes the key table."""
    out_dir = out_dir or run_folder(spark, "answer_key")
    key = FE.infer_answer_key(clean_basic(_log(spark, data_dir)), "smallest")
    return materialize(key, f"{out_dir}/answer_key")


def answer_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.vote_table(clean_basic(_log(spark, data_dir)))


def score_questions_basic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "score_questions_basic")
    table = materialize(score_basic(clean_basic(_log(spark, data_dir))), f"{out_dir}/question_features")
    summary = spark.createDataFrame([(table.count(), [c for c in table.columns if c != "question_id"])],
                                    "questions bigint, features array<string>")
    write_table(summary, f"{out_dir}/summary")
    return table


def score_questions_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "score_questions_full")
    cleaned = clean_strict(_log(spark, data_dir))
    table = materialize(score_full(cleaned), f"{out_dir}/featured")
    write_table(floor_report(cleaned), f"{out_dir}/floor_report")
    return table


def score_questions_threshold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "score_questions_threshold")
    return materialize(score_threshold(clean_strict(_log(spark, data_dir))), f"{out_dir}/featured")


def score_questions_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_for_configs(clean_basic(_log(spark, data_dir)), training_configs(spark, data_dir))


def correctness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return floor_report(clean_strict(_log(spark, data_dir)))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.class_distribution(score_three_classes(clean_strict(_log(spark, data_dir))))


def hardest_questions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    q = score_three_classes(clean_strict(_log(spark, data_dir)))
    order = [F.desc("difficulty"), F.asc("question_id")]
    top = q.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "question_id", "attempts",
                      "success_rate", "avg_time", "difficulty", "difficulty_class")


def interaction_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "interaction_features")
    return materialize(FE.interaction_features(clean_capped(_log(spark, data_dir))), f"{out_dir}/interactions")


# -- rule-based stand-in predictions and their evaluation -------------------------

def success_rule(q: DataFrame) -> F.Column:
    return F.when(F.col("success_rate") < 0.5, "Hard").when(F.col("success_rate") >= 0.75, "Easy").otherwise("Medium")


def time_rule(q: DataFrame) -> F.Column:
    return F.when(F.col("time_z") > 0.5, "Hard").when(F.col("time_z") < -0.5, "Easy").otherwise("Medium")


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    q = score_three_classes(clean_strict(_log(spark, data_dir)))
    return cut(q.select("question_id", F.col("difficulty_class").alias("actual"), success_rule(q).alias("predicted"),
                        time_rule(q).alias("time_predicted")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.classification_metrics(_rule_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.classification_report(_rule_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.confusion_matrix(_rule_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _rule_predictions(spark, data_dir)
    both = p.select(F.lit("success_rule").alias("model"), F.lit(0).alias("model_order"), "actual", "predicted").unionByName(
        p.select(F.lit("time_rule").alias("model"), F.lit(1).alias("model_order"), "actual",
                 F.col("time_predicted").alias("predicted")))
    return ME.compare_models(both)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.metrics_long(compare_models(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FE.interaction_features(clean_capped(_log(spark, data_dir)))
    pred = (F.lit(1.0) - F.col("user_accuracy")) * F.col("avg_user_time")
    return ME.regression_metrics(rows.select(F.col("difficulty_proxy").alias("label"), pred.alias("prediction")))


# -- splits ------------------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    q = score_full(clean_strict(_log(spark, data_dir)))
    return SP.stratified_split(q.select("question_id", "difficulty_class"), "question_id", "difficulty_class",
                               test_size, seed)


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    rows = cut(FE.interaction_features(clean_capped(_log(spark, data_dir)), with_key=True))
    return SP.random_split(rows, test_size, seed, key=FE.ANSWER_KEY).drop(*FE.ANSWER_KEY)


def scale_features(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    q = score_full(clean_strict(_log(spark, data_dir)))
    split = SP.stratified_split(q.select("question_id", "difficulty_class"), "question_id", "difficulty_class",
                                test_size, seed).select("question_id", "split")
    joined = q.join(split, "question_id")
    scaled = SP.scale_with_train(joined, ["attempts", "median_time", "time_std"])
    return scaled.select("question_id", "split", "attempts", "median_time", "time_std")


# -- reference SQL (DuckDB, tables as views) stating what the jobs above return -----

def _sql(select: str, ctes: str, base: str) -> str:
    from quizlens.plans.sql_common import BASIC_CTE, CAPPED_CTE, STRICT_CTE

    return "WITH " + {"basic": BASIC_CTE, "strict": STRICT_CTE, "capped": CAPPED_CTE}[base].strip() + ctes + "\n" + select


def _key_ctes(src: str) -> str:
    return f""",
v AS (SELECT question_id, user_answer, count(*) AS votes FROM {src}
      WHERE question_id IS NOT NULL AND user_answer IS NOT NULL GROUP BY 1, 2),
k AS (SELECT question_id, user_answer AS assumed_correct_answer FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY votes DESC, user_answer) AS rn FROM v)
      WHERE rn = 1),
qs AS (SELECT question_id, count(*) AS attempts,
         avg(CASE WHEN user_answer = assumed_correct_answer THEN 1 ELSE 0 END) AS success_rate,
         avg(elapsed_time_seconds) AS avg_time, quantile_cont(elapsed_time_seconds, 0.5) AS median_time,
         stddev_samp(elapsed_time_seconds) AS time_std
       FROM {src} LEFT JOIN k USING (question_id) WHERE question_id IS NOT NULL GROUP BY 1)"""


ANSWER_KEY_SQL = _sql("SELECT * FROM k", _key_ctes("basic"), "basic")

ANSWER_VOTE_COUNTS_SQL = _sql("""SELECT v.question_id, v.user_answer, v.votes,
  v.votes / sum(v.votes) OVER (PARTITION BY v.question_id) AS share, v.user_answer = k.assumed_correct_answer AS is_key
FROM v JOIN k USING (question_id)""", _key_ctes("basic"), "basic")

SCORE_QUESTIONS_BASIC_SQL = _sql("""SELECT question_id, attempts, success_rate, avg_time, median_time,
  coalesce(time_std, 0) AS time_std,
  CASE WHEN ss = 0 THEN 0 ELSE (success_rate - ms) / ss END AS success_z,
  CASE WHEN st = 0 THEN 0 ELSE (avg_time - mt) / st END AS time_z, time_z - success_z AS difficulty
FROM qs, (SELECT avg(success_rate) AS ms, stddev_pop(success_rate) AS ss, avg(avg_time) AS mt,
                 stddev_pop(avg_time) AS st FROM qs)""", _key_ctes("basic"), "basic")

_FLOOR_CTES = _key_ctes("strict") + """,
kept AS (SELECT * FROM qs WHERE attempts >= 10),
zq AS (SELECT question_id, attempts, success_rate, avg_time, median_time, time_std,
         ln(1 + attempts) AS log_attempts, avg_time - median_time AS time_skew,
         CASE WHEN avg_time = 0 THEN NULL ELSE time_std / avg_time END AS relative_time_variance,
         CASE WHEN ss = 0 THEN 0 ELSE (success_rate - ms) / ss END AS success_z,
         CASE WHEN st = 0 THEN 0 ELSE (avg_time - mt) / st END AS time_z,
         round(time_z - success_z, 9) AS difficulty
       FROM kept, (SELECT avg(success_rate) AS ms, stddev_pop(success_rate) AS ss, avg(avg_time) AS mt,
                          stddev_pop(avg_time) AS st FROM kept)),
e AS (SELECT quantile_cont(difficulty, 1/3) AS e1, quantile_cont(difficulty, 2/3) AS e2 FROM zq),
three AS (SELECT zq.*, CASE WHEN difficulty <= e1 THEN 'Easy' WHEN difficulty <= e2 THEN 'Medium' ELSE 'Hard' END
                 AS difficulty_class FROM zq, e),
pred AS (SELECT question_id, difficulty_class AS actual,
           CASE WHEN success_rate < 0.5 THEN 'Hard' WHEN success_rate >= 0.75 THEN 'Easy' ELSE 'Medium' END AS predicted,
           CASE WHEN time_z > 0.5 THEN 'Hard' WHEN time_z < -0.5 THEN 'Easy' ELSE 'Medium' END AS time_predicted
         FROM three),
labels AS (SELECT actual AS label FROM pred UNION SELECT predicted FROM pred),
per AS (SELECT label,
          count(*) FILTER (WHERE actual = label AND predicted = label) AS tp,
          count(*) FILTER (WHERE actual = label) AS support,
          count(*) FILTER (WHERE predicted = label) AS npred
        FROM labels, pred GROUP BY label),
pr AS (SELECT label, support, tp,
         CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per),
prf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
        FROM pr)"""

SCORE_QUESTIONS_FULL_SQL = _sql("SELECT * FROM three WHERE difficulty_class IN ('Easy', 'Hard')", _FLOOR_CTES, "strict")

SCORE_QUESTIONS_THRESHOLD_SQL = _sql("""SELECT zq.*, CASE WHEN difficulty <= 1.0 THEN 'Easy' ELSE 'Hard' END
  AS difficulty_class FROM zq""", _FLOOR_CTES, "strict")

CLASS_DISTRIBUTION_SQL = _sql("""SELECT difficulty_class, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM three GROUP BY 1""", _FLOOR_CTES, "strict")

HARDEST_QUESTIONS_SQL = _sql("""SELECT row_number() OVER (ORDER BY difficulty DESC, question_id) AS rank, question_id,
  attempts, success_rate, avg_time, difficulty, difficulty_class FROM three ORDER BY difficulty DESC, question_id LIMIT 20""",
                             _FLOOR_CTES, "strict")

CORRECTNESS_SUMMARY_SQL = _sql("""SELECT count(*) AS questions_before, count(*) FILTER (WHERE attempts >= 10) AS questions_after,
  coalesce(sum(attempts) FILTER (WHERE attempts >= 10), 0)::BIGINT AS rows_kept,
  coalesce(sum(attempts) FILTER (WHERE attempts < 10), 0)::BIGINT AS rows_removed,
  sum(success_rate * attempts) FILTER (WHERE attempts >= 10) / sum(attempts) FILTER (WHERE attempts >= 10) AS success_rate
FROM qs""", _key_ctes("strict"), "strict")

CONFUSION_MATRIX_SQL = _sql("""SELECT a.label AS actual, p.label AS predicted,
  (SELECT count(*) FROM pred WHERE pred.actual = a.label AND pred.predicted = p.label) AS count
FROM labels a, labels p""", _FLOOR_CTES, "strict")

CLASSIFICATION_METRICS_SQL = _sql("""SELECT sum(tp) / sum(support) AS accuracy,
  sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
  sum(f1 * support) / sum(support) AS f1 FROM prf""", _FLOOR_CTES, "strict")

CLASSIFICATION_REPORT_SQL = _sql("""SELECT label, precision, recall, f1, support FROM prf
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM prf
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM prf
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM prf""", _FLOOR_CTES, "strict")

REGRESSION_METRICS_SQL = None  # defined after the interaction-feature SQL below

_INTERACTION_CTES = """,
v AS (SELECT question_id, user_answer, count(*) AS votes,
        min(("timestamp" IS NOT NULL, "timestamp", solving_id IS NOT NULL, solving_id, user_id IS NOT NULL, user_id,
             elapsed_time_seconds IS NOT NULL, elapsed_time_seconds)) AS first_row
      FROM capped GROUP BY 1, 2),
k AS (SELECT question_id, user_answer AS key FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY votes DESC, first_row) AS rn FROM v) WHERE rn = 1),
m AS (SELECT c.*, CASE WHEN c.user_answer = k.key THEN 1 ELSE 0 END AS is_correct FROM capped c LEFT JOIN k USING (question_id)),
f AS (SELECT elapsed_time_seconds, is_correct,
        avg(is_correct) OVER (PARTITION BY question_id) AS question_success_rate,
        avg(elapsed_time_seconds) OVER (PARTITION BY question_id) AS avg_time_per_question,
        avg(is_correct) OVER (PARTITION BY user_id) AS user_accuracy,
        avg(elapsed_time_seconds) OVER (PARTITION BY user_id) AS avg_user_time,
        row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, solving_id, question_id)::INT AS attempt_order
      FROM m)"""

INTERACTION_FEATURES_SQL = _sql("""SELECT *, (1 - question_success_rate) * avg_time_per_question AS difficulty_proxy FROM f""",
                                _INTERACTION_CTES, "capped")

REGRESSION_METRICS_SQL = _sql("""SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT (1 - question_success_rate) * avg_time_per_question AS y, (1 - user_accuracy) * avg_user_time AS p FROM f)
WHERE y IS NOT NULL AND p IS NOT NULL""", _INTERACTION_CTES, "capped")
