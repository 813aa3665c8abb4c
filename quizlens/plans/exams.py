"""Jobs on exams taken as a whole, and answer keys that trust reliable learners more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import features as FE
from quizlens.plans.cleaning import clean_strict
from quizlens.plans.items import answer_counts
from quizlens.plans.output import cut
from quizlens.plans.sql_common import STRICT_CTE, with_ctes
from quizlens.session import use_utc
from quizlens.sources.tables import read_answer_log

MOST_ROUNDS = 20


def rate_exams(marked: DataFrame, min_sittings: int = 10) -> DataFrame:
    """Score, time and difficulty of each set of questions that learners answer together.

    Takes a cleaned log with ``is_correct``.  A sitting is what one learner hands in at one
    time; its rows all repeat the time it took.  An exam is a complete set of two questions or
    more with at least ``min_sittings`` sittings.  Exams are hard when they take long for each
    question and are answered badly, both measured against all exams.
    """
    sittings = marked.groupBy("user_id", "solving_id", "timestamp").agg(
        F.array_sort(F.collect_set("question_id")).alias("questions"), F.avg("is_correct").alias("score"), F.max("elapsed_time_seconds").alias("time"))
    sittings = sittings.where("size(questions) > 1").withColumn("exam", F.array_join("questions", ","))
    # one row for each learner and exam first, so that distinct learners are plain counts
    own = sittings.groupBy("exam", F.size("questions").alias("questions"), "user_id").agg(
        F.count("*").alias("sittings"), F.sum("score").alias("score"), F.sum("time").alias("time"))
    exams = own.groupBy("exam", "questions").agg(
        F.sum("sittings").alias("sittings"), F.count("*").alias("learners"),
        (F.sum("score") / F.sum("sittings")).alias("avg_score"), (F.sum("time") / F.sum("sittings")).alias("avg_time"))
    exams = cut(exams.where(F.col("sittings") >= min_sittings).withColumn("time_per_question", F.col("avg_time") / F.col("questions")))
    scored = FE.standardize(exams, ["time_per_question", "avg_score"])
    return scored.select(*exams.columns, (F.col("time_per_question_z") - F.col("avg_score_z")).alias("difficulty"))


def exam_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hard whole exams are; times are logged for exams, not for their questions."""
    use_utc(spark)
    cleaned = cut(clean_strict(read_answer_log(spark, data_dir)))
    return rate_exams(FE.mark_correct(cleaned, FE.infer_answer_key(cleaned)))


def weigh_answer_key(counts: DataFrame) -> DataFrame:
    """The answer key by majority, and by votes that weigh more from reliable learners.

    Takes ``answer_counts``.  A learner who agrees with the key in m of n answers is right with
    chance r = (m + 1) / (n + 2) and votes with weight ln(3r / (1 - r)): nothing for a guesser
    among four options.  The key and the weights take turns until the key stays, or for
    ``MOST_ROUNDS``.  Ties go to the smallest answer.
    """
    counts = cut(counts.select("user_id", "question_id", "user_answer", "n", "attempts", "correct_answer"))
    votes = cut(counts.groupBy("question_id", "attempts", "correct_answer", "user_answer").agg(F.sum("n").alias("votes")))
    key = cut(votes.groupBy("question_id").agg(F.first("correct_answer").alias("answer")))
    agreed = F.sum(F.when(F.col("user_answer") == F.col("answer"), F.col("n")).otherwise(0))
    reliable = (agreed + 1) / (F.sum("n") + 2)
    for _ in range(MOST_ROUNDS):
        learners = counts.join(key, "question_id").groupBy("user_id").agg(F.log(3 * reliable / (1 - reliable)).alias("weight"))
        sums = counts.join(learners, "user_id").groupBy("question_id", "user_answer").agg(F.round(F.sum(F.col("n") * F.col("weight")), 9).alias("weight"))
        best = sums.groupBy("question_id").agg(F.min_by("user_answer", F.struct(-F.col("weight"), "user_answer")).alias("new"))
        turned = cut(best.join(key, "question_id"))
        key = turned.select("question_id", F.col("new").alias("answer"))
        if turned.where("new != answer").isEmpty():
            break
    rate = lambda answer: F.sum(F.when(F.col("user_answer") == F.col(answer), F.col("votes"))) / F.col("attempts")
    return votes.join(key, "question_id").groupBy("question_id", "attempts", "correct_answer", "answer").agg(
        rate("correct_answer").alias("majority_rate"), rate("answer").alias("weighted_rate"),
    ).select("question_id", "attempts", F.col("correct_answer").alias("majority_answer"), F.col("answer").alias("weighted_answer"), "majority_rate", "weighted_rate")


def reliability_weighted_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """An answer key that holds on hard questions too, where most learners are wrong."""
    use_utc(spark)
    return weigh_answer_key(answer_counts(clean_strict(read_answer_log(spark, data_dir))))


# -- reference SQL (DuckDB, tables as views) stating what a job above returns -----

EXAM_DIFFICULTY_SQL = with_ctes(STRICT_CTE + """,
keys AS (
  SELECT question_id, user_answer AS answer FROM strict GROUP BY question_id, user_answer
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, user_answer) = 1
),
sittings AS (
  SELECT user_id, string_agg(DISTINCT question_id, ',' ORDER BY question_id) AS exam, count(DISTINCT question_id) AS questions,
         avg(CAST(user_answer = answer AS INT)) AS score, max(elapsed_time_seconds) AS time
  FROM strict JOIN keys USING (question_id) GROUP BY user_id, solving_id, "timestamp"
),
exams AS (
  SELECT exam, questions, count(*) AS sittings, count(DISTINCT user_id) AS learners, avg(score) AS s, avg(time) AS t, avg(time) / questions AS q
  FROM sittings WHERE questions > 1 GROUP BY exam, questions HAVING count(*) >= 10
)""", """
SELECT exam, CAST(questions AS INT), sittings, learners, s, t, q,
       coalesce((q - avg(q) OVER ()) / nullif(stddev_pop(q) OVER (), 0), 0) - coalesce((s - avg(s) OVER ()) / nullif(stddev_pop(s) OVER (), 0), 0)
FROM exams""")
