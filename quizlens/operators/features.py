"""Answer keys, question and learner features, difficulty scores and classes.

The answer key is a two-level hash aggregation: votes per (question, answer), then
an arg-max per question.  Per-question statistics are one grouped aggregation, and
the key's vote count gives the success rate without joining the key back to every
row.  Both per-question tables hold one row per question, whose ids form a bounded
set; adaptive execution broadcasts them at run time when they are small and falls
back to a sort-merge join (with skew splitting) when they are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quizlens.functions.stats import quantile, quantiles
from quizlens.operators.ordered import ordered_position
from quizlens.plans.output import cut

Q, A = "question_id", "user_answer"
TIME = "elapsed_time_seconds"

# Class labels in order of difficulty; k classes use the first k.
DIFFICULTY_LABELS = ["Easy", "Medium", "Hard", "Very Hard", "Expert"]


def vote_counts(df: DataFrame) -> DataFrame:
    """(question_id, user_answer, votes) over non-null answers; answers compare as written."""
    return (
        df.where(F.col(Q).isNotNull() & F.col(A).isNotNull())
        .groupBy(Q, A).agg(F.count(F.lit(1)).alias("votes"))
    )


def key_from_votes(votes: DataFrame) -> DataFrame:
    """Most voted answer per question; ties go to the smallest answer (code points)."""
    return votes.groupBy(Q).agg(
        F.min_by(F.col(A), F.struct((-F.col("votes")).alias("v"), F.col(A).alias("a"))).alias("assumed_correct_answer"),
        F.max("votes").alias("key_votes"),
    )


def infer_answer_key(df: DataFrame, tie: str = "smallest", order_by: Sequence[str] | None = None) -> DataFrame:
    """(question_id, assumed_correct_answer).

    ``smallest``: ties go to the smallest answer.  ``first_seen``: ties go to the answer
    whose earliest row comes first along ``order_by`` (ascending, nulls first).
    """
    if tie == "smallest":
        return key_from_votes(vote_counts(df)).select(Q, "assumed_correct_answer")
    if tie == "first_seen":
        order = list(order_by or ["timestamp", "solving_id", "user_id", TIME])
        per = (
            df.where(F.col(Q).isNotNull() & F.col(A).isNotNull())
            .groupBy(Q, A)
            .agg(F.count(F.lit(1)).alias("votes"), F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
        )
        return per.groupBy(Q).agg(
            F.min_by(F.col(A), F.struct((-F.col("votes")).alias("v"), F.col("_first").alias("f"))).alias(
                "assumed_correct_answer"
            )
        )
    raise ValueError(f"unknown tie rule {tie!r}")


def vote_table(df: DataFrame) -> DataFrame:
    """Votes per (question, answer) with their share of the question's non-null answers
    and whether the answer is the inferred key."""
    votes = vote_counts(df)
    per_q = votes.groupBy(Q).agg(
        F.sum("votes").alias("_total"),
        F.min_by(F.col(A), F.struct((-F.col("votes")).alias("v"), F.col(A).alias("a"))).alias("_key"),
    )
    return votes.join(per_q, Q).select(
        Q, A, "votes", (F.col("votes") / F.col("_total")).alias("share"), (F.col(A) == F.col("_key")).alias("is_key")
    )


def filter_min_attempts(df: DataFrame, n: int = 10) -> DataFrame:
    """Rows of questions with at least ``n`` rows (a semi-join on the per-question counts)."""
    keep = df.groupBy(Q).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(Q)
    return df.join(keep, Q, "left_semi")


def mark_correct(df: DataFrame, key: DataFrame) -> DataFrame:
    """Attach the key; ``is_correct`` is 1 on a match and 0 otherwise, nulls included."""
    joined = df.join(key.select(Q, "assumed_correct_answer"), Q, "left")
    return joined.withColumn(
        "is_correct", F.when(F.col(A) == F.col("assumed_correct_answer"), 1).otherwise(0).cast("int")
    )


def question_features(
    df: DataFrame,
    *,
    fill_std: float | None = None,
    extras: bool = False,
    key_tie: str = "smallest",
) -> DataFrame:
    """Per question: attempts, success_rate, avg_time, median_time, time_std (sample).

    ``fill_std`` replaces the null std of a one-row question.  With ``extras``, also
    min_time and max_time.  The success rate is the key's share of the question's rows,
    taken from the vote table.
    """
    x = F.col(TIME).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("attempts"), F.avg(x).alias("avg_time"),
        quantile(x, 0.5).alias("median_time"), F.stddev_samp(x).alias("time_std"),
    ]
    if extras:
        aggs += [F.min(x).alias("min_time"), F.max(x).alias("max_time")]
    stats = df.where(F.col(Q).isNotNull()).groupBy(Q).agg(*aggs)
    if key_tie == "smallest":
        key = key_from_votes(vote_counts(df)).select(Q, "key_votes")
    else:
        marked = mark_correct(df, infer_answer_key(df, key_tie))
        key = marked.groupBy(Q).agg(F.sum("is_correct").alias("key_votes"))
    out = stats.join(key, Q, "left").withColumn(
        "success_rate", F.coalesce(F.col("key_votes"), F.lit(0)) / F.col("attempts")
    )
    if fill_std is not None:
        out = out.withColumn("time_std", F.coalesce(F.col("time_std"), F.lit(float(fill_std))))
    cols = [Q, "attempts", "success_rate", "avg_time", "median_time", "time_std"]
    if extras:
        cols += ["min_time", "max_time"]
    return out.select(*cols)


def derive_features(df: DataFrame, which: Sequence[str] = ("log_attempts", "time_skew", "time_range",
                                                           "relative_time_variance")) -> DataFrame:
    """log_attempts = ln(1 + attempts); time_skew = avg - median; time_range = max - min;
    relative_time_variance = std / avg (null at avg 0).  Skipped when inputs are absent."""
    cols = set(df.columns)
    exprs = {}
    if "log_attempts" in which and "attempts" in cols:
        exprs["log_attempts"] = F.log1p(F.col("attempts").cast("double"))
    if "time_skew" in which and {"avg_time", "median_time"} <= cols:
        exprs["time_skew"] = F.col("avg_time") - F.col("median_time")
    if "time_range" in which and {"min_time", "max_time"} <= cols:
        exprs["time_range"] = F.col("max_time") - F.col("min_time")
    if "relative_time_variance" in which and {"time_std", "avg_time"} <= cols:
        exprs["relative_time_variance"] = F.try_divide(F.col("time_std"), F.col("avg_time"))
    return df.withColumns(exprs)


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Population z-scores across rows; a constant column gives 0."""
    stats = df.select(
        F.struct(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols])
    ).scalar()
    exprs = {}
    for c in cols:
        m, s = stats.getField(c).getField("m"), stats.getField(c).getField("s")
        exprs[f"{c}{suffix}"] = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s)
    return df.withColumns(exprs)


def z_scores(df: DataFrame) -> DataFrame:
    """success_z and time_z from success_rate and avg_time."""
    z = standardize(df, ["success_rate", "avg_time"])
    return z.withColumnsRenamed({"success_rate_z": "success_z", "avg_time_z": "time_z"})


def difficulty(df: DataFrame, method: str = "composite", success_weight: float = 1.0,
               time_weight: float = 1.0) -> DataFrame:
    """composite: -ws * success_z + wt * time_z; success: 1 - success_rate; time: time_z."""
    if method == "composite":
        d = F.lit(-float(success_weight)) * F.col("success_z") + F.lit(float(time_weight)) * F.col("time_z")
    elif method == "success":
        d = F.lit(1.0) - F.col("success_rate")
    elif method == "time":
        d = F.col("time_z")
    else:
        raise ValueError(f"unknown difficulty method {method!r}")
    return df.withColumn("difficulty", d)


def class_index(value: Column, edges: Column, inner: int) -> Column:
    """Number of the first ``inner`` edges strictly below the value."""
    return sum((F.when(edges[j] < value, 1).otherwise(0) for j in range(inner)), F.lit(0))


# What the difficulty classes are made from, and the key: no model may learn from them.
TARGET_INPUTS = ["difficulty", "difficulty_class", "success_rate", "avg_time", "success_z", "time_z", "question_id"]


def select_features(df: DataFrame, excluded: Sequence[str] = TARGET_INPUTS, limit: int | None = 5) -> list[str]:
    """The first ``limit`` numeric columns (None: all) that give nothing of the target away."""
    numeric = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    return [c for c in numeric if c not in excluded][:limit]


def quantile_classes(df: DataFrame, column: str = "difficulty", k: int = 3,
                     labels: Sequence[str] | None = None, out: str = "difficulty_class",
                     round_to: int | None = 9) -> DataFrame:
    """Equal-frequency, right-closed classes with the minimum included (like ``qcut``).

    Edges are the interpolated j/k quantiles; a value's class is the number of inner
    edges strictly below it.  Values are rounded to ``round_to`` places first, so that
    summation order cannot move a value across an edge.  Tied edges leave classes empty.
    """
    labels = list(labels or DIFFICULTY_LABELS[:k])
    src = F.round(F.col(column), round_to) if round_to is not None else F.col(column)
    df = df.withColumn(column, src)
    edges = df.select(quantiles(column, [j / k for j in range(1, k)])).scalar()
    idx = class_index(F.col(column), edges, k - 1)
    label = F.element_at(F.array(*[F.lit(v) for v in labels]), idx + 1)
    return df.withColumn(out, F.when(F.col(column).isNotNull(), label))


def threshold_classes(df: DataFrame, column: str = "difficulty", threshold: float = 1.0,
                      out: str = "difficulty_class") -> DataFrame:
    """Easy at or below the threshold, else Hard; a missing score is Hard."""
    return df.withColumn(out, F.when(F.col(column) <= threshold, "Easy").otherwise("Hard"))


def keep_extreme_classes(df: DataFrame, column: str = "difficulty_class") -> DataFrame:
    """Drop Medium, leaving Easy and Hard; nothing is recomputed."""
    return df.where(F.col(column).isin("Easy", "Hard"))


def class_distribution(df: DataFrame, label: str = "difficulty_class", by: str | None = None) -> DataFrame:
    """Count and share per class, overall or within each value of ``by``."""
    keys = [by] if by else []
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(*keys)))


def attach_group_means(df: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Attach per-group means as columns of every row (inner join drops null keys).

    A grouped aggregation joined back on the key: unlike a window over the key, a hot
    group is pre-aggregated map-side and the join side holds one row per group.
    """
    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.avg(F.col(src).cast("double")).alias(dst) for dst, src in cols.items()]
    )
    return df.join(means, key, "inner")


def attempt_order(df: DataFrame, user: str = "user_id", bucket_ms: float = 86_400_000.0) -> DataFrame:
    """1-based position of each row in its user's history: by timestamp (nulls last),
    then solving_id, then question_id.  Numbered per (user, day) and offset by a prefix
    sum, so a very active account is spread over many tasks."""
    sort = [F.col("timestamp").asc_nulls_last(), F.col("solving_id").asc_nulls_last(), F.col(Q).asc_nulls_last()]
    bucket = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(bucket_ms * 1000.0))
    out = ordered_position(df, sort, bucket, F.col("_bucket_hi").asc_nulls_last(), partition_by=[user],
                           name="attempt_order")
    return out.withColumn("attempt_order", F.col("attempt_order").cast("int"))


INTERACTION_COLUMNS = [
    "elapsed_time_seconds", "is_correct", "question_success_rate", "avg_time_per_question",
    "user_accuracy", "avg_user_time", "attempt_order", "difficulty_proxy",
]


# What tells one cleaned answer from another.
ANSWER_KEY = ["user_id", "question_id", "timestamp"]


def interaction_features(cleaned: DataFrame, with_key: bool = False) -> DataFrame:
    """One feature row per answer, for regression on the answer level.

    ``with_key`` keeps the columns of ``ANSWER_KEY`` as well.  Attempts are numbered before any
    join: rows that lie by user already would not be spread over days again.
    """
    key = infer_answer_key(cleaned, "first_seen", ["timestamp", "solving_id", "user_id", TIME])
    numbered = attempt_order(cleaned.where(F.col(Q).isNotNull() & F.col("user_id").isNotNull()))
    # the means read these rows again, and numbering them sorts the whole log
    marked = cut(mark_correct(numbered, key).select("is_correct", TIME, "attempt_order", *ANSWER_KEY))
    marked = attach_group_means(marked, Q, {"question_success_rate": "is_correct", "avg_time_per_question": TIME})
    marked = attach_group_means(marked, "user_id", {"user_accuracy": "is_correct", "avg_user_time": TIME})
    marked = marked.withColumn(
        "difficulty_proxy", (F.lit(1.0) - F.col("question_success_rate")) * F.col("avg_time_per_question")
    )
    return marked.select(*INTERACTION_COLUMNS, *(ANSWER_KEY if with_key else []))
