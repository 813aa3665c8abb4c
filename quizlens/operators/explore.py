"""Exploration: the tables behind the charts of an exploratory report.

Every exploratory chart is served as the table it is drawn from: counts per hour,
quantiles, histograms with empty bins, density curves, box statistics, value shares,
top-k lists, user segments and weekday-by-hour grids.  Global statistics enter plans as
scalar subqueries; grouped ones are hash aggregations with map-side partial aggregation,
so a hot question or a shared classroom account is combined before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions import columns as C
from quizlens.functions.stats import approx_quantiles, quantile, quantiles, sample_skewness
from quizlens.operators.ordered import ordered_position
from quizlens.plans.output import cut


def time_summary(df: DataFrame, column: str = "elapsed_time_seconds") -> DataFrame:
    """One row: rows, mean, max and min of the time column."""
    x = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(x).alias("avg_time"),
        F.max(x).cast("double").alias("max_time"), F.min(x).cast("double").alias("min_time"),
    )


def calendar_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the UTC ``hour``, English ``day_name`` and ``date`` of a timestamp."""
    date = C.utc_date(ts)
    return df.withColumns({"hour": C.utc_hour(ts), "day_name": C.day_name(date), "date": date})


def activity_by_hour(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows per observed UTC hour of day."""
    return df.groupBy(C.utc_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def quantile_table(df: DataFrame, column: str, probs: Sequence[float] = (0.9, 0.95, 0.99)) -> DataFrame:
    """(prob, value): exact quantiles interpolated at p*(n-1), one pass for all probs."""
    probs = [float(p) for p in probs]
    q = df.agg(quantiles(column, probs).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("prob"), "value"
    )


def approx_quantile_table(
    df: DataFrame, column: str, probs: Sequence[float] = (0.5, 0.9, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """(prob, n, value) with rank error at most n/accuracy, in one mergeable pass.

    Each value is an input value.  Memory per task is O(accuracy), whatever the data size.
    """
    probs = [float(p) for p in probs]
    x = F.col(column).cast("double")
    q = df.agg(F.count(x).alias("n"), approx_quantiles(x, probs, accuracy).alias("_q"))
    return q.select("n", F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("prob"), "n", "value"
    )


def distribution_stats(df: DataFrame, column: str = "elapsed_time_seconds") -> DataFrame:
    """n, mean, interpolated median, sample std and bias-corrected skewness."""
    x = F.col(column).cast("double")
    return df.agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), quantile(x, 0.5).alias("median"),
        F.stddev_samp(x).alias("std"), sample_skewness(x).alias("skewness"),
    )


def _range_of(df: DataFrame, column: str) -> Column:
    """Scalar (lo, hi) of a column, widened by 0.5 each way when it is constant."""
    x = F.col(column).cast("double")
    return df.select(
        F.struct(
            F.when(F.min(x) == F.max(x), F.min(x) - 0.5).otherwise(F.min(x)).alias("lo"),
            F.when(F.min(x) == F.max(x), F.max(x) + 0.5).otherwise(F.max(x)).alias("hi"),
        )
    ).scalar()


def histogram(df: DataFrame, column: str, bins: int = 30, density: bool = False) -> DataFrame:
    """Equal-width bins over [min, max]: lower edge included, the last bin also holds max.

    One row per bin, empty bins included.  With ``density``, count / (n * width).
    """
    spark = df.sparkSession
    r = _range_of(df, column)
    lo, hi = r.getField("lo"), r.getField("hi")
    width = (hi - lo) / F.lit(bins)
    x = F.col(column).cast("double")
    idx = F.least(F.lit(bins - 1), F.floor((x - lo) / width)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    if density:
        n = df.select(F.count(x)).scalar()
        out = out.withColumn("density", F.col("count") / (n * (F.col("upper") - F.col("lower"))))
    return out


def kde(
    df: DataFrame, column: str, grid: int = 200, bandwidth: str = "scott", cut: float = 3.0
) -> DataFrame:
    """Gaussian kernel density on ``grid`` equally spaced points.

    h = s * n^(-1/5) (Scott) with s the sample std, or Silverman's
    0.9 * min(s, IQR/1.34) * n^(-1/5).  The grid spans min - cut*h to max + cut*h.
    Values are first collapsed to (value, count), then each distinct value adds its
    weighted kernel to every grid point inside one aggregation.
    """
    x = F.col(column).cast("double")
    n = F.count(x).cast("double")
    s = F.stddev_samp(x)
    if bandwidth == "silverman":
        q = quantiles(x, [0.25, 0.75])
        spread = F.least(s, (q[1] - q[0]) / F.lit(1.34))
        spread = F.when(spread > 0, spread).otherwise(s)
        h = F.lit(0.9) * spread * F.pow(n, F.lit(-0.2))
    else:
        h = s * F.pow(n, F.lit(-0.2))
    st = df.select(F.struct(n.alias("n"), h.alias("h"), F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    n_, h_, lo, hi = st.getField("n"), st.getField("h"), st.getField("lo"), st.getField("hi")
    start = lo - F.lit(cut) * h_
    step = (hi - lo + F.lit(2 * cut) * h_) / F.lit(grid - 1)
    values = df.where(x.isNotNull()).groupBy(x.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    contrib = values.select("_v", "_w", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    at = start + F.col("point") * step
    contrib = contrib.select("point", (F.col("_w") * F.exp(-F.pow(at - F.col("_v"), 2) / (2 * h_ * h_))).alias("_k"))
    norm = n_ * h_ * F.lit(math.sqrt(2 * math.pi))
    return contrib.groupBy("point").agg(F.sum("_k").alias("_s")).select(
        F.col("point").cast("int").alias("point"), (start + F.col("point") * step).alias("x"), (F.col("_s") / norm).alias("density")
    )


def box_stats(df: DataFrame, column: str, by: str | None = None, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within ``whisker`` * IQR, outlier counts.

    With ``by``, one row per non-null group plus one row (group null) over all rows.  The rows
    are first counted per group and value; that table gives quartiles and whiskers.  An empty
    table gives no row.
    """
    label = by or "group"
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    counts = cut(
        df.select(group.alias(label), F.col(column).cast("double").alias("_x")).groupBy(label, "_x").agg(F.count("*").alias("_n"))
    )
    everything = F.array(F.struct(F.lit(True).alias("_all"), F.lit(None).cast("string").alias(label)))
    groups = F.array(F.struct(F.lit(False).alias("_all"), F.col(label)))
    wanted = F.when(F.col(label).isNull(), everything).otherwise(F.concat(everything, groups))
    counts = counts.select("_x", "_n", F.inline(wanted)).groupBy("_all", label, "_x").agg(F.sum("_n").alias("_n"))
    n = F.when(F.col("_x").isNull(), 0).otherwise(F.col("_n"))
    q = counts.groupBy("_all", label).agg(
        F.sum(n).alias("n"), F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).alias("_q"))
    q = q.select("_all", label, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])
    spread = F.lit(whisker) * (F.col("q3") - F.col("q1"))
    same = F.col("c._all").eqNullSafe(F.col("q._all")) & F.col(f"c.{label}").eqNullSafe(F.col(f"q.{label}"))
    rows = counts.alias("c").join(q.alias("q"), same).select("q.*", "c._x", "c._n")
    inside = F.col("_x").between(F.col("q1") - spread, F.col("q3") + spread)
    return rows.groupBy("_all", label, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_n"))), F.lit(0)).cast("long").alias("outliers"),
    ).drop("_all")


def value_counts(df: DataFrame, column: str, normalize: bool = True) -> DataFrame:
    """Frequency of each non-null value, with its share of the non-null rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total)


def top_categories(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The n most frequent non-null values (ties by value, code-point order), with rank
    and share among those n.  The sort is a top-k over the grouped counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(column)).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc(column))
    return top.select(
        F.row_number().over(w).alias("rank"), column, "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
    )


def grouped_aggregate(df: DataFrame, by: str, column: str) -> DataFrame:
    """mean, sum (0 when all null), count and interpolated median per non-null key."""
    x = F.col(column).cast("double")
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(F.col(by).cast("string").alias(by))
        .agg(
            F.avg(x).alias("mean_time"), F.coalesce(F.sum(x), F.lit(0.0)).alias("sum_time"),
            F.count(x).alias("count_time"), quantile(x, 0.5).alias("median_time"),
        )
    )


def trendline(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares slope, intercept and R squared of y on x (null if x is constant)."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    flat = F.regr_sxx(yc, xc) == 0
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.when(flat, None).otherwise(F.regr_slope(yc, xc)).alias("slope"),
        F.when(flat, None).otherwise(F.regr_intercept(yc, xc)).alias("intercept"),
        F.when(flat, None).otherwise(r * r).alias("r2"),
    )


def pair_points(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One point per row and ordered pair of distinct columns, where both are non-null."""
    pairs = [(a, b) for a in cols for b in cols if a != b]
    structs = [
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    return df.select(F.inline(F.array(*structs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def line_series(df: DataFrame, x: str = "timestamp", y: str = "elapsed_time_seconds",
                bucket_ms: float = 3_600_000.0) -> DataFrame:
    """(position, x, y) sorted by x (nulls last), then y; positions come from bucketed
    row numbers, so no task sorts the whole table."""
    pts = df.select(F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    bucket = F.floor(F.unix_micros(F.col("x")) / F.lit(bucket_ms * 1000.0))
    numbered = ordered_position(
        pts, [F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last()], bucket,
        F.col("_bucket_hi").asc_nulls_last(),
    )
    return numbered.select("position", "x", "y")


def user_profile(df: DataFrame, user: str = "user_id", column: str = "elapsed_time_seconds") -> DataFrame:
    """attempts and mean time per non-null user."""
    return df.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.count(F.lit(1)).alias("attempts"), F.avg(F.col(column).cast("double")).alias("avg_time")
    )


def activity_segment(attempts: Column, cuts: Sequence[float] = (30, 100, 500)) -> Column:
    """< 30 Casual, < 100 Normal, < 500 Heavy, else Extreme."""
    a, b, c = cuts
    return (F.when(attempts < a, "Casual").when(attempts < b, "Normal").when(attempts < c, "Heavy")
            .otherwise("Extreme"))


def speed_segment(avg_time: Column, cuts: Sequence[float] = (20, 30)) -> Column:
    """< 20 s Fast, < 30 s Normal, else Slow."""
    a, b = cuts
    return F.when(avg_time < a, "Fast").when(avg_time < b, "Normal").otherwise("Slow")


def user_segments(df: DataFrame, activity_cuts=(30, 100, 500), speed_cuts=(20, 30)) -> DataFrame:
    prof = user_profile(df)
    return prof.select(
        "user_id", "attempts", "avg_time",
        activity_segment(F.col("attempts"), activity_cuts).alias("attempt_segment"),
        speed_segment(F.col("avg_time"), speed_cuts).alias("speed_segment"),
    )


def top_users(profile: DataFrame, n: int = 10) -> DataFrame:
    """The n users with most attempts, ties by user id; rank from 1."""
    top = profile.orderBy(F.desc("attempts"), F.asc("user_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("attempts"), F.asc("user_id"))).alias("rank"),
        "user_id", "attempts",
    )


def segment_crosstab(segments: DataFrame) -> DataFrame:
    """Users per (activity, speed) segment with their share of all users."""
    counts = segments.groupBy("attempt_segment", "speed_segment").agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy()))


def slowest_questions(df: DataFrame, min_count: int = 5, n: int = 10, column: str = "elapsed_time_seconds") -> DataFrame:
    """Questions by mean time, descending (ties by id), among those with >= min_count rows."""
    x = F.col(column).cast("double")
    stats = df.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.avg(x).alias("mean_time"), quantile(x, 0.5).alias("median_time"), F.count(F.lit(1)).alias("count")
    ).where(F.col("count") >= min_count)
    order = [F.desc("mean_time"), F.asc("question_id")]
    top = stats.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "question_id", "mean_time", "median_time", "count")


def day_hour_pivot(df: DataFrame, stat: str = "mean", ts: str = "timestamp",
                   column: str = "elapsed_time_seconds") -> DataFrame:
    """Weekday (Monday to Sunday) by UTC hour grid of mean time or counts.

    The pivot values are given, so no extra pass finds them; all 24 hour columns and all
    7 weekdays are always present, and empty cells are null.
    """
    spark = df.sparkSession
    parts = df.select(C.day_name(C.utc_date(ts)).alias("day_name"), C.utc_hour(ts).alias("hour"),
                      F.col(column).cast("double").alias("_x"))
    grouped = parts.groupBy("day_name").pivot("hour", list(range(24)))
    if stat == "mean":
        wide = grouped.agg(F.avg("_x"))
    elif stat == "count":
        wide = grouped.agg(F.count(F.lit(1)))
    else:
        raise ValueError(f"unknown pivot statistic {stat!r}")
    spine = spark.createDataFrame([(i, d) for i, d in enumerate(C.WEEKDAYS)], "day_order int, day_name string")
    cells = [F.col(str(h)) for h in range(24)]
    if stat == "count":
        cells = [F.when(c > 0, c).cast("long").alias(str(h)) for h, c in enumerate(cells)]
    out = spine.join(F.broadcast(wide), "day_name", "left").orderBy("day_order")
    return out.select("day_name", *cells)


def daily_activity(df: DataFrame, ts: str = "timestamp", column: str = "elapsed_time_seconds") -> DataFrame:
    """Per UTC date: answers, distinct users, distinct questions, mean time."""
    return df.groupBy(C.utc_date(ts).alias("date")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("question_id").alias("questions"), F.avg(F.col(column).cast("double")).alias("mean_time"),
    )
