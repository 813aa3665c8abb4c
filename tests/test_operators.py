"""Unit and property tests of the operators on small invented tables."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quizlens.functions import columns as C
from quizlens.functions.stats import quantile, sample_skewness
from quizlens.operators import cleaning as CL
from quizlens.operators import correlation as CO
from quizlens.operators import explore as EX
from quizlens.operators import features as FE
from quizlens.operators.ordered import fill_along, ordered_position
from quizlens.operators.profile import duplicate_count


def test_quantile_interpolates_like_pandas(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = df.agg(quantile("x", 0.99).alias("p"), quantile("x", 0.5).alias("m")).first()
    assert row["p"] == pytest.approx(pd.Series([1, 2, 3, 10]).quantile(0.99))
    assert row["m"] == pytest.approx(2.5)


def test_skewness_is_bias_corrected(spark):
    vals = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert df.agg(sample_skewness("x")).first()[0] == pytest.approx(pd.Series(vals).skew())
    flat = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert flat.agg(sample_skewness("x")).first()[0] == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert two.agg(sample_skewness("x")).first()[0] is None


def test_strip_removes_unicode_space(spark):
    df = spark.createDataFrame([(" \tB ",), ("c",), (None,), ("",)], "a string")
    got = [r[0] for r in CL.normalize_text(df, "a").collect()]
    assert got == ["b", "c", None, ""]


def test_histogram_last_bin_closed_and_constant_widened(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    h = {r["bin"]: r["count"] for r in EX.histogram(df, "x", 2).collect()}
    assert h == {0: 1, 1: 2}
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = EX.histogram(flat, "x", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_quantile_classes_right_closed_with_ties(spark):
    vals = [1.0, 1.0, 1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "difficulty double")
    got = [r["difficulty_class"] for r in FE.quantile_classes(df, "difficulty", 3).collect()]
    edges = pd.Series(vals).quantile([1 / 3, 2 / 3]).tolist()
    want = ["Easy" if v <= edges[0] else "Medium" if v <= edges[1] else "Hard" for v in vals]
    assert got == want


def test_dedupe_keep_first_last_none_with_null_keys(spark):
    rows = [("u", None, 1, "b"), ("u", None, 1, "a"), ("u", "q", 2, "c"), ("v", "q", 3, None), ("v", "q", 3, "d")]
    df = spark.createDataFrame(rows, "user_id string, question_id string, timestamp long, user_answer string")
    first = {(r[0], r[1], r[2]): r[3] for r in CL.dedupe(df, CL.ANSWER_KEY, "first").collect()}
    last = {(r[0], r[1], r[2]): r[3] for r in CL.dedupe(df, CL.ANSWER_KEY, "last").collect()}
    assert first[("u", None, 1)] == "a" and last[("u", None, 1)] == "b"
    assert first[("v", "q", 3)] is None and last[("v", "q", 3)] == "d"
    none = CL.dedupe(df, CL.ANSWER_KEY, "none").collect()
    assert [(r["user_id"], r["timestamp"]) for r in none] == [("u", 2)]


def _random_log(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = rnd.choice([None] + [rnd.randrange(0, 600_000) for _ in range(5)])
        user = rnd.choice([None, "u1", "u2", "u3"])
        val = rnd.choice([None, None, rnd.randrange(0, 100)])
        rows.append((i, ts, user, val))
    return rows


@pytest.mark.parametrize("backward", [False, True])
def test_fill_along_matches_a_sequential_fill(spark, backward):
    rows = _random_log(400, 7 + backward)
    df = spark.createDataFrame(rows, "id long, timestamp long, user_id string, v long").repartition(7)
    order = ["timestamp", "user_id", "id"]
    got = {r["id"]: r["v"] for r in fill_along(df, "v", order, backward=backward, bucket_width=50_000).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "timestamp", "user_id", "v"])
    key = lambda r: tuple((x is not None, x) for x in (r[1], r[2], r[0]))  # nulls first
    ordered = sorted(rows, key=key, reverse=backward)
    last, want = None, {}
    for r in ordered:
        last = r[3] if r[3] is not None else last
        want[r[0]] = last
    assert got == want and len(got) == len(pdf)


def test_ordered_position_matches_a_sort(spark):
    rows = [(i, random.Random(i).randrange(0, 10_000), random.Random(-i).random()) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x long, y double").repartition(5)
    out = ordered_position(df, [F.col("x").asc(), F.col("y").asc()], F.floor(F.col("x") / 700),
                           F.col("_bucket_hi").asc())
    got = {r["id"]: r["position"] for r in out.collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == want


def _brute_kendall(xs, ys):
    n0 = c = d = n1 = n2 = 0
    for i in range(len(xs)):
        for j in range(i + 1, len(xs)):
            n0 += 1
            dx, dy = xs[i] - xs[j], ys[i] - ys[j]
            n1 += dx == 0
            n2 += dy == 0
            c += dx * dy > 0
            d += dx * dy < 0
    den = (n0 - n1) * (n0 - n2)
    return (c - d) / math.sqrt(den) if den > 0 else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kendall_and_spearman_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.randrange(8)), float(rnd.randrange(30)), float(rnd.randrange(3))) for _ in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    tau = {(r[0], r[1]): r[2] for r in CO.kendall_matrix(df, ["a", "b", "c"]).collect()}
    cols = {"a": [r[0] for r in rows], "b": [r[1] for r in rows], "c": [r[2] for r in rows]}
    for x in cols:
        for y in cols:
            want = 1.0 if x == y else _brute_kendall(cols[x], cols[y])
            assert tau[(x, y)] == pytest.approx(want)
    rho = {(r[0], r[1]): r[2] for r in CO.spearman_matrix(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    for x in cols:
        for y in cols:
            assert rho[(x, y)] == pytest.approx(pdf[x].rank().corr(pdf[y].rank()))


def test_pearson_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    r = {(x[0], x[1]): x[2] for x in CO.pearson_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] is None and r[("a", "a")] == 1.0


def test_answer_key_ties_go_to_smallest(spark):
    rows = [("q1", "b"), ("q1", "a"), ("q1", "B"), ("q1", "B"), ("q2", "c"), ("q2", "d"), ("q2", None)]
    df = spark.createDataFrame(rows, "question_id string, user_answer string")
    key = {r[0]: r[1] for r in FE.infer_answer_key(df).collect()}
    assert key == {"q1": "B", "q2": "c"}


def test_calendar_parts_are_utc(spark):
    df = spark.createDataFrame([(1_567_296_000_000,)], "ms long").select(C.epoch_to_timestamp("ms").alias("timestamp"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        row = EX.calendar_parts(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["hour"] == 0 and row["day_name"] == "Sunday" and str(row["date"]) == "2019-09-01"


def test_surplus_rows_are_grouped_after_they_are_dealt_out(spark, capsys):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), (None, None)], "k string, v long")
    assert duplicate_count(rows).first().surplus == 2 and duplicate_count(rows, ["k"]).first().surplus == 4
    rows.transform(duplicate_count, ["k"]).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(k") > plan.rindex("HashAggregate")
