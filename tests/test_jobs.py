"""Jobs without reference SQL: results worked out by hand, recomputed, or held to a property."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizlens.operators import features as FE
from quizlens.plans import cleaning, eda, modeling, output, profiling, scoring, uploads
from quizlens.sources.files import read_log_file
from quizlens.sources.tables import read_table


def test_log_file_is_read_cleaned_and_exported(spark, tmp_path):
    # Made-up rows: columns in another order, a quoted comma, an ISO date and missing values.
    (tmp_path / "log.csv").write_text(
        "User_Id,timestamp,solving_id,question_id,user_answer,elapsed_time,note\n"
        'u1,1483527777098,1,q1,"a,b",5000,x\nu2,2019-09-03 10:00,2.0,q2,NA,6000,\nu3,1483527777099,3,q3,c,7000,y\n')
    (tmp_path / "log.tsv").write_text("timestamp\tsolving_id\tquestion_id\tuser_answer\telapsed_time\tuser_id\n7\t1\tq1\ta\t5\tu1\n")
    rows = {r.user_id: r for r in read_log_file(spark, f"{tmp_path}/log.csv").collect()}
    assert rows["u1"].user_answer == "a,b" and rows["u2"].solving_id == 2 and rows["u2"].user_answer is None
    assert rows["u2"].timestamp == 1567504800000
    assert [tuple(r) for r in read_log_file(spark, f"{tmp_path}/log.tsv").collect()] == [(7, 1, "q1", "a", 5, "u1")]
    table = cleaning.clean_log_file(spark, f"{tmp_path}/log.csv", out_dir=f"{tmp_path}/out")
    direct = cleaning.clean_basic(read_log_file(spark, f"{tmp_path}/log.csv"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, direct.collect())) != []
    assert list((tmp_path / "out" / "cleaned").glob("*.csv"))


def test_log_file_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "log.csv").write_text("user_id,timestamp\nu1,5\n")
    with pytest.raises(ValueError, match="question_id"):
        read_log_file(spark, f"{tmp_path}/log.csv")


def test_selected_features_keep_out_the_targets_inputs(spark):
    df = spark.createDataFrame([("q", 1, 0.5, 2.0, 3.0, "Easy")], "question_id string, attempts int, success_rate double, "
                               "avg_time double, median_time double, difficulty_class string")
    assert FE.select_features(df) == ["attempts", "median_time"]
    assert FE.select_features(df, limit=1) == ["attempts"]


def test_scores_of_every_configuration(spark, small_dir):
    configs = {c["config_id"]: c for c in scoring.training_configs(spark, small_dir)}
    scored = scoring.score_questions_app(spark, small_dir).toPandas()
    assert set(scored.config_id) == set(configs)
    for cid, rows in scored.groupby("config_id"):
        cfg = configs[cid]
        z = lambda x: (x - x.mean()) / x.std(ddof=0) if x.std(ddof=0) > 0 else x * 0
        want = {"success": lambda: 1 - rows.success_rate, "time": lambda: z(rows.avg_time),
                "composite": lambda: cfg["time_weight"] * z(rows.avg_time) - cfg["success_weight"] * z(rows.success_rate)}
        assert np.allclose(rows.difficulty, want[cfg["target_method"]](), atol=1e-8)
        k = cfg["n_classes"]
        edges = np.quantile(rows.difficulty, [j / k for j in range(1, k)])
        clear = np.abs(rows.difficulty.to_numpy()[:, None] - edges).min(axis=1) > 1e-9
        classes = [FE.DIFFICULTY_LABELS[i] for i in (edges < rows.difficulty.to_numpy()[:, None]).sum(axis=1)]
        assert (rows.difficulty_class.to_numpy() == np.array(classes))[clear].all()
        assert rows.attempts.min() >= cfg["min_attempts"]


def test_violin_curve_is_a_density_around_the_quartiles(spark, small_dir):
    rows = eda.violin_stats(spark, small_dir).orderBy("x").toPandas()
    times = eda.strict_log(spark, small_dir).select("elapsed_time_seconds").toPandas().iloc[:, 0]
    assert rows.n.eq(len(times)).all() and len(rows) == 200
    assert np.allclose(rows[["q1", "median", "q3"]].iloc[0], times.quantile([0.25, 0.5, 0.75]))
    assert 0.4 < np.trapezoid(rows.density, rows.x) <= 1.01


def test_scaled_features_have_training_moments(spark, small_dir):
    train = scoring.scale_features(spark, small_dir).where("split = 'train'").toPandas()
    for c in ["attempts", "median_time", "time_std"]:
        assert train[c].mean() == pytest.approx(0, abs=1e-9) and train[c].std(ddof=0) == pytest.approx(1)


def test_model_comparison_flags_the_best_f1(spark, small_dir):
    rows = scoring.compare_models(spark, small_dir).collect()
    single = scoring.classification_metrics(spark, small_dir).first()
    assert [r.model for r in rows if r.is_best] == [max(rows, key=lambda r: (r.f1, r.model == "success_rule")).model]
    first = next(r for r in rows if r.model == "success_rule")
    assert first.f1 == pytest.approx(single["f1"]) and first.accuracy == pytest.approx(single["accuracy"])
    long = {(r.model, r.metric): r.value for r in scoring.metrics_long(spark, small_dir).collect()}
    assert long == pytest.approx({(r.model, m): r[m] for r in rows for m in ("accuracy", "precision", "recall", "f1")})


def test_recipe_steps_run_in_order_and_skip_absent_columns(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 90.0)], "k string, x double")
    steps = [
        {"step_no": 2, "action": "impute", "target_column": "x", "method": "mean"},
        {"step_no": 1, "action": "filter_range", "target_column": "y", "param": 0.0},
        {"step_no": 3, "action": "filter_range", "target_column": "x", "param": 2.0, "param2": 50.0},
    ]
    assert [tuple(r) for r in cleaning.apply_recipe(df, steps).collect()] == [("b", 45.5)]


def test_saved_recipes_keep_their_own_rows(spark, small_dir, tmp_path):
    result = cleaning.apply_cleaning_recipe(spark, small_dir, out_dir=str(tmp_path))
    counts = {r.recipe_id: r["count"] for r in result.groupBy("recipe_id").count().collect()}
    recipes = cleaning.recipe_steps(read_table(spark, small_dir, "cleaning_steps"))
    raw = read_table(spark, small_dir, "answer_log")
    assert counts == {i: n for i, steps in recipes.items() if (n := cleaning.apply_recipe(raw, steps).count())}


def test_report_tables_agree_with_the_cleaned_log(spark, small_dir, tmp_path):
    report = {r["table"]: r for r in eda.eda_report(spark, small_dir, str(tmp_path)).collect()}
    total = spark.read.parquet(f"{tmp_path}/cleaned").count()
    for name in ("activity_by_hour", "time_histogram", "answer_value_counts"):
        table = spark.read.parquet(report[name]["path"])
        assert table.agg(F.sum("count")).first()[0] == total and table.count() == report[name]["rows"]


def test_uploads_are_parsed_or_quarantined(spark, small_dir, tmp_path):
    good = uploads.ingest_uploads(spark, small_dir, str(tmp_path)).count()
    bad = output.read_back(spark, f"{tmp_path}/quarantine").count()
    lines = read_table(spark, small_dir, "upload_lines").where("line_no > 1").where(F.col("line").rlike(r"[^\s﻿]")).count()
    assert good > 0 and good + bad == lines


def test_baseline_holds_out_a_fifth(spark, small_dir):
    row = modeling.train_baseline(spark, small_dir).first()
    n = scoring.score_questions_basic(spark, small_dir).count()
    assert row.test_rows == math.ceil(0.2 * n) and 0 <= row.accuracy <= 1


def test_folds_cover_every_question(spark, small_dir, monkeypatch):
    small = ("gradient_boosting", {"n_estimators": 3, "max_depth": 2})
    monkeypatch.setattr(modeling, "SCRIPT_MODELS", [*modeling.SCRIPT_MODELS[:2], small])
    folds = modeling.cross_validate_classifier(spark, small_dir).collect()
    assert [r.fold for r in folds] == list(range(5)) and all(0 <= r.weighted_f1 <= 1 for r in folds)
    assert sum(r.test_rows for r in folds) == scoring.score_questions_full(spark, small_dir).count()


def test_grid_has_a_row_for_every_configuration(spark, small_dir, tmp_path, monkeypatch):
    configs = scoring.training_configs(spark, small_dir)
    few = [c | {"n_estimators": 2 if c["n_estimators"] else None, "cv_folds": 2 if c["cv_folds"] else None} for c in configs]
    monkeypatch.setattr(modeling.SC, "training_configs", lambda *_: few)
    rows = {r.config_id: r for r in modeling.train_classifier_grid(spark, small_dir, str(tmp_path)).collect()}
    assert set(rows) == {c["config_id"] for c in configs}
    for c in few:
        r = rows[c["config_id"]]
        assert r.model == c["model"] and r.test_rows == math.ceil(round(c["test_size"] * (r.train_rows + r.test_rows), 9))
        assert 0 <= r.accuracy <= 1 and (r.cv_mean is None) == (c["cv_folds"] is None)


def _rank_error(values, found, share):
    """How far ``share`` * n lies from the positions that ``found`` may take in the sorted values."""
    values = np.sort(values)
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    assert low <= high
    return max(low - share * len(values), share * len(values) - high, 0)


def test_approximate_quantiles_stay_within_their_rank_error(spark, small_dir):
    log = eda.strict_log(spark, small_dir).select("question_id", "elapsed_time_seconds").toPandas()
    times = log.elapsed_time_seconds.dropna()
    for r in eda.approx_time_quantiles(spark, small_dir).collect():
        assert r.n == len(times) and _rank_error(times, r.value, r.prob) <= 0.001 * len(times) + 1
    found = {r.question_id: r for r in eda.approx_question_median_time(spark, small_dir).collect()}
    assert set(found) == set(log.question_id)
    for question, rows in log.groupby("question_id"):
        assert found[question].attempts == len(rows)
        assert _rank_error(rows.elapsed_time_seconds, found[question].approx_median, 0.5) <= 0.01 * len(rows) + 1


def test_approximate_distinct_counts_are_close(spark, small_dir):
    exact = read_table(spark, small_dir, "answer_log").toPandas().nunique()
    found = {r.column: r.approx_distinct for r in profiling.approx_column_profile(spark, small_dir).collect()}
    assert set(found) == set(exact.index)
    assert all(abs(found[c] - n) <= max(0.05 * n, 1) for c, n in exact.items())


def test_importances_rank_all_features(spark, small_dir):
    rows = modeling.feature_importance(spark, small_dir).orderBy("rank").collect()
    assert {r.feature for r in rows} == set(modeling.SCRIPT_FEATURES) and [r["rank"] for r in rows] == list(range(1, 7))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_regressors_beat_the_mean(spark, small_dir, tmp_path):
    rows = {r.model: r for r in modeling.train_regressors(spark, small_dir, str(tmp_path)).collect()}
    assert set(rows) == {"linear", "random_forest", "gradient_boosting"}
    assert all(r.mae <= r.rmse for r in rows.values()) and rows["random_forest"].r2 > 0 and rows["gradient_boosting"].r2 > 0
