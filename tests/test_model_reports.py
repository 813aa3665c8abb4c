"""ROC curves, leakage reports and score changes against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from quizlens.plans import model_reports


def test_leakage_report_compares_the_same_rows(spark):
    rng = random.Random(4)
    rows = [(1, f"q{i}", rng.random(), float(i), "Medium" if i > 60 else "Easy") for i in range(120)]
    app = spark.createDataFrame(rows, "config_id long, question_id string, attempts double, avg_time double, difficulty_class string")
    config = {"config_id": 1, "model": "decision_tree", "n_classes": 2, "test_size": 0.2, "scale_features": True}
    config |= dict.fromkeys(["n_estimators", "max_depth", "min_samples_leaf", "learning_rate", "max_iter"])
    report = lambda *features, model="decision_tree": model_reports.leakage_of_config(app, config | {"features": list(features), "model": model})[2:]
    removed, kept, n, with_all, without = report("attempts", "avg_time")
    assert (removed, kept, n) == (["avg_time"], ["attempts"], 24) and with_all >= 0.9 > without
    assert report("avg_time", model="gradient_boosting")[1:3] == ([], 24) and report("avg_time", model="gradient_boosting")[4] is None
    _, _, _, with_all, without = report("attempts")
    assert with_all == without
