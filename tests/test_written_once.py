"""Costly steps run once: what follows them reads written rows, and a split moves no rows."""

from __future__ import annotations
from quizlens.plans.cleaning import apply_recipe
from quizlens.sources.tables import LOG_SCHEMA

ROWS = [(1000 * i, i, f"q{i % 3}", "a", 1000 * (i + 1), f"u{i % 5}") for i in range(20)]


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_recipe_statistics_read_written_rows(spark, capsys):
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    treat = {"action": "treat_outliers", "target_column": "elapsed_time", "method": "iqr", "param": 1.5}
    steps = [{"step_no": 1, "action": "dedupe", "target_column": "user_id,question_id,timestamp"}, treat | {"step_no": 2}, treat | {"step_no": 3}]
    found = apply_recipe(log, steps)
    assert found.count() == 20 and "min(struct(" not in plan(found, capsys)
