"""Jobs that resume: finished attempts, changed input, added uploads, saved models, stable splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quizlens.functions.columns import parse_timestamp
from quizlens.plans import modeling, output, scoring
from quizlens.plans.uploads import upsert_uploads_into_log
from quizlens.sources import uploads as UP
from quizlens.sources.tables import LOG_SCHEMA, input_key

HEADER = "timestamp,solving_id,question_id,user_answer,elapsed_time,user_id"


def test_dates_with_and_without_time_and_offset(spark):
    utc = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp()
    cases = {
        "2019-09-03": utc(2019, 9, 3), "2019-09-03 10:00": utc(2019, 9, 3, 10), "2019-09-03T10:00:30+09": utc(2019, 9, 3, 1, 0, 30),
        "2019-09-03T10:00+09:00": utc(2019, 9, 3, 1), "2019-09-03 10:00:30.250": utc(2019, 9, 3, 10, 0, 30, 250000), "2019-09-03T10:00:30Z": utc(2019, 9, 3, 10, 0, 30), "soon": None,
    }
    found = spark.createDataFrame([(c,) for c in cases], "t string").select("t", (F.unix_micros(parse_timestamp("t")) / 1e6).alias("s"))
    assert {r.t: r.s for r in found.collect()} == cases


def test_big_numbers_and_blank_lines(spark):
    lines = [(1, 1, HEADER), (1, 2, "1483527777098,9007199254740993,q1,a,5,u1"), (1, 3, " \t ")]
    parsed = UP.parse_uploads(spark.createDataFrame(lines, "upload_id long, line_no long, line string")).collect()
    assert [(r.line_no, r.solving_id, r.reason) for r in parsed] == [(2, 9007199254740993, None)]


def test_finished_attempt_is_found_and_half_written_one_is_not(spark, tmp_path):
    path = f"{tmp_path}/stage"
    (tmp_path / "stage").mkdir()
    assert not output.is_complete(spark, path)
    written = output.materialize(spark.range(3), path)
    assert written.count() == 3 and output.is_complete(spark, path)
    assert output.write_table(spark.range(9), path) == output.finished(spark, path)
    assert output.read_back(spark, path).count() == 3


def _tables(spark, folder, uploads):
    spark.createDataFrame([(i, f"f{i}", dt.datetime(2020, 1, i), None, 1) for i in uploads], "upload_id long, file_name string, uploaded_at timestamp, uploaded_by string, file_bytes long").write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")
    lines = [row for i in uploads for row in ((i, 1, HEADER), (i, 2, f"148352777709{i},{i},q{i},a,5,u{i}"))]
    spark.createDataFrame(lines, "upload_id long, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/upload_lines.parquet")


def test_uploads_added_between_runs_are_merged(spark, tmp_path):
    log = spark.createDataFrame([(10, 1, "q9", "a", 5, "u9")], LOG_SCHEMA)
    log.write.parquet(f"{tmp_path}/answer_log.parquet")
    before = input_key(spark, str(tmp_path), ["answer_log"])
    for uploads in ([1], [1, 2, 3]):
        _tables(spark, tmp_path, uploads)
        merged = upsert_uploads_into_log(spark, str(tmp_path))
        assert sorted(r.question_id for r in merged.collect()) == [*(f"q{i}" for i in uploads), "q9"]
    log.union(log).write.mode("append").parquet(f"{tmp_path}/answer_log.parquet")
    assert input_key(spark, str(tmp_path), ["answer_log"]) != before


def test_random_split_does_not_depend_on_partitions(spark, small_dir):
    usual, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in (4, 13):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = scoring.random_split(spark, small_dir).where("split = 'test'").drop("split").collect()
            found.append(sorted(tuple(-1.0 if x is None else round(float(x), 3) for x in r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(found[0]) == len(found[1]) > 0
    for a, b in zip(*found):
        assert a == pytest.approx(b, abs=2e-3)


def test_saved_model_is_shared(spark, small_dir, monkeypatch):
    monkeypatch.setattr(modeling, "SCRIPT_MODELS", [("logistic_regression", {"max_iter": 5})])
    modeling.train_classifiers(spark, small_dir).count()
    folder = modeling._model_folder(spark, small_dir)
    saved = output.read_back(spark, f"{folder}/saved_model").collect()
    scored = modeling.score_with_saved_model(spark, small_dir).collect()
    assert len(saved) == 1 and {r.predicted_class for r in scored} <= {"Easy", "Hard"} and scored
    assert output.read_back(spark, f"{folder}/saved_model").collect() == saved
