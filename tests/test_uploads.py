"""Parsing of uploaded lines and the merge of uploads into the log."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quizlens.plans import uploads as PU
from quizlens.sources import uploads as UP
from quizlens.sources.tables import LOG_SCHEMA
from quizlens.streaming import uploads as ST

# Made-up upload files for the test: three separators/orders, the odd forms listed in
# the parser's rules, and junk lines.
LINES = [
    (1, 1, "﻿Timestamp,Solving_Id,Question_Id,User_Answer,Elapsed_Time,User_Id"),
    (1, 2, "1483527777098,17,q3982,b,42000,u469"),
    (1, 3, "1483527777098,17,q3983, B ,38000.0,u469"),
    (1, 4, ""),
    (1, 5, "1483527777098,17,q3984,b,42000"),
    (1, 6, "Total rows: 3"),
    (1, 7, "NA,18,q1,NA,NA,u1"),
    (1, 8, "abc,18,q1,a,1000,u1"),
    (2, 1, "user_id\ttimestamp\tsolving_id\tquestion_id\tuser_answer\telapsed_time\r"),
    (2, 2, "u7\t1.56911E+12\t3\tQ5\ta\t5000\r"),
    (2, 3, 'u7\t2019-09-03T10:00:00.250+09:00\t4\t"q6"\t"c"\t6000\r'),
    (2, 4, "u7\t2019-09-03 01:00:00.250\t5\tq7\td\t7000\textra\r"),
    (3, 1, "a,b,c,d,e,f"),
    (3, 2, "1,2,3,4,5,6"),
]


def _parse(spark):
    lines = spark.createDataFrame(LINES, "upload_id long, line_no long, line string")
    return {(r["upload_id"], r["line_no"]): r for r in UP.parse_uploads(lines).collect()}


def test_parser_types_and_quarantines(spark):
    p = _parse(spark)
    assert (1, 4) not in p  # blank lines are skipped
    assert p[(1, 2)]["reason"] is None and p[(1, 2)]["timestamp"] == 1483527777098
    assert p[(1, 3)]["elapsed_time"] == 38000 and p[(1, 3)]["user_answer"] == " B "
    assert p[(1, 5)]["reason"] == "field_count" and p[(1, 6)]["reason"] == "field_count"
    assert p[(1, 7)]["reason"] is None and p[(1, 7)]["timestamp"] is None and p[(1, 7)]["user_answer"] is None
    assert p[(1, 8)]["reason"] == "bad_type"
    assert p[(2, 2)]["timestamp"] == 1569110000000 and p[(2, 2)]["question_id"] == "Q5"
    utc = int(dt.datetime(2019, 9, 3, 1, 0, 0, 250000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert p[(2, 3)]["timestamp"] == utc and p[(2, 3)]["question_id"] == "q6" and p[(2, 3)]["user_answer"] == "c"
    assert p[(2, 4)]["reason"] == "field_count"
    assert p[(3, 2)]["reason"] == "bad_header"


def test_upsert_rules(spark):
    log = spark.createDataFrame(
        [(10, 2, "q1", "a", 1000, "u1"), (10, 1, "q1", "b", 1000, "u1"), (20, 1, "q2", "c", 5, "u1"),
         (None, 1, "q3", "c", 5, "u1")], LOG_SCHEMA)
    rows = spark.createDataFrame(
        [(1, 2, 20, 9, "q2", "d", 6, "u1"), (2, 5, 20, 8, "q2", "a", 7, "u1"), (2, 6, 20, 7, "q2", "b", 8, "u1"),
         (1, 3, 30, 1, "q9", "a", 1, None)],
        "upload_id long, line_no long, timestamp long, solving_id long, question_id string, user_answer string, "
        "elapsed_time long, user_id string")
    files = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2020, 1, 2))],
                                  "upload_id long, uploaded_at timestamp")
    cand = PU.log_candidates(log).unionByName(PU.upload_candidates(rows, files))
    merged, bad = PU.merge(cand.limit(0), cand)
    got = {(r["question_id"], r["timestamp"]): r for r in PU.merged_view(merged).collect()}
    assert got[("q1", 10)]["solving_id"] == 1 and got[("q1", 10)]["source"] == "log"
    assert got[("q2", 20)]["upload_id"] == 2 and got[("q2", 20)]["user_answer"] == "b"
    assert bad.count() == 2 and len(got) == 2
    again, _ = PU.merge(merged, PU.upload_candidates(rows, files))
    assert sorted(map(tuple, PU.merged_view(again).collect())) == sorted(map(tuple, PU.merged_view(merged).collect()))


@pytest.mark.parametrize("job", ["answer_votes", "hourly_activity", "question_stats"])
def test_waiting_files_make_one_batch(spark, tmp_path, job):
    rows = [(1, n, "", 1000 * n, 1, "q1", "a", 1000, f"u{n}", None) for n in range(2, 8)]
    parsed = str(tmp_path / "parsed")
    spark.createDataFrame(rows, ST.PARSED_SCHEMA).repartition(3).write.parquet(parsed)
    query = getattr(ST, job)(ST.parsed_stream(spark, parsed), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [6]


def test_parser_is_short_enough_to_compile(spark, capsys):
    # the JVM interprets methods of more than 8,000 bytes, which takes several times as long
    lines = spark.createDataFrame([(1, 2, "x", "y")], "upload_id long, line_no long, line string, header_line string")
    UP.parse_lines(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_votes_of_a_batch_are_counted_once(spark, tmp_path):
    rows = [(1, n, "", 1000 * n, 1, "q1", "ab"[n % 2], 1000, f"u{n}", None) for n in range(2, 9)]
    parsed = str(tmp_path / "parsed")
    spark.createDataFrame(rows, ST.PARSED_SCHEMA).write.parquet(parsed)
    query = ST.answer_votes(ST.parsed_stream(spark, parsed), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert sum(op.numRowsUpdated for p in query.recentProgress for op in p.stateOperators) == 2
    assert [tuple(r) for r in ST.answer_key_table(spark, str(tmp_path / "out")).collect()] == [("q1", "a", 4)]


def test_stored_log_is_merged_with_the_first_batch(spark, tmp_path):
    data, parsed, base = (str(tmp_path / name) for name in ("data", "parsed", "merged"))
    log = [(10, 2, "q1", "a", 1000, "u1"), (20, 1, "q2", "c", 5, "u1"), (None, 1, "q3", "c", 5, "u1")]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{data}/answer_log.parquet")
    files = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "upload_id long, uploaded_at timestamp")
    files.select("upload_id", F.lit("a.csv").alias("file_name"), "uploaded_at", F.lit(1).cast("long").alias("file_bytes")).write.parquet(
        f"{data}/upload_files.parquet")
    rows = [(1, 2, "", 20, 9, "q2", None, 6, "u1", None), (1, 3, "", 30, 9, "q4", "a", 6, None, None)]
    spark.createDataFrame(rows, ST.PARSED_SCHEMA).write.parquet(parsed)
    ST.upsert(ST.parsed_stream(spark, parsed), data, base, str(tmp_path / "checkpoint")).awaitTermination()
    merged = {r.question_id: (r.source, r.user_answer) for r in ST.merged_log(spark, base).collect()}
    assert merged == {"q1": ("log", "a"), "q2": ("upload", None)}
    assert [p.name for p in (tmp_path / "merged/log").iterdir()] == ["batch=0"]
    assert spark.read.parquet(f"{base}/quarantine/batch=0").count() == 2
