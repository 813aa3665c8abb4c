"""Files in and out: CSV that reads back equal, numbered lines, and scores of several files in one plan.

All file contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from quizlens.plans.files import profile_files, score_files
from quizlens.plans.output import materialize, read_back
from quizlens.plans.scoring import score_basic
from quizlens.plans.cleaning import clean_basic
from quizlens.sources.files import read_log_file
from quizlens.sources.lines import read_numbered_lines
from tests.compare import assert_same, rows_of_spark

TEXTS = [" B ", "", None, 'a"b', "x,y", "one\ntwo", "one\r\ntwo", "\r", "\\", '"', '""', "#c", "\t", "NULL", '\\"', "é ", "﻿z"]


def test_csv_reads_back_equal(spark, tmp_path):
    rows = [(i, text, text, dt.datetime(2019, 1, 2, 3, 4, 5, 123456), i / 3) for i, text in enumerate(TEXTS)] + [(None,) * 5]
    table = spark.createDataFrame(rows, "n long, a string, b string, t timestamp, x double")
    found = materialize(table, f"{tmp_path}/table", fmt="csv")
    assert sorted(map(str, found.collect())) == sorted(map(str, table.collect()))


def answers(rng, rows):
    for _ in range(rows):
        yield f"{1567000000000 + rng.randrange(10**9)},{rng.randrange(99)},q{rng.randrange(6)},{rng.choice('abcd')},{rng.randrange(500, 90000)},u{rng.randrange(20)}"


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 3001)))
    (tmp_path / "b.txt").write_text("only\r\n\nlast")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert {(r.line_no, r.line) for r in found if r.file.endswith("a.txt")} == {(i, f"line {i}") for i in range(1, 3001)}
    assert sorted((r.line_no, r.line) for r in found if r.file.endswith("b.txt")) == [(1, "only\r"), (2, ""), (3, "last")]


def test_each_file_is_scored_as_if_alone(spark, tmp_path):
    header, rng = "timestamp,solving_id,question_id,user_answer,elapsed_time,user_id\n", random.Random(5)
    files = {f"f{i}": header + "\n".join(answers(rng, n)) for i, n in enumerate([200, 60, 1])}
    files |= {"copy": files["f0"], "empty": "", "header": header, "junk": header + "broken,line\n"}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    found = score_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    own = lambda name: rows_of_spark(found.where(found.file.endswith(f"/{name}.csv")).drop("file"))
    for name in ("f0", "f1", "f2"):
        alone = score_basic(clean_basic(read_log_file(spark, str(tmp_path / "in" / f"{name}.csv"))))
        assert_same(own(name), rows_of_spark(alone), name)
    assert_same(own("copy"), own("f0"), "copy")
    assert not own("empty") and not own("header") and not own("junk")
    assert [r.reason for r in read_back(spark, str(tmp_path / "out" / "quarantine")).collect()] == ["field_count"]


def test_unknown_columns_get_their_types(spark, tmp_path):
    mixed = [
        "\ufeffid,price,when,note,id,void", '1,1.0,2020-01-02,"a, b",x,', '+2,1.00,2020-01-02T03:04:05.5+09:00,"open,x,NA', "", "3,-0.0,NA,,é,null\r",
        "4,0,2020-01-02 00:00,say \"\"hi,y,", "1,2,3", '5,1e3,2020-01-03,"q""q",x,',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mixed.csv").write_text("\n".join(mixed))
    (tmp_path / "in" / "tabs.tsv").write_text("a\tb,c\n1\t2,5\n99999999999999999999\t2020\n")
    (tmp_path / "in" / "header.csv").write_text("only,names\n")
    found = {}
    for r in profile_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect():
        found.setdefault(r.file.rsplit("/", 1)[1], {})[r.column_no] = tuple(r)[2:]
    assert found["mixed.csv"] == {
        1: ("id", "bigint", 5, 0, 5), 2: ("price", "double", 5, 0, 3), 3: ("when", "timestamp", 5, 1, 3), 4: ("note", "string", 5, 1, 4),
        5: ("id", "string", 5, 0, 3), 6: ("void", "string", 5, 5, 0),
    }
    assert found["tabs.tsv"] == {1: ("a", "double", 2, 0, 2), 2: ("b,c", "string", 2, 0, 2)}
    assert found["header.csv"] == {1: ("only", "string", 0, 0, 0), 2: ("names", "string", 0, 0, 0)}
    assert [r.line for r in read_back(spark, str(tmp_path / "out" / "quarantine")).collect()] == ["1,2,3"]
    tables = [read_back(spark, str(p)) for p in (tmp_path / "out" / "tables").iterdir()]
    table = next(t for t in tables if "price" in t.columns)
    assert table.dtypes[2:] == [("id", "bigint"), ("price", "double"), ("when", "timestamp"), ("note", "string"), ("id_5", "string"), ("void", "string")]
    assert sorted(r.note or "" for r in table.collect()) == ["", '"open', "a, b", 'q""q', 'say ""hi']
