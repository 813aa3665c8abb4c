"""Exams and weighted answer keys against plain versions, on answers made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from quizlens.plans.exams import rate_exams


def plain_key(rows):
    """First and last key of (user, question, answer) rows."""
    votes = defaultdict(Counter)
    for _, q, a in rows:
        votes[q][a] += 1
    first = key = {q: min(c, key=lambda a: (-c[a], a)) for q, c in votes.items()}
    for _ in range(20):
        n, m = Counter(u for u, _, _ in rows), Counter(u for u, q, a in rows if key[q] == a)
        sums = defaultdict(lambda: defaultdict(float))
        for u, q, a in rows:
            r = (m[u] + 1) / (n[u] + 2)
            sums[q][a] += math.log(3 * r / (1 - r))
        new = {q: min(s, key=lambda a: (-round(s[a], 9), a)) for q, s in sums.items()}
        if new == key:
            break
        key = new
    return first, key, votes


def test_a_part_of_an_exam_is_another_exam(spark):
    sitting = lambda user, at, questions, right, time: [(user, "s", at, q, right, time) for q in questions]
    rows = sitting("u1", 1, ["q2", "q1"], 1, 20.0) + sitting("u1", 2, ["q1", "q2"], 0, 40.0) + sitting("u2", 1, ["q1", "q2", "q3"], 1, 30.0) \
        + sitting("u3", 1, ["q1", "q2", "q3"], 1, 90.0) + sitting("u3", 2, ["q3"], 1, 5.0)
    log = spark.createDataFrame(rows, "user_id string, solving_id string, timestamp long, question_id string, is_correct int, elapsed_time_seconds double")
    found = {r.exam: tuple(r)[1:] for r in rate_exams(log, min_sittings=2).collect()}
    assert found == {"q1,q2": (2, 2, 1, 0.5, 30.0, 15.0, 0.0), "q1,q2,q3": (3, 2, 2, 1.0, 60.0, 20.0, 0.0)}
    assert rate_exams(log.limit(0)).count() == 0
