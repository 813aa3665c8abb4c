"""The four stages from raw log to model accuracy as one restartable job.

Stages run in order and each reads the table the previous one wrote: basic cleaning,
the time summary, question scoring, and the baseline forest.  Every stage writes its
table into a folder fixed by the input, and a stage whose table is already finished
there is not run again, so a rerun after a stop resumes from the last finished stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import cleaning as CL
from quizlens.operators import explore as EX
from quizlens.plans import modeling as MO
from quizlens.plans import scoring as SC
from quizlens.plans.cleaning import clean_basic
from quizlens.plans.output import is_complete, materialize, read_back
from quizlens.session import run_folder, use_utc
from quizlens.sources.tables import input_key, read_answer_log

log = logging.getLogger(__name__)


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    if is_complete(spark, path):
        log.info("stage already finished: %s", path)
        return read_back(spark, path)
    return materialize(build(), path)


def difficulty_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    base = out_dir or run_folder(spark, "difficulty_end_to_end", stable_key=input_key(spark, data_dir, ["answer_log"]))
    cleaned = _stage(spark, f"{base}/1_cleaned",
                     lambda: CL.sort_interactions(clean_basic(read_answer_log(spark, data_dir))))
    summary = _stage(spark, f"{base}/2_time_summary", lambda: EX.time_summary(cleaned))
    questions = _stage(spark, f"{base}/3_question_features", lambda: SC.score_basic(cleaned))
    baseline = _stage(spark, f"{base}/4_baseline", lambda: MO.baseline_accuracy(questions))
    s, b = summary.first(), baseline.first()
    row = (cleaned.count(), s["rows"], s["avg_time"], s["max_time"], s["min_time"], questions.count(),
           b["test_rows"], b["accuracy"])
    return spark.createDataFrame([row], "rows_after bigint, rows bigint, avg_time double, max_time double, "
                                        "min_time double, questions bigint, test_rows bigint, accuracy double")
