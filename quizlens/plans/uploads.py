"""Upload jobs: parse uploaded files into typed rows, and merge them into the answer log.

The merge keeps one row per answer key (user, question, timestamp).  An upload row
beats any log row; among upload rows the latest upload wins (then the larger upload
id, then the later line); among log rows the smallest (solving_id, elapsed_time,
user_answer), nulls first.  Candidates with a null key column are quarantined.

Winners are picked by hash aggregation (``max``/``min`` of a ranking struct), which
combines duplicates map-side, so a hot key never lands whole in one task.  Because
picking a winner is associative and idempotent, merging an upload twice changes
nothing, and merging uploads in batches gives the same table as merging them at once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.plans.output import cut, is_complete, materialize, read_back, write_table
from quizlens.session import run_folder, use_utc
from quizlens.sources import uploads as UP
from quizlens.sources.tables import input_key, LOG_COLUMNS, read_answer_log, read_table

log = logging.getLogger(__name__)

KEY = ["user_id", "question_id", "timestamp"]
MERGED_COLUMNS = LOG_COLUMNS + ["source", "upload_id"]
# Stored merged log: the output columns plus the ranking fields of upload winners.
_STATE_COLUMNS = MERGED_COLUMNS + ["uploaded_at", "line_no"]


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of every upload (good rows and quarantined lines, with ``reason``)."""
    return UP.parse_uploads(read_table(spark, data_dir, "upload_lines"))


def ingest_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all uploads; writes the typed rows and the quarantine table, returns the rows."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "ingest_uploads")
    parsed = materialize(ingest(spark, data_dir), f"{out_dir}/parsed")
    rows = materialize(UP.good_rows(parsed), f"{out_dir}/rows")
    write_table(UP.quarantined(parsed), f"{out_dir}/quarantine")
    return rows


def _key_is_null():
    return F.col("user_id").isNull() | F.col("question_id").isNull() | F.col("timestamp").isNull()


def log_candidates(log_rows: DataFrame) -> DataFrame:
    return log_rows.select(*LOG_COLUMNS, F.lit("log").alias("source"), F.lit(None).cast("long").alias("upload_id"),
                           F.lit(None).cast("timestamp").alias("uploaded_at"), F.lit(None).cast("long").alias("line_no"))


def upload_candidates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed upload rows with the time of their upload."""
    stamped = rows.join(files.select("upload_id", "uploaded_at"), "upload_id", "left")
    return stamped.select(*LOG_COLUMNS, F.lit("upload").alias("source"), "upload_id", "uploaded_at", "line_no")


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One row per key from candidate rows (of stored state, log and uploads alike)."""
    rest = [c for c in _STATE_COLUMNS if c not in KEY]

    def ranked(source: str, *first: str) -> Column:
        return F.when(F.col("source") == source, F.struct(*first, *[c for c in rest if c not in first]))

    best = candidates.groupBy(*KEY).agg(F.max(ranked("upload", "uploaded_at", "upload_id", "line_no")).alias("_upload"),
                                        F.min(ranked("log", "solving_id", "elapsed_time", "user_answer")).alias("_log"))
    winner = F.when(F.col("_upload").isNotNull(), F.struct(*[F.col("_upload").getField(c).alias(c) for c in rest])).otherwise(
        F.struct(*[F.col("_log").getField(c).alias(c) for c in rest]))
    best = best.select(*KEY, winner.alias("_b"))
    return best.select(*[F.col(c) if c in KEY else F.col("_b").getField(c).alias(c) for c in _STATE_COLUMNS])


def merge(state: DataFrame, new_candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged state, quarantined candidates with a null key)."""
    bad = new_candidates.where(_key_is_null())
    good = new_candidates.where(~_key_is_null())
    return pick_winners(state.select(*_STATE_COLUMNS).unionByName(good.select(*_STATE_COLUMNS))), bad


def merged_view(state: DataFrame) -> DataFrame:
    return state.select(*MERGED_COLUMNS)


def _versions(spark: SparkSession, base: str) -> int:
    """Number of the last finished version in ``base`` (0 when none), following the
    chain of numbered folders whose log and merged-upload list are both complete."""
    n = 0
    while is_complete(spark, f"{base}/v{n + 1}/log") and is_complete(spark, f"{base}/v{n + 1}/merged_uploads"):
        n += 1
    return n


def upsert_uploads_into_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            batch_uploads: int | None = None) -> DataFrame:
    """Merge every not yet merged upload into the log, in batches of ``batch_uploads``
    uploads (all at once by default), and return the merged log.

    Each batch writes a new numbered version of the merged log and then the list of
    upload ids it merged.  A restart resumes after the last version whose list is
    complete; a half-written version is ignored and rewritten under a new folder.
    Re-running with nothing new returns the last version unchanged.
    """
    use_utc(spark)
    base = out_dir or run_folder(spark, "upsert_uploads_into_log", stable_key=input_key(spark, data_dir, ["answer_log"]))
    files = read_table(spark, data_dir, "upload_files")
    n = _versions(spark, base)
    if n == 0:
        initial = log_candidates(read_answer_log(spark, data_dir))
        state0, bad0 = merge(initial.limit(0), initial)
        state = materialize(state0, f"{base}/v0/log")
        write_table(bad0.select(*_STATE_COLUMNS), f"{base}/v0/quarantine")
        merged_ids: list[int] = []
    else:
        state = read_back(spark, f"{base}/v{n}/log")
        merged_ids = [r[0] for r in read_back(spark, f"{base}/v{n}/merged_uploads").collect()]
    ids = sorted(r[0] for r in files.select("upload_id").collect())
    pending = [i for i in ids if i not in set(merged_ids)]
    step = batch_uploads or max(len(pending), 1)
    parsed_rows = None
    while pending:
        batch, pending = pending[:step], pending[step:]
        if parsed_rows is None:
            # Parse once a run into a new table, so that uploads added since are in it, and
            # then filter it: a filter on ``reason`` placed over the parse itself would be
            # pushed into it and re-run the parse.
            parsed_rows = UP.good_rows(cut(ingest(spark, data_dir)))
        cand = upload_candidates(parsed_rows.where(F.col("upload_id").isin(batch)), files)
        new_state, bad = merge(state, cand)
        n += 1
        state = materialize(new_state, f"{base}/v{n}/log")
        write_table(bad.select(*_STATE_COLUMNS), f"{base}/v{n}/quarantine")
        merged_ids = merged_ids + batch
        write_table(spark.createDataFrame([(i,) for i in merged_ids], "upload_id bigint"), f"{base}/v{n}/merged_uploads")
        log.info("merged uploads %s into version %d", batch, n)
    return merged_view(state)
