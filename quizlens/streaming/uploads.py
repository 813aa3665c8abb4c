"""Streaming ingestion of upload lines, and the tables maintained from the stream.

``ingest``: upload lines arrive as a file stream.  A stateful step keyed by upload
keeps each file's header line (and holds back any line that arrives before its
header), then the same Spark-SQL parser as the batch job types the lines.  The parquet
file sink with a checkpoint gives exactly-once output across stops and restarts: rows
of a micro-batch are committed to the sink's log together with the source offsets.

The aggregate tables read the ingested rows as a second stream.  Their state lives in
the checkpoint; each micro-batch appends the rows it changed, tagged with the batch id,
and the current table is the latest row per key.  A batch replayed after a failure
appends the same rows under the same id, so it changes nothing.

``upsert``: each micro-batch of ingested rows is merged into the answer log by the
batch merge rule, written as a new numbered version of the log.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from quizlens.functions.columns import normalize_text
from quizlens.plans import uploads as PU
from quizlens.plans.output import exists, read_back, write_table
from quizlens.sources import uploads as UP
from quizlens.sources.tables import UPLOAD_LINES_SCHEMA, read_answer_log, read_table

_WITH_HEADER = "upload_id long, line_no long, line string, header_line string"
_HEADER_STATE = "header string, pending_no array<long>, pending_line array<string>"
PARSED_SCHEMA = ("upload_id long, line_no long, line string, timestamp long, solving_id long, question_id string, "
                 "user_answer string, elapsed_time long, user_id string, reason string")
BATCH_BYTES = 2**29


def _arriving(spark: SparkSession, schema, source_dir: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files as they arrive.  A micro-batch takes what has arrived up to ``BATCH_BYTES``, as each
    one costs much the same however few rows it has, or a number of files if one is given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Upload lines arriving as parquet files in ``source_dir``, read with a declared schema."""
    return _arriving(spark, UPLOAD_LINES_SCHEMA, source_dir, files_per_batch)


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each upload's cleaned header line to its data lines, keeping headers in state.

    Lines that arrive before their header wait in the state until it comes.  The state
    function is a closure, so it is shipped to the Python workers by value.
    """

    def attach_header(key, batches, state):
        header, pend_no, pend_line = (state.get if state.exists else (None, [], []))
        pend_no, pend_line = list(pend_no or []), list(pend_line or [])
        out = []
        for pdf in batches:
            if header is None:
                first = pdf[pdf["line_no"] == 1]
                if len(first):
                    header = first["line"].iloc[0]
            data = pdf[pdf["line_no"] > 1]
            if header is None:
                pend_no += data["line_no"].tolist()
                pend_line += data["line"].tolist()
            elif len(data):
                out.append(data.assign(header_line=header))
        if header is not None and pend_no:
            out.append(pd.DataFrame({"upload_id": key[0], "line_no": pend_no, "line": pend_line,
                                     "header_line": header}))
            pend_no, pend_line = [], []
        state.update((header, pend_no, pend_line))
        for frame in out:
            yield frame[["upload_id", "line_no", "line", "header_line"]]

    line = F.when(F.col("line_no") == 1, UP.clean_header(F.col("line"))).otherwise(F.col("line"))
    return lines.withColumn("line", line).groupBy("upload_id").applyInPandasWithState(
        attach_header, _WITH_HEADER, _HEADER_STATE, "append", GroupStateTimeout.NoTimeout
    )


def ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse the line stream into ``out_dir`` (good rows and quarantined lines, with
    ``reason``), exactly once, checkpointing progress in ``checkpoint``."""
    parsed = UP.parse_lines(with_headers(lines))
    writer = (parsed.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def parsed_stream(spark: SparkSession, parsed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _arriving(spark, PARSED_SCHEMA, parsed_dir, files_per_batch)


def ingested_rows(spark: SparkSession, parsed_dir: str) -> DataFrame:
    return UP.good_rows(spark.read.schema(PARSED_SCHEMA).parquet(parsed_dir))


def ingested_quarantine(spark: SparkSession, parsed_dir: str) -> DataFrame:
    return UP.quarantined(spark.read.schema(PARSED_SCHEMA).parquet(parsed_dir))


def _append_changes(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(out_dir)
    return sink


def latest_per_key(spark: SparkSession, changes_dir: str, key: list[str]) -> DataFrame:
    """The current table: for each key, a row of the latest batch that changed it."""
    rows = spark.read.parquet(changes_dir)
    best = rows.groupBy(*key).agg(F.max(F.struct("_batch", *[c for c in rows.columns if c not in key and c != "_batch"]))
                                  .alias("_r"))
    return best.select(*key, *[F.col("_r").getField(c).alias(c) for c in rows.columns if c not in key and c != "_batch"])


def _start(agg: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def question_stats(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running attempts, mean seconds and votes for a-d per question."""
    ans = normalize_text("user_answer")
    agg = rows.where(F.col("reason").isNull() & F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.avg(F.col("elapsed_time") / 1000.0).alias("avg_time"),
        *[F.sum(F.when(ans == v, 1).otherwise(0)).cast("long").alias(f"votes_{v}") for v in "abcd"],
    )
    return _start(agg, _append_changes(out_dir), checkpoint, available_now)


def answer_votes(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running votes per (question, normalised answer); each batch also appends the
    current key of every question it touched to ``out_dir/keys``."""
    ans = normalize_text("user_answer")
    votes = (rows.where(F.col("reason").isNull() & F.col("question_id").isNotNull())
             .withColumn("answer", ans).where(F.col("answer").isNotNull() & (F.col("answer") != ""))
             .groupBy("question_id", "answer").agg(F.count(F.lit(1)).alias("votes")))
    votes_dir, keys_dir = f"{out_dir}/votes", f"{out_dir}/keys"
    append_votes, append_keys = _append_changes(votes_dir), _append_changes(keys_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_votes(batch, batch_id)
        spark = batch.sparkSession
        # read from the written votes: using the batch again would count it again, with all its state
        touched = spark.read.parquet(votes_dir).where(F.col("_batch") == int(batch_id)).select("question_id")
        current = latest_per_key(spark, votes_dir, ["question_id", "answer"]).join(touched, "question_id", "left_semi")
        keys = current.groupBy("question_id").agg(
            F.min_by(F.col("answer"), F.struct((-F.col("votes")).alias("v"), F.col("answer").alias("a")))
            .alias("assumed_correct_answer"), F.max("votes").alias("votes"))
        append_keys(keys, batch_id)

    return _start(votes, sink, checkpoint, available_now)


def answer_key_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, f"{out_dir}/keys", ["question_id"]).select("question_id", "assumed_correct_answer",
                                                                            "votes")


def hourly_activity(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                    late_limit: str | None = None) -> StreamingQuery:
    """Answers per event-time hour and learner; late rows update their own hour.

    Without ``late_limit`` no row is ever dropped (state grows with the hours seen);
    with it, a watermark bounds the state to hours within that delay.
    """
    ts = F.timestamp_millis(F.col("timestamp"))
    d = rows.where(F.col("reason").isNull() & F.col("timestamp").isNotNull()).withColumn("event_time", ts)
    if late_limit:
        d = d.withWatermark("event_time", late_limit)
    agg = d.groupBy(F.window("event_time", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("answers"))
    agg = agg.select(F.col("w.start").alias("window_start"), "user_id", "answers")
    return _start(agg, _append_changes(out_dir), checkpoint, available_now)


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(out_dir)
    best = rows.groupBy("window_start", "user_id").agg(F.max(F.struct("_batch", "answers")).alias("_r"))
    per = best.select("window_start", "user_id", F.col("_r.answers").alias("answers"))
    return per.groupBy("window_start").agg(F.sum("answers").cast("long").alias("answers"),
                                          F.count("user_id").alias("users"))


def _latest_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """(batch, folder) of the newest finished version of the merged log."""
    versions = f"{base}/versions"
    if not exists(spark, versions):
        return None
    done = spark.read.parquet(versions).orderBy(F.desc("batch")).first()
    return (done["batch"], done["path"]) if done else None


def upsert(rows: DataFrame, data_dir: str, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of ingested rows into the answer log (newest upload wins),
    writing a new version of the log per batch and quarantining null-key rows."""
    spark = rows.sparkSession
    files = read_table(spark, data_dir, "upload_files")

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        latest = _latest_version(s, base)
        if latest is not None and latest[0] >= batch_id:
            return
        cand = PU.upload_candidates(UP.good_rows(batch), files)
        if latest is None:
            # the stored log joins the first batch, so that it is not written once more on its own
            cand = PU.log_candidates(read_answer_log(s, data_dir)).unionByName(cand)
            state = cand.limit(0)
        else:
            state = read_back(s, latest[1])
        merged, bad = PU.merge(state, cand)
        path = write_table(merged, f"{base}/log/batch={batch_id}")
        write_table(bad, f"{base}/quarantine/batch={batch_id}")
        s.createDataFrame([(int(batch_id), path)], "batch long, path string").write.mode("append").parquet(
            f"{base}/versions")

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def merged_log(spark: SparkSession, base: str) -> DataFrame:
    latest = _latest_version(spark, base)
    if latest is None:
        raise RuntimeError(f"no merged log under {base}")
    return PU.merged_view(read_back(spark, latest[1]))
