"""Watching running scans: answers to page requests as a stream, grouped into sessions that silence ends.

Two streams read the same answers, each with a checkpoint of its own. One keeps every answer without its body. The other
closes a session once the answers' own time has passed its last answer by the allowed gap, and reports it at once, so that a
stalled scan shows while the stream runs. Spark drops answers that come after that from the session; as the first stream
has them, `watched_sessions` corrects the sessions of such scans, and adds those still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.schemas import SCAN_ANSWERS
from bibflow.sources.pages import with_envelope

SCAN = ["request_id", "filter"]
KEPT_SCHEMA = "request_id bigint, filter string, answered_at timestamp_ntz, failed boolean, readable boolean, last_page boolean"
SESSION_SCHEMA = (
    "request_id bigint, filter string, started_at timestamp_ntz, last_at timestamp_ntz, n_answers bigint, n_failed bigint, "
    "last_answer struct<answered_at:timestamp_ntz,last_page:boolean,readable:boolean>"
)
GAP = dt.timedelta(hours=1)


def without_bodies(answers: DataFrame) -> DataFrame:
    """What a session needs of each answer: whether it failed, is a readable result page, and is a scan's last one."""
    readable = (F.coalesce("status", F.lit(0)) == 200) & F.col("reason").isNull()
    last_page = readable & (F.coalesce("next_cursor", F.lit("")) == "")
    return with_envelope(answers).select(
        *SCAN, "answered_at", (F.coalesce("status", F.lit(0)) != 200).alias("failed"), readable.alias("readable"), last_page.alias("last_page"))


def sessions(answers: DataFrame, gap: dt.timedelta = GAP, late: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Group the answers of each scan (a request and a filter) into sessions, whose answers come at most `gap` apart.

    `answers` is a table or a stream. Of a stream, answers up to `late` behind the newest one still join their session.
    """
    # Windows need an instant, which the time without a zone is taken to be in UTC, whatever the session's zone.
    instant = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', answered_at))")
    timed = answers.withColumn("event_time", instant)
    if answers.isStreaming:
        timed = timed.withWatermark("event_time", f"{int(late.total_seconds())} seconds")
    window = F.session_window("event_time", f"{gap // dt.timedelta(microseconds=1)} microseconds")
    return timed.groupBy(*SCAN, window).agg(
        F.min("answered_at").alias("started_at"), F.max("answered_at").alias("last_at"), F.count("*").alias("n_answers"),
        F.count_if("failed").alias("n_failed"), F.max(F.struct("answered_at", "last_page", "readable")).alias("last_answer"),
    ).drop("session_window")


def run_watch(
    spark: SparkSession, folder: str, root: str, gap: dt.timedelta = GAP, late: dt.timedelta = dt.timedelta(0),
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Take in all answers stored in `folder` since the last call with this `root`, and stop."""
    reader = spark.readStream.schema(SCAN_ANSWERS)
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    kept = without_bodies(reader.parquet(folder))
    for name, rows in (("answers", kept), ("reports", sessions(kept, gap, late))):
        stream = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoints/{name}")
        stream.trigger(availableNow=True).start(f"{root}/{name}").awaitTermination()


def reported_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions closed so far, as they were reported."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{root}/reports")


def watched_sessions(spark: SparkSession, root: str, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions of all answers taken in so far: reports, and anew those of scans that have more answers than were reported."""
    answers, reports = spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/answers"), reported_sessions(spark, root)
    counts = answers.groupBy(*SCAN).agg(F.count("*").alias("n")).unionByName(reports.groupBy(*SCAN).agg((-F.sum("n_answers")).alias("n")))
    changed = counts.groupBy(*SCAN).agg(F.sum("n").alias("n")).where("n != 0").select(*[F.col(c).alias(f"_{c}") for c in SCAN])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SCAN]
    return reports.join(changed, same, "left_anti").unionByName(sessions(answers.join(changed, same, "left_semi"), gap))


def with_state(found: DataFrame, requests: DataFrame) -> DataFrame:
    """Tell how each session ended: `finished` with a last page, `limited` by the request's work limit, or `stalled`."""
    limits = requests.where("work_limit > 0").select("request_id", F.lit(True).alias("limited")).distinct()
    state = (F.when(F.col("last_answer.last_page"), "finished")
             .when(F.col("last_answer.readable") & F.col("limited"), "limited").otherwise("stalled"))
    return found.join(limits, "request_id", "left").select(*SCAN, "started_at", "last_at", "n_answers", "n_failed", state.alias("state"))
