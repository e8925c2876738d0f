"""Landing the result pages of catalogue scans from the recorded answers.

A scan asks each day of its request in date order and follows the day's
cursor. It lands as a whole or, when an ask fails for good, not at all. All
decisions are made on small rows, one per ask; page bodies join at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibflow.operators.chains import SLICE, chain_positions
from bibflow.sources.fetch import NOT_FOUND, RETRIES
from bibflow.sources.pages import with_envelope

ASK = [*SLICE, "cursor"]
ANSWER = [*ASK, "attempt_no", "answered_at", "_body_hash"]


def _day_filter(extra: str | None) -> Column:
    day = F.date_format("slice_date", "yyyy-MM-dd")
    text = F.concat(F.lit("from_"), "date_basis", F.lit("_date:"), day, F.lit(",to_"), "date_basis", F.lit("_date:"), day)
    return F.concat(text, F.lit(f",{extra}")) if extra else text


def _hashed(answers: DataFrame) -> DataFrame:
    # Tells apart answers that repeat an attempt's number and time with another body.
    return answers.withColumn("_body_hash", F.xxhash64("body"))


def ask_outcomes(answers: DataFrame) -> DataFrame:
    """How each ask ended: the answer that settled it, its next cursor and results, and `failure` when it has no page.

    The first answer with status 200 or 404 settles an ask, if it came within the allowed retries.
    """
    settled = F.col("status").isin(200, NOT_FOUND) & (F.col("attempt_no") <= RETRIES + 1)
    parsed = with_envelope(_hashed(answers)).select(
        *ANSWER, "date_basis", "status", "reason", F.nullif("next_cursor", F.lit("")).alias("next_cursor"),
        F.coalesce(F.size("results"), F.lit(0)).cast("long").alias("n_results"), settled.alias("_settled"))
    answer = F.struct("attempt_no", "answered_at", "_body_hash", "date_basis", "status", "reason", "next_cursor", "n_results")
    outcomes = parsed.groupBy(*ASK).agg(F.min(F.when(F.col("_settled"), answer)).alias("_a")).select(*ASK, "_a.*")
    failure = (F.when(F.col("status").isNull(), F.lit("no_success"))
               .when(F.col("status") == NOT_FOUND, F.lit("not_found")).otherwise(F.col("reason")))
    return outcomes.withColumn("failure", failure).drop("status", "reason")


def _dead_ends(slices: DataFrame, outcomes: DataFrame, reached: DataFrame) -> DataFrame:
    """Asks that a scan would make next but that repeat a cursor or have no answer, with their place in the slice."""
    last = reached.groupBy(*SLICE).agg(F.max_by(F.struct("pos", "next_cursor", "failure"), "pos").alias("_l")).select(*SLICE, "_l.*")
    wanted = (slices.join(last, SLICE, "left").where(F.col("pos").isNull() | (F.col("failure").isNull() & F.col("next_cursor").isNotNull()))
              .select(*SLICE, F.coalesce(F.col("pos") + 1, F.lit(0)).alias("pos"), F.coalesce("next_cursor", F.lit("*")).alias("cursor")))
    known = outcomes.select(*ASK, F.lit("repeated_cursor").alias("_known"))
    return wanted.join(known, ASK, "left").select(*ASK, "pos", F.coalesce("_known", F.lit("no_answer")).alias("failure"))


def scan_asks(answers: DataFrame, requests: DataFrame, extra_filter: str | None = None) -> DataFrame:
    """Every ask that the scans make, in order, up to each request's work limit, with the answer that settled it.

    `pos` counts from 0 within a day. A row with `failure` has no page and fails its request's scan.
    """
    slices = answers.select(*SLICE).distinct()
    outcomes = ask_outcomes(answers.where(F.col("filter") == _day_filter(extra_filter))).checkpoint()
    # The chain identifies a page by its cursor.
    nodes = outcomes.withColumn("page_no", F.col("cursor")).withColumn("follows", F.col("failure").isNull())
    places = chain_positions(nodes).withColumnRenamed("page_no", "cursor")
    reached = outcomes.join(places, ASK)
    asks = reached.unionByName(_dead_ends(slices, outcomes, reached), allowMissingColumns=True).checkpoint()
    held = F.coalesce("n_results", F.lit(0))
    per_slice = asks.groupBy(*SLICE).agg(F.sum(held).alias("_n"))
    earlier_days = F.sum("_n").over(Window.partitionBy("request_id").orderBy("slice_date")) - F.col("_n")
    earlier_pages = F.sum(held).over(Window.partitionBy(*SLICE).orderBy("pos")) - held
    limits = requests.groupBy("request_id").agg(F.min("work_limit").alias("_limit"))
    return (asks.withColumn("_pages", earlier_pages)
            .join(per_slice.select(*SLICE, earlier_days.alias("_days")), SLICE)
            .join(limits, "request_id", "left")
            .where(F.col("_limit").isNull() | (F.col("_days") + F.col("_pages") < F.col("_limit")))
            .drop("_pages", "_days", "_limit"))


def failed_scans(asks: DataFrame) -> DataFrame:
    """The first failing ask of every scan that lands nothing."""
    first = F.min(F.struct("slice_date", "pos", "cursor", F.col("failure").alias("reason"))).alias("_f")
    return (asks.where(F.col("failure").isNotNull()).groupBy("request_id").agg(first)
            .select("request_id", "_f.slice_date", "_f.cursor", "_f.reason"))


def landed_pages(answers: DataFrame, asks: DataFrame) -> DataFrame:
    """The pages of every scan without a failed ask, in the shape of the landed pages table."""
    pages = asks.join(failed_scans(asks).select("request_id"), "request_id", "left_anti")
    bodies = _hashed(answers.where(F.col("status") == 200)).select(*ANSWER, "body")
    return pages.join(bodies, ANSWER).select(
        "request_id", "date_basis", "slice_date", (F.col("pos") + 1).alias("page_no"), "cursor",
        F.col("answered_at").cast("timestamp_ntz").alias("fetched_at"), "body").distinct()
