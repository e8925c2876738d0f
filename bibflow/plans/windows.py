"""Resolving a refresh request into the date window it must fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibflow.jobs.storage import valid_markers

DEFAULT_SOURCE = "catalog"
DEFAULT_BASIS = "created"


def resolve_windows(requests: DataFrame, markers: DataFrame, sources: list[str]) -> DataFrame:
    """Per request: source, date_basis, start, stop and whether it runs.

    L is the latest valid stop among the source's markers in any container.
    start = start_date, else L + 1, else today - 1; stop = stop_date, else
    today when start is today, else today - 1. A request runs when
    start <= stop; otherwise it succeeds without fetching.
    """
    last = (valid_markers(markers, sources).groupBy("source")
            .agg(F.max("stop_date").alias("_last")))
    df = requests.withColumn("source", F.coalesce("source", F.lit(DEFAULT_SOURCE))) \
                 .withColumn("date_basis", F.coalesce("date_basis", F.lit(DEFAULT_BASIS)))
    df = df.join(last, "source", "left")
    start = F.coalesce(F.col("start_date"), F.date_add("_last", 1), F.date_sub("today", 1))
    df = df.withColumn("start", start)
    stop = F.coalesce(F.col("stop_date"),
                      F.when(F.col("start") == F.col("today"), F.col("today")).otherwise(F.date_sub("today", 1)))
    return df.select("request_id", "source", "date_basis", "start", stop.alias("stop"),
                     "work_limit", "today", "requested_at") \
             .withColumn("runs", F.col("start") <= F.col("stop"))
