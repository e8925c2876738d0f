"""The daily refresh as a stream over newly landed result pages.

Pages are read with Structured Streaming from the landed-pages folder and
processed in `foreachBatch`. Each attempt at a micro-batch writes into folders
of its own, which count once the attempt is committed, and skips pages whose
key a committed attempt processed, so a restart from the checkpoint neither
loses nor duplicates rows. The set of processed page keys lives in the sink
(a small key table), not in streaming state, so it never has to fit in an
executor's state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.jobs.pages import typed_works
from bibflow.operators import convert as cv
from bibflow.sources import pages as pg

PAGES_SCHEMA = ("request_id bigint, date_basis string, slice_date date, page_no bigint, cursor string, "
                "fetched_at timestamp_ntz, body string")
INDEX_SCHEMA = "request_id bigint, page_no bigint, slice_date date"
OUTPUT_SCHEMA = ("request_id bigint, slice_date date, page_no bigint, position int, status string, line string")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _committed(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """The rows that finished attempts wrote to one of the output tables."""
    if not _exists(spark, f"{out}/commits"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{out}/{table}")
    return rows.join(spark.read.parquet(f"{out}/commits"), "attempt", "left_semi").drop("attempt")


def process_batch(batch: DataFrame, batch_id: int, out: str, robot_version: str | None,
                  data_source: str = "catalog") -> None:
    """Convert one micro-batch of landed pages; safe to run again for the same batch id."""
    spark = batch.sparkSession
    # The index is partitioned by day, so only the days of this batch are read.
    days = [r.slice_date for r in batch.select("slice_date").distinct().collect()]
    seen = _committed(spark, out, "page_index", INDEX_SCHEMA).where(F.col("slice_date").isin(days))
    pages = pg.distinct_pages(batch).join(seen, pg.PAGE_KEY, "left_anti")
    attempt = f"batch-{batch_id}-{uuid.uuid4().hex}"
    # Bodies are parsed once per batch; every step below reads this checkpoint.
    env = pg.landed(pages).checkpoint()
    pg.quarantine_bad_pages(env).write.parquet(f"{out}/quarantine_pages/attempt={attempt}")
    # Only readable pages are converted; unreadable ones stay in quarantine.
    works = typed_works(env.filter(F.col("reason").isNull()))
    prepared = cv.convertible(cv.prepare(works, data_source))
    (prepared.select("request_id", "slice_date", "page_no", "position", "status",
                     cv.json_line(data_source, robot_version).alias("line"))
     .write.parquet(f"{out}/lines/attempt={attempt}"))
    env.select(*pg.PAGE_KEY).write.partitionBy("slice_date").parquet(f"{out}/page_index/attempt={attempt}")
    # The attempt counts from here on: a crash before this point replays the batch in full, one after it finds all pages seen.
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(f"{out}/commits")


def run_stream(spark: SparkSession, pages_dir: str, out: str, checkpoint: str, robot_version: str | None,
               data_source: str = "catalog", max_files_per_trigger: int | None = None,
               file_glob: str | None = None) -> None:
    """Process every page file landed so far in pages_dir (availableNow) and stop."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(pages_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, out, robot_version, data_source))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, out: str) -> DataFrame:
    """All converted rows written so far, without the batch id."""
    return _committed(spark, out, "lines", OUTPUT_SCHEMA)
