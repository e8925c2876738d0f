"""Numbered JSON Lines parts: planning, exact splitting and writing.

Line i (from 1, in the run's order) goes to part ceil(i / size). Parts are
written through one shuffle on the part number, so each part is one task and
one file, sorted by its line number; files are then given their final names.
A failed write removes the staging folder it created and any part it had
already published.
"""

from __future__ import annotations

import uuid
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.operators.ordinals import number_rows

DEFAULT_PART_SIZE = 10_000
PUBLISHED_AT_ONCE = 16


def base_name(source: str, start: str, stop: str, today: str) -> str:
    """`{source}_refresh_from_date_{start}_to_{stop}_refreshed_on_{today}` (dashes in the source become underscores)."""
    return f"{source.replace('-', '_')}_refresh_from_date_{start}_to_{stop}_refreshed_on_{today}"


def part_file_name(base: str, part_no: int) -> str:
    return f"{base}_part_{part_no:03d}.jsonl"


def assign_parts(lines: DataFrame, order: list[str], size: int = DEFAULT_PART_SIZE) -> DataFrame:
    """Add global line number `_i`, part_no and line_no (within the part)."""
    if size <= 0:
        raise ValueError("part size must be positive")
    df = number_rows(lines, order, "_i")
    part = F.ceil(F.col("_i") / F.lit(size)).cast("int")
    return (df.withColumn("part_no", part)
              .withColumn("line_no", F.col("_i") - (F.col("part_no").cast("long") - 1) * F.lit(size)))


def plan_parts(lines: DataFrame, order_col: str, size: int = DEFAULT_PART_SIZE) -> DataFrame:
    """One row per planned part: part_no, n_rows, first and last order value.

    Computed from counts only; at least one (possibly empty) part.
    """
    parts = assign_parts(lines.select(order_col), [order_col], size)
    planned = parts.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(order_col).alias("first_seq"), F.max(order_col).alias("last_seq"))
    empty = lines.sparkSession.range(1).select(
        F.lit(1).alias("part_no"), F.lit(0).cast("long").alias("n_rows"),
        F.lit(None).cast("bigint").alias("first_seq"), F.lit(None).cast("bigint").alias("last_seq"))
    # The empty part survives only when there are no lines at all.
    return planned.unionByName(empty.join(planned.select(F.lit(1).alias("part_no")).limit(1), "part_no", "left_anti"))


def write_parts(spark: SparkSession, numbered: DataFrame, out_dir: str, base: str) -> list[str]:
    """Write `line` of a numbered frame (part_no, line_no) as part files under out_dir; returns their paths in order."""
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    return publish_parts(spark, numbered.withColumn("request_id", F.lit(0)), {0: (out_dir, base)}, staging)[0]


def publish_parts(spark: SparkSession, parts: DataFrame, targets: dict[int, tuple[str, str]], staging: str) -> dict[int, list[str]]:
    """Write (request_id, part_no, line_no, line) rows, one file for each request's part, in line order.

    `targets` names each request's folder and base name. Each part is one task; the files then get their final names, some at a
    time. A request without lines gets one empty part. On failure every file published by this call is removed.
    """
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    published: list[str] = []

    def subfolders(folder, key: str) -> dict:
        """The folders `key`=number in a folder, by number."""
        named = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().startswith(f"{key}=")]
        return {int(path.getName().split("=", 1)[1]): path for path in named}

    def publish(job: tuple) -> None:
        source, target = job
        if fs.exists(Path(target)):
            raise FileExistsError(f"{target} was written by an earlier run")
        if source is None:
            fs.create(Path(target), False).close()
        else:
            files = [f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-")]
            if len(files) != 1:
                raise RuntimeError(f"expected one file in {source}, found {len(files)}")
            if not fs.rename(files[0], Path(target)):
                raise RuntimeError(f"could not publish {target}")
        published.append(target)

    try:
        (parts.select("request_id", "part_no", "line_no", "line")
         .repartition("request_id", "part_no").sortWithinPartitions("request_id", "part_no", "line_no")
         .select("request_id", "part_no", "line")
         .write.partitionBy("request_id", "part_no").option("lineSep", "\n").text(staging))
        written = subfolders(Path(staging), "request_id")
        jobs: dict[int, list[tuple]] = {}
        for request, (folder, base) in targets.items():
            fs.mkdirs(Path(folder))
            found = subfolders(written[request], "part_no") if request in written else {1: None}
            jobs[request] = [(found[n], f"{folder.rstrip('/')}/{part_file_name(base, n)}") for n in sorted(found)]
        with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
            futures = [pool.submit(publish, job) for found in jobs.values() for job in found]
            wait(futures, return_when=FIRST_EXCEPTION)
            # Those that run finish before a failure is raised, so that none is published after the clean-up.
            pool.shutdown(cancel_futures=True)
            for future in futures:
                if not future.cancelled():
                    future.result()
        return {request: [target for _, target in found] for request, found in jobs.items()}
    except Exception:
        for target in published:
            fs.delete(Path(target), False)
        raise
    finally:
        fs.delete(Path(staging), True)
