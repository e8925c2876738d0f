"""Dense 1-based row numbers over a total order, without a single-partition window.

Rows are range-partitioned on the order and sorted inside each partition; a
row's number inside its partition comes from monotonically_increasing_id
(whose low 33 bits count rows of the partition), and the partition offsets
come from a running sum over one count per partition. That small table is
bounded by the number of partitions, so broadcasting it is always safe.

Range partitioning samples its boundaries each time it runs, so the dealt rows
are checkpointed once, and both counts and numbers come from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibflow.workspace import shared_root


def number_rows(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add `name`, the row's 1-based position in `order` (which must be unique)."""
    shared_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_bucket").cast("long"), 33)).checkpoint())
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_bucket", "_local", "_offset"))
