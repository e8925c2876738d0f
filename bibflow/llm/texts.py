"""Running numpy code over whole texts in bounded pieces, and drawing bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bibflow.llm.grams import pieces


def add_columns(
    docs: DataFrame, make: Callable[[pa.RecordBatch], list[pa.Array]], fields: str, keep: list[str], text: str = "text"
) -> DataFrame:
    """The kept columns of every row and the new fields that `make` computes from it, a few megabytes of text at a time.

    `make` gets consecutive rows with the kept and the text column and returns one array per field.
    A kept column whose name a new field has gives way to it.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    keep = [name for name in keep if name.lower() not in taken]
    source = docs.select(*dict.fromkeys([*keep, text]))
    schema = StructType([source.schema[name] for name in keep] + new.fields)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, text):
                yield pa.RecordBatch.from_arrays([piece[name] for name in keep] + make(piece), names=schema.names)

    return source.mapInArrow(run, schema)


def sample_per_class(labelled: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About `rows` rows of each class (all, where it has fewer), picked by a hash of the key: the same rows every time.

    The counts cover all rows; only one row per class is joined back, so no class gathers in a task.
    """
    shares = labelled.groupBy(label).agg((F.lit(float(rows)) / F.count("*")).alias("_share"))
    return labelled.join(F.broadcast(shares), label).where(unit_hash(F.col(key)) < F.col("_share")).drop("_share")


def unit_hash(key: Column) -> Column:
    """An even draw from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text falls into this fold."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
