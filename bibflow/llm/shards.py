"""Sharding by a lookup table that the shards fill in turns, so that a changed set of shards moves few rows."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard, as its place in the list, of each slot of a table of prime size.

    Every shard prefers the slots in the order offset, offset + skip, offset + 2 skip and so on, which visits all of them
    because their number is prime. The shards take turns, each claiming its next free slot, so their shares differ by one
    slot at most, and a shard that goes gives its slots to the others while nearly all other slots stay.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    draw = lambda name, use: int.from_bytes(blake2b(name.encode(), digest_size=8, person=use).digest(), "little")
    order = sorted(range(len(shards)), key=shards.__getitem__)
    at = [draw(name, b"offset") % slots for name in shards]
    skip = [draw(name, b"skip") % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in order[:free]:
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
    return table


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows of slot and shard; its size is fixed by the number of slots."""
    names = F.array(*map(F.lit, shards))
    filled = F.split(F.lit(" ".join(map(str, fill_table(shards, slots)))), " ")
    rows = spark.range(1).select(F.posexplode(filled).alias("slot", "at"))
    return rows.select("slot", F.get(names, F.col("at").cast("int")).alias("shard"))


def place_rows(rows: DataFrame, key: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Give every row its `slot` and `shard`, from a hash of the key columns and a broadcast lookup table.

    Rows of equal keys share a shard; null is a key like any other. Columns named slot or shard are replaced. No row moves,
    so a key or source that holds many rows costs nothing here; choose a key that tells rows apart for even shards.
    """
    hashed = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in key])
    placed = rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    placed = placed.drop("shard")
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, folder: str, files_per_shard: int = 1) -> None:
    """Write placed rows as Parquet, a folder for each shard, with every shard spread over some files by slot."""
    spread = F.pmod(F.col("slot"), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(folder)
