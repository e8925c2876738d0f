"""Row numbers, null members of JSON lines."""

import json

from pyspark.sql import functions as F

from bibflow.operators.convert import drop_null_members
from bibflow.operators.ordinals import number_rows


def test_numbers_are_dense_over_many_rows_with_a_payload(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("payload"))
    numbered = number_rows(rows, ["key"], "n", partitions=16)
    got = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (200_000, 1, 200_000)
    first = numbered.orderBy("n").limit(3).select("key").collect()
    assert first == rows.orderBy("key").limit(3).select("key").collect()


def test_null_members_go_at_every_level(spark):
    values = [
        {"a": None, "b": 1}, {"a": 1, "b": None}, {"a": None}, {"a": {"b": None, "c": [None, {"d": None, "e": 2}]}, "f": None},
        {"a": ':null,"b":null}', "b": '\\",}', "c": None, "d": ",}"},
    ]

    def without(x):
        if isinstance(x, dict):
            return {k: without(v) for k, v in x.items() if v is not None}
        return [without(v) for v in x] if isinstance(x, list) else x

    frame = spark.createDataFrame([(i, json.dumps(v, separators=(",", ":"))) for i, v in enumerate(values)], "i int, line string")
    got = [json.loads(r[0]) for r in frame.orderBy("i").select(drop_null_members(F.col("line"))).collect()]
    assert got == [without(v) for v in values]
