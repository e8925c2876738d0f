"""Properties: round trips, idempotence and independence from partitioning."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibflow.functions.text import scrub
from bibflow.jobs import works as jobs
from bibflow.operators.records import rebuild_abstract

WORDS = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=" "), min_size=1,
                max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(WORDS, min_size=0, max_size=30), min_size=1, max_size=5))
def test_abstract_round_trip(spark, docs):
    rows = []
    for i, tokens in enumerate(docs):
        index = {}
        for pos, t in enumerate(tokens):
            index.setdefault(t, []).append(pos)
        rows.append((i, list(index.items())))
    df = spark.createDataFrame(rows, "i int, e array<struct<k: string, v: array<int>>>")
    df = df.withColumn("idx", F.map_from_entries("e"))
    got = {r["i"]: r["a"] for r in rebuild_abstract(df, "idx", "a").select("i", "a").collect()}
    assert got == {i: " ".join(tokens) for i, tokens in enumerate(docs)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=8),
                          st.sampled_from([" null ", "None", " none ", "\t", "NULL", " ", "x"])),
                min_size=1, max_size=20))
def test_scrub_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = df.select("i", scrub(F.col("v")).alias("v"))
    twice = once.select("i", scrub(F.col("v")).alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_conversion_does_not_depend_on_partitioning(spark, sf001):
    source = spark.read.parquet(os.path.join(sf001, "works.parquet"))
    folder = tempfile.mkdtemp(prefix="bibflow-shuffled-")
    source.orderBy(F.desc("seq")).repartition(5).write.parquet(os.path.join(folder, "works.parquet"))
    spark.read.parquet(os.path.join(sf001, "import_profiles.parquet")).write.parquet(
        os.path.join(folder, "import_profiles.parquet"))
    a = jobs.serialize_jsonl(spark, sf001).collect()
    b = jobs.serialize_jsonl(spark, folder).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {r["status"]: r["n"] for r in jobs.repair_invalid_dois(spark, folder).groupBy("status").count()
              .withColumnRenamed("count", "n").collect()}
    assert sum(counts.values()) == source.count()
