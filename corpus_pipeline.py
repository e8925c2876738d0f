"""Prepare a document corpus for training, in stages that each work on what the one before has kept.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their columns as they came; the last
one returns their tokens. `run` writes each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.llm.contamination import WINDOW_WORDS, mark_benchmark_passages
from bibflow.llm.jobs import tokenizer_file
from bibflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from bibflow.llm.near_copies import near_copies
from bibflow.llm.secrets import redact_secrets
from bibflow.llm.word_bpe import encode_texts
from bibflow.workspace import new_run_folder


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one struct beside its id and text, so that no column of its own meets one that a stage adds."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or where no language is likelier than all others."""
    found = identify_language(_packed(docs), fit_language_model(docs), ["row"])
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0.5)).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Of repeated rows one stays. Rows that share an id but not a text stay or go together. A document without an id comes
    after all others, so that it stays only where no document with an id is its near copy.
    """
    last = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", last).alias("id"), "text")
    kept = near_copies(rows.select("id", "text"), "id").where("kept").groupBy("id").count()
    # Only rows whose id repeats are compared with each other, so that the other texts aren't shuffled for it.
    single = rows.join(kept.where("count = 1"), "id", "left_semi")
    repeated = rows.join(kept.where("count > 1"), "id", "left_semi").dropDuplicates(["id", "text"])
    return single.union(repeated).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, a full window of words at least: shorter items may be common phrases."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = mark_benchmark_passages(_packed(docs), benchmark, ["row", "doc_id"], least_words=WINDOW_WORDS)
    return marked.where(F.size("hits") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in every text and keep all documents."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text into token ids, with the text as they decode again."""
    coded = encode_texts(_packed(docs), tokenizer_file("word_bpe_49k.json"), ["row"], decode=True)
    return coded.select("row.doc_id", "row.lang", "row.source", "n_tokens", "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", hide_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; their results are written to a folder of this run in shared storage."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
