"""Jobs over the stored corpus tables, each (spark, tables_dir, ...) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibflow.llm.contamination import mark_benchmark_passages
from bibflow.llm.language import fit_language_model, identify_language
from bibflow.llm.near_copies import near_copies
from bibflow.llm.neighbours import nearest_rows
from bibflow.llm.perspectives import rotate_perspectives
from bibflow.llm.phrases import collocations
from bibflow.llm.quality import fit_quality_model, score_quality
from bibflow.llm.quality_rules import judge_documents
from bibflow.llm.resampling import resample_like
from bibflow.llm.secrets import find_secrets
from bibflow.llm.shards import place_rows
from bibflow.llm.texts import in_fold
from bibflow.llm.token_counts import count_tokens
from bibflow.llm.word_bpe import encode_texts

SHARDS = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in the given folder, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a model that has not seen the held-out fifth."""
    docs, held_out = _table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = fit_quality_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model that has not seen the held-out third."""
    docs, held_out = _table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 3, 1)
    found = identify_language(docs, fit_language_model(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five best matches by inner product of every fiftieth vector among all others."""
    return nearest_rows(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def rotate_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation once for each of its participants, with the spans to learn from."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 64 shards by its id."""
    return place_rows(_table(spark, tables_dir, "documents"), ["doc_id"], [f"shard-{i:03}" for i in range(SHARDS)])


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the secrets of every document; `base_sha256` covers those that patterns alone find."""
    found = find_secrets(_table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into word-end byte pairs and decode it again; digests stand for ids and text."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    coded = encode_texts(_table(spark, tables_dir, "documents"), path, ["doc_id"], decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of every document repeats passages of the benchmark, and of how many items."""
    marked = mark_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 85 % alike, and keep the first of each group."""
    return near_copies(_table(spark, tables_dir, "documents"), percent=85)


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count every document's bytes and tokens, and tell which exceed a context of 512 tokens."""
    counted = count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), ["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like those of the benchmark, as a weighted sample."""
    return resample_like(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=10, longest=1)


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 2,000 phrases of two and three words that hold together best in each language of the documents."""
    return collocations(_table(spark, tables_dir, "documents"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count what marks bad texts in every document, and keep those that pass the rules and are like good documents."""
    judged = judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
