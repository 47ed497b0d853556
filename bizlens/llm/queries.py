"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and a folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``benchmark.parquet``, and returns
one operator's full result with its usual settings. Vocabulary files are read
from ``vocabulary_dir`` or, by default, the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import credentials, decontamination, embeddings, language, mixing, personal, simhash, tokens, urls, vector_codes
from bizlens.llm.storage import saved

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, vocabulary_dir: str | None) -> bytes:
    return Path(vocabulary_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    docs = read(spark, data_dir, "documents")
    return mixing.taken_words(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings that are near duplicates within their label."""
    return embeddings.near_duplicates(read(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Credentials and random strings in every document."""
    return credentials.find_secrets(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken", vocabulary_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, data_dir, "pages"), rules)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the item."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return tokens.count_tokens(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json", vocabulary_dir).decode())


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.where(~language.held_out()))
    return language.label_texts(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "spans")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, and the error of all embeddings with its label."""
    codes = vector_codes.compress(read(spark, data_dir, "embeddings"))
    codes = saved(codes.withColumn("codebooks", F.sha2(F.col("codebooks").cast("binary"), 256)), "codes")
    by_label = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "labels").withColumnRenamed("label", "of")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.col("codebooks").alias("codebooks_sha256")
    )
