"""A training corpus from raw documents: identify, deduplicate, decontaminate, mask and mix.

``STAGES`` names the steps in order. Each takes the session, the documents that
its predecessor kept and the data folder, and returns a DataFrame; ``run`` writes
each stage's result under ``spark.checkpoint.dir`` and feeds it to the next. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, language, mixing, personal, simhash
from bizlens.llm.queries import SOURCE_WEIGHTS, read
from bizlens.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a language that the labels know; those without a letter go, and only those if none is labelled."""
    return language.keep_identified(docs, language.fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_first(docs, simhash.near_duplicates(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    keyed = docs.select(simhash.row_key().alias("row_key"), "text")  # ids may be null or repeated
    leaks = decontamination.find_leaks(keyed, read(spark, data_dir, "benchmark"), id_col="row_key")
    leaky = saved(leaks.select("doc_id").distinct(), "leaky")  # its size is then known: if small, texts need no shuffle
    return docs.join(leaky, simhash.row_key(docs.doc_id, docs.text) == leaky.doc_id, "left_anti")


def masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    clean = personal.mask_personal(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: blocks of 2,048 words in shards, with sources weighted 5, 2, 1 in turn."""
    return mixing.mixed_texts(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", masked),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the mix."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
