"""Rows that every operator must take: nulls, repeats, empty tables and columns with clashing names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHES = ["row", "part", "key", "copy", "size", "start", "block", "words", "count", "a", "b", "fingerprint", "component_id"]


def documents(spark: SparkSession, texts: list[str | None], **columns) -> DataFrame:
    """Documents with ids from 0; ``lang`` and ``source`` default to one value."""
    langs = columns.get("lang", ["en"] * len(texts))
    sources = columns.get("source", ["a"] * len(texts))
    rows = [(i, t, la, s, len(t or "")) for i, (t, la, s) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, DOCS)


def with_clashes(df: DataFrame) -> DataFrame:
    """The same rows with an extra text column for each name in ``CLASHES``."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit("extra") for c in CLASHES if c not in df.columns})


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null fields, a null id, blank texts, repeated rows and a very long text."""
    long_text = "lorem ipsum dolor sit amet " * 40_000
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n ", "en", None, 4),
        (4, "the same row of some words", "en", "a", 26),
        (4, "the same row of some words", "en", "a", 26),
        (None, "a row without an id", "en", "b", 19),
        (5, long_text, "la", "b", len(long_text)),
        (6, "\U0001f600 mixed Ελληνικά 中文 123", None, "c", 20),
    ]
    return with_clashes(spark.createDataFrame(rows, DOCS))
