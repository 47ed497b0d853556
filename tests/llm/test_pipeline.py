"""The stages of the corpus pipeline, one by one and together, on documents with a known fate."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd import DOCS, odd_documents

LEAK = "seven grey herons crossed the frozen lake before the first train left the northern station"


def prose(seed: int, words: int = 120) -> str:
    """Made-up sentences that share no long run of words with those of another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ne", "to", "li", "sur", "den"], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, scratch) -> str:
    """Clean texts 0 to 9, and one document or more for each stage to act on."""
    texts = [prose(i) for i in range(10)]
    texts += ["123 ... 456", "", None]  # no letter
    texts += [texts[3], f"  {texts[4].upper()}\n"]  # copies
    texts += [f"{prose(20)} {LEAK} {prose(21)}"]
    # Made up for the test: no such address exists.
    texts += [f"{prose(30)} ann@mail.example.com"]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, corpus), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"] for r in docs.collect()})
    clean = {*range(10), 16}
    assert left == [clean | {13, 14, 15}, clean | {15}, clean, clean]
    (masked,) = docs.where("doc_id = 16").collect()
    assert masked["text"] == f"{prose(30)} [EMAIL]" and masked["n_chars"] == len(masked["text"])


def test_the_mix_holds_clean_documents_only(spark, corpus):
    blocks = corpus_pipeline.run(spark, corpus).collect()
    assert {i for b in blocks for i in b["doc_ids"]} <= {*range(10), 16}
    assert sum(b["words"] for b in blocks) == pytest.approx(11 * 120 + 1, abs=2)


def test_without_labels_only_texts_without_a_letter_go(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_language(spark, docs, corpus)
    assert {r["doc_id"] for r in left.collect()} == {*range(17)} - {10, 11, 12}


def test_texts_of_null_and_repeated_ids_have_their_own_fate(spark, corpus):
    rows = [(7, prose(1)), (7, prose(2)), (3, prose(1).upper()), (None, prose(4)), (None, prose(4)), (None, prose(2))]
    leaky = [(i, f"{prose(5 + n)} {LEAK}") for n, i in enumerate([7, None])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows + leaky], DOCS)
    firsts = corpus_pipeline.one_of_each(spark, docs, corpus)
    clean = [rows[1], rows[2], rows[3]]
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    assert found(firsts) == sorted(clean + leaky, key=str)
    assert found(corpus_pipeline.without_benchmarks(spark, firsts, corpus)) == sorted(clean, key=str)


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_rows(spark, corpus, empty):
    docs = odd_documents(spark)
    docs = docs.limit(0) if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, corpus)
        ids = [r["doc_id"] for r in found.select("doc_id").collect()] if "doc_id" in found.columns else []
        assert name == "mix" or found.columns == docs.columns
        if empty:
            assert found.count() == 0
        elif name == "language":  # texts without a letter go; others stay, with and without an id
            assert sorted(ids, key=str) == [4, 4, 5, 6, None]
        elif name == "near duplicates":  # blank texts are copies of each other; repeated rows are one document
            assert sorted(ids, key=str) == [1, 4, 5, 6, None]
        elif name in ("benchmarks", "personal data"):
            assert len(ids) == 8
