"""Cases that are easy to lose: several vector lengths, moved records, hubs, number signs, short items and very long texts."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from bizlens.llm import components, decontamination, embeddings, fixity, language, mixing
from tests.llm.odd import documents


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size, first in ((8, 0), (24, 1000), (1, 3000)):
        centres = rng.normal(size=(6, size))
        rows += [(first + i, (centres[i % 6] + rng.normal(scale=0.05, size=size)).tolist(), 1) for i in range(48)]
        rows += [(first + 100 + i, rows[-1 - i][1], 1) for i in range(3)]
    rows.append((5000, [1.0, 2.0], 1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicates(table).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = {a: sum(a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93 for b in unit) for a in unit}
    assert len(found) == len(rows) and all(found[a] <= n for a, n in links.items())
    for low, high in ((0, 999), (1000, 2999), (3000, 4999)):
        own = [i for i in links if low <= i <= high]
        assert sum(found[i] for i in own) >= 0.97 * sum(links[i] for i in own) > 100


def test_vectors_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [0.0, 1.0], 1), (7, [1.0, 0.01], 1), (9, [0.0, -1.0], 1), (9, [-1.0, 0.0], 1), (11, [-1.0, 0.01], 1)]
    rows += [(None, [0.0, 1.0], 2), (12, [-1.0, -0.0], 1), (12, [-1.0, -0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in embeddings.near_duplicates(table).collect()]
    expected = [(None, 0, None, False), (None, 0, None, False), (None, 1, 7, False), (7, 1, 7, True), (9, 0, 9, True)]
    expected += [(9, 3, 9, True), (11, 3, 9, False), (12, 3, 9, False), (12, 3, 9, False)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_vectors_go_only_where_codes_are_near(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 32))
    vectors[200:] = vectors[:100] + rng.normal(scale=0.03, size=(100, 32))
    bits = (vectors @ rng.normal(size=(32, 64)) > 0).reshape(300, 8, 8)
    codes = (bits * (1 << np.arange(8))).sum(axis=2).astype("<u2")
    rows = [(i, 0, c.tobytes(), t) for i, c in enumerate(codes) for t in range(8)]
    dealt = embeddings._with_key(spark.createDataFrame(rows, "node long, group long, code binary, table int"))
    cells = embeddings.pair_cells(dealt, embeddings.BUCKET, "node", 5)
    found = {tuple(r) for r in cells.mapInArrow(embeddings._near_codes(12), "node long, table int").collect()}
    expected = set()
    for i in range(300):
        for j in range(i):
            equal = np.flatnonzero(codes[i] == codes[j])
            if len(equal) and (bits[i] != bits[j]).sum() <= 12:
                expected |= {(i, int(equal[0])), (j, int(equal[0]))}
    assert found == expected and 200 <= len(found) < 400


def test_each_damaged_record_gives_one_row(spark):
    def archive(contents):
        rows, offset = [], 0
        for text in contents:
            rows.append(("f.warc", offset, len(text), text))
            offset += len(text)
        return spark.createDataFrame(rows, "file string, offset long, bytes long, sha256 string")

    whole = [f"record {i}" + "." * (i % 7) + "-" * 40_000 for i in range(120)]
    hurt = whole[:]
    hurt[20], hurt[70] = "shortened", whole[70] + "lengthened"  # made-up damage
    hurt.insert(90, "added")
    del hurt[50]
    hurt += hurt[:1]  # a second copy of the first record
    found = {(r["left_sha256"], r["right_sha256"]) for r in fixity.find_damage(archive(whole), archive(hurt)).collect()}
    assert found == {(whole[20], "shortened"), (whole[70], hurt[69]), (None, "added"), (whole[50], None), (None, whole[0])}
    swapped = [whole[1], whole[0], *whole[2:]]
    assert fixity.find_damage(archive(whole), archive(swapped)).count() == 0


def test_hubs_are_split(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hub = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("a"), (F.col("id") * 2654435761 % 1_000_003).alias("b"))
        edges = components.saved(hub.repartition(8), "edges")
        joined = components._with_smallest(edges)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_number_signs_are_no_letters(spark):
    texts = ["some plain english words here", "quelques mots français ici", "½ ² 12 Ⅷ", "x²y"]
    docs = documents(spark, texts, lang=["en", "fr", "en", None])
    model = language.fit(docs.where("doc_id < 2"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.label_texts(docs, model).collect()}
    assert found[2] == ("und", 0.0) and found[3][0] in ("en", "fr")
    assert sorted(r["doc_id"] for r in language.keep_identified(docs, model).collect()) == [0, 1, 3]


def test_short_benchmark_items_match_in_a_row(spark):
    items = spark.createDataFrame([(1, "Quick brown fox"), (2, "fox"), (3, "..."), (4, "brown quick fox jumps")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, ["the quick, brown FOX jumps", "quick brown red fox", "nothing", "", None]), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0)]


def test_a_very_long_text_is_cut_quickly(spark):
    docs = documents(spark, ["word " * 800_000, "a few more words"])
    start = time.monotonic()
    assert mixing.mixed_texts(docs).agg(F.sum("words")).first()[0] == 800_004
    assert time.monotonic() - start < 30
