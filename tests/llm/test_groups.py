"""Operators that compare rows with each other, against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bizlens.llm import components, decontamination, embeddings, fixity, mixing, simhash, urls
from tests.llm.odd import documents, odd_documents, with_clashes


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    """Component of every id by searching from each smallest id."""
    found: dict[int, int] = {}
    for first in sorted(ids):
        todo = [first] if first not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = first
                todo += [other for other in ids if other not in found and linked(at, other)]
    return found


def test_connected_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(1000 + i, 1001 + i) for i in range(70)] + [(5000, 5001 + i) for i in range(300)] + [(None, 3), (3, 3)]
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = smallest_reachable(list(near), lambda a, b: b in near[a])
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n != c}


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_limit", [4096, 3])
def test_simhash_groups(spark, shard_limit):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeÉ", k=3))
    texts: list[str | None] = []
    for _ in range(12):
        base = [word() for _ in range(400)]
        for _ in range(rng.randint(1, 12)):
            base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += [texts[0].upper().replace("É", "É"), texts[3], None, "", "one", "One", "  a\x1cb"]
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = smallest_reachable(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert 12 < len(set(expected.values())) < len(texts) - 20
    found = simhash.near_duplicates(documents(spark, texts), shard_limit=shard_limit).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_bk_trees_find_all_within_the_radius():
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (300, 4), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 6, 300)] ^ flips)
    rng.shuffle(prints)
    group = np.sort(rng.integers(0, 3, len(prints)))
    pairs = simhash.BKTrees(prints, group).search(prints, group, 5)
    found = {(int(q), int(n)) for query, node in pairs for q, n in zip(query, node)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 5
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(near & (group[:, None] == group[None, :])))}


@pytest.mark.parametrize("bucket_limit", [4096, 5])
def test_embedding_links(spark, bucket_limit):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(15, 32))
    rows = []
    for i in range(260):
        vector = centres[i % 15] + rng.normal(size=32) * rng.choice([0.02, 0.2])
        rows.append((i, [float(x) for x in vector.astype(np.float32)], int(i % 2)))
    rows += [(300 + i, rows[0][1], 0) for i in range(9)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    rows += [(400, None, 0), (401, [0.0] * 32, 0), (402, [float("nan")] * 32, 0), (403, [None] * 32, 0), (404, rows[0][1], None), (405, [1.0], 0)]
    frame = with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(frame, bucket_limit=bucket_limit).collect()}
    linked = lambda a, b: a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    links = {a: sum(linked(a, b) for b in unit) for a in unit}
    assert all(found[a]["n_links"] <= n for a, n in links.items())
    assert sum(found[a]["n_links"] for a in links) >= 0.97 * sum(links.values()) > 1000
    expected = smallest_reachable(list(unit), linked)
    assert sum(found[a]["component_id"] == c for a, c in expected.items()) >= 0.97 * len(expected)
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(400, 406))


def test_leaks_in_any_order_of_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi"
    words = item.split()
    texts = [
        f"before {item.upper()}! after",
        " ".join(["x", *words[8:], "between", *words[:8], "y"]),
        " ".join([*words[:7], "gap", *words[:7]]),
        " ".join(words[::-1]),
        "alpha beta gamma delta " * 50,
        None,
    ]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (10, "a b a b a b a b a b")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark, letters_per_pass=40).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(0, 7, 1.0), (1, 7, 1.0)}


def plain_tiles(item: list[str], text: list[str], least: int) -> int:
    """Greedy string tiling by looking at all places again for each tile."""
    a, b = [False] * len(item), [False] * len(text)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and not a[i + k] and not b[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        if best[0] < least:
            return sum(a)
        for k in range(best[0]):
            a[k - best[1]] = b[k - best[2]] = True


def test_tiling_equals_plain_search():
    rng = random.Random(11)
    for _ in range(150):
        item, text = ([rng.choice("abc") for _ in range(n)] for n in (14, 40))
        found = dict((i, covered) for i, covered, _ in decontamination.Items([(1, " ".join(item))], 3).coverage(" ".join(text)))
        assert found.get(1, 0) == plain_tiles(item, text, 3)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.example.net", "/en/x", "block"), ("example.net", "/en/old", "block"), (None, "/", "block")]
    hosts = ["net", "example.net", "A.Example.NET", "b.a.example.net", "myexample.net", "example.com", "x.org", "org.x", "net.", "é.net", "u@h.net:80", ""]
    paths = ["", "/", "/en/", "/en/x/1", "/en/older", "/de/1", "/fr/1?q=/en/", "#/en/", "/EN/", "?a=http://x.net/"]
    found_urls = [f"{s}://{h}{p}" for s in ("http", "https") for h in hosts for p in paths] + [None, "", "example.net/en/", "//net/"]
    found_urls += ["http://hot.net/"] * 300
    pages = spark.createDataFrame(list(enumerate(found_urls)), "page_id long, url string")
    stated = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = urls.judge_urls(with_clashes(pages), stated).collect()
    assert len(found) == len(found_urls)
    for r in found:
        _, mark, rest = (found_urls[r["page_id"]] or "").partition("://")
        place = rest.partition("#")[0].partition("?")[0] if mark else ""
        host, slash, path = place.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(h), len(p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, slash + path, best[2], best[3]), found_urls[r["page_id"]]


def mix_of(spark):
    rng = random.Random(13)
    texts = [" ".join(f"w{i}x{k}" for k in range(rng.choice([0, 3, 40, 700]))) for i in range(160)] + [None]
    sources = [rng.choice(["big", "big", "big", "mid", "small"]) if i % 50 else None for i in range(161)]
    return texts, sources, documents(spark, texts, source=sources)


def test_mix_meets_its_targets(spark):
    texts, sources, docs = mix_of(spark)
    weights = mixing.cycled_weights(docs, [1.0, 2.0, 9.0])
    assert weights == {"big": 1.0, "mid": 2.0, "small": 9.0, None: 1.0}
    options = {"block_words": 64, "slots_per_shard": 16}
    found = mixing.taken_words(docs, weights, **options).collect()
    assert sorted(found) == sorted(mixing.taken_words(docs.repartition(5), weights, **options).collect())
    assert len(found) == len(texts)
    total = sum(len((t or "").split()) for t in texts)
    for name in {*sources}:
        own = [r for r in found if sources[r["doc_id"]] == name]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] <= 3 * r["size"] for r in found)
    assert abs(sum(r["taken"] for r in found) - total) <= 4


def test_mixed_texts_hold_what_is_taken(spark):
    texts, _, docs = mix_of(spark)
    weights = {"big": 1.0, "mid": 2.0, "small": 9.0, None: 1.0}
    options = {"block_words": 64, "slots_per_shard": 16}
    taken = {r["doc_id"]: r["taken"] for r in mixing.taken_words(docs, weights, **options).collect() if r["taken"]}
    blocks = mixing.mixed_texts(docs, weights, **options).collect()
    seen: dict[int, int] = {}
    for b in blocks:
        words = b["text"].split()
        assert len(words) == b["words"] <= 64
        assert {int(w[1:].split("x")[0]) for w in words} == set(b["doc_ids"])
        for w in words:
            doc = int(w[1:].split("x")[0])
            seen[doc] = seen.get(doc, 0) + 1
    assert seen == taken
    assert len({(b["shard"], b["slot"]) for b in blocks}) == len(blocks)


def test_targets_fill_sources_evenly_up_to_their_limit():
    """Targets are weight x level or the limit, whichever is less; the level is found by halving intervals."""
    rng = random.Random(3)
    for _ in range(200):
        sizes = {f"s{i}": rng.choice([0, 1, 9, 500, 40_000]) for i in range(rng.randint(1, 7))}
        weights = {s: rng.choice([1.0, 2.0, 5.0]) for s in sizes}
        low, high = 0.0, 1e7
        for _ in range(200):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(weights[s] * level, 3 * n) for s, n in sizes.items()) < sum(sizes.values()) else (low, level)
        plain = {s: min(weights[s] * high, 3.0 * n) for s, n in sizes.items()}
        assert mixing.targets(sizes, weights, 3) == pytest.approx(plain, abs=1e-3)


def test_documents_without_ids_are_spread_and_keep_their_order(spark):
    rows = [(None if i % 3 else 7, f"w{i} a b c d", "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"block_words": 64, "slots_per_shard": 8}
    first, again = (sorted(r["text"] for r in mixing.mixed_texts(d, **options).collect()) for d in (docs, docs.repartition(7, "text")))
    assert first == again
    assert {w for text in first for w in text.split() if w[0] == "w"} == {f"w{i}" for i in range(400)}
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.row_key().alias("key"))
    chunks = mixing.Mix(sized, **options).starts
    assert chunks.count() == 400 // mixing.DOCS_PER_CHUNK


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 5))) == list(index)


def archive(spark, scratch, name, change=None):
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://x.example/"), "id").alias("url"), F.repeat(F.lit("line\r\n\r\n"), (F.col("id") % 40).cast("int")).alias("html")
    )
    records = fixity.warc_records(pages).withColumn("part", F.floor(F.col("page_id") / 100)).coalesce(1).sortWithinPartitions("part", "page_id")
    if change is not None:
        records = records.withColumn("record", F.when(F.col("page_id").isin(change), F.translate("record", "x", "y")).otherwise(F.col("record")))
    path = f"{scratch}/{name}"
    fixity.write_warc(records, path, ["part"], "gzip" if name == "hurt" else "none")
    return fixity.read_warc(spark, path).withColumn("file", F.regexp_extract("file", "part=[0-9]+", 0)), path


def test_damage_is_found_at_its_offset(spark, scratch):
    whole, path = archive(spark, scratch, "whole")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split, _ = archive(spark, scratch, "split")
        assert split.count() == 500 and fixity.find_damage(whole, split).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    hurt, _ = archive(spark, scratch, "hurt", [7, 250])
    found = fixity.find_damage(whole, hurt).collect()
    assert sorted(r["file"] for r in found) == ["part=0", "part=2"]
    content = {f"part={k}": b"".join(r[0] for r in spark.read.format("binaryFile").load(f"{path}/part={k}").select("content").collect()) for k in (0, 2)}
    for r in found:
        assert content[r["file"]][r["offset"] :].startswith(b"WARC/1.0\r\n" if r["offset"] == 0 else b"WARC/1.0")
    lost = fixity.find_damage(whole, whole.where("file != 'part=3'")).collect()
    assert len(lost) == 100 and all(r["right_sha256"] is None for r in lost)
    assert fixity.find_damage(whole.limit(0), whole.limit(0)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows(spark, empty):
    docs = odd_documents(spark)
    docs = docs.limit(0) if empty else docs
    size = 0 if empty else docs.count()
    groups = simhash.near_duplicates(docs)
    assert groups.count() == size
    kept = simhash.keep_first(docs, groups)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == ([] if empty else [1, 4, 5, 6, None])
    assert mixing.taken_words(docs).count() == size
    assert mixing.mixed_texts(docs).where("words > 0").count() == (0 if empty else mixing.mixed_texts(docs).count())
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} >= (set() if empty else {(4, 4), (5, 5), (None, None)})
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicates(vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
