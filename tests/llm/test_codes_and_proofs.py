"""Vector codes, text fingerprints and manifests against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import manifest, minhash, queries, vector_codes
from bizlens.llm.order import numbered
from tests.llm.odd import documents, odd_documents, with_clashes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple[int, list[float]]], parts: int = 8) -> tuple[dict[int, tuple[str, int]], str]:
    """Codes and errors by comparing every part with every entry, and all entries as text."""
    rows = sorted(rows)
    scaled = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 4096).astype(np.int64)
    cuts = [i * scaled.shape[1] // parts for i in range(parts + 1)]
    codes, error, text = [""] * len(rows), [0] * len(rows), []
    for a, b in zip(cuts, cuts[1:]):
        points = [tuple(map(int, v[a:b])) for v in scaled]
        entries = points[:16]
        far = lambda p, e: sum((x - y) ** 2 for x, y in zip(p, e))
        nearest = lambda p: min(range(len(entries)), key=lambda i: far(p, entries[i]))
        for _ in range(6):
            own = [nearest(p) for p in points]
            for i in range(len(entries)):
                if members := [p for p, o in zip(points, own) if o == i]:
                    entries[i] = tuple(sum(x) // len(members) for x in zip(*members))
        for i, p in enumerate(points):
            codes[i] += f"{nearest(p):02x}"
            error[i] += far(p, entries[nearest(p)])
        text += [str(x) for e in entries for x in e]
    return {i: (c, e) for (i, _), c, e in zip(rows, codes, error)}, ",".join(text)


def test_vector_codes_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 16))
    long = [(i, (centres[i % 9] + rng.normal(scale=0.2, size=16)).round(2).tolist()) for i in range(600)]
    long += [(1000 + i, long[i % 7][1]) for i in range(60)] + [(2000 + i, [0.0] * 16) for i in range(3)]
    short = [(5000 + i, rng.normal(size=11).tolist()) for i in range(40)]
    odd = [(7000, None, 1), (7001, [0.5] * 15 + [None], 1), (7002, [float("nan")] * 16, 1), (7003, [float("inf")] * 16, None)]
    rows = [(i, v, None if i % 5 == 0 else i % 2) for i, v in long + short] + odd
    table = with_clashes(spark.createDataFrame(rows, VECTORS)).repartition(3)
    found = vector_codes.compress(table, rows_per_tree=150).collect()
    assert len(found) == len(long + short)
    for group in (long, short):
        expected, text = plain_codes(group)
        ids = {i for i, _ in group}
        assert {r["vec_id"]: (r["code"], r["error"]) for r in found if r["vec_id"] in ids} == expected
        assert {r["codebooks"] for r in found if r["vec_id"] in ids} == {text}


def test_vector_codes_of_odd_tables(spark, tmp_path):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_codes.compress(empty).count() == 0
    rows = [(1, [], None), (None, [0.5, 1.0], None), (3, [0.5, 1.0], 1), (3, [0.5, 1.0], 1), (4, [2.0, 1.0], None)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.vector_compression(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"] or 0, r["error"], r["label_error"]) for r in found) == [(0, 0, 0), (1, 0, 0), (3, 0, 0), (3, 0, 0), (4, 0, 0)]
    with pytest.raises(Exception, match="normalise the vectors"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30] * 8, 1)], VECTORS))


def test_balls_hold_their_points():
    points = np.random.default_rng(5).integers(-99, 99, (700, 3))
    tree = vector_codes.BallTree.grow(points)
    assert np.array_equal(points[tree.order], tree.points)
    assert (tree.first[0], tree.last[0]) == (0, 700) and len(tree.first) > 30
    for a, b, pivot, reach, total, child in zip(tree.first, tree.last, tree.pivot, tree.reach, tree.total, tree.child):
        inside = tree.points[a:b]
        assert np.array_equal(inside.sum(0), total) and np.square(inside - pivot).sum(1).max() == reach
        if child[0] >= 0:
            assert sorted([*range(tree.first[child[0]], tree.last[child[0]]), *range(tree.first[child[1]], tree.last[child[1]])]) == list(range(a, b))


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_fingerprints_estimate_common_shingles(spark):
    rng = random.Random(2)
    pairs = []
    for size in (1, 3, 8, 30, 200, 1500):
        for share in (0.0, 0.05, 0.3, 1.0):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            other = words[:]
            for i in range(int(size * (1 - share)), size):
                other[i] = f"v{rng.randrange(10**6)}"
            pairs.append((" ".join(words), "  ".join(other).upper()))
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": minhash.fingerprint("a"), "y": minhash.fingerprint("b")})
    for r in df.withColumn("near", minhash.likeness("x", "y")).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        assert len(r["x"]) == 256
        assert abs(r["near"] - len(a & b) / len(a | b)) < 0.13  # four standard deviations at most
        if a == b:
            assert r["x"] == r["y"]


def test_fingerprints_of_odd_documents(spark):
    docs = odd_documents(spark).withColumn("print", minhash.fingerprint("text"))
    found = docs.select("doc_id", "print").collect()
    by_id = {r["doc_id"]: r["print"] for r in found}
    assert len(found) == docs.count() and by_id[1] == by_id[2] == by_id[3] != by_id[4]
    assert docs.crossJoin(docs.select(F.col("print").alias("other"))).where(minhash.likeness("print", "other") > 1).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree with runs of three, and every leaf's siblings."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, p in zip(proofs, at):
            run = p // 3 * 3
            proof.append(("".join(nodes[run:p]), "".join(nodes[p + 1 : run + 3])))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in at]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    names = [None] * 4 + ["é"] * 10 + ["b"] + ["a"] * 81 + ["", "a b", "a b"]
    docs = documents(spark, [f"text {i}\n" * (i % 4) for i in range(len(names))], source=names).orderBy(F.rand(1))
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r["doc_id"]: sha(*(part(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))) for r in rows}
    groups = [[r["doc_id"] for r in rows if r["source"] == s] for s in sorted(set(names), key=lambda s: (s is not None, (s or "").encode()))]
    subs = [plain_tree([leaf[i] for i in ids]) for ids in groups]
    root, upper = plain_tree([s[0] for s in subs])
    expected = {
        i: (leaf[i], sub, root, low + up) for ids, (sub, proofs), up in zip(groups, subs, upper) for i, low in zip(ids, proofs)
    }
    found = manifest.with_proofs(docs, carry={"changed": manifest.row_digest("doc_id")}).withColumns(
        {"own": manifest.folded("leaf"), "other": manifest.folded("changed")}
    )
    for r in found.collect():
        assert (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) == expected[r["doc_id"]]
        assert r["own"] == root != r["other"]


def test_manifest_of_odd_tables(spark):
    docs = odd_documents(spark)
    found = manifest.with_proofs(docs).withColumn("fits", manifest.folded("leaf") == F.col("root")).collect()
    assert len(found) == docs.count() and all(r["fits"] for r in found) and len({r["root"] for r in found}) == 1
    assert manifest.with_proofs(docs.limit(0)).count() == 0
    lone = manifest.with_proofs(docs.where("doc_id = 1")).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["proof"] == []


def test_rows_are_numbered_within_groups(spark):
    rows = [("a" if i % 3 else "b", i * 7 % 1000) for i in range(1000)]
    found = numbered(spark.createDataFrame(rows, "name string, value int").repartition(5), "name", ["value"]).collect()
    for name in "ab":
        values = sorted(v for n, v in rows if n == name)
        assert {r["value"]: r["position"] for r in found if r["name"] == name} == {v: i for i, v in enumerate(values)}
