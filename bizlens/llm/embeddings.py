"""Near-duplicate embeddings: balanced binary codes, hash tables over the codes, exact cosines at the end.

Only the codes, a few dozen bytes each, go to every table. A vector follows to
those tables alone in which its code lies near another one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.blocks import Forest, pair_cells, whole_groups
from bizlens.llm.components import connected_components
from bizlens.llm.storage import saved


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, rotations: int, steps: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Iterative quantisation: the mean and several matrices whose signs give balanced codes.

    The sample is centred and turned to its principal axes. Each matrix starts
    as a random rotation; in turn, codes are the signs of the rotated sample and
    the rotation becomes the one that brings the sample closest to its codes.
    """
    mean = sample.mean(axis=0)
    axes = np.linalg.svd(np.atleast_2d(np.cov(sample - mean, rowvar=False)) + 1e-9 * np.eye(sample.shape[1]))[0]
    turned, rng = (sample - mean) @ axes, np.random.default_rng(seed)
    found = []
    for _ in range(rotations):
        rotation = np.linalg.qr(rng.standard_normal((len(axes), len(axes))))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
            rotation = (u @ v).T
        found.append(axes @ rotation)
    return mean, np.concatenate(found, axis=1)


def is_usable(vector: str | Column) -> Column:
    """Whether a vector has finite components, none null and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _learn_indexes(vectors: DataFrame, bits: int, sample_rows: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, the mean and matrix that give codes of ``bits`` bits."""
    hashed = vectors.select("vector", F.size("vector").alias("size"), F.xxhash64("vector").alias("hash"))
    indexes = {}
    for (size,) in sorted(hashed.select("size").distinct().collect()):
        own = hashed.where(F.col("size") == size)
        chosen = own.select("hash").distinct().orderBy("hash").limit(sample_rows)
        sample = own.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).orderBy("hash").toPandas()["vector"]
        if len(sample) < 2:
            indexes[size] = np.zeros(size), np.zeros((size, bits))
        else:
            mean, matrix = learn_rotations(unit(np.stack(sample)), -(-bits // size))
            indexes[size] = mean, matrix[:, :bits]
    return indexes


def _codes(indexes: dict[int, tuple[np.ndarray, np.ndarray]], tables: int, table_bits: int):
    """Adds ``node``, a hash of group and vector, and ``code``, the vector's key in every table in two bytes each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = 1 << np.arange(table_bits)
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            nodes, codes = np.empty(len(sizes), np.int64), np.empty((len(sizes), tables), "<u2")
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size) + 0.0
                groups = batch.column("group").to_numpy()[rows]
                nodes[rows] = [
                    int.from_bytes(blake2b(v.tobytes(), digest_size=8, key=g.tobytes()).digest(), "little", signed=True)
                    for v, g in zip(vectors, groups)
                ]
                mean, matrix = indexes[size]
                bits = (unit(vectors) - mean) @ matrix > 0
                codes[rows] = (bits.reshape(len(rows), tables, table_bits) * power).sum(axis=2)
            added = [pa.array(nodes), pa.array([code.tobytes() for code in codes], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "node", "code"])

    return run


BUCKET = ["group", "table", "key"]


def _keys(table: pa.Table) -> np.ndarray:
    """The keys of each row in all tables, read from its code."""
    return np.frombuffer(b"".join(table.column("code").to_pylist()), "<u2").reshape(len(table), -1)


def _first_meetings(
    table: pa.Table, group: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray], tile: int = 1024
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a bucket that are ``near`` and share no bucket of an earlier table."""
    keys, sizes = _keys(table), np.bincount(group)
    number, part, a, b = (table.column(c).to_numpy() for c in ("table", "part", "cell_a", "cell_b"))
    ends = np.cumsum(sizes)
    for g in np.flatnonzero(sizes > 1):
        rows = np.arange(ends[g] - sizes[g], ends[g])
        left, right, same = rows[part[rows] == a[rows[0]]], rows[part[rows] == b[rows[0]]], a[rows[0]] == b[rows[0]]
        earlier = number[rows[0]]
        for at in range(0, len(left), tile):
            some = left[at : at + tile]
            i, j = np.nonzero(near(some, right))
            i, j = some[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            new = ~(keys[i, :earlier] == keys[j, :earlier]).any(axis=1)
            yield i[new], j[new]


def _near_codes(max_bits: int):
    """The tables in which a row's code first meets another one within ``max_bits`` differing bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [*BUCKET, "cell_a", "cell_b"], 20_000):
            bits = np.unpackbits(_keys(table).view(np.uint8), axis=1).astype(np.float32)
            ones, found = bits.sum(axis=1), np.zeros(len(table), bool)
            near = lambda i, j: ones[i, None] + ones[j] - 2 * (bits[i] @ bits[j].T) <= max_bits
            for i, j in _first_meetings(table, group, near):
                found[i] = found[j] = True
            yield pa.RecordBatch.from_arrays([table.column(c).combine_chunks().filter(pa.array(found)) for c in ("node", "table")], ["node", "table"])

    return run


def _compare(min_cosine: float):
    """Links by the exact cosine: ``a``, its number of ``links`` in one table and ``b``, a vector in its group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [*BUCKET, "cell_a", "cell_b"], 20_000):
            n = len(table)
            nodes, copies, sizes = (table.column(c).to_numpy() for c in ("node", "copies", "size"))
            column = table.column("vector").combine_chunks()
            vectors, place = {}, np.empty(n, np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors[size] = unit(column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size))
                place[rows] = np.arange(len(rows))
            links, sets = np.zeros(n, np.int64), Forest(n)

            def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                own = vectors[sizes[i[0]]]
                return own[place[i]] @ own[place[j]].T >= min_cosine

            for i, j in _first_meetings(table, group, near):
                links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
                sets.link(i, j)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[sets.root[found]])], ["a", "links", "b"]
            )

    return run


def _with_key(dealt: DataFrame) -> DataFrame:
    """Adds ``key``, the two bytes of the code that belong to the row's table."""
    return dealt.withColumn("key", F.substring("code", F.col("table") * 2 + 1, F.lit(2)))


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    tables: int = 18,
    table_bits: int = 14,
    sample_rows: int = 20_000,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether that
    is the row's own). Vectors with a null label, and vectors that are null, zero
    or hold a null or non-finite component, link with nothing. Equal vectors are
    compared once and counted as often as they occur. Vectors of different
    lengths don't link; each length has a rotation of its own. Rows without an id
    link like others but name no component.

    A rotation is learned from at most ``sample_rows`` distinct vectors, drawn by a
    hash, and every vector's code is held in ``tables`` tables keyed by ``table_bits``
    bits (16 at most) each. Codes meet where a key is equal. Where they differ in no
    more than twice the share of bits expected at ``min_cosine``, the original
    vectors are fetched and their cosine decides, so no link is false; a pair at the
    threshold is found with a chance of about 0.95, closer pairs almost surely.
    Buckets over ``bucket_limit`` rows are compared in blocks, so none is cut short.
    """
    vectors = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    usable = is_usable("vector") & F.col("label").isNotNull()
    alone = vectors.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    grouped = vectors.where(usable).select("vec_id", "vector", F.xxhash64("label", F.size("vector")).alias("group"))
    indexes = _learn_indexes(grouped, tables * table_bits, sample_rows)
    kind = vectors.schema["vector"].dataType.simpleString()
    coded = grouped.mapInArrow(_codes(indexes, tables, table_bits), f"vec_id long, vector {kind}, group long, node long, code binary")
    rows = saved(coded.drop("vector"), "codes")
    distinct = saved(
        rows.groupBy("node").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("group").alias("group"), F.min("code").alias("code")
        ),
        "distinct",
    )

    max_bits = math.ceil(2 * math.acos(min_cosine) / math.pi * tables * table_bits)
    dealt = distinct.select("node", "group", "code", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))
    near = pair_cells(_with_key(dealt), BUCKET, "node", bucket_limit).mapInArrow(
        _near_codes(max_bits), "node long, table int"
    )
    meeting = saved(distinct.join(near.groupBy("node").agg(F.collect_set("table").alias("tables")), "node"), "meeting")
    fetched = (
        coded.select("node", "vec_id", "vector")
        .join(meeting, (coded.node == meeting.node) & coded.vec_id.eqNullSafe(meeting.first_id))
        .select(meeting.node, "group", "code", "copies", "tables", "vector", F.size("vector").alias("size"))
        .dropDuplicates(["node"])
    )
    dealt = _with_key(saved(fetched, "fetched").withColumn("table", F.explode("tables")).drop("tables"))
    links = pair_cells(dealt, BUCKET, "node", bucket_limit).mapInArrow(_compare(min_cosine), "a long, links long, b long")
    links = saved(links, "links")

    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = saved(
        distinct.join(counted, "node", "left")
        .join(connected_components(links.select("a", "b")), "node", "left")
        .select(
            "node",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        ),
        "classes",
    )
    smallest = saved(classes.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    named = saved(classes.join(smallest, "component").select("node", "n_links", "component_id"), "named")
    linked = rows.join(named, "node").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
    return linked.unionByName(alone)
