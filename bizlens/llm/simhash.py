"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.blocks import Forest, pair_cells, whole_groups
from bizlens.llm.components import connected_components
from bizlens.llm.storage import saved

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the shingles' hashes.

    A-Z count as a-z; words are separated by ASCII white space; a text of fewer
    words than a shingle has one shingle of all its words; no word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    span = min(shingle_words, len(words)) - 1
    text = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start, end = (end - length)[: len(words) - span], end[span:]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(start), 50_000):
        hashes = b"".join(
            [digest(text[a:b], seed) for a, b in zip(start[at : at + 50_000].tolist(), end[at : at + 50_000].tolist())]
        )
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(start)).tobytes(), "big", signed=True)


def row_key(id_col: str | Column = "doc_id", text_col: str | Column = "text") -> Column:
    """A hash of id and text, which tells rows apart where ids are null or repeated."""
    return F.xxhash64(id_col, text_col)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per document: its id as ``doc_id``, its ``row_key`` and its ``fingerprint`` as a long (null text: zero)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found, pa.int64())], ["doc_id", "row_key", "fingerprint"]
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"), row_key(id_col, text_col)
    ).mapInArrow(run, "doc_id long, row_key long, fingerprint long")


class BKTrees:
    """One BK-tree per group, all kept in flat arrays.

    A node's children are keyed by their Hamming distance to it. ``prints`` are
    the nodes' fingerprints, different within a group; ``group`` is ascending.
    """

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        self.groups, self.roots = np.unique(group, return_index=True)
        at = self.roots[np.searchsorted(self.groups, group)]
        rest = np.flatnonzero(at != np.arange(len(prints)))
        at = at[rest]
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(rest):
            edge = at * (BITS + 1) + np.bitwise_count(prints[rest] ^ prints[at])
            new, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(rest[first])
            at = rest[first][which]
            left = rest != at
            rest, at = rest[left], at[left]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, prints: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of the same group within ``radius`` bits, level by level.

        From a node at distance d only edges d - radius to d + radius are followed.
        """
        place = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        query = np.flatnonzero(self.groups[place] == group)
        node = self.roots[place[query]]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            edge = node * (BITS + 1)
            low = np.searchsorted(self.edges, edge + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, edge + np.minimum(distance + radius, BITS), "right") - low
            first = np.cumsum(count) - count
            node = self.children[np.repeat(low - first, count) + np.arange(count.sum())]
            query = np.repeat(query, count)


def _search_cells(radius: int, pairs_at_once: int = 1_000_000):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["shard", "cell_a", "cell_b"]):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            part, a, b = (table.column(c).to_numpy() for c in ("part", "cell_a", "cell_b"))
            member, asks = np.flatnonzero(part == a), np.flatnonzero(part == b)
            if not len(member) or not len(asks):
                continue
            trees, sets = BKTrees(prints[member], group[member]), Forest(len(prints))
            work = np.cumsum(np.bincount(group)[group[asks]]) // pairs_at_once
            for some in np.split(asks, np.flatnonzero(np.diff(work)) + 1):
                for query, node in trees.search(prints[some], group[some], radius):
                    sets.link(some[query], member[node])
            linked = np.flatnonzero(sets.root != np.arange(len(prints)))
            prints = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[sets.root[linked]])], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    shard_limit: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``row_key``, ``fingerprint`` (long),
    ``component``, the smallest fingerprint that is reachable, and
    ``component_id``, the smallest id that is. Equal fingerprints are
    one node, so copies cost nothing. Fingerprints are cut into ``max_bits`` + 1
    bands; two within reach agree in at least one band, so each band value is a
    shard whose BK-tree answers for its own members and no link is lost. A shard
    over ``shard_limit`` is split into several trees, each sent to the queries
    that need it. Null and empty texts have fingerprint zero and link like
    others; a null id never names a component; repeated ids keep their rows.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    bands = max(2, max_bits + 1)
    cuts = [round(i * BITS / bands) for i in range(bands + 1)]
    shards = F.array(
        *(
            F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("bits"))
            for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
        )
    )
    dealt = distinct.withColumn("shard", F.explode(shards)).withColumn(
        "shard", F.col("shard.bits") * bands + F.col("shard.band")
    )
    links = pair_cells(dealt, ["shard"], "fingerprint", shard_limit).mapInArrow(_search_cells(max_bits), "a long, b long")
    linked = connected_components(links)
    classes = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    classes = saved(classes, "classes")
    names = saved(classes.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")  # so a large group can be split
    classes = classes.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stand for their group: one row for each ``component`` of ``near_duplicates``.

    It is the one with the smallest id, then fingerprint; a row without an id
    stands for a group only if no row of it has one.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "row_key")
    key = "key"
    while any(c.startswith(key) for c in docs.columns):
        key += "_"
    copy = f"{key}copy"
    kept = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias(key))
    per_row = Window.partitionBy(key).orderBy(key)
    return (
        docs.withColumn(key, row_key(id_col, text_col))
        .join(kept, key, "left_semi")
        .withColumn(copy, F.row_number().over(per_row))
        .where(F.col(copy) == 1)
    ).select(*docs.columns)
