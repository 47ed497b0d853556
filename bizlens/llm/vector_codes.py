"""Vectors compressed to one small number per part: codebooks learned over metric trees.

Each vector is cut into parts, and each part is replaced by the nearest entry of
its position's codebook. Entries are means of the parts that are nearest to
them, so a round of learning needs only sums and counts. Those are kept in
balls: a ball that lies wholly nearest to one entry counts at once, however many
parts it holds. All arithmetic is on integers and exact.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import saved


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``points`` to every row of ``others``."""
    return np.square(points[:, None, :] - others[None, :, :]).sum(axis=2)


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point, for up to ``count`` anchors.

    The first anchor owns all points. In turn, the point farthest from its anchor
    becomes a new one and takes the points that are nearer to it; points within
    half the distance between their anchor and the new one can't be, and aren't
    looked at.
    """
    owner, near = np.zeros(len(points), np.int64), np.square(points - points[0]).sum(axis=1)
    chosen = [0]
    while len(chosen) < count and near.max() > 0:
        new = int(near.argmax())
        apart = np.square(points[chosen] - points[new]).sum(axis=1)
        asked = np.flatnonzero(4 * near > apart[owner])
        distance = np.square(points[asked] - points[new]).sum(axis=1)
        moved = distance < near[asked]
        owner[asked[moved]], near[asked[moved]] = len(chosen), distance[moved]
        chosen.append(new)
    return owner


@dataclass
class BallTree:
    """Balls over ``points``, all in flat arrays; node 0 holds all points.

    A node's points are ``points[first:last]``; ``pivot`` is near their middle,
    ``reach`` the largest squared distance from it, ``total`` their sum. Leaves
    have ``child`` -1. ``order`` tells where each point came from.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    pivot: np.ndarray
    reach: np.ndarray
    total: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_points: int = 32) -> BallTree:
        """Built from the middle out: anchors first, merged upwards in pairs, and split further below."""
        nodes: list[tuple[np.ndarray, int, int]] = []

        def add(rows: np.ndarray, left: int = -1, right: int = -1) -> int:
            nodes.append((rows, left, right))
            return len(nodes) - 1

        def split(rows: np.ndarray) -> int:
            owner = anchors(points[rows], isqrt(len(rows))) if len(rows) > leaf_points else np.zeros(len(rows), np.int64)
            groups = np.split(rows[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
            if len(groups) == 1:
                return add(rows)
            balls = [split(group) for group in groups]
            middle = np.array([points[g].mean(axis=0) for g in groups])
            radius = np.array([np.sqrt(np.square(points[g] - m).sum(axis=1).max()) for g, m in zip(groups, middle)])
            size = np.array([len(g) for g in groups], float)
            span = np.sqrt(squared_distances(middle, middle)) + radius[:, None] + radius[None, :]
            np.fill_diagonal(span, np.inf)
            for _ in range(len(balls) - 1):  # the two whose common ball is smallest
                a, b = np.unravel_index(span.argmin(), span.shape)
                balls[a] = add(np.concatenate([nodes[balls[a]][0], nodes[balls[b]][0]]), balls[a], balls[b])
                radius[a] = span[a, b] / 2
                middle[a] = (size[a] * middle[a] + size[b] * middle[b]) / (size[a] + size[b])
                size[a] += size[b]
                span[b, :] = span[:, b] = np.inf
                alive = np.isfinite(span[a])
                span[a, alive] = span[alive, a] = np.sqrt(np.square(middle[alive] - middle[a]).sum(axis=1)) + radius[alive] + radius[a]
            return balls[a]

        root = split(np.arange(len(points)))
        child = np.array([(left, right) for _, left, right in nodes])
        count = np.array([len(rows) for rows, _, _ in nodes])
        first, levels = np.zeros(len(nodes), np.int64), np.array([root])
        while len(levels):
            inner = levels[child[levels, 0] >= 0]
            left, right = child[inner].T
            first[left], first[right] = first[inner], first[inner] + count[left]
            levels = np.concatenate([left, right])
        order = nodes[root][0]
        last, points = first + count, points[order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
        total = sums[last] - sums[first]
        pivot = total // count[:, None]
        reach = np.array([np.square(points[a:b] - p).sum(axis=1).max() for a, b, p in zip(first, last, pivot)])
        place = np.argsort(np.arange(len(nodes)) != root, kind="stable")  # the root first
        moved = np.argsort(place)
        child = np.where(child < 0, -1, moved[child])
        return cls(points, order, *(x[place] for x in (first, last, child, pivot, reach, total)))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of all points: (balls, their entry, single points, their entry).

        Each ball inherits the entries that its parent left over and drops those
        that are farther than its nearest one for all of its points. Of equally near
        entries, a point takes the first.
        """
        between = np.sqrt(squared_distances(entries, entries))
        node, live = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        balls, ball_entry, single, single_entry = ([np.empty(0, np.int64)] for _ in range(4))
        while len(node):
            distance = np.where(live, squared_distances(self.pivot[node], entries), np.iinfo(np.int64).max)
            best = distance.argmin(axis=1)
            behind = distance - distance.min(axis=1, keepdims=True)
            live = live & ~(behind > 2 * np.sqrt(self.reach[node])[:, None] * between[best] * (1 + 1e-9))
            owned = live.sum(axis=1) == 1
            balls.append(node[owned])
            ball_entry.append(best[owned])
            leaf = ~owned & (self.child[node, 0] < 0)
            size = (self.last - self.first)[node[leaf]]
            rows = np.arange(size.sum()) + np.repeat(self.first[node[leaf]] - np.cumsum(size) + size, size)
            exact = np.where(np.repeat(live[leaf], size, axis=0), squared_distances(self.points[rows], entries), np.iinfo(np.int64).max)
            single.append(rows)
            single_entry.append(exact.argmin(axis=1))
            inner = ~owned & ~leaf
            node, live = self.child[node[inner]].ravel(), np.repeat(live[inner], 2, axis=0)
        return tuple(map(np.concatenate, (balls, ball_entry, single, single_entry)))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the number and the sum of the points nearest to it."""
        balls, ball_entry, single, single_entry = self.nearest(entries)
        found = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        np.add.at(found, ball_entry, np.column_stack([(self.last - self.first)[balls], self.total[balls]]))
        np.add.at(found, single_entry, np.column_stack([np.ones(len(single), np.int64), self.points[single]]))
        return found

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every point and the squared distance to it, in the points' original order."""
        balls, ball_entry, single, single_entry = self.nearest(entries)
        sorted_code = np.empty(len(self.points), np.int64)
        sorted_code[single] = single_entry
        for ball, entry in zip(balls, ball_entry):
            sorted_code[self.first[ball] : self.last[ball]] = entry
        code, error = np.empty_like(sorted_code), np.empty_like(sorted_code)
        code[self.order] = sorted_code
        error[self.order] = np.square(self.points - entries[sorted_code]).sum(axis=1)
        return code, error


def is_finite(vector: str | Column) -> Column:
    """Whether a vector is not null and holds no null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; fails where squared distances would not fit 64 bits."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    limit = 2.0**30 / max(1, vectors.shape[1]) ** 0.5
    if scaled.size and np.abs(scaled).max() >= limit:
        raise ValueError(f"components must stay below {limit / scale:.0f} in size to be compared exactly; normalise the vectors")
    return scaled.astype(np.int64)


def _unpack(trees: bytes) -> list[BallTree]:
    return [BallTree(**arrays) for arrays in pickle.loads(trees)]


def _plant(cuts: list[int], scale: int, rows_per_tree: int):
    """One row per chunk of vectors, with the trees over each of its parts."""

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = to_integers(table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1), scale)
        trees = pickle.dumps([vars(BallTree.grow(vectors[:, a:b])) for a, b in zip(cuts, cuts[1:])])
        whole = pa.array([0, len(table)], pa.int32())
        lists = [pa.ListArray.from_arrays(whole, table.column(c).combine_chunks()) for c in ("vec_id", "label")]
        return pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.binary())], ["vec_id", "label", "trees"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_tree):
                piece = batch.slice(at, rows_per_tree)
                if count + len(piece) > rows_per_tree:
                    yield chunk(held)
                    held, count = [], 0
                held.append(piece)
                count += len(piece)
        if count:
            yield chunk(held)

    return run


def _learn(trees: DataFrame, books: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Codebooks after ``rounds`` rounds; each entry becomes the rounded-down mean of the parts nearest to it.

    The driver gets one number per component of the codebooks and round.
    """
    for _ in range(rounds):

        def count(batches: Iterable[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            found = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
            for batch in batches:
                for packed in batch.column(0):
                    for total, tree, book in zip(found, _unpack(packed.as_py()), books):
                        total += tree.totals(book)
            flat = np.concatenate([f.ravel() for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

        rows = trees.select("trees").mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        flat, at, new = np.zeros(len(rows), np.int64), 0, []
        flat[[r[0] for r in rows]] = [r[1] for r in rows]
        for book in books:
            total = flat[at : at + len(book) * (1 + book.shape[1])].reshape(len(book), -1)
            at += total.size
            new.append(np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), book))
        books = new
    return books


def _encode(books: list[np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = [tree.codes(book) for tree, book in zip(_unpack(batch.column("trees")[i].as_py()), books)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                error = sum(error for _, error in found)
                ids, labels = (batch.column(c)[i].values for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return run


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    rows_per_tree: int = 4096,
) -> DataFrame:
    """A short code for every vector, from codebooks learned over all of them.

    Components become ``floor(scale * x)``, and vectors are cut into ``parts``
    consecutive parts, as equal as possible. A part's codebook starts with the
    vectors of the ``entries`` (at most 256) smallest ids and is learned in ``rounds`` rounds.

    Returns ``vec_id``, ``label``, ``code`` (two hex digits a part), ``error`` (the squared
    distance between a vector and its entries) and ``codebooks`` (all entries as text:
    by part, entry and component). Vectors that are null or hold a
    null or non-finite component are left out. Vectors of another length get
    codebooks of their own, with one set of jobs for each length. Null ids come
    first; vectors with equal ids are ordered by their components.
    """
    rows = vectors.where(is_finite(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    )
    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    result = None
    for (length,) in sorted(rows.select(F.size("vector")).distinct().collect()):
        alike = rows.where(F.size("vector") == length)
        cuts = [i * length // parts for i in range(parts + 1)]
        first = [r["vector"] for r in alike.orderBy("vec_id", "vector").limit(entries).collect()]
        start = to_integers(np.array(first).reshape(len(first), length), scale)
        trees = saved(alike.mapInArrow(_plant(cuts, scale, rows_per_tree), f"vec_id array<long>, label array<{label}>, trees binary"), "trees")
        books = _learn(trees, [start[:, a:b] for a, b in zip(cuts, cuts[1:])], rounds)
        text = ",".join(str(x) for book in books for x in book.ravel().tolist())
        coded = trees.mapInArrow(_encode(books), schema).withColumn("codebooks", F.lit(text))
        result = coded if result is None else result.unionByName(coded)
    return vectors.sparkSession.createDataFrame([], f"{schema}, codebooks string") if result is None else result
