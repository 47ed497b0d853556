"""Benchmark passages that leaked into a corpus, found by greedy string tiling."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BASE = np.uint64(0x100000001B3)


def words_of(text: str) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORD.findall(text.lower())


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64) of all windows of ``width`` codes."""
    if len(codes) < width:
        return np.empty(0, np.uint64)
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        total = total * BASE + codes[i : i + len(total)]
    return total


def common_run(item: np.ndarray, i: int, text: np.ndarray, j: int) -> int:
    """How many words are equal from item[i] and text[j] on."""
    size, step, most = 0, 64, min(len(item) - i, len(text) - j)
    while size < most:
        end = min(size + step, most)
        differ = np.flatnonzero(item[i + size : i + end] != text[j + size : j + end])
        if len(differ):
            return size + int(differ[0])
        size, step = end, 4 * step
    return most


def tile(item: np.ndarray, text: np.ndarray, starts: Iterable[tuple[int, int]], min_words: int) -> int:
    """Words of ``item`` covered by greedy tiles: the longest common runs first, none overlapping.

    ``starts`` are the places (in item, in text) where common runs of at least
    ``min_words`` words begin. The longest run is marked; what is left of a run
    that touches marked words goes back in line while it has ``min_words``.
    """
    runs = [(-common_run(item, i, text, j), i, j) for i, j in starts]
    heapq.heapify(runs)
    in_item, in_text, covered = np.zeros(len(item), bool), np.zeros(len(text), bool), 0
    while runs and covered < len(item):
        size, i, j = heapq.heappop(runs)
        taken = in_item[i : i - size] | in_text[j : j - size]
        if not taken.any():
            in_item[i : i - size] = in_text[j : j - size] = True
            covered -= size
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= min_words:
                heapq.heappush(runs, (a - b, i + a, j + a))
    return covered


class Items:
    """A slice of the benchmark with the hashes of its word windows and the word before each."""

    def __init__(self, items: list[tuple[int, str]], min_words: int):
        self.min_words = min_words
        self.code: dict[str, int] = {}
        self.ids, self.words, hashes, owners, places, before = [], [], [], [], [], []
        for item_id, text in items:
            words = np.array([self.code.setdefault(w, len(self.code) + 1) for w in words_of(text)], np.uint64)
            found = rolling(words, min_words)
            hashes.append(found)
            owners.append(np.full(len(found), len(self.ids)))
            places.append(np.arange(len(found)))
            before.append(np.concatenate([[0], words.astype(np.int64)])[: len(found)])
            self.ids.append(item_id)
            self.words.append(words)
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, words in zip(self.ids, self.words):
            if 0 < len(words) < min_words:
                self.short[len(words)][words.tobytes()].append(item_id)
        hashes, before = np.concatenate(hashes), np.concatenate(before)
        order = np.lexsort((before, hashes))
        self.hashes, self.owners, self.places = hashes[order], np.concatenate(owners)[order], np.concatenate(places)[order]
        self.with_before = np.searchsorted(self.hashes, self.hashes) * (len(self.code) + 2) + before[order]

    def coverage(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, words covered, words) for each item that shares a window with the text.

        Equal windows after equal words lie inside a run that began before them,
        so only those after different words are looked up.
        """
        code = self.code.get
        words = np.array([code(w, 0) for w in words_of(text)], np.uint64)
        for size, stated in self.short.items():
            windows = np.lib.stride_tricks.sliding_window_view(words, size) if len(words) >= size else words[:0].reshape(0, size)
            for found in {w.tobytes() for w in windows[windows.all(axis=1)]} & stated.keys():
                yield from ((item_id, size, size) for item_id in stated[found])
        if not len(self.hashes) or len(words) < self.min_words:
            return
        known = np.flatnonzero(np.convolve(words > 0, np.ones(self.min_words, np.int64), "valid") == self.min_words)
        windows = rolling(words, self.min_words)[known]
        low, high = np.searchsorted(self.hashes, windows), np.searchsorted(self.hashes, windows, "right")
        found = low < high
        known, low, high = known[found], low[found], high[found]
        if not len(known):
            return
        before = np.where((known > 0) & (words[known - 1] > 0), words[known - 1].astype(np.int64), len(self.code) + 1)
        same = low * (len(self.code) + 2) + before
        first, last = np.searchsorted(self.with_before, same), np.searchsorted(self.with_before, same, "right")
        by_item: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for begin, end in ((low, first), (last, high)):
            count = end - begin
            entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            for o, i, j in zip(self.owners[entry].tolist(), self.places[entry].tolist(), np.repeat(known, count).tolist()):
                if np.array_equal(self.words[o][i : i + self.min_words], words[j : j + self.min_words]):
                    by_item[o].append((i, j))
        for o, starts in by_item.items():
            yield self.ids[o], tile(self.words[o], words, starts, self.min_words), len(self.words[o])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 5,
    min_coverage: float = 0.8,
    letters_per_pass: int = 8_000_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it holds, in whatever order of passages.

    Returns ``doc_id``, ``item_id``, ``covered`` and ``words`` (of the item) and
    ``coverage``, at least ``min_coverage``, the share of the item's words in
    tiles of ``min_words`` words or more. Case and punctuation do not count.
    An item of fewer than ``min_words`` words matches if all of them stand in a row.
    Items without words and null texts match nothing. Repeated documents give repeated pairs,
    repeated items don't.

    The documents stay where they are; the benchmark comes to them, in slices of
    about ``letters_per_pass`` characters, one pass over the documents for each
    slice, so its size is bounded on the driver and in every task.
    """
    stated = (
        benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
        .where("text IS NOT NULL")
        .distinct()
    )
    letters = stated.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = max(1, -(-letters // letters_per_pass))
    schema = "doc_id long, item_id long, covered long, words long"
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    found = None
    for k in range(passes):
        rows = stated.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value, min_words) if shared.value else None
            for batch in batches:
                pairs = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if text and items
                    for match in items.coverage(text)
                    if match[1] >= min_coverage * match[2]
                ]
                if pairs:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*pairs)], ["doc_id", "item_id", "covered", "words"]
                    )

        part = texts.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("coverage", F.col("covered") / F.col("words"))
