"""A training mix that draws fixed-length blocks from sources by target weights."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.simhash import row_key
from bizlens.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_CHUNK = 64
CHUNKS_PER_BAND = 1024
SHARDS_PER_STRATUM = 64


@dataclass(frozen=True)
class Source:
    """One source's part in the mix, in words and in blocks."""

    name: str | None
    size: int
    target: float
    full_blocks: int
    blocks: int
    slots: int
    last_words: int


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_repeats: float) -> dict[str | None, float]:
    """Words to take from each source so that together they are as many as all sources hold.

    Shares follow the weights. No source gives more than ``max_repeats`` times
    its size; what it can't give goes to the others by weight.
    """
    result: dict[str | None, float] = {}
    rest, left = dict(sizes), float(sum(sizes.values()))
    while rest:
        unit = left / sum(weights[s] for s in rest)
        full = [s for s in rest if unit * weights[s] > max_repeats * rest[s]]
        if not full:
            return result | {s: unit * weights[s] for s in rest}
        for s in full:
            result[s] = float(max_repeats * rest.pop(s))
            left -= result[s]
    return result


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) puts ``index``; ``key`` chooses the permutation.

    Four Feistel rounds permute the smallest even-bit range that holds ``size``;
    values outside ``size`` go through again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key, todo = index.astype(np.uint64), key.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for step in range(1, 5):
            mixed = (right + k + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _blocks_of(sources: list[Source], source: np.ndarray, draw: np.ndarray, seed: int) -> np.ndarray:
    """The block that each draw from a source takes.

    Draws go through the source's blocks pass after pass, each pass in an order
    of its own; the short block at the source's end closes a pass.
    """
    blocks, full = (np.array([getattr(s, f) for s in sources], np.int64)[source] for f in ("blocks", "full_blocks"))
    turn, place = draw // blocks, draw % blocks
    block = place.copy()
    whole = place < full
    key = (source * 1_000_003 + turn) * 7919 + seed
    block[whole] = permuted(place[whole], full[whole], key[whole])
    return block


class Mix:
    """The plan of a mix: what each source gives and which block fills each slot."""

    def __init__(
        self,
        sized: DataFrame,
        weights: Mapping[str | None, float] | None = None,
        max_repeats: float = 3,
        block_words: int = 2048,
        slots_per_shard: int = 1024,
        seed: int = 1,
    ):
        """``sized`` has ``doc_id``, ``source``, ``size`` (words) and ``key`` (``row_key``). Without ``weights``, all sources weigh the same.

        One row per source comes to the driver, as many as a mix has weights.
        """
        self.spark, self.block_words, self.slots_per_shard, self.seed = sized.sparkSession, block_words, slots_per_shard, seed
        rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
        self.chunks = max(1, sum(r["docs"] for r in rows) // DOCS_PER_CHUNK)
        sizes = {r["source"]: r["size"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}
        wanted = targets(sizes, weights or dict.fromkeys(sizes, 1.0), max_repeats)
        self.sources = [self._source(name, size, wanted[name]) for name, size in sizes.items()]
        self.starts = self._chunk_starts(sized)

    def _source(self, name: str | None, size: int, target: float) -> Source:
        length = self.block_words
        blocks = -(-size // length)
        passes, rest = divmod(round(target), size) if size else (0, 0)
        return Source(name, size, target, size // length, blocks, passes * blocks - (-rest // length), (rest - 1) % length + 1 if rest else length)

    def _keyed(self, sized: DataFrame) -> DataFrame:
        """Adds ``source_no`` (the place in ``sources``) and ``chunk``, a hash part of the source's documents."""
        names = [(i, s.name is None, s.name or "") for i, s in enumerate(self.sources)]
        known = self.spark.createDataFrame(names, "source_no int, no_source boolean, source_name string")
        return sized.join(
            known,
            (F.coalesce(sized["source"], F.lit("")) == known["source_name"]) & (sized["source"].isNull() == known["no_source"]),
        ).drop("no_source", "source_name").withColumn("chunk", F.pmod("key", F.lit(self.chunks)))

    def _chunk_starts(self, sized: DataFrame) -> DataFrame:
        """First word number of every chunk in its source.

        Sums run over chunks of a band, then over bands, so a source with most of
        the documents is still summed up in many tasks.
        """
        before = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        chunks = self._keyed(sized).groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
        chunks = saved(chunks.withColumn("band", F.floor(F.col("chunk") / CHUNKS_PER_BAND)), "chunks")
        bands = chunks.groupBy("source_no", "band").agg(F.sum("words").alias("words"))
        bands = bands.select("source_no", "band", F.coalesce(F.sum("words").over(before("source_no", by="band")), F.lit(0)).alias("band_start"))
        inside = F.coalesce(F.sum("words").over(before("source_no", "band", by="chunk")), F.lit(0))
        return (
            chunks.withColumn("inside", inside)
            .join(bands, ["source_no", "band"])
            .select("source_no", "chunk", (F.col("band_start") + F.col("inside")).alias("chunk_start"))
        )

    def placed(self, sized: DataFrame) -> DataFrame:
        """Adds ``start``, the number of a document's first word in its source."""
        order = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "key").rowsBetween(Window.unboundedPreceding, 0)
        return (
            self._keyed(sized)
            .withColumn("inside", F.sum("size").over(order) - F.col("size"))
            .join(self.starts, ["source_no", "chunk"])
            .withColumn("start", F.col("chunk_start") + F.col("inside"))
            .drop("key", "chunk", "inside", "chunk_start")
        )

    def slots(self) -> DataFrame:
        """One row per slot of the mix: ``shard``, ``slot``, ``source_no``, ``block`` and ``words`` taken of it.

        Each shard's counts by source are multinomial, given that all shards
        together meet the targets. Shards are drawn in strata that split the
        targets evenly, one task each. A source's last slot is cut to the words
        still owed, so sources meet their targets to the word.
        """
        sources, seed, size, length = self.sources, self.seed, self.slots_per_shard, self.block_words
        wanted = np.array([s.slots for s in sources], np.int64)
        strata = int(-(-wanted.sum() // (size * SHARDS_PER_STRATUM))) or 1
        stride = SHARDS_PER_STRATUM + 1 + len(sources) // size

        def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for stratum in (n for b in batches for n in b.column(0).to_pylist()):
                rng = np.random.default_rng([seed, stratum])
                first = wanted * stratum // strata
                left = wanted * (stratum + 1) // strata - first
                shard = stratum * stride
                while total := int(left.sum()):
                    count = rng.multivariate_hypergeometric(left, min(size, total), method="marginals")
                    source = np.repeat(np.arange(len(sources)), count)
                    number = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[source]
                    block = _blocks_of(sources, source, number, seed)
                    full = np.array([s.full_blocks for s in sources])[source]
                    short = np.array([s.size % length for s in sources])[source]
                    last = np.array([s.last_words for s in sources])[source]
                    words = np.where(block < full, length, short)
                    words = np.where(number == wanted[source] - 1, np.minimum(words, last), words)
                    columns = [np.full(len(source), shard), rng.permutation(len(source)), source, block, words]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                    first, left, shard = first + count, left - count, shard + 1

        names = ["shard", "slot", "source_no", "block", "words"]
        return self.spark.range(0, strata, 1, strata).mapInArrow(draw, ", ".join(f"{n} long" for n in names))

    def source_table(self) -> DataFrame:
        """``source_no``, ``source_size`` and ``target`` of each source."""
        rows = [(i, s.size, s.target) for i, s in enumerate(self.sources)]
        return self.spark.createDataFrame(rows, "source_no int, source_size long, target double")


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: list[float], source_col: str = "source") -> dict[str | None, float]:
    """Weights for all sources by name, in code point order with null last, repeating ``cycle``."""
    names = sorted((r[0] for r in docs.select(source_col).distinct().collect()), key=lambda n: (n is None, n or ""))
    return {name: cycle[i % len(cycle)] for i, name in enumerate(names)}


def taken_words(docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options) -> DataFrame:
    """What a mix takes of every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``options`` are those of
    ``Mix``. Returns one row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target`` (its source's) and ``taken``, words with repeats counted. Null and
    blank texts have no words and give none.
    """
    sized = saved(
        docs.select("doc_id", "source", word_count("text").alias("size"), row_key().alias("key"), F.monotonically_increasing_id().alias("row")),
        "sizes",
    )
    mix = Mix(sized, weights, **options)
    length = mix.block_words
    placed = saved(mix.placed(sized), "placed")
    end = F.col("start") + F.col("size")
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
        .select(
            "row",
            "source_no",
            "block",
            F.greatest(F.col("start") - F.col("block") * length, F.lit(0)).alias("first"),
            F.least(end - F.col("block") * length, F.lit(length)).alias("stop"),
        )
    )
    used = F.greatest(F.least("stop", "words") - F.col("first"), F.lit(0))
    taken = pieces.join(mix.slots(), ["source_no", "block"]).groupBy("row").agg(F.sum(used).alias("taken"))
    return (
        placed.join(taken, "row", "left")
        .join(mix.source_table(), "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_texts(docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options) -> DataFrame:
    """The mix itself: one row per filled slot.

    Returns ``shard``, ``slot``, ``source``, ``words``, ``doc_ids`` (the documents
    whose words it holds, in order) and ``text``, with a blank line between
    documents. Takes the same arguments as ``taken_words``.
    """
    sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"), row_key().alias("key"))
    mix = Mix(saved(sized.drop("text"), "sizes"), weights, **options)
    length, sources, seed = mix.block_words, mix.sources, mix.seed
    numbers = np.array([i for i, s in enumerate(sources) if s.slots], np.int64)
    ends = _blocks_of(sources, numbers, np.array([sources[i].slots - 1 for i in numbers], np.int64), seed)
    cuts = {int(i): int(b) * length + sources[i].last_words for i, b in zip(numbers, ends)}
    word = re.compile(WORD)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, start, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                stop = start + size
                marks = {start, stop, *range(-(-start // length) * length, stop, length)}
                if start < (at := cuts.get(source, start)) < stop:
                    marks.add(at)
                marks = sorted(m for m in marks if start <= m <= stop)
                place = {start: 0, stop: len(text)}
                if len(marks) > 2:
                    inner = set(marks)
                    place = {n: m.start() for n, m in enumerate(word.finditer(text), start) if n in inner} | place
                for a, b in zip(marks, marks[1:]):
                    rows.append((source, a // length, a % length, doc_id, text[place[a] : place[b]].strip()))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["source_no", "block", "first", "doc_id", "piece"]
    pieces = (
        mix.placed(sized)
        .where("size > 0")
        .select(F.col("doc_id").cast("long"), "source_no", "start", "size", "text")
        .mapInArrow(cut, "source_no long, block long, first long, doc_id long, piece string")
    )
    blocks = pieces.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("first", "doc_id", "piece"))).alias("pieces"))
    held = F.filter("pieces", lambda p: p["first"] < F.col("words"))
    source_names = mix.spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "source_no long, source string")
    return (
        blocks.join(mix.slots(), ["source_no", "block"])
        .withColumn("pieces", held)
        .join(source_names, "source_no")
        .select(
            "shard",
            "slot",
            "source",
            "words",
            F.array_distinct("pieces.doc_id").alias("doc_ids"),
            F.array_join("pieces.piece", "\n\n").alias("text"),
        )
    )
