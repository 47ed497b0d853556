"""Language identification with spans for mixed-language texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
WORD = re.compile(r"[^\W\d_]+")
#: First code points of the ranges in which letters count as one script, with the script's name.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, in Unicode's composed form; number signs such as ½ and Ⅷ are none."""
    found = WORD.findall(unicodedata.normalize("NFC", text).lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams of characters, the word of each, and each word's script."""
    code = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    word = np.cumsum(code == 32) - 1
    pair = code[:-1] * 0x110000 + code[1:]
    triple = (pair[:-1] * 31 + code[2:] * 0x9E3779B1) ^ 0x5BD1E995
    within = code[1:-1] != 32
    grams = np.concatenate([code, pair, triple[within]])
    owner = np.concatenate([word, word[:-1], word[:-2][within]])
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    inside = owner < len(words)
    first = code[np.flatnonzero(code == 32)[:-1] + 1]
    script = _SCRIPT[np.searchsorted(_STARTS, first, "right") - 1]
    return (mixed >> np.uint64(49)).astype(np.int64)[inside], owner[inside], script


@dataclass
class LanguageModel:
    """Naive Bayes over hashed character n-grams; ``scripts[s, l]`` tells if language l is written in script s."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word under each language; languages of other scripts are out of the race."""
        bucket, owner, script = _features(words)
        scores = np.stack(
            [np.bincount(owner, self.weights[bucket, i], len(words)) for i in range(len(self.languages))], axis=1
        )
        allowed = self.scripts[script]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min() - 50.0)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", docs_per_language: int = 5000) -> LanguageModel:
    """Learn character n-gram weights from labelled documents.

    Uses a sample drawn by a hash of the id: all documents of a language with
    up to ``docs_per_language``, else about that many up to twice as many. Rows
    with a null text or language are left out. Counting runs on the executors;
    the driver gets one count array per task and language.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPT_NAMES), 0), bool))
    step = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, max(1, n // docs_per_language))))
    sample = known.where(F.pmod("draw", step[F.col("lang")]) == 0).select("lang", "text").repartition(16)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if words := words_of(text):
                    bucket, _, script = _features(words)
                    total = grams.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES)))
                    total[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script, minlength=len(SCRIPT_NAMES))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(grams), pa.string()), pa.array([x.tobytes() for x in grams.values()], pa.binary())], ["lang", "counts"]
        )

    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"])
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    weights = np.log(grams / grams.sum(1, keepdims=True))
    used = scripts > 0.01 * scripts.sum(1, keepdims=True)
    return LanguageModel(languages, np.ascontiguousarray(weights.T), np.ascontiguousarray(used.T))


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` holds the texts' words one after the other, ``lengths`` the words
    of each. A path gains its words' scores and pays ``penalty`` for each change
    of language. Texts are stepped through together, longest first, so each step
    covers those that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    start, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    total = np.zeros((len(sizes), scores.shape[1]))
    back = np.empty(scores.shape, np.int16)
    label = np.empty(len(scores), np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(alive):
        now = total[:n]
        top = now.argmax(1)
        change = now[np.arange(n), top][:, None] - penalty
        switch = change > now
        at = start[:n] + step
        back[at] = np.where(switch, top[:, None], own)
        total[:n] = np.where(switch, change, now) + scores[at]
    state = total.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = start[:n] + step
        label[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return label


class _Words(dict):
    """Row number of each word in growing tables of scores and lengths; forgets all beyond ``limit`` words."""

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        self.model, self.limit = model, limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.table = np.empty((0, len(self.model.languages)), np.float32)
        self.letters = np.empty(0, np.int32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def rows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all texts' words, one text after the other, and the number of words of each text."""
        if len(self) > self.limit:
            self.forget()
        row = self.__getitem__
        found = [np.array([row(w) for w in words_of(t)] if t else [], np.int32) for t in texts]
        if self.new:
            self.table = np.concatenate([self.table, self.model.score(self.new).astype(np.float32)])
            self.letters = np.concatenate([self.letters, np.fromiter(map(len, self.new), np.int32, len(self.new))])
            self.new = []
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))


def _slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or of one longer text."""
    for batch in batches:
        weight = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(weight)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _broadcast(docs: DataFrame, model: LanguageModel) -> Broadcast:
    """The model for all workers; a worker adds its scored words, so that its tasks share them."""
    return docs.sparkSession.sparkContext.broadcast(
        {"languages": model.languages, "weights": model.weights, "scripts": model.scripts}
    )


def _label(held: dict, texts: list[str | None], penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Languages of the texts' words, words of each text, its main language and that one's share of its letters.

    Languages are numbers; a text without a main language has the one after the last.
    """
    languages = held["languages"]
    if "words" not in held:
        held["words"] = _Words(LanguageModel(languages, held["weights"], held["scripts"]))
    known = held["words"]
    words, lengths = known.rows(texts if languages else [None] * len(texts))
    label = best_path(known.table[words], lengths, penalty).astype(np.int64) if len(words) else np.empty(0, np.int64)
    width = max(1, len(languages))
    place = np.repeat(np.arange(len(texts)), lengths) * width + label
    letters = np.bincount(place, known.letters[words], len(texts) * width).reshape(len(texts), -1)
    total = letters.sum(1)
    main = np.where(total > 0, letters.argmax(1), len(languages))
    return label, lengths, main, letters.max(1) / np.maximum(total, 1)


def label_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """Language spans and main language of every text.

    Returns ``doc_id``, ``lang_pred`` (the language of most letters, ties to the
    first by name; ``und`` for a null text or one without a letter), ``score``
    (its share of the letters, 0 for ``und``) and ``spans``, runs of words in
    one language as (lang, first_word, words), counted over the letter runs.
    """
    shared = _broadcast(docs, model)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value["languages"], "und"], pa.string())
        for batch in _slices(batches, 1):
            label, lengths, main, share = _label(shared.value, batch.column(1).to_pylist(), penalty)
            text = np.repeat(np.arange(len(lengths)), lengths)
            first = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(label, prepend=-1).astype(bool))
            begin = np.cumsum(lengths) - lengths
            spans = pa.StructArray.from_arrays(
                [
                    names.take(pa.array(label[first])),
                    pa.array((first - begin[text[first]]).astype(np.int32)),
                    pa.array(np.diff(first, append=len(label)).astype(np.int32)),
                ],
                fields=list(span),
            )
            offsets = np.searchsorted(text[first], np.arange(len(lengths) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(main)), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run,
        "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,words:int>>",
    )


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """The rows whose text has a main language, with all their columns.

    Rows that ``label_texts`` would call ``und`` go. Each row is judged where it
    is read, so texts are not shuffled and ids may be null or repeated. A model
    without languages can't tell them apart: then only texts without a letter go.
    """
    shared = _broadcast(docs, model)
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, place):
            texts = batch.column(place).to_pylist()
            if shared.value["languages"]:
                known = _label(shared.value, texts, penalty)[2] < len(shared.value["languages"])
            else:
                known = [bool(t and words_of(t)) for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning: one part of ``parts``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))
