"""Token counts under a byte-pair vocabulary with word ends, without making token ids."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens; as a dict, it remembers the counts of words it has met, up to ``limit``."""

    def __init__(self, vocabulary: str, limit: int = 1_000_000):
        """``vocabulary`` is the JSON text of a tokenizer file with word-end BPE, as read by this class."""
        super().__init__()
        spec = json.loads(vocabulary)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        normal = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["unk_token"] or normal != ["NFC", "Replace", "Lowercase"] or steps[0]["behavior"] != "Removed":
            raise ValueError("not a lower-casing byte-pair vocabulary that drops white space")
        self.limit, self.end = limit, model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = byte_letters()
        pattern = steps[0]["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")
        self.pieces = regex.compile(pattern).findall
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = count = self.merge(word)
        return count

    def merge(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges that can be made.

        The symbols form a linked list; a heap gives the neighbours of lowest
        rank, leftmost first. A merge joins a symbol with its successor and puts
        the new neighbours on the heap. Entries whose symbols have changed since
        are passed over.
        """
        symbols = [self.letters[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.end
        size = tokens = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            follower = after[at]
            if symbols[at] != left or follower >= size or symbols[follower] != right:
                continue
            symbols[at], symbols[follower] = left + right, ""
            tokens -= 1
            after[at] = follower = after[follower]
            if follower < size:
                before[follower] = at
                if (rank := ranks.get(pair := (symbols[at], symbols[follower]))) is not None:
                    heapq.heappush(heap, (rank, at, *pair))
            if (previous := before[at]) >= 0 and (rank := ranks.get(pair := (symbols[previous], symbols[at]))) is not None:
                heapq.heappush(heap, (rank, previous, *pair))
        return tokens

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return sum(map(self.__getitem__, self.pieces(text)))

    def count(self, text: str) -> int:
        """Tokens of a text; a special string such as an end-of-text mark is one token."""
        if not self.special or "<" not in text:
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Tokens of every whole text.

    ``vocabulary`` is the JSON text of the tokenizer file (a few MB, sent to each
    executor once). Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value  # stays with the worker process, so its tasks share the remembered words
        if "counter" not in held:
            held["counter"] = TokenCounter(held["vocabulary"])
        count = held["counter"].count
        for batch in batches:
            tokens = pa.array([count(t) if t else 0 for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    counted = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        text.alias("text"),
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
