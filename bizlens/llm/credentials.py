"""Credentials and random strings in texts."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Letters and digits between the marks that join words into names and paths. Keys contain such marks too: of two
#: marks in a row, one belongs to the part beside it.
PART = re.compile(r"(?<![A-Za-z0-9])[+/_=-]?([A-Za-z0-9]+)(?:[+/_=-](?![A-Za-z0-9]))?")
#: UUIDs, and upper-case digests by their length: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|"
    + "|".join(f"[0-9A-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128))
    + ")(?![A-Za-z0-9])"
)
#: Splits text before tokens are merged, as the published vocabulary expects.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def between(start: int, end: int, covered: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the covered spans, given in order, leave of the range."""
    for a, b in covered:
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the content of a ``.tiktoken`` file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "texts", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def random_runs(text: str, tokens: tiktoken.Encoding, max_ratio: float) -> Iterator[tuple[int, int]]:
    """Spans of at least 20 characters in a string without spaces that have at most ``max_ratio`` characters a token.

    A string of letters and digits is measured as a whole first. Otherwise words
    split it, so that a path does not hide the key in it. Parts of a single token
    may belong to a key but do not speak for one: names are full of short words.
    """
    mixed = re.search(r"[A-Za-z]", text) and re.search(r"[0-9]", text)
    if mixed and 20 <= len(text) <= max_ratio * len(tokens.encode_ordinary(text)):
        yield 0, len(text)
        return
    parts = [(m, len(tokens.encode_ordinary(m[1]))) for m in PART.finditer(text)]
    for is_word, group in groupby(parts, lambda p: len(p[0][1]) > max_ratio * p[1]):
        run = list(group)
        start, end = run[0][0].start(), run[-1][0].end()
        size = sum(n for _, n in run if n > 1)
        if not is_word and 20 <= end - start <= max_ratio * size and re.search(r"[A-Za-z]", text[start:end]):
            yield start, end


def find(text: str, tokens: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int, int]]:
    """Spans (start, kind as index of KINDS, end) in order.

    The first three kinds are fixed patterns. ``random`` adds long strings that
    the vocabulary can hardly shorten, at most ``max_ratio`` characters a token.
    Numbers, UUIDs, digests and what the fixed patterns cover are left out, but
    not what stands beside them.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for gap in between(0, len(text), [(a, b) for a, _, b in sorted(spans)]):
        for m in CANDIDATE.finditer(text, *gap):
            for start, end in between(*m.span(), [i.span() for i in IDENTIFIER.finditer(text, *m.span())]):
                spans += [(start + a, 3, start + b) for a, b in random_runs(text[start:end], tokens, max_ratio)]
    return sorted(spans)


def find_secrets(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", max_ratio: float = 2.0) -> DataFrame:
    """Secrets of every text, with one row per document.

    ``ranks`` is the content of a ``.tiktoken`` vocabulary file (at most a few
    MB). Returns ``doc_id``, the number of spans of each kind (``n_assign``,
    ``n_access``, ``n_hex``, ``n_random``), ``base_sha256`` over the spans of the
    fixed patterns and ``spans``, all of them as ``kind:start:end`` in code
    points, end exclusive. A null text counts as empty and has no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find(text or "", tokens, max_ratio)
                shown = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
                base = ",".join(s for kind, s in shown if kind < 3)
                rows.append(
                    (
                        *(sum(kind == k for kind, _ in shown) for k in range(len(KINDS))),
                        hashlib.sha256(base.encode()).hexdigest(),
                        ",".join(s for _, s in shown),
                    )
                )
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(run, schema)
