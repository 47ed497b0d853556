"""Personal data in texts: found from anchors, checked by small parsers, masked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "login", "account"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
#: An account may follow its cue after a few words, as in "IBAN number:"; words behind it are read as well.
ACCOUNT = re.compile(r"[^0-9]{0,20}?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
WORD_END = re.compile(r"[A-Z0-9](?![A-Za-z0-9])")
#: Characters of an account number by country.
ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(account: str) -> bool:
    """Whether an international account number has remainder 1 by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_end(text: str, start: int, end: int) -> int:
    """Where the account that begins at ``start`` ends, or 0 if none does by ``end``.

    Of the word ends that pass the check, the one at the country's length comes
    first, then the last one, which leaves nothing of the account out.
    """
    passed = []
    for m in WORD_END.finditer(text, start, end + 1):
        number = text[start : m.end()].replace(" ", "")
        if m.end() <= end and len(number) >= 15 and iban(number):
            passed.append((len(number) == ACCOUNT_SIZES.get(number[:2]), m.end()))
    return max(passed, default=(False, 0))[1]


def anchors() -> ahocorasick.Automaton:
    """The strings at which personal data can be recognised, with the parser each one starts."""
    found = ahocorasick.Automaton()
    cues = {"@": "at", "+": "plus", "://": "scheme", "IBAN": "iban", "iban": "iban", "Iban": "iban"}
    for cue, parser in (cues | {str(d): "digit" for d in range(10)}).items():
        found.add_word(cue, (parser, len(cue)))
    found.make_automaton()
    return found


def find(text: str, cues: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans (kind as index of KINDS, start, end) in order.

    Spans of one kind never overlap: a parser starts behind the last string it
    has read, whether that passed its check or not.
    """
    spans = []
    email = address = card = phone = digits = account = 0
    for last, (parser, size) in cues.iter(text):
        at = last + 1 - size
        if parser == "digit":
            if at >= card and (m := CARD.match(text, at)):
                card = m.end()
                number = re.sub(r"[\x20-]", "", m[0])
                if 16 <= len(number) <= 19 and luhn(number):
                    spans.append((2, at, card))
            elif at >= card:
                card = at + 1
            if at >= address and at >= digits:
                digits = DIGITS.match(text, at).end()
                if text.startswith(".", digits) and (m := ADDRESS.match(text, at)):
                    address = digits = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
                        spans.append((1, at, address))
        elif parser == "at":
            start = at
            while start > email and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                email = m.end()
                spans.append((0, start, email))
        elif parser == "plus":
            if at >= phone and (m := PHONE.match(text, at)):
                phone = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((3, at, phone))
        elif parser == "scheme":
            if m := LOGIN.match(text, at):
                spans.append((4, at + 3, m.end()))
        elif last >= account and (m := ACCOUNT.match(text, last + 1)) and (end := account_end(text, *m.span(1))):
            account = end
            spans.append((5, m.start(1), account))
    return sorted(spans)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are one, named by the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, with one row per document.

    Returns ``doc_id``, the number of spans of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``n_login`` for credentials inside a link,
    ``n_account`` for bank accounts), ``base_sha256`` over the first four kinds
    and ``spans``, all of them as ``kind:start:end`` by kind and start, in code
    points, end exclusive. A null text counts as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = anchors()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find(text or "", cues)
                shown = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
                base = ",".join(s for s, (kind, _, _) in zip(shown, spans) if kind < 4)
                rows.append(
                    (
                        *(sum(s[0] == k for s in spans) for k in range(len(KINDS))),
                        hashlib.sha256(base.encode()).hexdigest(),
                        ",".join(shown),
                    )
                )
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def mask_personal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked; a null text stays null."""

    def run(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = anchors()
        for batch in texts:
            clean = [t if t is None else mask(t, find(t, cues)) for t in batch.column(place).to_pylist()]
            columns = batch.columns
            columns[place] = pa.array(clean, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    place = docs.columns.index(text_col)
    return docs.mapInArrow(run, docs.schema)
