"""Operators that look at one text at a time, against plain patterns and public libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from bizlens.llm import credentials, language, personal, queries, tokens
from tests.llm.odd import documents, odd_documents


def digest(spans: list[tuple]) -> str:
    return hashlib.sha256(",".join(":".join(map(str, s)) for s in spans).encode()).hexdigest()


def soup(pieces: list[str], seed: int, count: int = 300, size: int = 25) -> list[str]:
    """Made-up texts that put the pieces side by side in all sorts of ways."""
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(1, size))) for _ in range(count)]


# Made up for the test: no address, card or number below is a real one.
PERSONAL = ["ann", "@", "a.b", "mail.example.com", ".", " ", "-", "+", "+1", "(555) 010-9999", "10.0.0.1", "1", "22", "300",
            "4111111111111111", "4111 1111 1111 1111", "378", "x", "é", "\U0001f600", "::", "1.2.3.4.5.6.7.8.", "00255.1.1.1", "\n"]


def personal_by_pattern(text: str) -> list[tuple]:
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub(r"\D", "", m[0])
        if 16 <= len(number) <= 19 and luhn(number):
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_personal_data_equals_leftmost_pattern_matches(spark):
    texts = soup(PERSONAL, 1) + ["1" * 50_000, "a" * 50_000 + "@", None, ""]
    rows = {r["doc_id"]: r for r in personal.find_personal(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = personal_by_pattern(text or "") if len(text or "") < 10_000 else []
        assert rows[i]["base_sha256"] == digest(spans), text
        assert [rows[i][f"n_{k}"] for k in personal.KINDS[:4]] == [sum(s[0] == k for s in spans) for k in personal.KINDS[:4]]


def test_personal_data_adds_accounts_and_logins_and_masks_all():
    # Made up for the test; the account is the example number of the public standard.
    text = "Pay IBAN: GB82 WEST 1234 5698 7654 32 or see https://ann:pw1@host.example.com/x, ann@example.com."
    spans = personal.find(text, personal.anchors())
    assert {personal.KINDS[k] for k, _, _ in spans} == {"account", "login", "email"}
    assert personal.mask(text, spans) == "Pay IBAN: [ACCOUNT] or see https://[LOGIN]/x, [EMAIL]."
    assert not personal.find("IBAN GB83 WEST 1234 5698 7654 32", personal.anchors())


@pytest.mark.parametrize(
    "text, masked",
    [
        # Made up for the test; the accounts are example numbers of the public standard.
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC WESTGB22", "IBAN: [ACCOUNT] BIC WESTGB22"),
        ("IBAN GB82WEST12345698765432 2024 INVOICE 17", "IBAN [ACCOUNT] 2024 INVOICE 17"),
        ("IBAN number: DE89 3704 0044 0532 0130 00 EUR 250", "IBAN number: [ACCOUNT] EUR 250"),
        ("IBAN no. NO93 8601 1117 947 OSLO", "IBAN no. [ACCOUNT] OSLO"),
        ("IBAN / iban: GB82 WEST 1234 5698 7654 32", "IBAN / iban: [ACCOUNT]"),
    ],
)
def test_accounts_end_where_the_next_word_begins(text, masked):
    assert personal.mask(text, spans := personal.find(text, personal.anchors())) == masked
    assert [k for k, _, _ in spans].count(5) == 1


# Made up for the test: no string below opens anything.
SECRETS = ["password", "PassWord", "api_key", "apikey", "token", "ſecret", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12",
           "0123abcd", "deadbeefcafe", "zz", "hunter2hunter2", "/", ".", "é", "\U0001f600", "\n"]


def test_secrets_equal_leftmost_pattern_matches(spark):
    texts = [*soup(SECRETS, 2), None, ""]
    ranks = queries.vocabulary("byte_bpe_50k.tiktoken", None)
    rows = {r["doc_id"]: r for r in credentials.find_secrets(documents(spark, texts), ranks).collect()}
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ["password", "passwd", "secret", "token", "api_?key"])
    for i, text in enumerate(texts):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert rows[i]["base_sha256"] == digest([(credentials.KINDS[k], a, b) for a, k, b in sorted(found)]), text


def test_random_strings_stand_out_from_words_and_identifiers():
    tokens_ = credentials.encoder(queries.vocabulary("byte_bpe_50k.tiktoken", None))
    kinds = lambda text: [credentials.KINDS[k] for _, k, _ in credentials.find(text, tokens_, 2.0)]
    # Made up for the test.
    assert kinds("see qX7vR2mK9pLw4TzB8nYc1JdF6hGs3") == ["random"]
    assert kinds("UNITED_STATES_POSTAL_SERVICE_2024 internationalisation_of_words_2") == []
    assert kinds("6F9619FF-8B86-D011-B42D-00C04FC964FF 00000000111111112222222233333333444444445555") == ["hex"]


def test_random_strings_are_found_beside_words_and_identifiers():
    tokens_ = credentials.encoder(queries.vocabulary("byte_bpe_50k.tiktoken", None))
    found = lambda text: [text[a:b].strip("/") for a, k, b in credentials.find(text, tokens_, 2.0) if k == 3]
    # Made up for the test.
    letters, key, path = "qXvRmKpLwTzBnYcJdFhGsWe", "qX7vR2mK9pLw4TzB8nYc", "download/production/content/users/public"
    assert found(f"see {letters}") == [letters]
    assert found(f"{path}/{key}") == [key]
    assert found(f"{path}/-{key[1:]}/{path}") == [f"-{key[1:]}"]
    assert found(f"{path}/{key[:7]}/{key[7:]}/{path}") == [f"{key[:7]}/{key[7:]}"]
    assert found(f"x/0123456789abcdef/{key}") == [key]
    assert found(f"{path}/6f9619ff-8b86-d011-b42d-00c04fc964ff/{key}") == [key]
    assert found(f"{path}/6f9619ff-8b86-d011-b42d-00c04fc964ff") == []
    assert found("is_it_in_or_at_my_to_do_list getElementByIdFromDocument Donaudampfschifffahrtsgesellschaft") == []


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = ["The", "THE ", "it's", "don't", " ", "\n", " ", "\x1c", " ", "123", "...", "!?", "é", "é", "ß", "ΣΣ",
              "İ", "中文", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "<|", "lower", "newest", "'S", "_", "½"]
    texts = [*soup(pieces, 3), "word" * 3000, None, ""]
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = tokens.count_tokens(documents(spark, texts), open(path, encoding="utf-8").read(), limit=20).collect()
    assert [r["n_tokens"] for r in sorted(rows)] == expected
    assert [r["n_bytes"] for r in sorted(rows)] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in sorted(rows)] == [n > 20 for n in expected]


def test_languages_of_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).where("held_out").collect()
    truth = {r["doc_id"]: r["lang"] for r in queries.read(spark, sf001, "documents").collect()}
    assert len(rows) > 150
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)


def test_best_path_equals_trying_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(5)
    lengths = np.array([0, 4, 1, 5, 3, 0])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    found, start = language.best_path(scores, lengths, 2.0), 0
    for n in lengths:
        own = scores[start : start + n]
        value = lambda path: sum(own[i, s] for i, s in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(found[start : start + n]) == max(itertools.product(range(3), repeat=n), key=value)
        start += n


def test_language_spans_of_mixed_text(spark):
    english, greek = "the cat sat on the mat and looked at the dog", "η γάτα κάθισε στο χαλί"
    docs = documents(spark, [english, greek, f"{english} {greek}", "123 ...", None], lang=["en", "el", None, None, None])
    rows = sorted(language.label_texts(docs, language.fit(docs)).collect())
    assert [r["lang_pred"] for r in rows] == ["en", "el", "en", "und", "und"]
    assert [tuple(s) for s in rows[2]["spans"]] == [("en", 0, 11), ("el", 11, 5)]
    assert rows[3]["score"] == 0 and 0.5 < rows[2]["score"] < 1


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows(spark, empty):
    docs = odd_documents(spark)
    docs = docs.limit(0) if empty else docs
    size = docs.count()
    found = [
        personal.find_personal(docs),
        credentials.find_secrets(docs, queries.vocabulary("byte_bpe_50k.tiktoken", None)),
        tokens.count_tokens(docs, queries.vocabulary("word_bpe_49k.json", None).decode()),
        language.label_texts(docs, language.fit(docs)),
    ]
    for df in found:
        ids = [r["doc_id"] for r in df.collect()]
        assert len(ids) == size and ids.count(4) == (0 if empty else 2)
    assert personal.mask_personal(docs).exceptAll(docs).count() == 0
