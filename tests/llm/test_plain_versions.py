"""Base results on random texts against plain patterns, and every operator on empty tables and repeated rows.

All personal data, credentials and notices are made up for the tests.
"""

import os
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quotemart.llm import credentials, languages, licences, mixing, near_copies, personal_data, quality, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PARTS = {
    "personal": ["a@b.c", "x%y@", "@", ".", "-", "+", " ", "é", "(", ")", "12", "4111 1111 1111 1111", "300.1", "1.2.3.4", "+49 30", "0", "7"],
    "secret": ["password", "API_KEY", "Token", "'", '"', ":", "=", " ", "abcdef", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMN", "é", "/", "ſecret", "x"],
    "licence": ["CC ", "by ", "CC-BY ", "General ", "public ", "license.", "GENERAL\nPublic License ", "All rights ", "reserved", " ", "é", "x1"],
}


def texts(kind, n=400):
    rng = random.Random(kind)
    return ["".join(rng.choice(PARTS[kind]) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(rows)], SCHEMA)


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def digest(spans):
    return sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def test_personal_data_equals_plain_patterns(spark):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = texts("personal")
    found = personal_data.summarise_personal_data(personal_data.find_personal_data(frame(spark, rows))).collect()
    total = 0
    for r in found:
        spans = [(k, *m.span()) for k, (pattern, holds) in kinds.items() for m in re.finditer(pattern, rows[r.doc_id]) if holds(m)]
        assert r.base_sha256 == digest(spans), rows[r.doc_id]
        total += len(spans)
    assert len(found) == len(rows) and total > 200


def test_secrets_equal_plain_patterns(spark):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = texts("secret")
    found = credentials.scan_secrets(frame(spark, rows)).collect()
    total = 0
    for r in found:
        text = rows[r.doc_id]
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert r.base_sha256 == digest([(kind, a, b) for a, _, b, kind in sorted(spans)]), text
        total += len(spans)
    assert len(found) == len(rows) and total > 200


def test_notices_equal_plain_phrases(spark):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    rows = texts("licence", 1500)
    found = licences.scan_licences(frame(spark, rows)).collect()
    total = 0
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id]))
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p)
        starts = [i for i, _ in places] or [None]
        labels = ",".join(sorted({label for _, label in places}))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(places), starts[0], starts[-1], labels)
        total += len(places)
    assert len(found) == len(rows) and total > 50


def scored(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return quality.score_quality(docs, quality.learn_quality(docs, labels))


OPERATORS = {
    "tokens": lambda docs: tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "personal data": lambda docs: personal_data.summarise_personal_data(personal_data.find_personal_data(docs)),
    "near copies": near_copies.link_near_copies,
    "languages": languages.identify_languages,
    "licences": licences.scan_licences,
    "mixing": mixing.mix_sources,
    "secrets": credentials.scan_secrets,
    "quality": scored,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows(spark, name):
    docs = frame(spark, ["one two three four five six", None, "", *texts("secret", 20)])
    assert OPERATORS[name](docs.where("false")).count() == 0
    found = OPERATORS[name](docs.unionAll(docs)).collect()
    assert {r.doc_id for r in found} == set(range(23))
    assert len(found) == 46
