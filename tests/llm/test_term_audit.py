"""Divergence of sources against a plain count of the same small rows. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from quotemart.llm import term_audit

SCHEMA = "text string, lang string, source string, value long, item string, n int"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_audit(rows, least_texts, most_terms):
    """The same result with counters and Python's whole numbers."""
    sources, langs, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        sources[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        held[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in own.items() if n >= least_texts] for lang, own in held.items()}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(terms)) for t in terms}

    own = {group: shares(counts, kept[group[0]]) for group, counts in sources.items()}
    whole = {lang: shares(counts, kept[lang]) for lang, counts in langs.items()}
    found = set()
    for (lang, source), p in own.items():
        pairs = [(sum(abs(p[t] - q[t]) for t in p), other) for (its, other), q in own.items() if its == lang and other != source]
        terms = [(p[t] - whole[lang][t], t) for t in p if sources[lang, source][t] and p[t] > whole[lang][t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
            ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
            found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return found


def some_rows(seed, n):
    rng = random.Random(seed)
    words = ["a", "ab", "Ab", "eight888", "abcdefgh", "abcdefghi", "sixteenletterswo", "sixteenletterswor", "é", "月亮", "x" * 40, "X" * 70, "ÀB", "zz"]
    rows = [
        (" ,1".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 30))), rng.choice(["en", "en", "de"]), f"s{rng.randint(0, 3)}")
        for _ in range(n)
    ]
    return [*rows, *rows[:5], (None, None, None), ("", "en", None), ("alone", "fr", "s1"), ("", "en", "silent"), ("q" * 300_000, "en", "s1")]


def test_audit_equals_a_plain_count(spark):
    rows = some_rows(1, 120)
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    for least in (1, 30):
        found = term_audit.audit_sources(docs, least, 3).collect()
        assert {tuple(r) for r in found} == plain_audit(rows, least, 3)
        assert len(found) == len({tuple(r) for r in found})


def test_audit_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(term_audit, "_CELLS", 7)
    rows = some_rows(2, 60)
    found = term_audit.audit_sources(spark.createDataFrame(rows, "text string, lang string, source string"), 2).collect()
    assert {tuple(r) for r in found} == plain_audit(rows, 2, 50)


def test_audit_of_no_rows(spark):
    assert term_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_order_is_stable_and_sorted():
    rng = np.random.default_rng(4)
    words = [rng.integers(0, 3, 500, dtype=np.uint64) << np.uint64(60), rng.integers(0, 2**64, 500, dtype=np.uint64) & np.uint64(0xFF00FF)]
    rows = [(int(words[0][i]), int(words[1][i]), int(i)) for i in term_audit.radix_order(words)]
    assert all(a < b for a, b in pairwise(rows))
