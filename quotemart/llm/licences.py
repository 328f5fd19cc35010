"""Licence notices and identifier tags in whole texts.

One Aho-Corasick automaton finds all notice phrases and the identifier tag in
a single pass over a text's words. The licence expression after a tag is
parsed with the shunting-yard method and evaluated: ``or`` lets the reader
choose the freer side, ``and`` binds to the stricter one, ``with`` adds an
exception that relaxes a licence.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemart.llm.documents import id_and_text, slices
from quotemart.llm.text import utf8

# Phrases whose every place is counted, with their labels.
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notice phrases; they only add labels.
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# How freely a licence lets a text be used, by the start of its label; 1 is free.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "cc-by-nc": 0.3, "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "reserved": 0.0,
}
UNKNOWN = 0.5

_BINDS = {"or": 1, "and": 2, "with": 3}
_TAGGED = re.compile(r"spdx-license-identifier:(?=[^\r\n])", re.IGNORECASE)
_PART = re.compile(r"[()\r\n]|[A-Za-z0-9][A-Za-z0-9.+-]*")
# A-Z to a-z; everything in ASCII but letters and digits to a blank.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long,"
    " base_labels string, labels string, score double"
)


def freedom(label: str) -> float:
    """The value of the longest entry of FREEDOM that ``label`` starts with."""
    found = [k for k in FREEDOM if label.startswith(k)]
    return FREEDOM[max(found, key=len)] if found else UNKNOWN


def postfix(text: str, start: int = 0) -> list[str]:
    """The licence expression at ``start`` in postfix order; reading stops with the line or where it is no longer an expression."""
    out, waiting, after_name = [], [], False
    for part in _PART.finditer(text, start):
        word = part[0].lower()
        if word in "\r\n":
            break
        if word in _BINDS or word == ")":
            if not after_name:
                break
            while waiting and waiting[-1] != "(" and (word == ")" or _BINDS[waiting[-1]] >= _BINDS[word]):
                out.append(waiting.pop())
            if word != ")":
                waiting.append(word)
                after_name = False
            elif waiting:
                waiting.pop()
            else:
                break
        elif after_name:
            break
        else:
            (waiting if word == "(" else out).append(word)
            after_name = word != "("
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(text: str, start: int = 0) -> tuple[float, list[str]]:
    """How freely a text under the expression at ``start`` may be used (0 to 1), and the licences it names."""
    stack, names = [], Counter()
    for word in postfix(text, start):
        if word not in _BINDS:
            stack.append((freedom(word), word))
            names[word] += 1
        elif len(stack) > 1:
            (b, exception), (a, name) = stack.pop(), stack.pop()
            if word == "with":
                names[exception] -= 1
                a = (a + 1) / 2
            stack.append((max(a, b) if word == "or" else min(a, b) if word == "and" else a, name))
    return (stack[-1][0] if stack else UNKNOWN), list(names.elements())


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*COUNTED, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton) -> tuple:
    """The result row of one text, without its id."""
    words = text.translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "  # one character a byte: only ASCII phrases are looked for
    base, notices, tagged, places, scores = set(), set(), set(), [], []
    last_end = n_blanks = 0
    for end, phrase in automaton.iter(line):
        if phrase in COUNTED:
            n_blanks += line.count(" ", last_end, end)
            last_end = end
            places.append(n_blanks - len(phrase.split()))
            base.add(COUNTED[phrase])
        elif phrase in NOTICES:
            notices.add(NOTICES[phrase])
        elif not scores:
            whole = text.decode("utf-8", "replace")
            for tag in _TAGGED.finditer(whole):
                score, names = evaluate(whole, tag.end())
                scores.append(score)
                tagged.update(names)
            scores = scores or [UNKNOWN]
    scores += [freedom(x) for x in base | notices]
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | notices | tagged)),
        min(scores, default=UNKNOWN),
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places and labels of licence notices, and how freely it may be used.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    COUNTED phrases, ``labels`` also of other notices and of tagged licence
    expressions. ``score`` is the freedom left by the strictest of them; 0.5
    if there is none. A null text counts as empty: no words, null places,
    empty labels. Repeated rows give repeated results.
    """

    def scan(batches):
        automaton = _automaton()
        names = [x.split()[0] for x in _SCHEMA.split(",")]
        for batch in slices(batches):
            rows = list(zip(*(scan_text(t, automaton) for t in utf8(batch.column(1))), strict=True))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(rows, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return id_and_text(docs).mapInArrow(scan, _SCHEMA)
