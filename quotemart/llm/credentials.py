"""Credentials in whole texts.

Some secrets betray themselves by their form alone. Others - a random string,
an account name, a service address - are harmless by themselves and count only
when parts that complete each other stand together. These weak candidates are
joined to the access identifiers, secrets and endpoints near them, and only
those with a partner are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text, slices

STRONG = ("assign", "access", "hex")
WEAK = ("key", "account", "endpoint")
# What completes a weak candidate of each kind.
COMPLETED_BY = {
    "key": {"access", "account", "endpoint"},
    "account": {"assign", "hex", "key"},
    "endpoint": {"assign", "access", "key"},
}
REACH = 300
MASK = "[SECRET]"

_NO_CASE = re.ASCII | re.IGNORECASE
# password, passwd, secret, token, apikey or api_key, and what is assigned to it. The plain first
# letter lets the search skip to where a name can start, which it can't do if case is ignored.
_ASSIGN = re.compile(
    r"""[pstaPSTA](?i:(?<=p)assword|(?<=p)asswd|(?<=s)ecret|(?<=t)oken|(?<=a)pi_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEY_RUN = re.compile(r"[A-Za-z0-9+/]{40,}")
_DIGIT = re.compile(r"[0-9]")
_ACCOUNT = re.compile(r"""(?:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", _NO_CASE)
_ENDPOINT = re.compile(r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._:/@-]{4,}")


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of secrets known by their form."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return found


def _is_key(run: re.Match) -> bool:
    """Whether a whole run is a key: an equals sign may assign it, but one after it pads other data."""
    a, b = run.span()
    return b - a == 40 and not run.string.startswith("=", b) and _DIGIT.search(run[0]) is not None


def weak_spans(text: str, strong: list[tuple]) -> list[tuple[int, int, str]]:
    """Start, end and kind of parts that are no secret by themselves.

    Accounts and endpoints are completed by secrets or keys alone, so a text
    with neither isn't searched for them.
    """
    found = [(*m.span(), "key") for m in _KEY_RUN.finditer(text) if _is_key(m)]
    if not found and not strong:
        return []
    found += [(*m.span(1), "account") for m in _ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    found += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)] if "://" in text else []
    return found


def link(strong: list[tuple], weak: list[tuple], reach: int = REACH) -> list[tuple]:
    """The weak candidates within ``reach`` characters of a part that completes them and is not their own text."""
    by_kind: dict[str, list[tuple[int, int]]] = {}
    for a, b, kind in sorted(strong + weak):
        by_kind.setdefault(kind, []).append((a, b))
    linked = []
    for a, b, kind in weak:
        for other in COMPLETED_BY[kind] & by_kind.keys():
            spans = by_kind[other]  # disjoint within a kind, so their ends are in order too
            i = bisect_left(spans, (a, b))
            before = next((s for s in reversed(spans[max(0, i - 2) : i]) if s[1] <= a), None)
            after = next((s for s in spans[i : i + 2] if s[0] >= b), None)
            if (before and a - before[1] <= reach) or (after and after[0] - b <= reach):
                linked.append((a, b, kind))
                break
    return linked


def _place(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], (STRONG + WEAK).index(span[2])


def secret_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """The strong spans and the linked weak ones, each by start, then kind."""
    strong = strong_spans(text)
    weak = weak_spans(text, strong)
    return sorted(strong, key=_place), sorted(link(strong, weak) if weak else [], key=_place)


def mask(text: str, spans: list[tuple]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by MASK."""
    out, at = [], 0
    for a, b, _ in sorted(spans):
        if a >= at:
            out += [text[at:a], MASK]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each strong kind it has, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, n_linked (weak candidates with
    a partner), base_sha256 (digest of the strong spans) and spans
    (``kind:start:end``, in code points, end exclusive). A null text has no
    spans; repeated rows give repeated results. ``masked`` gives the texts
    without their secrets.
    """
    kinds = [pa.int64()] * 4 + [pa.string()] * 2
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"]

    def one(text: str | None) -> tuple:
        strong, linked = secret_spans(text or "")
        spans = sorted(strong + linked, key=_place)
        counts = [sum(s[2] == kind for s in strong) for kind in STRONG]
        digest = hashlib.sha256(_joined(strong).encode()).hexdigest()
        return *counts, len(linked), digest, _joined(spans)

    def scan(batches):
        for batch in slices(batches):
            rows = zip(*map(one, batch.column(1).to_pylist()), strict=True)
            columns = [pa.array(c, k) for c, k in zip(rows, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string"
    return id_and_text(docs).mapInArrow(scan, schema)


def masked(text: Column) -> Column:
    """Each row's text with all its secrets replaced by MASK; null stays null."""

    @F.arrow_udf("string")
    def mask_all(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            strong, linked = secret_spans(text or "")
            out.append(mask(text, strong + linked) if strong or linked else text)
        return pa.array(out, pa.string())

    return mask_all(text)
