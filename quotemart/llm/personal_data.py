"""Personal data in whole texts, found with SQL functions alone.

A regular expression proposes spans of each kind. Validators drop impossible
ones: number ranges, the Luhn checksum of payment cards, the mod-97 checksum of
bank accounts. Every span has a score, which words that stand near it raise;
kinds that plain numbers often resemble need those words.

The expressions never go back over what they have read (possessive
quantifiers, and starts only where a run begins or the last match ended), so
their time grows with the text's length alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text

REPORTED_FROM = 0.5
CONTEXT_RAISES = 0.3
CONTEXT_LENGTH = 60
_BLOCK = 128


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_digits(span)).between(least, most)


def passes_luhn(span: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(span)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(has_digits(13, 19)(span), total % 10 == 0).otherwise(False)


def passes_mod97(span: Column) -> Column:
    """An account number whose remainder modulo 97, with letters as 10 to 35, is 1."""
    compact = F.replace(span, F.lit(" "))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"
        return F.when(letter, rest * 100 + F.ascii(sign) - 55).otherwise(rest * 10 + F.ascii(sign) - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, s: F.when(s == "", r).otherwise(add(r, s))) == 1


def is_address(span: Column) -> Column:
    """Four numbers of at most 255; leading zeros don't count."""
    number = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9]?)"
    return span.rlike(rf"^{number}(?:\.{number}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes, confirms and supports it.

    Only texts with ``sign`` are searched; an empty one stands for any digit.
    """

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "A-Za-z0-9._%+-"
BASE_KINDS = (
    Kind(
        "email",
        "@",
        rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        0.7,
        "mail|contact|write to",
    ),
    Kind("ip", "", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", is_address, 0.5, "ip|host|server|address|login"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9]){12,}+", passes_luhn, 0.7, "card|credit|visa|payment|debit"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), 0.5, "phone|tel|call|mobile|fax"),
)
FURTHER_KINDS = (
    Kind(
        "iban",
        "",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod97,
        0.7,
        "iban|bank|account|konto|compte|cuenta",
    ),
    Kind(
        "national_id",
        "-",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|national id|tax id",
    ),
)
_SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _totals_before(lengths: Column) -> Column:
    """For each entry of a non-empty array, the sum of those before it.

    Sums of whole blocks are added up first, so that an array of many entries
    isn't read from its start for each of them.
    """

    def by_block(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - 1, F.lit(_BLOCK))
        sums = F.transform(starts, lambda at: _total(F.slice(own, at + 1, F.lit(_BLOCK))))
        before = _let(sums, lambda x: F.transform(x, lambda _, i: _total(F.slice(x, F.lit(1), i))))

        def of(blocks: Column) -> Column:
            def at(_: Column, i: Column) -> Column:
                rest = i % _BLOCK
                return F.get(blocks, F.floor(i / _BLOCK).cast("int")) + _total(F.slice(own, i - rest + 1, rest))

            return F.transform(own, at)

        return _let(before, of)

    return _let(lengths, by_block)


def _ends(part: Column) -> Column:
    """A part of a text without its middle, if that is too far from both ends to be context."""
    ends = F.concat(F.left(part, F.lit(CONTEXT_LENGTH)), F.right(part, F.lit(CONTEXT_LENGTH)))
    return F.when(F.length(part) > 2 * CONTEXT_LENGTH, ends).otherwise(part)


def _context(parts: Column, i: Column) -> Column:
    """The CONTEXT_LENGTH characters on each side of match ``i``; ``parts`` holds gaps and matches in turn.

    A gap and a match have four characters or more together, so half as many
    parts as characters reach far enough, however long the text is.
    """
    reach = CONTEXT_LENGTH // 2
    first = F.greatest(F.lit(1), 2 * i + 1 - reach)
    before = F.array_join(F.slice(parts, first, 2 * i + 2 - first), "")
    after = F.array_join(F.slice(parts, 2 * i + 3, F.lit(reach + 1)), "")
    return F.concat_ws("\n", F.right(before, F.lit(CONTEXT_LENGTH)), F.left(after, F.lit(CONTEXT_LENGTH)))


def _supported(pairs: Column, parts: Column, words: str) -> Column:
    """For each match "y" if context words stand near it or near another match of its list, else "n".

    Matches are a list if there are no letters or digits between them.
    """

    def mark(pair: Column, i: Column, around: Column) -> Column:
        near = F.lower(_context(around, i)).rlike(rf"\b(?:{words})")
        return F.concat(F.when(pair["gap"].rlike(r"[\p{L}\p{N}]"), "|").otherwise(""), F.when(near, "y").otherwise("n"))

    marks = _let(parts, lambda around: F.transform(pairs, lambda pair, i: mark(pair, i, around)))
    lists = F.split(F.array_join(marks, ""), r"\|")
    shared = F.transform(lists, lambda own: F.when(F.contains(own, F.lit("y")), F.translate(own, "n", "y")).otherwise(own))
    return F.split(F.array_join(shared, ""), "")


def _proposed(text: Column, between: Column, kind: Kind) -> Column:
    """All valid matches of a kind with their places; ``between`` holds the text around them."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.slice(between, F.lit(1), F.size(between) - 1)
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    parts = F.flatten(F.zip_with(between, matches, lambda gap, match: F.array(_ends(gap), _ends(F.coalesce(match, F.lit(""))))))

    def placed(own: Column) -> Column:
        before = _totals_before(F.transform(own, lambda p: (F.length(p["gap"]) + F.length(p["match"])).cast("long")))
        known = F.struct(before.alias("before"), _supported(own, parts, kind.context).alias("supported"))
        spans = _let(known, lambda k: F.transform(own, lambda pair, i: span(pair, F.get(k["before"], i), F.get(k["supported"], i))))
        return F.filter(spans, lambda s: s.isNotNull())

    def span(pair: Column, before: Column, supported: Column) -> Column:
        start = before + F.length(pair["gap"])
        score = F.lit(kind.score) + F.when(supported == "y", CONTEXT_RAISES).otherwise(0.0)
        found = F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + F.length(pair["match"])).alias("end"),
            score.alias("score"),
        )
        return F.when(kind.valid(pair["match"]), found)

    return _let(pairs, placed)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, and for each kind an array of its spans (kind, start, end, score) in order.

    Places count code points; the end is exclusive. Spans of the first four
    kinds are always kept, those of the others from a score of REPORTED_FROM
    on. A null text counts as empty and has no spans.
    """
    rows = id_and_text(docs).withColumn("text", F.coalesce("text", F.lit("")))
    kinds = BASE_KINDS + FURTHER_KINDS
    rows = rows.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    around = []
    for kind in kinds:
        worth = F.col("has_digit") & F.contains("text", F.lit(kind.sign)) if kind.sign != "@" else F.contains("text", F.lit("@"))
        around.append(F.when(worth, F.split("text", kind.pattern, -1)).alias(f"around_{kind.name}"))
    rows = rows.select("*", *around)
    found = []
    for kind in kinds:
        between = F.col(f"around_{kind.name}")
        spans = F.when(F.size(between) > 1, _proposed(F.col("text"), between, kind))
        spans = F.coalesce(spans, F.array().cast(f"array<{_SPAN}>"))
        if kind in FURTHER_KINDS:
            spans = F.filter(spans, lambda s: s["score"] >= REPORTED_FROM)
        found.append(spans.alias(kind.name))
    return rows.select("doc_id", *found)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise_personal_data(found: DataFrame) -> DataFrame:
    """Counts, the digest of the first four kinds' spans, all spans as text, and the highest score."""
    base = F.concat(*(F.col(k.name) for k in BASE_KINDS))
    every = F.concat(*(F.col(k.name) for k in BASE_KINDS + FURTHER_KINDS))
    return found.select(
        "doc_id",
        *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(every).alias("spans"),
        F.array_max(F.transform(every, lambda s: s["score"])).alias("top_score"),
    )
