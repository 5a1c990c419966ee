"""Personal data in documents: proposed by patterns, confirmed by checksums and context.

Four base kinds are always reported: e-mail addresses, IPv4 addresses, payment cards
(Luhn) and international phone numbers. Further kinds start from a score for their
pattern and gain or lose by words just before them: bank accounts (IBAN, mod 97),
national phone numbers and social security numbers. They are reported when the score
reaches ``MIN_SCORE`` and nothing reported already covers them.

Positions are code points, ends exclusive. NULL texts count as empty. Every pattern
runs in time linear in the text, also on long runs of digits or letters.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import by_slices, documents_of, packed, unpacked, whole_text


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone", "ssn")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns start with a plain character class, which a search skips to quickly; what must not
# stand before a match is tested after that first character.
# A number cannot start inside a run of digits: the whole run was tried from its first digit.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The rest of the longest candidate is only looked at, so another one may start inside it.
IBAN = re.compile(r"[A-Z](?<!\w[A-Z])(?=([A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
# Characters of an account number by country; of other countries every length is tried.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTH = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
NATIONAL_PHONE = re.compile(
    r"[(0-9](?<![0-9+.-][(0-9])(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
)
SSN = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that speak for a kind, and words that speak against any, within CONTEXT_CHARS before it.
CONTEXT_CHARS = 40
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b"),
    "national_phone": re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone)\b"),
    "ssn": re.compile(r"\b(?:ssn|social security)\b"),
}
AGAINST = re.compile(r"\b(?:order|invoice|version|isbn|part|model|sku)\b")
START_SCORE = {"iban": 0.7, "national_phone": 0.4, "ssn": 0.4}
CONTEXT_GAIN, CONTEXT_LOSS, MIN_SCORE = 0.3, 0.3, 0.6


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest local part before it that no earlier address has used."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Each candidate up to the last space, or its end, where it is a valid account number."""
    free = 0
    for m in IBAN.finditer(text):
        start, end = m.start(), m.end(1)
        while start >= free and end > start:
            account = text[start:end]
            n = len(account) - account.count(" ")
            if n == IBAN_LENGTH.get(account[:2], n) and passes_mod97(account):
                yield start, end
                free = end
            end = text.rfind(" ", start, end)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def _matching(pattern: re.Pattern, valid: Callable[[str], bool], text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _scored(kind: str, text: str, start: int) -> float:
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    gain = CONTEXT_GAIN if CONTEXT[kind].search(before) else 0.0
    return START_SCORE[kind] + gain - (CONTEXT_LOSS if AGAINST.search(before) else 0.0)


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind in the order of ``KINDS``."""
    spans = [Span("email", *x, 1.0) for x in _emails(text)]
    spans += [Span("ip", *x, 1.0) for x in _matching(IP, _is_ip, text)]
    spans += [Span("card", *x, 1.0) for x in _matching(CARD, _is_card, text)]
    spans += [Span("phone", *x, 1.0) for x in _matching(PHONE, _is_phone, text)]
    proposed = [("iban", x) for x in _ibans(text)]
    proposed += [("national_phone", m.span()) for m in NATIONAL_PHONE.finditer(text)]
    proposed += [("ssn", m.span()) for m in SSN.finditer(text)]
    if proposed:
        covered = sorted((s.start, s.end) for s in spans)
        starts, reach = [a for a, _ in covered], list(accumulate((b for _, b in covered), max))
        for kind, (start, end) in sorted(proposed, key=lambda x: x[1]):
            score = _scored(kind, text, start)
            if score >= MIN_SCORE and not _overlaps(starts, reach, start, end):
                spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _overlaps(starts: list[int], reach: list[int], start: int, end: int) -> bool:
    """Whether a span meets any of those with the sorted ``starts``; ``reach`` is the furthest end up to each."""
    before = bisect_left(starts, end)
    return before > 0 and reach[before - 1] > start


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def spans_of(text: Column) -> Column:
    """The spans of a text column, found in Arrow batches."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = lambda part: [[s._asdict() for s in find_spans(t)] for t in part.to_pylist()]
        return by_slices(lambda part: pa.array(found(part), SPANS_ARROW), texts)

    return find(text)


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text`` and ``n_chars`` counted anew; NULL texts stay NULL."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        cleaned = lambda part: [None if t is None else redact(t, find_spans(t)) for t in part.to_pylist()]
        return by_slices(lambda part: pa.array(cleaned(part), pa.string()), texts)

    texts = docs.withColumn("text", clean(F.col("text")))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else texts


def with_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``pii``, the spans found in each whole text."""
    return unpacked(packed(docs).withColumn("pii", spans_of(whole_text("row.text"))), ["pii"])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = with_personal_data(documents_of(spark, folder).select("doc_id", "text"))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("pii")).alias("spans"))
