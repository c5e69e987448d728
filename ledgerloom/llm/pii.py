"""PII detection and redaction using regex matching, checksum validation and context keyword scoring."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.tasks import make_scalar_udf

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``trigger`` is a cheap prefilter that skips most texts, so every match of ``pattern`` must contain a match of it.
    If the pattern starts with a repeated character class, set ``opening`` to that class so that a long run is tried
    once rather than at every offset. A ``fallback`` recognizer skips spans fully covered by earlier recognizers.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[str], bool] = bool
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()
    trigger: str = "[0-9]"
    opening: str | None = None
    fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield scored, leftmost non-overlapping matches. Matches that fail validation are dropped and not retried."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}")
            if self.opening
            else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            start, end = match.span()
            if self.is_valid(match[0]):
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                yield Span(
                    self.kind,
                    start,
                    end,
                    self._score_among(set(re.findall("[a-z]+", context.lower()))),
                )

    def _score_among(self, context_words: set[str]) -> float:
        has_positive = not context_words.isdisjoint(self.support)
        has_negative = not context_words.isdisjoint(self.doubt)
        return round(
            min(
                1.0,
                max(
                    0.0,
                    self.score
                    + POSITIVE_CONTEXT_BONUS * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative,
                ),
            ),
            6,
        )


def is_card_number(text: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an international bank account number (IBAN)."""
    compact = text.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_high_entropy(text: str) -> bool:
    bits_per_char = -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
    return bits_per_char >= 3 and 2 <= len(_extract_digits(text)) < len(text)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = ("phone", "telephone", "tel", "call", "mobile", "fax", "telefon")
_NETWORK_KEYWORDS = ("ip", "address", "host", "server", "client", "login")
_CATALOG_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "version",
    "release",
    "section",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        0.85,
        support=("email", "mail", "contact", "write"),
        trigger="@",
        opening="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        0.7,
        _is_ipv4,
        _NETWORK_KEYWORDS,
        _CATALOG_KEYWORDS,
        opening="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        is_card_number,
        _CARD_KEYWORDS,
        _CATALOG_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone_number,
        _PHONE_KEYWORDS,
        _CATALOG_KEYWORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        0.85,
        is_iban,
        support=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "card_among_digits",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        0.6,
        is_card_number,
        _CARD_KEYWORDS,
        _CATALOG_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        support=_PHONE_KEYWORDS,
        doubt=_CATALOG_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        _is_social_security_number,
        support=("ssn", "social", "security", "taxpayer"),
        doubt=_CATALOG_KEYWORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
        _NETWORK_KEYWORDS,
        trigger=":",
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_+/-]{20,}",
        0.3,
        _has_high_entropy,
        support=("token", "key", "apikey", "secret", "password", "bearer"),
        opening="[A-Za-z0-9_+/-]",
        fallback=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans ordered by recognizer and start. Needs no shuffle.

    Spans of different kinds may overlap. At the default ``min_score``, negative context never suppresses a valid
    email, IPv4 address, card number, international phone number or IBAN. A null or empty text has no spans.
    Duplicate rows and rows with null ids are scanned like any other, and other columns are ignored.
    """
    spans_udf = make_scalar_udf(
        lambda text: _find_spans(text, recognizers, min_score), _SPANS_TYPE
    )
    return docs.select("doc_id", spans_udf(text_of()).alias("spans"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and other columns.

    Overlapping spans are merged into one placeholder, named after the first. Null texts and texts without PII are unchanged.
    """
    mask_udf = make_scalar_udf(
        lambda text: _mask_spans(text, _find_spans(text, recognizers, min_score)),
        "string",
    )
    return docs.withColumn("text", coalesce(mask_udf(text_of()), "text"))


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    matched_triggers = {
        trigger
        for trigger in {recognizer.trigger for recognizer in recognizers}
        if re.search(trigger, text)
    }
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        if recognizer.trigger not in matched_triggers:
            continue
        for span in recognizer.spans(text):
            if span.score >= min_score and not (
                recognizer.fallback and all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Return the masked text, or None if there are no spans, to avoid serializing unchanged text back to the JVM."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:] if parts else None
