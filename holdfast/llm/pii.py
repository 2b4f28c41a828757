"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a validator checks them, and context words raise or lower their
scores. Email addresses, IPv4 addresses, long card numbers and international phone numbers pass the
default threshold in any context. Low-confidence patterns need a supporting context word.
Each text is processed independently, so no shuffle is needed.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import make_text_udf
from holdfast.llm.documents import doc_id, sanitized_text

MIN_SCORE = 0.5
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.25
# Words that suggest a number or address belongs to a product or a manual rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy version isbn sku serial invoice order".split()
)
_WORD_PATTERN = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one type of PII.

    ``trigger`` is a cheap RE2 prefilter that must match every text containing a valid match. It is
    vectorised over a whole batch, so most texts are never searched with ``pattern``.
    """

    kind: str
    trigger: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a span for each leftmost non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match.group()):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - _CONTEXT_CHARS) : start]
        context_words = set(
            _WORD_PATTERN.findall(
                f"{left_context} {text[end : end + _CONTEXT_CHARS]}".lower()
            )
        )
        has_supporting_word = not context_words.isdisjoint(
            self.supporting_words.split()
        )
        has_negative_word = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                1.0,
                self.score
                + _SUPPORT * has_supporting_word
                - _DOUBT * has_negative_word,
            ),
            6,
        )


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char.isdigit()]


def passes_luhn(candidate: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = _extract_digits(candidate)
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Return whether the candidate has a valid IBAN length and mod-97 checksum."""
    compact = candidate.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_ipv4(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        return not ipaddress.IPv6Address(candidate).is_unspecified
    except ValueError:
        return False


def _is_issuable_ssn(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_PATTERN = "(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:]"
)
# The lookbehinds in the first two patterns do not affect the matches. They avoid rescanning a long
# run of letters or digits from each of its characters.
RECOGNISERS = (
    Recogniser(
        kind="email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        confirms=bool,
        score=0.9,
        supporting_words="email mailto contact write reply",
    ),
    Recogniser(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_is_ipv4,
        score=0.8,
        supporting_words="ip address host client login",
    ),
    Recogniser(
        kind="card",
        trigger=r"[0-9](?:[ -]?[0-9]){15}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=lambda candidate: 16 <= len(_extract_digits(candidate)) <= 19
        and passes_luhn(candidate),
        score=0.85,
        supporting_words="card credit debit visa mastercard cvv expires",
    ),
    Recogniser(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda candidate: 8 <= len(_extract_digits(candidate)) <= 15,
        score=0.8,
        supporting_words="phone telephone tel mobile call fax",
    ),
    Recogniser(
        kind="card_among_digits",
        trigger=r"[0-9](?:[ -]?[0-9]){16}",
        pattern=rf"(?<=[0-9][ -]){_CARD_PATTERN}(?![0-9])|(?<![0-9]){_CARD_PATTERN}(?=[ -][0-9])",
        confirms=passes_luhn,
        score=0.6,
        supporting_words="card credit debit visa mastercard cvv expires",
    ),
    Recogniser(
        kind="iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        confirms=passes_mod_97,
        score=0.8,
        supporting_words="iban bank account transfer",
    ),
    Recogniser(
        kind="ipv6",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        confirms=_is_ipv6,
        score=0.6,
        supporting_words="ip ipv address host client login",
    ),
    Recogniser(
        kind="local_phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![0-9+][ .-]?|\w)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirms=bool,
        score=0.3,
        supporting_words="phone telephone tel mobile call fax",
    ),
    Recogniser(
        kind="secret",
        trigger=_SECRET_ASSIGNMENT_PATTERN,
        pattern=_SECRET_ASSIGNMENT_PATTERN + r" ?[\"']?\K[^\s\"']{8,}",
        confirms=lambda candidate: bool(_extract_digits(candidate)),
        score=0.6,
        supporting_words="password passwd login auth bearer",
    ),
    Recogniser(
        kind="short_card",
        trigger=r"[0-9](?:[ -]?[0-9]){12}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=lambda candidate: 13 <= len(_extract_digits(candidate)) <= 15
        and passes_luhn(candidate),
        score=0.3,
        supporting_words="card credit debit visa amex diners cvv expires",
    ),
    Recogniser(
        kind="ssn",
        trigger=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_issuable_ssn,
        score=0.3,
        supporting_words="ssn social security taxpayer",
    ),
)


def _find_pii_spans(
    texts: pa.Array, recognisers: Sequence[Recogniser], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recogniser in recognisers:
        prefilter_mask = pc.match_substring_regex(texts, recogniser.trigger)
        for row_index in np.flatnonzero(prefilter_mask.to_numpy(zero_copy_only=False)):
            spans = recogniser.spans(texts[row_index].as_py())
            spans_by_row[row_index].extend(
                span for span in spans if span.score >= min_score
            )
    return spans_by_row


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicate rows and null ids.

    Spans are ordered by recogniser and then by start; spans of different kinds may overlap. Texts
    are searched without truncation, null or empty texts have no spans, and other columns are
    ignored.
    """
    spans_udf = make_text_udf(
        lambda texts: _find_pii_spans(texts, recognisers, min_score), _SPANS_SCHEMA
    )
    return docs.select(doc_id(), spans_udf(sanitized_text()).alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans merge into the first span's placeholder. Null or PII-free texts are unchanged.
    """

    def mask_or_null(texts: pa.Array) -> list[str | None]:
        spans_by_row = _find_pii_spans(texts, recognisers, min_score)
        return [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]

    mask_udf = make_text_udf(mask_or_null, "string")
    return docs.withColumn("text", F.coalesce(mask_udf(sanitized_text()), "text"))
