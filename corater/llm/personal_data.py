"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after the transducers in :mod:`corater.llm.disguises` have normalized
it. Matches in the normalized text are mapped back, so all spans are code point offsets into the original text.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from corater.llm.batches import map_texts
from corater.llm.disguises import TRANSDUCERS, RewrittenText, Transducer

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)


class Span(NamedTuple):
    """Location of a PII match, end exclusive. ``disguised`` is true if it was only found after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character.isdigit()]


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15


# (*SKIP) stops the engine from retrying inside a run that failed to match, keeping long runs linear in time.
DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_TYPES = tuple(DETECTORS)


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Return ``doc_id, spans`` for each row of ``docs(doc_id, text)``, with spans from :func:`find_spans`.

    Null or empty text has no spans. Duplicate rows and rows with null ids are preserved, other columns are ignored,
    and empty input returns no rows. Long texts are scanned whole, with one copy in memory per transducer that changes
    the text. No shuffle is required.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        partial(_scan, transducers=transducers, mask=False),
        _SPANS_SCHEMA,
    )


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Like :func:`find_personal_data`, but also return ``text`` with each span masked by type, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one mask with the type of the first span. Null text becomes an empty string.
    """
    scan = partial(_scan, transducers=transducers, mask=True)
    return map_texts(
        docs.select("doc_id", "text"), scan, f"{_SPANS_SCHEMA}, text string"
    )


def find_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the PII spans in ``text``, sorted by type in ``PII_TYPES`` order and then by position.

    Plain spans are the leftmost non-overlapping matches of each type that pass validation; substrings of an invalid
    match are not retried. An obfuscated span is included unless a plain span of the same type contains it.
    """
    rewrites, normalized = [], text
    for transducer in transducers:
        if edits := list(transducer(normalized)):
            rewrites.append(RewrittenText(normalized, edits))
            normalized = rewrites[-1].text

    spans = []
    for pii_type in PII_TYPES:
        plain_spans = list(_detect_spans(pii_type, text))
        matches = [Span(pii_type, start, end, False) for start, end in plain_spans]
        for start, end in _detect_spans(pii_type, normalized) if rewrites else ():
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            n_preceding = bisect_right(plain_spans, start, key=lambda span: span[0])
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                matches.append(Span(pii_type, start, end, True))
        spans += sorted(matches)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in ``text`` with a placeholder for its type, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(pii_type: str, text: str) -> Iterator[tuple[int, int]]:
    pattern, is_valid = DETECTORS[pii_type]
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _scan(texts: pa.Array, transducers: Sequence[Transducer], mask: bool) -> list[list]:
    texts = texts.to_pylist()
    spans = [find_spans(text, transducers) for text in texts]
    return [spans, list(map(mask_spans, texts, spans))] if mask else [spans]
