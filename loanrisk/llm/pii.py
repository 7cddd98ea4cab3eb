"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.deobfuscation import TRANSDUCERS, NormalizedText, Transducer
from loanrisk.llm.frames import map_text_batches

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match as code point offsets into the source text, with ``end`` exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add ``pii_spans``: each match's ``kind``, ``start`` and ``end``, and whether it was obfuscated (``disguised``).

    Each text is scanned in full, before and after normalization by ``transducers``. Spans from the second scan are
    mapped back to source offsets and added unless the first scan found an identical span; they never replace one.
    Spans are ordered by kind (email, ip, card, phone) and then by position. Runtime is linear in text length.

    Rows are processed independently, with no shuffle. Null text has no spans. Other columns are preserved unless
    the added column overwrites them. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, transducers) for text in texts.to_pylist()],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("pii_spans", map_text_batches(scan_batch, _SPANS_TYPE))


def redact_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``<email>``.

    Overlapping spans merge into one placeholder with the kind of the earliest span. All other characters, including
    homoglyphs, are unchanged. Null text and other columns are preserved. Empty input produces empty output.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_spans(text, find_spans(text, transducers))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), map_text_batches(redact_batch, "string"))
    )


def find_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    normalized = NormalizedText(text, transducers)
    spans = []
    for kind, detect in DETECTORS.items():
        raw_spans = set(detect(text))
        deobfuscated_spans = (
            starmap(normalized.source_span, detect(normalized.text))
            if normalized.text != text
            else ()
        )
        spans += [
            Span(kind, *span, span not in raw_spans)
            for span in sorted(raw_spans.union(deobfuscated_spans))
        ]
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from the ``@`` to avoid trying every start offset in a long word."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _DOTTED_QUAD.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _DIGIT_GROUPS.finditer(text):
        digits = _extract_digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_NUMBER.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


DETECTORS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
