"""Transducers that deobfuscate text while tracking each character's source offset."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

# Cyrillic and Greek letters, then dashes and full stops, each mapped to the ASCII character that it resembles.
_HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухһԁԛԝ", "ABESIJKMHOPCTYXaesijopcyxhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυχ", "ABEZHIKMNOPTYXaikvopux")),
    **dict(zip("‐‑‒–−。｡", "-----..")),
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Latin letters, with or without accents, are left unchanged.
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-ž]")

_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"
_SPELLED_NUMBER = re.compile(
    rf"\b(?:plus ?(?=[0-9]|{_DIGIT_NAME}\b)|({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b))?)"
)

_BRACKETED_SIGN = re.compile(r"[\[({<] ?(at|@|dot|\.) ?[\])}>]")
_SPACED_DOT = re.compile(r" dot (?<=\w dot )(?=\w)")
_SPACED_AT = re.compile(
    r" (?:@ (?<=\w @ )(?=\w)|at (?<=\w at )(?=[a-z0-9.-]+(?: dot \w| ?[\[({<] ?(?:dot|\.))))"
)


class Edit(NamedTuple):
    """A substitution of ``replacement`` for the characters from ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterable[Edit]]


def plain_characters(text: str) -> Iterator[Edit]:
    """Yield edits that map homoglyphs, styled letters and Unicode digits to ASCII and remove invisible characters."""
    for match in _UNUSUAL_CHARACTER.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(int(character))
        else:
            replacement = _HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield Edit(*match.span(), replacement)


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals, e.g. ``plus four nine`` to ``+49``."""
    for match in _SPELLED_NUMBER.finditer(_lower_preserving_offsets(text)):
        yield Edit(*match.span(), _DIGITS[match[1]] if match[1] else "+")


def spelled_signs(text: str) -> Iterator[Edit]:
    """Yield edits that convert ``[at]``, ``(dot)`` and similar patterns to ``@`` and ``.``.

    A bare ``at`` is a common word, so it is replaced only before a domain name whose dot is also obfuscated.
    """
    text = _lower_preserving_offsets(text)
    edits = [Edit(*match.span(), ".") for match in _SPACED_DOT.finditer(text)]
    edits += [Edit(*match.span(), "@") for match in _SPACED_AT.finditer(text)]
    for match in _BRACKETED_SIGN.finditer(text):
        start, end = match.span()
        symbol = "@" if match[1] in ("at", "@") else "."
        edits.append(
            Edit(
                start - text.endswith(" ", 0, start),
                end + text.startswith(" ", end),
                symbol,
            )
        )
    last_end = 0
    for edit in sorted(edits):
        if edit.start >= last_end:
            last_end = edit.end
            yield edit


TRANSDUCERS: tuple[Transducer, ...] = (plain_characters, spelled_digits, spelled_signs)


class NormalizedText:
    """Text normalized by applying transducers in sequence, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._steps: list[tuple[list[int], list[Edit]]] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the source."""
        for offsets, edits in reversed(self._steps):
            start = _get_source_span(start, offsets, edits)[0]
            end = _get_source_span(end - 1, offsets, edits)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        offsets = []
        cursor = 0
        output_length = 0
        for start, end, replacement in edits:
            parts += [self.text[cursor:start], replacement]
            offsets.append(output_length + start - cursor)
            cursor = end
            output_length = offsets[-1] + len(replacement)
        self.text = "".join(parts) + self.text[cursor:]
        self._steps.append((offsets, edits))


def _get_source_span(
    position: int, offsets: list[int], edits: list[Edit]
) -> tuple[int, int]:
    """Map one output character to its input span. ``offsets`` holds the start of each edit in the output."""
    edit_index = bisect_right(offsets, position) - 1
    if edit_index < 0:
        return position, position + 1
    start, end, replacement = edits[edit_index]
    offset_after_edit = position - offsets[edit_index] - len(replacement)
    return (
        (start, end)
        if offset_after_edit < 0
        else (end + offset_after_edit, end + offset_after_edit + 1)
    )


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase ``text`` without shifting offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()
