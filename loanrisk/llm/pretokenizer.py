"""Split text into the pre-tokens of a byte-level BPE tokenizer and count the tokens in each."""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import count

import regex
from tokenizers import Tokenizer

# Default split pattern of a byte-level pre-tokenizer, used unless the tokenizer config overrides it.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_CLASS = re.compile(r"\[(?:\\.|[^]\\])+]|\\p\{\w+}|\\s")

# Sentinel for any special token, which always counts as one token. Splitting ordinary text never produces it.
SPECIAL = ""


class PreTokenizer:
    """Apply the steps of a ``tokenizers`` config that precede the BPE merges.

    The library is slow because it tracks the source offset of every character. As a fast path, text is split directly
    with the config's regex, provided a probe string shows that both paths handle each of its characters identically.
    All other text falls back to the library.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        steps = (config["pre_tokenizer"] or {}).get(
            "pretokenizers", [config["pre_tokenizer"] or {}]
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if steps[-1].get("type") != "ByteLevel" or any(
            t[flag] for t in config["added_tokens"] for flag in unsupported_flags
        ):
            raise ValueError(
                "only byte-level tokenizers whose special tokens match literally are supported"
            )
        self._split = _expand_character_classes(
            steps[0].get("pattern", {}).get("Regex", _BYTE_LEVEL_SPLIT)
        ).findall
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._between_specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        ).split
        self._lowers = self._normalized("A") == "a"
        self._plain: set[str] = set()
        self._unusual: set[str] = set()

        # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from 256 up.
        extra_code_points = count(256)
        self._symbols = [
            byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
            for byte in range(256)
        ]
        self._bytes = {symbol: byte for byte, symbol in enumerate(self._symbols)}

    def split(self, text: str) -> list[str]:
        """Return the normalized pre-tokens of ``text`` as plain strings."""
        first_segment, *remaining_segments = self._between_specials(text)
        split = self._split_directly if self._is_plain(text) else self._split_by_library
        pre_tokens = split(first_segment)
        for segment in remaining_segments:
            pre_tokens += [SPECIAL, *split(segment)]
        return pre_tokens

    def count_pieces(self, pre_token: str) -> int:
        if pre_token == SPECIAL:
            return 1
        return len(
            self._library.model.tokenize(
                pre_token.encode().decode("latin-1").translate(self._symbols)
            )
        )

    def _is_plain(self, text: str) -> bool:
        unverified_chars = set(text) - self._plain
        for character in unverified_chars - self._unusual:
            probe = character.join(
                ["", "a", "a", " 1", "1 .", ". ", " '", "", " A", ""]
            )
            splits_match = self._split_directly(probe) == self._split_by_library(probe)
            (
                self._plain
                if splits_match and unicodedata.category(character) != "Cn"
                else self._unusual
            ).add(character)
        return unverified_chars <= self._plain and unicodedata.is_normalized(
            "NFC", text
        )

    def _split_directly(self, text: str) -> list[str]:
        return self._split(text.lower() if self._lowers else text)

    def _split_by_library(self, text: str) -> list[str]:
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
            self._normalized(text)
        )
        return [
            symbols.translate(self._bytes).encode("latin-1").decode()
            for symbols, _ in pre_tokens
        ]

    def _normalized(self, text: str) -> str:
        normalizer = self._library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _expand_character_classes(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with character classes expanded to 16-bit code point ranges, which matches twice as fast."""
    alphabet = "".join(map(chr, range(2**16)))

    def expand_to_ranges(character_class: re.Match) -> str:
        prefix = "[^" if character_class[0].startswith("[^") else "["
        runs = regex.findall(character_class[0].replace(prefix, "[", 1) + "+", alphabet)
        return (
            prefix
            + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            + "]"
        )

    return re.compile(
        _CHARACTER_CLASS.sub(expand_to_ranges, pattern.replace(r"\S", r"[^\s]"))
    )
