"""Heuristic labellers and hashed text features for the quality classifier."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanrisk.llm.arrays import RaggedArray, find_words, mix64, to_utf8_bytes
from loanrisk.llm.label_model import ABSTAIN, BAD, GOOD

N_FEATURES = 2**16

# Smoothing constant, since frequencies are noisy in short texts. Feature values are halved at this word count.
_FEW_WORDS = 5

# Frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to in a is that it for with as was on be by at this from are
    der die das und den von zu mit ist nicht ein eine auf für im dem des sich
    le la les de et un une du en que est pour dans qui pas sur au avec
    el los las y del por con una se no es su para al lo
"""

_OTHER, _LOWER, _UPPER, _DIGIT, _FULL_STOP, _PUNCTUATION, _BEYOND_ASCII = range(7)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".!?")] = _FULL_STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = _PUNCTUATION
_BYTE_CLASSES[128:] = _BEYOND_ASCII

# Minimum UTF-8 lead byte for scripts from Greek onwards.
_FIRST_NON_LATIN_BYTE = 0xCE


class WordSignals:
    """Word-level signals for a batch of texts. Each signal has one value per word, which labellers average per text."""

    def __init__(self, texts: pa.Array):
        encoded = to_utf8_bytes(texts)
        self._bytes = encoded.values
        self._starts, self._ends, words = find_words(encoded)
        self._hashes = words.values
        self._owners = words.owners
        self.n_words = words.lengths
        self._first, self._last = (
            _BYTE_CLASSES[self._bytes[self._starts]],
            _BYTE_CLASSES[self._bytes[self._ends - 1]],
        )
        self._second = _BYTE_CLASSES[
            self._bytes[np.minimum(self._starts + 1, self._ends - 1)]
        ]
        self._next_to_last = _BYTE_CLASSES[
            self._bytes[np.maximum(self._ends - 2, self._starts)]
        ]

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, word_values, len(self.n_words)) / np.maximum(
            self.n_words, 1
        )

    def is_beyond_latin(self) -> np.ndarray:
        return self._bytes[self._starts] >= _FIRST_NON_LATIN_BYTE

    def is_function_word(self) -> np.ndarray:
        return np.isin(
            self._hashes,
            find_words(to_utf8_bytes(pa.array([_FUNCTION_WORDS]))).hashes.values,
        )

    def has_symbol(self) -> np.ndarray:
        return (self._first == _OTHER) | (self._last == _OTHER)

    def is_shouted(self) -> np.ndarray:
        return (self._second == _UPPER) & (self._ends - self._starts > 1)

    def ends_sentence(self) -> np.ndarray:
        return self._last == _FULL_STOP

    def ends_in_letter(self) -> np.ndarray:
        return np.isin(self._last, [_LOWER, _UPPER, _BEYOND_ASCII])

    def echoes(self) -> np.ndarray:
        """Flag words that repeat one of the previous two words."""
        word_keys = self._in_text()
        is_repeat = np.zeros(len(self._hashes), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= word_keys[lag:] == word_keys[:-lag]
        return is_repeat

    def recurs(self) -> np.ndarray:
        """Flag words that repeat one of the previous 50 words."""
        word_keys = self._in_text()
        is_repeat = np.zeros(len(self._hashes), bool)
        packed_keys = np.sort(
            word_keys << 32 | np.arange(len(word_keys), dtype=np.uint64)
        )
        is_repeat[packed_keys[1:][np.diff(packed_keys) <= 50] & 0xFFFFFFFF] = True
        return is_repeat

    def features(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's sorted feature ids and their smoothed square-root relative frequencies.

        Each word contributes two features: the word itself, and its shape combined with a nearby-repeat flag.
        """
        shapes = np.zeros(len(self._hashes), np.uint64)
        for component in (
            self._first,
            self._second,
            self._next_to_last,
            self._last,
            self.echoes(),
        ):
            shapes = shapes * 8 + component
        feature_ids = (np.array([self._hashes, mix64(shapes)]) % N_FEATURES).astype(
            np.int64
        )
        flat_indices, counts = np.unique(
            self._owners * N_FEATURES + feature_ids, return_counts=True
        )
        row_indices, feature_ids = np.divmod(flat_indices, N_FEATURES)
        offsets = np.searchsorted(row_indices, np.arange(len(self.n_words) + 1))
        return RaggedArray(feature_ids, offsets), np.sqrt(
            counts * self.n_words[row_indices]
        ) / (self.n_words[row_indices] + _FEW_WORDS)

    def _in_text(self) -> np.ndarray:
        """Return word hashes salted by row index, so that equal words match only within the same text."""
        return self._hashes + self._owners.astype(np.uint64)


class Labeller(NamedTuple):
    """Vote good if a signal's mean is within ``usual``, bad if it is outside ``tolerable``, and otherwise abstain.

    Also abstains on texts shorter than ``min_words`` and on texts mostly in non-Latin scripts.
    """

    name: str
    measure: Callable[[WordSignals], np.ndarray]
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int

    def vote(self, signals: WordSignals) -> np.ndarray:
        mean = signals.mean(self.measure(signals))
        is_usual, is_tolerable = (
            (low <= mean) & (mean <= high) for low, high in (self.usual, self.tolerable)
        )
        should_abstain = (signals.n_words < self.min_words) | (
            signals.mean(signals.is_beyond_latin()) > 0.5
        )
        return np.select(
            [should_abstain, is_usual, ~is_tolerable], [ABSTAIN, GOOD, BAD], ABSTAIN
        )


LABELLERS = (
    Labeller(
        "symbols",
        WordSignals.has_symbol,
        usual=(0, 0.05),
        tolerable=(0, 0.25),
        min_words=3,
    ),
    Labeller(
        "capitals",
        WordSignals.is_shouted,
        usual=(0, 0.1),
        tolerable=(0, 0.4),
        min_words=3,
    ),
    Labeller(
        "plain words",
        WordSignals.ends_in_letter,
        usual=(0.7, 1),
        tolerable=(0.55, 1),
        min_words=15,
    ),
    Labeller(
        "stutter", WordSignals.echoes, usual=(0, 0.12), tolerable=(0, 0.3), min_words=10
    ),
    Labeller(
        "narrow vocabulary",
        WordSignals.recurs,
        usual=(0, 0.4),
        tolerable=(0, 0.5),
        min_words=30,
    ),
    Labeller(
        "sentences",
        WordSignals.ends_sentence,
        usual=(0.025, 0.2),
        tolerable=(0.005, 0.4),
        min_words=50,
    ),
    Labeller(
        "function words",
        WordSignals.is_function_word,
        usual=(0.12, 0.6),
        tolerable=(0.05, 0.75),
        min_words=30,
    ),
)
