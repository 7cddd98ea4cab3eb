"""NumPy helpers with which a task handles many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays for this much text stay in a processor's cache.
SLICE_BYTES = 2**17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 2**64))


class RaggedArray(NamedTuple):
    """Sequences laid end to end: number ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its sequence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no column changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of strings or binaries; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows that hold about ``n_bytes`` together. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // n_bytes)):
        yield slice(start, start + length)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``n_bytes`` in the column ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_text_slices(batch["text"], n_bytes))


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_rows``, none of them empty."""
    held, n_held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, n_rows):
            held.append(batch[start : start + n_rows])
            n_held += held[-1].num_rows
            if n_held >= n_rows:
                whole = pa.concat_batches(held)
                held = []
                n_held = 0
                yield whole
    if held:
        yield pa.concat_batches(held)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_odd_multipliers(first: int, count: int) -> np.ndarray:
    """Part of a fixed, endless list of random odd numbers. Multiplying by one permutes all integers."""
    return mix64(
        np.arange(first + 1, first + count + 1, dtype=np.uint64) * _BASE
    ) | np.uint64(1)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive unsigned values, in their type, by doubling the window."""
    modulus = 2 ** (8 * values.itemsize)
    hashes = values
    covered = 1
    base = int(_BASE) % modulus
    for bit in bin(width)[3:]:
        hashes = hashes[:-covered] * pow(base, covered, modulus) + hashes[covered:]
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + values[covered:]
            covered += 1
    return hashes * base


def shingle_hashes(sequences: RaggedArray, width: int) -> RaggedArray:
    """32-bit hashes of each sequence's windows. A shorter sequence is one shingle, and an empty one has none."""
    values, is_start, offsets = _shingle_layout(sequences, width)
    hashes = window_hashes(values.astype(np.uint32, copy=False), width)[is_start]
    hashes ^= hashes >> 15
    hashes *= _BASE.astype(np.uint32)
    return RaggedArray(hashes, offsets)


def shingle_sets(sequences: RaggedArray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each sequence of positive symbols, as sorted numbers.

    These are not hashes: within one call, two numbers are equal exactly if their shingles are.
    """
    values, is_start, offsets = _shingle_layout(sequences, width)
    numbers, bound, base = (
        np.zeros(len(is_start), np.int64),
        1,
        int(values.max(initial=0)) + 1,
    )
    for position in range(width):
        if bound * base >= 2**63:
            numbers, bound = np.unique(numbers, return_inverse=True)[1], len(numbers)
        numbers *= base
        numbers += values[position : position + len(numbers)]
        bound *= base
    numbers, is_new = numbers[is_start], np.ones(offsets[-1] + 1, bool)
    for start, end in pairwise(offsets):
        numbers[start:end].sort()
    is_new[1:-1] = numbers[1:] != numbers[:-1]
    is_new[offsets] = True
    return [numbers[start:end][is_new[start:end]] for start, end in pairwise(offsets)]


def _shingle_layout(
    sequences: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values with zeros after short sequences, which of their windows are shingles, and the offsets of those."""
    lengths = sequences.lengths
    padding = np.maximum(width - lengths, 0)
    values = np.insert(sequences.values, np.repeat(sequences.offsets[1:], padding), 0)
    counts = np.where(lengths > 0, lengths + padding - width + 1, 0)
    is_start = np.ones(len(values), bool)
    is_start[
        concat_ranges(
            lengths_to_offsets(lengths + padding)[:-1] + counts,
            lengths + padding - counts,
        )
    ] = False
    return values, is_start[: len(values) - width + 1], lengths_to_offsets(counts)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Hash along the last axis. Equal rows hash differently at different places of the axis before it."""
    if matrix.itemsize == 4 and matrix.shape[-1] % 2 == 0:
        matrix = np.ascontiguousarray(matrix).view(np.uint64)
    places = generate_odd_multipliers(matrix.shape[-1], matrix.shape[-2])
    return mix64(
        matrix.astype(np.uint64, copy=False)
        @ generate_odd_multipliers(0, matrix.shape[-1])
        + places
    )


class WordSpans(NamedTuple):
    """Where the words of some texts lie in their bytes, and for each text the hashes of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def find_words(texts: RaggedArray) -> WordSpans:
    """Words are separated by ASCII white space, and hashed with A to Z in lower case."""
    data = texts.values
    inside = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[texts.offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1

    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    terms = np.cumprod(np.broadcast_to(_BASE, len(data))) * (lowered * inside)
    sums = (
        np.add.reduceat(terms, starts)
        * np.cumprod(np.broadcast_to(_INVERSE_BASE, len(data)))[starts]
    )
    hashes = mix64(sums * _BASE + (ends - starts).astype(np.uint64))
    return WordSpans(
        starts, ends, RaggedArray(hashes, np.searchsorted(starts, texts.offsets))
    )
