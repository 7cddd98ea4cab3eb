"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_MAX_RUNS_IN_MEMORY = 8


@dataclass(frozen=True)
class ScratchSpace:
    """Task storage that spills arrays of more than ``capacity`` items to memory-mapped files in ``folder``, if set.

    The files are anonymous, so they are deleted when their arrays are freed, or on process exit if an executor is lost.
    """

    folder: str | None
    capacity: int = 2**20

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def spills(self, n_items: int) -> bool:
        return self.folder is not None and n_items > self.capacity

    def zeros(self, n_items: int, dtype: np.dtype) -> np.ndarray:
        if not self.spills(n_items):
            return np.zeros(n_items, dtype)
        with self.file() as file:
            return np.memmap(file, dtype, "w+", shape=n_items).view(np.ndarray)

    def blocks(self, n_items: int) -> Iterator[slice]:
        """Return slices for processing a large array in bounded memory."""
        step = max(1, self.capacity // 8)
        return (
            slice(start, min(start + step, n_items))
            for start in range(0, n_items, step)
        )


class SpooledArray:
    """An append-only array whose length need not be known in advance."""

    def __init__(self, scratch: ScratchSpace, dtype: np.dtype):
        self._scratch = scratch
        self._dtype = dtype
        self._file = io.BytesIO()
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        self.length += len(values)
        if isinstance(self._file, io.BytesIO) and self._scratch.spills(self.length):
            buffer, self._file = self._file, self._scratch.file()
            self._file.write(buffer.getbuffer())
        self._file.write(np.asarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        with self._file as file:
            if isinstance(file, io.BytesIO):
                return np.frombuffer(file.getvalue(), self._dtype)
            file.flush()
            return np.memmap(file, self._dtype, "r").view(np.ndarray)


class ExternalPriorityQueue:
    """A priority queue of tuples, pushed and popped in bulk as matrices whose first row holds the keys.

    The smallest tuples are held in a sorted head buffer. The rest are stored in sorted runs, which are merged and
    spilled to disk whenever memory is full, and are only read sequentially.
    """

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._head = np.zeros((2, 0), np.int64)
        self._unsorted: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._n_unspilled = self._length = 0

    def __len__(self) -> int:
        return self._length

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by key."""
        self._length += tuples.shape[1]
        n_head = tuples[0].searchsorted(self._head[0, -1]) if self._head.size else 0
        if n_head:
            self._head = _merge_sorted_runs([self._head, tuples[:, :n_head]])
        if n_head < tuples.shape[1]:
            self._unsorted.append(tuples[:, n_head:])
            self._n_unspilled += tuples.shape[1] - n_head
            if self._scratch.spills(2 * self._n_unspilled):
                self._spill()

    def peek(self, batch_size: int) -> np.ndarray:
        """Return at least one and at most ``batch_size`` of the smallest tuples in order, without removing them."""
        if not self._head.size:
            self._refill(4 * batch_size)
        return self._head[:, :batch_size]

    def drop(self, n_tuples: int) -> None:
        """Remove the first ``n_tuples`` tuples returned by ``peek``."""
        self._head = self._head[:, n_tuples:]
        self._length -= n_tuples

    def drained(self, batch_size: int) -> Iterator[np.ndarray]:
        """Pop all tuples in order, at most ``batch_size`` at a time."""
        while self._length:
            tuples = self.peek(batch_size)
            self.drop(tuples.shape[1])
            yield tuples

    def _spill(self) -> None:
        merged = _merge_sorted_runs(self._in_memory + self._unsorted)
        run = self._scratch.zeros(merged.size, np.int64).reshape(merged.shape)
        run[:] = merged
        self._on_disk.append(run)
        self._in_memory, self._unsorted, self._n_unspilled = [], [], 0

    def _refill(self, batch_size: int) -> None:
        if len(self._in_memory) >= _MAX_RUNS_IN_MEMORY:
            self._in_memory.sort(key=np.size)
            self._in_memory[: _MAX_RUNS_IN_MEMORY // 2] = [
                _merge_sorted_runs(self._in_memory[: _MAX_RUNS_IN_MEMORY // 2])
            ]
        if self._unsorted:
            self._in_memory.append(_merge_sorted_runs(self._unsorted))
            self._unsorted = []
        all_runs = self._in_memory + self._on_disk
        batch_size = max(
            1, min(batch_size, self._length, self._scratch.capacity // len(all_runs))
        )
        candidate_keys = np.concatenate([run[0, :batch_size] for run in all_runs])
        cutoff_key = np.partition(candidate_keys, batch_size - 1)[batch_size - 1]
        head_runs = []
        for runs in (self._in_memory, self._on_disk):
            splits = [
                (run, run[0, :batch_size].searchsorted(cutoff_key, "right"))
                for run in runs
            ]
            head_runs += [run[:, :split_index] for run, split_index in splits]
            runs[:] = [
                run[:, split_index:]
                for run, split_index in splits
                if split_index < run.shape[1]
            ]
        self._head = _merge_sorted_runs(head_runs)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(runs, axis=1)
    if len(tuples) == 1:
        return np.sort(tuples)
    return tuples.take(tuples[0].argsort(kind="stable"), axis=1)
