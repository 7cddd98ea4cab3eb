"""Build the suffix array and longest common prefix (LCP) array of a shard using external induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) in the priority-queue form of Bingmann, Fischer and Osipov (2013).
A suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise; a leftmost S-type (*LMS*) suffix
is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces the order of
all L-type suffixes, and a descending pass that of all S-type suffixes. The LMS suffixes are sorted by ranking the
LMS substrings and recursing on the ranks, which at least halves the text.

Each queue entry carries its LCP length. Queues, texts and results are stored in a ``ScratchSpace``, so heap usage
is bounded regardless of shard size. Queues are read sequentially; symbols are looked up in the memory-mapped text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanrisk.llm.external import ExternalPriorityQueue, ScratchSpace, SpooledArray

MAX_TEXT_LENGTH = 2**31 - 2
MAX_PREFIX = 2**15

_INT64_MAX = np.iinfo(np.int64).max
_MIN_BULK, _MAX_BULK = 256, 16384
_MAX_STEPS_AHEAD, _MAX_PREFIX_AHEAD = 6, 128


class SuffixArray(NamedTuple):
    """Sorted suffix offsets. ``common[i]`` is the LCP length of entries ``i`` and ``i - 1``, with a trailing 0."""

    starts: np.ndarray
    common: np.ndarray

    def reversed(self) -> SuffixArray:
        return SuffixArray(self.starts[::-1], self.common[::-1])


def sort_suffixes(
    text: np.ndarray, max_prefix: int, scratch: ScratchSpace, n_symbols: int = 256
) -> SuffixArray:
    """Sort the suffixes of ``text`` in ascending order, with LCP lengths capped at ``max_prefix``."""
    if len(text) > MAX_TEXT_LENGTH or not 0 < max_prefix <= MAX_PREFIX:
        raise ValueError(
            f"cannot sort {len(text)} symbols with common prefixes up to {max_prefix}"
        )
    if not len(text):
        return SuffixArray(np.zeros(0, np.int32), np.zeros(1, np.uint16))
    lms_positions = _find_lms_positions(text, scratch)
    reduced_text, n_ranks = _rank_lms_substrings(
        text, n_symbols, lms_positions, scratch
    )
    if n_ranks < len(reduced_text):
        reduced_sa = sort_suffixes(
            reduced_text, (max_prefix + 1) // 2, scratch, n_ranks
        )
    else:
        reduced_sa = SuffixArray(
            scratch.zeros(len(reduced_text), np.int32),
            scratch.zeros(len(reduced_text) + 1, np.uint16),
        )
        for block in scratch.blocks(len(reduced_text)):
            reduced_sa.starts[reduced_text[block]] = np.arange(block.start, block.stop)

    seeds = _expand_reduced_suffixes(
        text, lms_positions, reduced_sa, max_prefix, scratch
    )
    l_suffixes = _induce_sort(text, n_symbols, seeds, max_prefix, scratch, upwards=True)
    return _induce_sort(
        text, n_symbols, l_suffixes.reversed(), max_prefix, scratch, upwards=False
    ).reversed()


def _find_lms_positions(text: np.ndarray, scratch: ScratchSpace) -> np.ndarray:
    lms_positions = SpooledArray(scratch, np.int32)
    run_starts = np.zeros(0, np.int64)
    is_descent = np.zeros(0, bool)
    for block in scratch.blocks(len(text) - 1):
        symbols = text[block]
        next_symbols = text[block.start + 1 : block.stop + 1]
        change_offsets = np.flatnonzero(symbols != next_symbols)
        run_starts = np.concatenate([run_starts[-1:], change_offsets + block.start + 1])
        is_descent = np.concatenate(
            [is_descent[-1:], (symbols > next_symbols)[change_offsets]]
        )
        lms_positions.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
    return lms_positions.finish()


def _rank_lms_substrings(
    text: np.ndarray, n_symbols: int, lms_positions: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks.

    Substrings are sorted by as many symbols as fit in a key, and ties are broken by the following symbols.
    """
    ranks = scratch.zeros(len(lms_positions), np.int32)
    rank_counts = scratch.zeros(len(lms_positions), np.int32)
    digit_bits = (n_symbols + 1).bit_length()
    tied, n_tied, depth = None, len(lms_positions), 0
    while n_tied:
        width = (63 - (len(lms_positions).bit_length() if depth else 0)) // digit_bits
        queue = ExternalPriorityQueue(scratch)
        for block in scratch.blocks(n_tied):
            indices = tied[block] if depth else np.arange(block.start, block.stop)
            keys = ranks[indices].astype(np.int64)
            for digits in _iter_lms_digits(
                text, n_symbols, lms_positions, indices, range(depth, depth + width)
            ):
                keys = keys << digit_bits | digits
            order = keys.argsort()
            queue.push(np.array([keys[order], indices[order]]))

        unfinished = SpooledArray(scratch, np.int32)
        for keys, indices, refined_ranks in _refine_ranks(queue, width * digit_bits):
            ranks[indices] = refined_ranks
            np.add.at(rank_counts, refined_ranks, np.int32(1))
            last_digits = keys & (2**digit_bits - 1)
            unfinished.append(indices[(last_digits > 0) & (last_digits <= n_symbols)])
        tied = _find_unresolved_ties(unfinished.finish(), ranks, rank_counts, scratch)
        depth = depth + width
        n_tied = len(tied)

    n_ranks = 0
    for block in scratch.blocks(len(lms_positions)):
        rank_counts[block] = n_ranks + np.cumsum(rank_counts[block] > 0)
        n_ranks = int(rank_counts[block.stop - 1])
    for block in scratch.blocks(len(lms_positions)):
        ranks[block] = rank_counts[ranks[block]] - 1
    return ranks, n_ranks


def _iter_lms_digits(
    text: np.ndarray,
    n_symbols: int,
    lms_positions: np.ndarray,
    indices: np.ndarray,
    depths: range,
) -> Iterator[np.ndarray]:
    """Yield the 1-based LMS substring symbols at each depth. End of text sorts first; end of substring sorts last."""
    is_last = indices == len(lms_positions) - 1
    starts = lms_positions[indices].astype(np.int64)
    ends = lms_positions.take(indices + 1, mode="clip")
    ends[is_last] = len(text) - 1
    sentinels = np.where(is_last, -1, n_symbols)
    for depth in depths:
        positions = starts + depth
        yield np.where(
            positions <= ends, text.take(positions, mode="clip"), sentinels
        ) + 1


def _refine_ranks(
    queue: ExternalPriorityQueue, n_digit_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Drain packed (rank, digits) keys, increasing each rank by the number of smaller keys with the same rank."""
    n_popped = 0
    last_key = -1
    group_starts = [0]
    key_starts = [0]
    while len(queue):
        keys, indices = queue.peek(_MAX_BULK)
        queue.drop(len(keys))
        changed_bits = keys ^ np.concatenate([[last_key], keys[:-1]])
        positions = np.arange(n_popped, n_popped + len(keys))
        group_starts = np.maximum.accumulate(
            np.where(changed_bits >> n_digit_bits, positions, group_starts[-1])
        )
        key_starts = np.maximum.accumulate(
            np.where(changed_bits, positions, key_starts[-1])
        )
        yield keys, indices, (keys >> n_digit_bits) + key_starts - group_starts
        n_popped = n_popped + len(keys)
        last_key = keys[-1]


def _find_unresolved_ties(
    unfinished: np.ndarray,
    ranks: np.ndarray,
    rank_counts: np.ndarray,
    scratch: ScratchSpace,
) -> np.ndarray:
    """Return the partially compared substrings that share a rank, and reset their rank counts for the next round."""
    spool = SpooledArray(scratch, np.int32)
    for block in scratch.blocks(len(unfinished)):
        spool.append(unfinished[block][rank_counts[ranks[unfinished[block]]] > 1])
    tied = spool.finish()
    for block in scratch.blocks(len(tied)):
        rank_counts[ranks[tied[block]]] = 0
    return tied


def _expand_reduced_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced_sa: SuffixArray,
    max_prefix: int,
    scratch: ScratchSpace,
) -> SuffixArray:
    """Map the reduced suffix array back to LMS suffixes. Only the first differing LMS substrings are compared."""
    seeds = SuffixArray(
        scratch.zeros(len(lms_positions), np.int32),
        scratch.zeros(len(lms_positions) + 1, np.uint16),
    )
    for block in scratch.blocks(len(lms_positions)):
        seeds.starts[block] = lms_positions[reduced_sa.starts[block]]
        lcp_block = slice(max(block.start, 1), block.stop)
        starts = seeds.starts[lcp_block]
        prev_starts = seeds.starts[lcp_block.start - 1 : lcp_block.stop - 1]
        known_lcp = (
            lms_positions[reduced_sa.starts[lcp_block] + reduced_sa.common[lcp_block]]
            - starts
        )
        seeds.common[lcp_block] = _compute_lcp_lengths(
            text, starts, prev_starts, known_lcp, max_prefix
        )
    return seeds


def _compute_lcp_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    known_lcp: np.ndarray | int,
    limit: np.ndarray | int,
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, starting from ``known_lcp`` and capped at ``limit``."""
    limits = np.minimum(limit, len(text) - np.maximum(left_starts, right_starts))
    lengths = np.minimum(known_lcp, limits)
    active = np.flatnonzero(lengths < limits)
    while len(active):
        active = active[
            text[left_starts[active] + lengths[active]]
            == text[right_starts[active] + lengths[active]]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _induce_sort(
    text: np.ndarray,
    n_symbols: int,
    seeds: SuffixArray,
    max_prefix: int,
    scratch: ScratchSpace,
    upwards: bool,
) -> SuffixArray:
    """Run one induction pass: pop suffixes in order and push each text predecessor that sorts later in the pass.

    Queue keys order by bucket, then by the rank of the inducing suffix. Each symbol has one bucket for induced
    suffixes followed by one for seeds. The ascending pass excludes its seeds from the result.
    """
    direction = np.int64(2 if upwards else -2)
    queue = ExternalPriorityQueue(scratch)
    for block in scratch.blocks(len(seeds.starts)):
        starts = seeds.starts[block].astype(np.int64)
        ranks = np.arange(block.start, block.stop)
        queue.push(
            _pack_queue_entries(
                direction * text[starts] + 1, ranks, starts, seeds.common[block]
            )
        )
    if upwards:
        queue.push(
            _pack_queue_entries(direction * text[-1:], 0, np.array([len(text) - 1]), 0)
        )

    output_starts = SpooledArray(scratch, np.int32)
    output_lcp = SpooledArray(scratch, np.uint16)
    lcp_induction = _LcpInduction(text, n_symbols, max_prefix, scratch)
    rank, batch_size = 0, _MIN_BULK
    while len(queue):
        buckets, starts, lcp, targets, n_lookahead = _pop_suffix_batch(
            text, queue, batch_size, direction, max_prefix
        )
        n_popped = len(starts)
        sources = (targets != _INT64_MAX).nonzero()[0]
        push_keys = np.sort(targets[sources] << 32 | sources)
        sources = push_keys & 0xFFFFFFFF
        targets = push_keys >> 32
        if (
            len(sources) == n_popped
            and targets[-1] == buckets[0]
            and _is_bucket_exhausted(queue, buckets[0])
        ):
            starts, lcp = _induce_along_runs(text, starts, lcp, max_prefix)
            n_popped = len(starts)
            sources = np.arange(len(starts))
            buckets = targets = np.full(n_popped, buckets[0])
        induced_lcp = lcp_induction.advance(
            rank, buckets, starts, lcp, sources, targets // direction
        )
        entries = _pack_queue_entries(
            targets, sources + (rank + 1), starts[sources] - 1, induced_lcp
        )
        queue.push(entries[:, len(sources) - len(push_keys) + n_lookahead :])

        is_output = buckets & 1 == 0 if upwards else slice(None)
        output_starts.append(starts[is_output])
        output_lcp.append(lcp[is_output])
        rank = rank + n_popped
        batch_size = min(max(_MIN_BULK, batch_size // 2 + n_popped), _MAX_BULK)
    output_lcp.append(np.zeros(1))
    return SuffixArray(output_starts.finish(), output_lcp.finish())


def _pop_suffix_batch(
    text: np.ndarray,
    queue: ExternalPriorityQueue,
    batch_size: int,
    direction: np.int64,
    max_prefix: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Pop a batch and return its buckets, offsets, LCP lengths, target buckets and number of lookahead suffixes.

    With a large alphabet, a batch soon induces a suffix that sorts inside the same batch. Truncating there would
    limit batches to a few hundred entries, so these lookahead suffixes bypass the queue: they are inserted directly
    and compared with the preceding entry, unless ``max_prefix`` makes that comparison too expensive.
    """
    keys, values = queue.peek(batch_size)
    buckets, starts = keys >> 32, values >> 16
    targets = _get_target_buckets(text, buckets, starts, direction)
    lookahead, bucket_limit = None, targets.min()
    if buckets[0] < bucket_limit < buckets[-1] and max_prefix <= _MAX_PREFIX_AHEAD:
        sources = (targets < buckets[-1]).nonzero()[0]
        lookahead, bucket_limit = _induce_lookahead(
            text, buckets[sources], starts[sources], direction, buckets[-1]
        )
    n_popped = buckets.searchsorted(bucket_limit, "right")
    queue.drop(n_popped)
    batch = (
        buckets[:n_popped],
        starts[:n_popped],
        values[:n_popped].astype(np.uint16),
        targets[:n_popped],
    )
    if lookahead is None:
        return *batch, 0

    positions = buckets.searchsorted(lookahead[0], "right") + np.arange(
        lookahead.shape[1]
    )
    was_queued = np.ones(n_popped + len(positions), bool)
    was_queued[positions] = False
    buckets, starts, lcp, targets = merged = [
        np.empty(len(was_queued), column.dtype) for column in batch
    ]
    for column, queued, induced in zip(
        merged, batch, (*lookahead, 0, _get_target_buckets(text, *lookahead, direction))
    ):
        column[was_queued], column[positions] = queued, induced
    lcp[positions] = _compute_lcp_lengths(
        text, starts[positions], starts[positions - 1], 0, max_prefix
    )
    return buckets, starts, lcp, targets, len(positions)


def _get_target_buckets(
    text: np.ndarray, buckets: np.ndarray, starts: np.ndarray, direction: np.int64
) -> np.ndarray:
    """Return the bucket of each suffix's text predecessor, or ``_INT64_MAX`` if none is induced in this pass."""
    targets = direction * text[starts - 1]
    return np.where((targets < buckets) | (starts == 0), _INT64_MAX, targets)


def _induce_lookahead(
    text: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    direction: np.int64,
    bucket_limit: int,
) -> tuple[np.ndarray, int]:
    """Return the ordered buckets and offsets of all suffixes that the sorted input induces before ``bucket_limit``.

    The limit is also returned, because it is lowered when an induction chain is too long to follow.
    """
    entries = initial_entries = np.array([buckets, starts, np.zeros_like(starts)])
    for n_steps in range(1, _MAX_STEPS_AHEAD + 1):
        targets = _get_target_buckets(text, entries[0], entries[1], direction)
        induced = np.array([targets, entries[1] - 1, entries[2] + 1]).compress(
            targets < bucket_limit, axis=1
        )
        if initial_entries.size + induced.size == entries.size:
            break
        entries = np.concatenate([initial_entries, induced], axis=1)
        entries = entries.take(entries[0].argsort(kind="stable"), axis=1)
    bucket_limit = entries[0].min(where=entries[2] == n_steps, initial=bucket_limit)
    return (
        entries[:2].compress((entries[2] > 0) & (entries[0] < bucket_limit), axis=1),
        bucket_limit,
    )


def _is_bucket_exhausted(queue: ExternalPriorityQueue, bucket: int) -> bool:
    return not len(queue) or queue.peek(_MIN_BULK)[0, 0] >> 32 > bucket


def _induce_along_runs(
    text: np.ndarray, starts: np.ndarray, lcp: np.ndarray, max_prefix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Batch the iterations in which all remaining suffixes of a bucket step back through runs of its symbol."""
    steps = np.arange(max(2, min(starts.min() + 1, _MAX_BULK // len(starts))))[:, None]
    steps = steps[
        np.logical_and.accumulate((text[starts - steps] == text[starts[0]]).all(axis=1))
    ][:-1]
    lengths = lcp + steps
    lengths[1:, :1] = (
        _compute_lcp_lengths(text, starts[:1] - 1, starts[-1:], 1, max_prefix)
        + steps[:-1]
    )
    return (starts - steps).ravel(), np.minimum(lengths, max_prefix).astype(
        np.uint16
    ).ravel()


def _pack_queue_entries(
    buckets: np.ndarray,
    ranks: np.ndarray | int,
    starts: np.ndarray,
    lcp: np.ndarray | int,
) -> np.ndarray:
    return np.array([buckets << 32 | ranks, starts << 16 | lcp])


class _LcpInduction:
    """Tracks LCP lengths during an induction pass.

    The LCP length of two suffixes pushed consecutively into a bucket is one plus that of their inducing suffixes,
    which is the minimum of the LCP lengths popped in between.
    """

    def __init__(
        self, text: np.ndarray, n_symbols: int, max_prefix: int, scratch: ScratchSpace
    ):
        self._text, self._max_prefix = text, max_prefix
        self._rank_after_push = scratch.zeros(n_symbols, np.int32)
        self._last_rank_at_most = np.full(max_prefix + 1, -1)
        self._last_bucket = _INT64_MAX
        self._last_start = 0

    def advance(
        self,
        rank: int,
        buckets: np.ndarray,
        starts: np.ndarray,
        lcp: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Correct ``lcp`` in place for the batch at ``rank``, and return the LCP lengths induced by ``sources``."""
        self._correct_first_of_buckets(buckets, starts, lcp)
        prev_min_lcp = self._last_rank_at_most.searchsorted(
            self._rank_after_push[symbols]
        )
        min_lcp = np.minimum(np.minimum.accumulate(lcp)[sources], prev_min_lcp)
        repeat_indices = (symbols[1:] == symbols[:-1]).nonzero()[0]
        if len(repeat_indices):
            range_bounds = np.column_stack(
                [sources[repeat_indices], sources[repeat_indices + 1]]
            ).ravel()
            min_lcp[repeat_indices + 1] = np.minimum.reduceat(
                np.concatenate([lcp[1:], lcp[:1]]), range_bounds
            )[::2]

        self._rank_after_push[symbols] = sources + (rank + 1)
        self._last_rank_at_most[lcp] = np.arange(rank, rank + len(lcp))
        np.maximum.accumulate(self._last_rank_at_most, out=self._last_rank_at_most)
        return np.minimum(min_lcp + 1, self._max_prefix)

    def _correct_first_of_buckets(
        self, buckets: np.ndarray, starts: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Reset LCP lengths at bucket boundaries, since queued lengths are only valid within a bucket.

        At the boundary between a symbol's two buckets, the length is recomputed from the text.
        """
        changed_bits = buckets ^ np.concatenate([[self._last_bucket], buckets[:-1]])
        lcp[changed_bits != 0] = 0
        boundaries = (changed_bits == 1).nonzero()[0]
        if len(boundaries):
            prev_starts = np.where(
                boundaries > 0, starts[boundaries - 1], self._last_start
            )
            lcp[boundaries] = _compute_lcp_lengths(
                self._text, starts[boundaries], prev_starts, 1, self._max_prefix
            )
        self._last_bucket, self._last_start = buckets[-1], starts[-1]
