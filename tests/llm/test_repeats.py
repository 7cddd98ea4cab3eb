"""Tests for external induced suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import heapq
import random
import tracemalloc
from itertools import groupby
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import jobs, repeats
from loanrisk.llm.external import ExternalPriorityQueue, ScratchSpace
from loanrisk.llm.induced_sort import sort_suffixes
from loanrisk.llm.repeats import remove_repeats
from tests.llm.corpus import documents, generate_text, perturb_text

REPETITIVE_TEXTS = st.lists(
    st.tuples(st.text("ab\0\xff", min_size=1, max_size=5), st.integers(1, 12)),
    max_size=10,
)


def reference_removed_bytes(rows, width):
    """For each (doc_id, text), yield a mask of bytes in windows also found under a lower ID, and the remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, data in sorted(encoded):
        for start in range(len(data) - width + 1):
            first_ids.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if first_ids[data[start : start + width]] < doc_id:
                removed[start : start + width] = True
        yield removed, np.frombuffer(data, np.uint8)[~removed].tobytes()


def assert_matches_brute_force(result, width):
    rows = result.collect()
    for row, (removed, kept_bytes) in zip(
        rows, reference_removed_bytes([(row.doc_id, row.text) for row in rows], width)
    ):
        boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False))
        assert (
            [offset for span in row.removed_spans for offset in span],
            row.kept_bytes,
        ) == (list(boundaries), kept_bytes)


def assert_shard_matches_brute_force(rows, width, scratch):
    """Process (doc_id, text) rows as a single shard and assert that the detected repeats match the reference."""
    chunks = [
        {
            "doc_id": doc_id,
            "variant": index,
            "start": 0,
            "spread": False,
            "text": text.encode(),
        }
        for index, (doc_id, text) in enumerate(rows)
    ]
    masks = [np.zeros(len(chunk["text"]), bool) for chunk in chunks]
    for batch in repeats._find_shard_repeats(
        iter([pa.RecordBatch.from_pylist(chunks)]), width, scratch
    ):
        for span in batch.to_pylist():
            masks[span["variant"]][span["start"] :][
                : span["n_windows"] + width - 1
            ] = True
    assert [list(removed) for removed in masks] == [
        list(removed) for removed, _ in reference_removed_bytes(rows, width)
    ]


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    parts=REPETITIVE_TEXTS,
    max_prefix=st.integers(1, 60),
    capacity=st.sampled_from([16, 10_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, parts, max_prefix, capacity
):
    data = "".join(part * count for part, count in parts).encode("latin-1")
    scratch = ScratchSpace(str(tmp_path_factory.getbasetemp()), capacity)
    result = sort_suffixes(np.frombuffer(data, np.uint8), max_prefix, scratch)
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in result.starts] == suffixes
    assert list(result.common[1:-1]) == [
        len(commonprefix(pair)[:max_prefix]) for pair in zip(suffixes, suffixes[1:])
    ]


def test_large_alphabet_text_is_sorted_in_few_iterations():
    rng = np.random.default_rng(0)
    passage = rng.integers(5000, size=30_000)
    ascending = np.arange(100, 200)
    text = np.concatenate(
        [passage, ascending, ascending[::-1], np.full(40, 150), passage, ascending]
    ).astype(np.int32)
    with mock.patch.object(
        ExternalPriorityQueue,
        "drop",
        autospec=True,
        side_effect=ExternalPriorityQueue.drop,
    ) as drop_spy:
        result = sort_suffixes(text, 25, ScratchSpace(None), 5000)
    assert drop_spy.call_count < 300

    assert sorted(result.starts) == list(range(len(text)))
    ranks = np.append(np.argsort(result.starts), -1)
    assert list(np.lexsort((ranks[1:], text))) == list(result.starts)
    prefixes = [text[start : start + 25].tolist() for start in result.starts]
    assert list(result.common[1:-1]) == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_shard_sorts_repeated_passage_once_without_surrounding_text():
    rng = random.Random(0)
    phrase = rng.randbytes(15).hex()
    passage = rng.randbytes(100).hex()
    delimiters = [chr(code) for code in range(ord("A"), ord("Z") + 1)]
    segments = [
        f"{delimiter}{passage if index % 2 else phrase}{delimiter}"
        for index, delimiter in enumerate(delimiters)
    ]
    texts = [
        rng.randbytes(20).hex() + segment + rng.randbytes(20).hex()
        for segment in segments
    ]
    with mock.patch.object(repeats, "sort_suffixes", wraps=sort_suffixes) as sort_spy:
        assert_shard_matches_brute_force(list(enumerate(texts)), 50, ScratchSpace(None))
    assert sort_spy.call_args.args[0].tobytes() == passage.encode()


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(-2, 4), st.text("abé", min_size=7, max_size=40)),
        min_size=1,
        max_size=8,
    ),
    width=st.integers(1, 7),
    capacity=st.sampled_from([64, 10_000]),
)
def test_shard_trimming_preserves_all_repeats(tmp_path_factory, rows, width, capacity):
    scratch = ScratchSpace(str(tmp_path_factory.getbasetemp()), capacity)
    assert_shard_matches_brute_force(rows, width, scratch)
    assert_shard_matches_brute_force([*rows, (1, rows[0][1])], width, scratch)


def test_window_hash_collisions_are_resolved_by_comparing_bytes():
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    texts = [passage, generate_text(rng, 60), perturb_text(rng, passage, 2)]
    with mock.patch.object(
        repeats, "window_hashes", lambda values, width: values[width - 1 :] * 0
    ):
        assert_shard_matches_brute_force(list(enumerate(texts)), 50, ScratchSpace(None))


def test_priority_queue_preserves_order_when_spilling_to_disk(tmp_path):
    rng, queue, heap = (
        np.random.default_rng(0),
        ExternalPriorityQueue(ScratchSpace(str(tmp_path), 32)),
        [],
    )
    for keys in np.sort(rng.permutation(3000).reshape(-1, 30)):
        queue.push(np.array([keys, -keys]))
        heap = list(heapq.merge(heap, keys))
        popped = queue.peek(20)
        queue.drop(popped.shape[1])
        assert list(popped[0]) == list(-popped[1]) == [heap.pop(0) for _ in popped[0]]
    assert len(queue) == len(heap) and not list(tmp_path.iterdir())


def test_suffix_sort_peak_memory_is_below_output_size(tmp_path):
    text = np.random.default_rng(0).integers(20, size=400_000, dtype=np.uint8)
    tracemalloc.start()
    try:
        result = sort_suffixes(text, 50, ScratchSpace(str(tmp_path), 16_384))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < result.starts.nbytes + result.common.nbytes
    data = text.tobytes()
    prefixes = [data[start : start + 20] for start in result.starts]
    assert prefixes == sorted(set(prefixes)) and len(prefixes) == len(text)


@pytest.mark.parametrize("width, shard_bytes", [(50, 2**22), (50, 4000), (9, 6000)])
def test_removal_matches_brute_force_when_a_frequent_passage_is_spread_across_shards(
    spark, width, shard_bytes
):
    rng = random.Random(0)
    frequent = generate_text(rng, 40)
    other = generate_text(rng, 200)
    endings = [rng.choice(["x", "y", generate_text(rng, 3)]) for _ in range(60)]
    texts = [
        f"{generate_text(rng, 3)} {perturb_text(rng, frequent, n % 2)} {ending}"
        for n, ending in enumerate(endings)
    ]
    texts += [
        other,
        other[:300],
        other[250:],
        perturb_text(rng, other, 9),
        "a" * 49,
        "a" * 50,
        "a" * 700,
        "ab" * 200,
    ]
    texts += [
        "0123456789" * 5,
        "é" * 30,
        "©" + "é" * 24 + "è",
        "q" * 25 + "r" * 25,
        "q" * 25,
        "r" * 25,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), width, shard_bytes, memory_items=2048),
        width,
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_texts, no_docs, by_tag):
    rows = by_tag(remove_repeats(odd_docs))
    assert rows.pop("copy").removed_spans == [(0, len(odd_texts["shared"].encode()))]
    assert all(
        (row.removed_spans, row.kept_bytes) == ([], (row.text or "").encode())
        for row in rows.values()
    )
    assert remove_repeats(no_docs).isEmpty()


def test_repeated_passages_job_matches_brute_force(spark, small_dir):
    docs = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for (doc_id, _), (removed, kept_bytes) in zip(
        docs, reference_removed_bytes(docs, 50)
    ):
        n_spans = sum(is_removed for is_removed, _ in groupby(removed))
        expected.append(
            (
                doc_id,
                len(removed),
                removed.sum(),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(jobs.repeated_passages(spark, small_dir).collect()) == sorted(
        expected
    )
