"""Test near-duplicate document detection against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from loanrisk.llm import frames, jaccard, jobs, jobs_sql
from loanrisk.llm.minhash import (
    TensoredMinHashLSH,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    jaccard_components,
    generate_text,
    perturb_text,
    words,
)
from tests.support import assert_matches_sql


def shingles(text, size):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def test_components_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 12_000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    base = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(perturb_text(rng, edit_chain[-1], 2))
    variants = [perturb_text(rng, base, rng.randint(1, 4)) for _ in range(100)]
    texts = [
        *variants,
        *(perturb_text(rng, text, 2) for text in variants[:40]),
        *edit_chain,
        *40 * [edit_chain[0]],
    ]
    texts += [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É x",
        "é x",
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    rng.shuffle(texts)

    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in jaccard_components(shingle_sets, 80).items()
    ]
    assert (
        sorted(find_near_duplicates(documents(spark, texts)).drop("text").collect())
        == expected
    )


def test_matches_pair_at_threshold_but_not_just_below(spark):
    at_threshold = words(random.Random(1), 102)
    below_threshold = words(random.Random(2), 102)
    docs = documents(
        spark,
        map(
            " ".join,
            [at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]],
        ),
    )
    result = find_near_duplicates(docs, TensoredMinHashLSH(3, 0.85)).sort("doc_id")
    assert [(row.n_shingles, row.component_id) for row in result.collect()] == [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
    ]


def test_tensoring_has_high_recall_at_threshold_with_few_minhashes():
    lsh, rng = TensoredMinHashLSH(), random.Random(0)
    assert (lsh.n_halves * lsh.hashes_per_half, lsh.n_keys) == (92, 253)
    docs = [words(rng, 54) for _ in range(2000)]
    full_keys, prefix_keys = (
        lsh.keys(pa.array([" ".join(doc[:length]) for doc in docs]))
        for length in (54, 44)
    )
    assert (full_keys == prefix_keys).any(axis=1).mean() >= 0.999
    assert (full_keys == prefix_keys).mean() == pytest.approx(0.8**8, rel=0.1)


def test_handles_edge_case_rows(odd_docs, no_docs, by_tag):
    rows = by_tag(find_near_duplicates(odd_docs))
    assert {tag for tag, row in rows.items() if not row.kept} == {
        "copy",
        "copy without id",
    }
    assert [
        rows[tag].component_id
        for tag in ("null text", "empty", "blank", "copy", "all null")
    ] == [1, 2, 3, 4, None]
    assert (rows["blank"].n_shingles, rows["long"].n_shingles) == (
        0,
        len(shingles(rows["long"].text, 5)),
    )
    assert find_near_duplicates(no_docs).isEmpty()


def test_drop_near_duplicates_also_deduplicates_identical_rows(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    expected = {row.tag for row in odd_docs.collect()} - {"copy", "copy without id"}
    assert sorted(row.tag for row in deduplicated.collect()) == sorted(expected)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_dedup(spark, sample_dir),
        jobs_sql.NEAR_DUPLICATE_COMPONENTS,
        sample_dir,
    )
