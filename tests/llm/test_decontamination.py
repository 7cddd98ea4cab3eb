"""Test spaced-seed search against a brute-force sliding-window search. The benchmark items are synthetic."""

import random
from itertools import combinations

import pytest
import regex

from loanrisk.llm import frames, jobs
from loanrisk.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents, generate_text, words
from tests.support import plan_of

ITEM_SCHEMA = "item_id long, text string"


def overlaps(text, item):
    doc_seq, item_seq = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", value.lower()) for value in (text, item)
    )
    for offset in range(-len(item_seq), len(doc_seq)):
        hits = [
            0 <= offset + n < len(doc_seq) and doc_seq[offset + n] == token
            for n, token in enumerate(item_seq)
        ]
        if len(item_seq) >= 7 and any(
            sum(hits[n : n + 13]) >= min(11, len(item_seq))
            for n in range(len(item_seq))
        ):
            return True
    return False


def test_tolerates_two_substitutions_per_window_but_not_three(spark):
    rng = random.Random(0)
    item = words(rng, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = [
        ", ".join("other" if n in edit else word.upper() for n, word in enumerate(item))
        for edit in edits
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, n % 4)} {variant}"
            for n, variant in enumerate(variants)
        ],
    )
    result = find_contamination(docs, documents(spark, [" ".join(item)], ITEM_SCHEMA))
    assert "Python" not in plan_of(result)
    assert [row.n_matched_tokens for row in sorted(result.collect())] == [
        11 * (len(edit) == 2) for edit in edits
    ]


def test_overlaps_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in (3, 6, 7, 9, 11, 12, 13, 14, 20, 30, 30)
    ]
    texts = [
        " ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(60)
    ] + items
    result = find_contamination(
        documents(spark, texts), documents(spark, items, ITEM_SCHEMA)
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(text, item)]
        for text in texts
    ]
    assert [row.item_ids for row in sorted(result.collect())] == expected and 15 < sum(
        map(bool, expected)
    ) < 60


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("#######",))


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs, by_tag):
    prefix = odd_texts["shared"][:150]
    suffix = odd_texts["long"][-150:]
    items = [
        (1, None),
        (2, ""),
        (3, prefix),
        (3, prefix),
        (4, prefix),
        (None, odd_texts["second"]),
        (5, suffix),
    ]
    benchmark = documents(spark, items, ITEM_SCHEMA)
    rows = by_tag(find_contamination(odd_docs, benchmark))
    assert {tag: row.item_ids for tag, row in rows.items() if row.contaminated} == {
        **dict.fromkeys(["repeated row", "copy", "copy without id"], [3, 4]),
        "one id, second": [],
        "long": [5],
    }
    assert find_contamination(no_docs, benchmark).isEmpty()
    assert by_tag(drop_contaminated(odd_docs, documents(spark, [], ITEM_SCHEMA)))


def test_job_flags_all_verbatim_matches_and_only_true_overlaps(spark, sample_dir):
    docs, items = (
        jobs.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged = {
        row.doc_id: row.item_ids
        for row in jobs.benchmark_overlap(spark, sample_dir).collect()
        if row.item_ids
    }
    assert verbatim_ids and verbatim_ids <= flagged.keys()
    texts = {doc.doc_id: doc.text for doc in docs}
    item_texts = dict(items)
    assert all(
        overlaps(texts[n], item_texts[int(item_id)])
        for n, ids in flagged.items()
        for item_id in ids.split(",")
    )
