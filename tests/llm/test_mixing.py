"""Tests for source mixing against manually computed targets."""

import random

import pytest

from loanrisk.llm import jobs, mixing
from loanrisk.llm.mixing import cyclic_weights, mix_sources, sample_mix
from tests.llm.corpus import documents
from tests.support import plan_of

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def weights_of(spark, **weights):
    return documents(spark, weights.items(), "source string, weight double")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "￮", "😀", None]
    weights = cyclic_weights(
        documents(
            spark, [(0, "x", name) for name in 2 * names[::-1]], SOURCED_DOCUMENT_SCHEMA
        )
    )
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"big": 900, "middle": 90, "small": 10}
    docs = documents(
        spark,
        [(n, "word " * 10, name) for name in sizes for n in range(sizes[name] // 10)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    mixed = mix_sources(docs, weights_of(spark, big=2, middle=1, small=2)).toPandas()
    assert mixed.groupby("source").target.first().to_dict() == pytest.approx(
        {"big": 700, "middle": 270, "small": 30}
    )
    assert mixed.groupby("source").copies.sum().to_dict() == {
        "big": 70,
        "middle": 27,
        "small": 3,
    }


def test_refined_thresholds_meet_nested_budgets_within_half_a_document(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng, budgets = random.Random(0), [0.1, 0.5, 1.2]
    rows = [
        (n, "w\t" * rng.randint(0, 20), rng.choice(["hot", "hot", "a", "b"]))
        for n in range(2000)
    ]
    docs = documents(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    weights = {"hot": 1, "a": 1, "b": 2}
    result = mix_sources(docs, weights_of(spark, **weights), budgets)
    assert not any(
        operator in plan_of(result) for operator in ("Sort", "Python", "Arrow")
    )
    mixed = result.toPandas()
    assert all(list(copies) == sorted(copies) for copies in mixed.copies_by_budget)
    for name, source in mixed.groupby("source"):
        targets = [
            mixed["size"].sum() * budget * weights[name] / 4 for budget in budgets
        ]
        assert source[
            "size"
        ].to_numpy() @ source.copies_by_budget.tolist() == pytest.approx(
            targets, abs=10
        )

    sampled = (
        sample_mix(docs.repartition(5), weights_of(spark, **weights), 1.2)
        .select("doc_id", "epoch")
        .collect()
    )
    assert sorted(sampled) == sorted(
        (r.doc_id, n + 1)
        for r in mixed.itertuples()
        for n in range(r.copies_by_budget[2])
    )


def test_source_without_a_weight_is_not_sampled(spark):
    docs = documents(
        spark,
        [(0, "a b", "weighed"), (1, "c d e f g h i j", "unknown")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    mixed = mix_sources(docs, weights_of(spark, weighed=1, absent=5)).select(
        "doc_id", "target", "copies"
    )
    assert sorted(mixed.collect()) == [(0, 6, 3), (1, 0, 0)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, by_tag):
    rows = by_tag(mix_sources(odd_docs, cyclic_weights(odd_docs)))
    assert [rows[tag]["size"] for tag in ("null text", "empty", "blank", "long")] == [
        0,
        0,
        0,
        40_000,
    ]
    actual = [
        (rows[tag].source_size, rows[tag].target, rows[tag].copies)
        for tag in ("copy", "repeated row", "long")
    ]
    assert actual == [
        (70, 210, 3),
        (140, 420, 3),
        (40_000, pytest.approx(40_400 - 1200), 1),
    ]
    assert mix_sources(no_docs, cyclic_weights(no_docs)).isEmpty()


def test_source_mix_job_allocates_the_full_word_budget(spark, sample_dir):
    mixed = jobs.source_mix(spark, sample_dir).toPandas()
    sources = mixed.groupby("source")
    assert sources.target.first().sum() == pytest.approx(mixed["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()
