"""Tests for the label model (simulated votes) and classifier (held-out labels). Low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from loanrisk.llm import jobs
from loanrisk.llm.label_model import LabelModel
from loanrisk.llm.quality import QualityModel, drop_low_quality, score_quality
from tests.llm.corpus import documents, generate_text


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.9, 0.6, 0.55, 0.3], [0.97, 0.8, 0.6, 0.9, 0.99]])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((50_000, 5)) < accuracies[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) > 0) == is_good
    ).mean() + 0.03


def test_model_fitted_on_a_sample_agrees_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(
        docs.join(labels, "doc_id", "left_anti"), sample_bytes=1_000_000
    )
    scored = score_quality(docs.join(labels, "doc_id"), model).toPandas()
    assert (
        scored[scored.quality == 1].kept.mean() >= 0.99
        and scored[scored.quality == 0].kept.mean() <= 0.05
    )


def test_clean_corpus_is_fully_retained(spark):
    rng = random.Random(0)
    assert (
        drop_low_quality(
            documents(
                spark, [generate_text(rng, rng.randint(5, 200)) for _ in range(200)]
            )
        ).count()
        == 200
    )


def test_drops_low_quality_documents_even_when_their_duplicates_dominate_the_corpus(
    spark,
):
    rng = random.Random(0)
    clean = [generate_text(rng, 100) for _ in range(100)]
    spam = [
        generate_text(rng, 100).upper().replace(" ", "!!! ") for _ in range(10)
    ] + 300 * ["buy now $$$ " * 40]
    assert sorted(
        row.doc_id for row in drop_low_quality(documents(spark, clean + spam)).collect()
    ) == list(range(100))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, by_tag):
    rows = by_tag(score_quality(odd_docs))
    rejected = {tag: row.quality_score for tag, row in rows.items() if not row.kept}
    assert rejected == dict.fromkeys(["null text", "empty", "blank", "all null"], 0)
    assert score_quality(no_docs).collect() == []
