"""Tests for Bloom-filtered joins against regular joins."""

import pytest

from loanrisk.llm import frames, sparse_joins
from loanrisk.llm.sparse_joins import split_by_bloom_filter, sparse_lookup_join
from tests.support import assert_same_rows, get_downstream_operators


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed input where a third of the rows share one join key and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN struct(0L AS n) WHEN id % 1000 != 1 THEN struct(id AS n) END AS key"
    return spark.range(30_000, numPartitions=4).selectExpr(
        key_expr, "string(id) AS text"
    )


@pytest.fixture(scope="module")
def findings(spark):
    """Lookup table with two rows per join key and one row with a null key."""
    return frames.written(
        spark.range(601).selectExpr(
            "if(id < 600, struct(id % 300 * 100 AS n), NULL) AS key", "id"
        )
    )


@pytest.mark.parametrize(
    "how, filter_words", [("inner", 2**22), ("left", 2**22), ("left", 1)]
)
def test_filtered_join_matches_regular_join_at_any_filter_saturation(
    rows, findings, monkeypatch, how, filter_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sparse_joins, "FILTER_WORDS", filter_words)
    actual = sparse_lookup_join(rows, findings, "key", how)
    expected = rows.join(findings, "key", how)
    assert actual.columns == expected.columns
    assert_same_rows(
        *(result.withColumn("key", result.key.n) for result in (actual, expected))
    )


def test_most_unmatched_rows_bypass_the_shuffle(
    rows, findings, monkeypatch, configured
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    candidates, unmatched = split_by_bloom_filter(rows, findings, "key")
    assert candidates.join(findings, "key", "anti").count() < 0.01 * unmatched.count()
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths = get_downstream_operators(
            sparse_lookup_join(rows, findings, "key", "left"), "Range"
        )
    assert ["Exchange" in path for path in paths] == [True, False]


def test_bloom_filter_of_empty_table_rejects_all_rows(rows, findings):
    candidates, unmatched = split_by_bloom_filter(rows, findings.where("id < 0"), "key")
    assert candidates.isEmpty() and unmatched.count() == rows.count()
