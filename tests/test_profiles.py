"""Test profiles against hand-computed results on synthetic loans, and correlations against pandas."""

import pytest

from loanrisk.plans import profiles
from loanrisk.plans.common_sql import FEATURES
from tests.brute_force import ReferenceBook
from tests.builders import make_loan, make_feed_record, write_tables
from tests.support import to_sorted_rows


def test_vintage_counts_closed_and_open_loans_and_excludes_dropped(spark, tmp_path):
    statuses = [
        "Fully Paid",
        "Fully Paid",
        "Fully Paid",
        "Default",
        "Current",
        "Issued",
        None,
    ]
    loans = [make_loan(loan_status=status) for status in statuses]
    loans += [
        make_loan(term=" 60 months", loan_status="Current"),
        make_loan(issue_d="2014-03", loan_status="Charged Off"),
    ]
    assert to_sorted_rows(
        profiles.late_rate_by_vintage(spark, write_tables(tmp_path, loans=loans))
    ) == [
        (None, 36.0, 1, 0, 1, 1.0, 1.0),
        (2014, 36.0, 4, 1, 1, 0.8, 0.25),
        (2014, 60.0, 0, 1, 0, 0.0, None),
    ]


def test_status_transitions_use_latest_feed_record(spark, tmp_path):
    loans = [
        make_loan(id=loan_id, loan_status="Current") for loan_id in (1, 1, 2, 3)
    ] + [make_loan(id=4, loan_status="Default")]
    feed = [
        make_feed_record(1, hours=2, id=1, loan_status="Fully Paid"),
        make_feed_record(2, hours=1, id=1, loan_status="Default"),
        make_feed_record(3, id=2, loan_status=None),
        make_feed_record(4, id=4, loan_status="Current"),
        make_feed_record(5, id=9, loan_status="Current"),
    ]
    assert to_sorted_rows(
        profiles.status_transitions(
            spark, write_tables(tmp_path, loans=loans, loan_feed=feed)
        )
    ) == [
        ("Current", None, 1, 0.25),
        ("Current", "Current", 1, 0.25),
        ("Current", "Fully Paid", 2, 0.5),
        ("Default", "Current", 1, 1.0),
    ]


def test_drift_is_ks_statistic_for_numeric_and_total_variation_for_categorical(
    spark, tmp_path
):
    closed_loans = [
        make_loan(dti=dti, grade=grade) for dti, grade in zip("1234", "ABCC")
    ]
    open_loans = [
        make_loan(dti=dti, grade=grade, loan_status="Current")
        for dti, grade in zip("3456", "BBBB")
    ]
    invalid_loans = [make_loan(dti="9", grade="A", annual_inc="n/a")]
    drift = dict(
        profiles.feature_drift(
            spark,
            write_tables(tmp_path, loans=closed_loans + open_loans + invalid_loans),
        ).collect()
    )
    assert (drift.pop("dti"), drift.pop("grade")) == pytest.approx((0.5, 0.75))
    assert list(drift.values()) == 18 * [0]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_correlations_match_pandas(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = ReferenceBook(data_dir).history()
    variables = history[FEATURES["mixed20"]].assign(
        late=(history.label == 1).astype(float)
    )
    result = profiles.feature_correlations(spark, data_dir).toPandas()
    assert len(result) == 210 and set(result.n_rows) == {len(history)}
    for method in ("pearson", "spearman"):
        corr_matrix = variables.corr(method)
        expected = [
            corr_matrix.loc[pair] for pair in zip(result.feature_a, result.feature_b)
        ]
        assert result[method].astype(float).tolist() == pytest.approx(
            expected, abs=1e-9, nan_ok=True
        )
