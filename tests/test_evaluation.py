"""Test threshold metrics against hand-computed values and approximate jobs against their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from loanrisk.functions.metrics import half_f1, metric_columns
from loanrisk.operators.evaluation import (
    compute_auc,
    compute_binary_prediction_curve,
    confusion_aggs,
    compute_percent_threshold_curve,
    compute_threshold_curve,
)
from loanrisk.operators.frames import create_small_df
from loanrisk.plans import (
    categories,
    features,
    features_sql,
    profiles,
    scorecards,
    scorecards_sql,
)
from loanrisk.plans.common_sql import WITH_BOOK, union_all_sql, token
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    sql_to_pandas,
)

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]


def make_label_counts(spark, pairs):
    rows = [("model", float(score), label, 1 - label) for score, label in pairs]
    return create_small_df(
        spark, rows, "model string, score double, n_late bigint, n_other bigint"
    )


@pytest.mark.parametrize(
    "pairs, expected",
    [
        (
            3 * [(1, 1)] + [(1, 0)] + 2 * [(0, 1)] + 4 * [(0, 0)],
            {1: (0.6, 0.75, 2 / 3), 0: (1, 0.5, 2 / 3)},
        ),
        (2 * [(0, 1)] + 3 * [(0, 0)], {0: (1, 0.4, 4 / 7)}),
        ([(1, 0), (0, 1), (0, 0)], {1: (0, 0, 0), 0: (1, 1 / 3, 0.5)}),
        ([(1, 0), (0, 0)], {1: (0, 0, 0), 0: (0, 0, 0)}),
        (
            [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 1), (0.1, 0)],
            {
                0.9: (1 / 3, 1, 0.5),
                0.8: (2 / 3, 2 / 3, 2 / 3),
                0.3: (1, 0.75, 6 / 7),
                0.1: (1, 0.6, 0.75),
            },
        ),
    ],
    ids=["ordinary", "one call", "no hit", "no late loan", "tied scores"],
)
def test_recall_precision_and_f1_by_threshold(spark, pairs, expected):
    curve = (
        compute_threshold_curve(make_label_counts(spark, pairs), ["model"])
        .select("threshold", *metric_columns(), half_f1())
        .collect()
    )
    assert {row.threshold for row in curve} == set(expected)
    for threshold, recall, precision, f1, half_f1_score in curve:
        assert (recall, precision, f1) == pytest.approx(expected[threshold])
        assert half_f1_score == (pytest.approx(f1 / 2) if f1 else None)


def test_roc_auc_matches_pairwise_concordance_with_ties(spark):
    pairs = [(i % 7, int(i % 7 + i % 3 > 4)) for i in range(60)]
    pos_scores, neg_scores = (
        [score for score, label in pairs if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    auc = compute_auc(
        compute_threshold_curve(make_label_counts(spark, pairs), ["model"]), ["model"]
    ).first()
    assert auc.area_roc == pytest.approx(
        u_statistic / (len(pos_scores) * len(neg_scores))
    )


@pytest.mark.parametrize(
    "pairs", [[(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], [(0, 1), (0, 0)], [(1, 0)]]
)
def test_binary_prediction_curve_matches_threshold_curve(spark, pairs):
    counts_df = make_label_counts(spark, pairs)
    columns = ["threshold", "tp", "fp", "fn", "tn"]
    binary_curve_df = compute_binary_prediction_curve(
        counts_df.agg(*confusion_aggs(F.col("score") == 1))
    )
    assert_same_rows(
        binary_curve_df.select(columns),
        compute_threshold_curve(counts_df, ["model"]).select(columns),
    )


@pytest.mark.parametrize(
    "chances", [[0.0, 0.005, 0.07, 0.29, math.nextafter(0.29, 0), 0.57, 0.58, 1.0], []]
)
def test_percent_thresholds_are_inclusive(spark, chances):
    df = create_small_df(spark, [(probability,) for probability in chances], "p double")
    curve_df = compute_percent_threshold_curve(df, F.col("p"), F.lit(True)).select(
        "threshold_percent", "tp"
    )
    assert to_sorted_rows(curve_df) == [
        (percent, sum(probability >= percent / 100 for probability in chances))
        for percent in range(101)
    ]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_threshold_curve_has_evenly_spaced_quantiles_and_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs_by_scorecard = dict(
        list(
            sql_to_pandas(scorecards_sql.SCORE_OUTCOME_PAIRS, data_dir).groupby(
                "scorecard_id"
            )
        )
    )
    curves = (
        scorecards.approx_threshold_curve(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )
    assert set(curves.scorecard_id) == set(pairs_by_scorecard)
    for scorecard, curve in curves.groupby("scorecard_id"):
        scores = pairs_by_scorecard[scorecard].score
        is_late = pairs_by_scorecard[scorecard].label == 1
        assert list(curve.point) == list(range(1, 101))
        assert (
            curve.threshold.is_monotonic_decreasing
            and curve.threshold.iloc[-1] == scores.min()
        )
        assert curve.threshold.isin(scores).all()
        for row in curve.itertuples():
            predicted_late = scores >= row.threshold
            assert (scores > row.threshold).sum() <= (row.point / 100 + 0.002) * len(
                scores
            ) + 1
            assert predicted_late.sum() >= (row.point / 100 - 0.002) * len(scores) - 1
            assert (row.tp, row.fp) == (
                (predicted_late & is_late).sum(),
                (predicted_late & ~is_late).sum(),
            )
            assert (row.n_pairs, row.n_late) == (len(scores), is_late.sum())
            assert (row.recall, row.precision) == (
                row.tp / max(is_late.sum(), 1),
                row.tp / predicted_late.sum(),
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_bin_edges_are_within_quantile_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sql_to_pandas(features_sql.FEATURES_NUMERIC13, data_dir)
    edges = profiles.approx_feature_bins(spark, data_dir).toPandas().sort_values("edge")
    assert len(edges) == (13 * 31 if len(rows) else 0)
    assert edges.groupby("feature").edge_value.is_monotonic_increasing.all()
    for edge in edges.itertuples():
        values = rows[edge.feature]
        assert edge.n_rows == len(rows) and (values == edge.edge_value).any()
        assert (values < edge.edge_value).sum() <= (edge.edge / 32 + 0.002) * len(
            rows
        ) + 1
        assert (values <= edge.edge_value).sum() >= (edge.edge / 32 - 0.002) * len(
            rows
        ) - 1


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_cardinality_is_close_to_exact_distinct_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    select_template = f" SELECT '@' AS attribute, cohort, {token('@')} AS token FROM book WHERE cohort <> 'dropped'"
    tokens = sql_to_pandas(
        WITH_BOOK + union_all_sql(select_template, categories.TEXT_COLUMNS), data_dir
    ).query("token != ''")
    estimates = categories.approx_cardinality(spark, data_dir).collect()
    assert (
        len({(row.attribute, row.cohort) for row in estimates}) == len(estimates) == 27
    )
    for row in estimates:
        group = tokens[
            (tokens.attribute == row.attribute)
            & ((tokens.cohort == row.cohort) | (row.cohort == "both"))
        ]
        assert row.n_values == len(group)
        assert row.approx_tokens == pytest.approx(group.token.nunique(), rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_unkeyed_split_preserves_rows_and_ignores_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_df = features.random_split_unkeyed(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split"),
        f"SELECT id, label FROM ({features_sql.FEATURES_CORE4})",
        data_dir,
    )
    assert_same_rows(split_df, features.random_split_unkeyed(spark, data_dir))
    rows = split_df.toPandas()
    most_frequent_id_rows = rows[rows.id == rows.id.mode()[0]]
    for group in [
        rows,
        most_frequent_id_rows,
        *(group for _, group in rows.groupby("label")),
    ]:
        assert (
            abs((group.split == "train").sum() - 0.7 * len(group))
            <= 5 * math.sqrt(0.21 * len(group)) + 1
        )
