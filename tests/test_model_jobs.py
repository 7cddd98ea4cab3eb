"""Test that model jobs report exact row counts and perform comparably to independent reference models."""

import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk.feature_sets import REQUIRED_COLUMNS
from loanrisk.functions.split import is_id_in_sample
from loanrisk.models.training import Examples
from loanrisk.models.trees import DecisionTree, RandomForest
from loanrisk.plans import (
    classifiers,
    comparisons,
    forecasts,
    refresh,
    scorecards,
    segments,
)
from loanrisk.plans.common_sql import CATEGORIES, FEATURES
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans
from tests import brute_force
from tests.brute_force import ReferenceBook, feature_matrix
from tests.builders import make_loan, write_tables
from tests.support import assert_same_rows, plan_of, to_sorted_rows

ALGORITHMS = {"logistic_regression", "decision_tree", "random_forest"}


@pytest.fixture(scope="module")
def book(sample_dir):
    return ReferenceBook(sample_dir)


@pytest.fixture(scope="module")
def scattered_dir(spark, sample_dir, book, tmp_path_factory):
    """Write the sample loans to four files, injecting a `dti` outlier into one late-labeled training row."""
    data_dir = tmp_path_factory.mktemp("scattered")
    outlier_id = book.history(split="train").query("label == 1").id.min()
    loans_df = read_loans(spark, sample_dir).withColumn(
        "dti", F.expr(f"if(id = {outlier_id}, '1e9', dti)")
    )
    loans_df.repartition(4, "id").write.parquet(str(data_dir / "loans.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_book(odd_dir):
    return ReferenceBook(odd_dir)


@pytest.fixture(scope="module")
def odd_nodes(spark, odd_dir):
    return {
        node.node_id: node for node in classifiers.tree_nodes(spark, odd_dir).collect()
    }


@pytest.fixture(scope="module")
def odd_forecast(odd_book, odd_nodes):
    """Return the scorable open loans with predictions derived from the exported tree rules."""
    rows = odd_book.open()
    predictions = np.array(
        [
            odd_nodes[get_decision_path(row, odd_nodes)[-1]].prediction
            for row in rows.itertuples()
        ]
    )
    return rows.assign(prediction=predictions, late=predictions == 1)


def get_decision_path(row, nodes):
    path = [1]
    while (node := nodes[path[-1]]).kind == "split":
        value = getattr(row, node.feature)
        goes_left = (
            value in map(int, node.left_codes.split(","))
            if node.left_codes
            else value <= node.threshold
        )
        path.append(2 * node.node_id + (not goes_left))
    return path


def to_sorted_tuples(rows, *columns):
    return sorted(rows[list(columns)].itertuples(index=False, name=None))


def assert_metrics_match_reference_fit(
    result, train, test, algorithm, feature_set="mixed20", tolerance=0.04
):
    is_late = (test.label == 1).to_numpy()
    assert (result.n_test, result.tp + result.fn, result.fp + result.tn) == (
        len(test),
        is_late.sum(),
        (~is_late).sum(),
    )
    reference_accuracy = (
        (brute_force.predict(algorithm, train, test, feature_set) == 1) == is_late
    ).mean()
    assert (result.tp + result.tn) / result.n_test == pytest.approx(
        reference_accuracy, abs=tolerance
    )


@pytest.mark.parametrize(
    "job, algorithm, tolerance",
    [
        (classifiers.logistic_holdout, "logistic_regression", 0.005),
        (classifiers.tree_holdout, "decision_tree", 0.04),
        (classifiers.forest_holdout, "random_forest", 0.04),
    ],
)
@pytest.mark.parametrize("tables", ["sample_dir", "scattered_dir"])
@pytest.mark.filterwarnings("error:the regression")
def test_holdout_predictions(spark, request, tables, book, job, algorithm, tolerance):
    predictions = job(spark, request.getfixturevalue(tables)).toPandas()
    for feature_set in FEATURES:
        group = predictions[predictions.feature_set == feature_set]
        train = book.history(feature_set, "train")
        test = book.history(feature_set, "test")
        assert to_sorted_tuples(group, "id", "label") == to_sorted_tuples(
            test, "id", "label"
        )
        reference_accuracy = (
            brute_force.predict(algorithm, train, test, feature_set) == test.label
        ).mean()
        assert (group.prediction == group.label).mean() == pytest.approx(
            reference_accuracy, abs=tolerance
        )
    if algorithm == "random_forest":
        votes = predictions[[f"vote_{i}" for i in range(1, 6)]].to_numpy()
        assert list(predictions.prediction) == list(brute_force.majority(votes))


@pytest.mark.filterwarnings("error:the regression")
def test_logistic_weights_and_probabilities_are_robust_to_single_outlier(
    spark, scattered_dir, book
):
    report = (
        classifiers.logistic_weights(spark, scattered_dir)
        .toPandas()
        .sort_values("slot")
    )
    for feature_set, group in report.groupby("feature_set"):
        train, open_loans = book.history(feature_set, "train"), book.open(feature_set)
        train_probs, open_probs = (
            brute_force.predict_late_probabilities(train, rows, feature_set)
            for rows in (train, open_loans)
        )
        assert (
            group.log_loss.max()
            < -np.log(np.where(train.label == 1, train_probs, 1 - train_probs)).mean()
            + 1e-4
        )
        assert 1 / (
            1
            + np.exp(-feature_matrix(open_loans, feature_set) @ group.weight.to_numpy())
        ) == pytest.approx(open_probs, abs=0.01)


def test_scoring_with_saved_models_prunes_unused_columns(spark, odd_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(forecasts.model_save_and_score(spark, odd_dir)),
    )
    assert {field.split(":")[0] for field in read_schema.split(",")} == {
        "id",
        *REQUIRED_COLUMNS,
    }


def test_materialized_examples_do_not_read_source_files(spark, odd_dir):
    examples = Examples.from_loans(read_loans(spark, odd_dir))
    materialized = examples.written()
    assert not any(odd_dir in path for path in materialized.train.rows.inputFiles())
    assert_same_rows(materialized.train.rows.drop("drawn"), examples.train.rows)


def test_model_vs_scorecards_matches_pairwise_auc_and_standard_error(
    spark, sample_dir, book
):
    test = book.history(split="test")
    scores = (
        scorecards.score_outcome_pairs(spark, sample_dir)
        .drop("label")
        .distinct()
        .toPandas()
    )
    scored = test.assign(
        chance=brute_force.predict_late_probabilities(book.history(split="train"), test)
    ).merge(scores, on="id")
    results = {
        row.scorecard_id: row
        for row in scorecards.model_vs_scorecards(spark, sample_dir).collect()
    }
    assert results.keys() == set(scored.scorecard_id)
    for scorecard, rows in scored.groupby("scorecard_id"):
        positives, negatives, result = (
            rows[rows.label == 1],
            rows[rows.label != 1],
            results[scorecard],
        )
        pairwise_diffs = (
            np.subtract.outer(
                positives[column].to_numpy(), negatives[column].to_numpy()
            )
            for column in ("score", "chance")
        )
        scorecard_concordance, model_concordance = (
            (np.sign(diff) + 1) / 2 for diff in pairwise_diffs
        )
        variance = sum(
            (model_concordance - scorecard_concordance).mean(axis).var(ddof=1)
            / model_concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        assert result[1:4] == pytest.approx(
            (len(rows), len(positives), scorecard_concordance.mean())
        )
        assert result[4:] == pytest.approx(
            (model_concordance.mean(), variance**0.5), rel=1e-3
        )


def test_model_comparison(spark, sample_dir, book):
    metrics = comparisons.model_comparison(spark, sample_dir).collect()
    assert (
        len({(row.feature_set, row.algorithm, row.threshold) for row in metrics})
        == len(metrics)
        == 18
    )
    for row in metrics:
        train, test = (
            book.history(row.feature_set, split) for split in ("train", "test")
        )
        if row.threshold == 1:
            assert_metrics_match_reference_fit(
                row, train, test, row.algorithm, row.feature_set
            )
        else:
            assert (row.tp, row.fp, row.fn, row.tn, row.recall) == (
                row.n_test_late,
                (test.label != 1).sum(),
                0,
                0,
                1,
            )


def test_cross_validation(spark, sample_dir, book):
    results = comparisons.cross_validated_comparison(spark, sample_dir).collect()
    rows = book.history()
    assert sorted((row.algorithm, row.fold) for row in results) == sorted(
        product(ALGORITHMS, range(3))
    )
    for result in results:
        held_out = rows.draw % 3 == result.fold
        assert result.n_train == (~held_out).sum()
        assert_metrics_match_reference_fit(
            result, rows[~held_out], rows[held_out], result.algorithm
        )


def test_out_of_time_evaluation(spark, sample_dir, book):
    results = comparisons.out_of_time_evaluation(spark, sample_dir).collect()
    rows = book.history()
    year = rows.issue_d.str.extract(r"\A[A-Za-z]{3}-([0-9]{4})\Z")[0].astype(float)
    train = rows[year < year.max()]
    test = rows[year == year.max()]
    assert {result.algorithm for result in results} == ALGORITHMS
    for result in results:
        assert (result.test_year, result.n_train) == (year.max(), len(train))
        assert_metrics_match_reference_fit(
            result, train, test, result.algorithm, tolerance=0.07
        )


def test_best_model_is_selected_on_shared_test_set(spark, sample_dir, book):
    results = forecasts.best_model_forecast(spark, sample_dir).collect()
    assert len(results) == 9
    assert [row for row in results if row.chosen] == [
        min(results, key=lambda r: (-r.f1, r.feature_set, r.algorithm))
    ]
    for row in results:
        train = book.history(row.feature_set, "train")
        test = book.history("mixed20", "test")
        assert_metrics_match_reference_fit(
            row, train, test, row.algorithm, row.feature_set
        )
        assert row.n_late + row.n_repay == row.n_scored == len(book.open())


def test_truncated_tree_matches_tree_fitted_at_same_depth(spark, sample_dir, book):
    results = {
        row.max_depth: row
        for row in comparisons.tree_depth_search(spark, sample_dir).collect()
    }
    assert [depth for depth, row in results.items() if row.chosen] == [
        max([3, 5, 7, 9], key=lambda depth: results[depth].validation_accuracy)
    ]
    examples = Examples.from_loans(read_loans(spark, sample_dir))
    hash_by_id = book.history().groupby("id").draw.first()
    for depth in (3, 7):
        tree = examples.where(is_id_in_sample(0.5)).fit(
            lambda training, depth=depth: DecisionTree.fit(training, depth)
        )
        rows = tree.predict(examples.complete()).toPandas()
        split_indices = pd.cut(
            rows.id.map(hash_by_id),
            [0, 0x80000000, 0xB3333333, 2**32],
            right=False,
            labels=False,
        )
        for split_index, split in enumerate(["fit", "validation", "test"]):
            is_correct = (rows.prediction == rows.label)[split_indices == split_index]
            assert (
                results[depth][f"n_{split}"],
                results[depth][f"{split}_accuracy"],
            ) == (len(is_correct), is_correct.mean())


def test_resumed_comparison_reuses_completed_models(
    spark, odd_dir, odd_book, tmp_path, monkeypatch
):
    def fail_after_partial_save(forest, model_dir):
        forest.model.save(f"{model_dir}/forest")
        raise InterruptedError

    loans_df = read_loans(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RandomForest, "dump", fail_after_partial_save)
        comparisons.continue_comparison(loans_df, str(tmp_path))
    results_df = comparisons.resume_model_comparison(spark, odd_dir, str(tmp_path))
    assert results_df.count() == 9
    for row in results_df.collect():
        retry_attempt = 2 if row.feature_set == "numeric13" else 3
        assert row.attempt == (retry_attempt if row.algorithm == "random_forest" else 1)
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.n_test
            == len(odd_book.history(row.feature_set, "test"))
        )

    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        comparisons.continue_comparison(loans_df, str(tmp_path)), results_df
    )
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_logistic_weights_minimize_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = (
        classifiers.logistic_weights(spark, data_dir).toPandas().sort_values("slot")
    )
    for feature_set, features in FEATURES.items():
        group = report[report.feature_set == feature_set]
        train = ReferenceBook(data_dir).history(feature_set, "train")
        is_late = (train.label == 1).to_numpy()
        margins = feature_matrix(train, feature_set) @ group.weight.to_numpy()
        reference_probs = brute_force.predict_late_probabilities(
            train, train, feature_set
        )
        assert list(group.feature) == features and set(group.n_train) == {len(train)}
        assert group.log_loss.to_numpy() == pytest.approx(
            (np.logaddexp(0, margins) - is_late * margins).mean()
        )
        assert group.log_loss.to_numpy() == pytest.approx(
            -np.log(np.where(is_late, reference_probs, 1 - reference_probs)).mean(),
            abs=1e-3,
        )


def test_logistic_threshold_curve(spark, sample_dir, book):
    test = book.history("mixed20", "test")
    reference_probs = brute_force.predict_late_probabilities(
        book.history("mixed20", "train"), test
    )
    is_late = (test.label == 1).to_numpy()
    curve = sorted(classifiers.logistic_threshold_curve(spark, sample_dir).collect())
    assert [point.threshold_percent for point in curve] == list(range(101))
    for point in curve:
        predicted_late = reference_probs >= point.threshold_percent / 100
        assert (point.tp, point.fp) == pytest.approx(
            ((predicted_late & is_late).sum(), (predicted_late & ~is_late).sum()), abs=2
        )
        assert (point.n_test, point.n_test_late) == (len(test), is_late.sum())


def test_logistic_calibration(spark, sample_dir, book):
    test = book.history("mixed20", "test")
    reference_probs = brute_force.predict_late_probabilities(
        book.history("mixed20", "train"), test
    )
    bins = classifiers.logistic_calibration(spark, sample_dir).collect()
    assert sum(bin_row.n for bin_row in bins) == len(test)
    for bin_row in bins:
        in_bin = (reference_probs >= bin_row.chance_from) & (
            reference_probs < bin_row.chance_from + 0.1
        )
        assert (bin_row.n, bin_row.n_late) == pytest.approx(
            (in_bin.sum(), (test.label[in_bin] == 1).sum()), abs=2
        )
        assert bin_row.mean_chance == pytest.approx(
            reference_probs[in_bin].mean(), abs=0.005
        )


def test_riskiest_open_loans_by_zip(spark, sample_dir, book):
    loans = book.open().assign(
        chance=brute_force.predict_late_probabilities(
            book.history("mixed20", "train"), book.open()
        )
    )
    ranked = (
        loans.groupby(["zip_code", "id"], as_index=False)
        .chance.max()
        .sort_values("chance", ascending=False)
    )
    ranked = ranked.assign(
        place=ranked.groupby("zip_code").cumcount() + 1,
        n=ranked.groupby("zip_code").id.transform("size"),
    )
    expected = ranked[ranked.place <= 10].sort_values(["zip_code", "place"])

    result_df = forecasts.riskiest_open_loans_by_zip(spark, sample_dir)
    actual = result_df.toPandas().sort_values(["zip_prefix", "risk_rank"])
    assert to_sorted_tuples(
        actual, "zip_prefix", "risk_rank", "id", "n_loans"
    ) == to_sorted_tuples(expected, "zip_code", "place", "id", "n")
    assert actual.late_chance.to_numpy() == pytest.approx(
        expected.chance.to_numpy(), abs=1e-3
    )
    assert "row_number(), 10, Partial" in plan_of(result_df)


def test_tree_rules_reproduce_node_counts_and_predictions(odd_book, odd_nodes):
    labels_by_node = {node_id: [] for node_id in range(1, 64)}
    for row in odd_book.history("mixed20", "train").itertuples():
        for node_id in get_decision_path(row, odd_nodes):
            labels_by_node[node_id].append(int(row.label))
    assert odd_nodes.keys() == labels_by_node.keys() and odd_nodes[1].feature == "dti"
    for node_id, node in odd_nodes.items():
        node_labels = labels_by_node[node_id]
        assert (node.n_train, node.n_late, node.kind == "absent") == (
            len(node_labels),
            node_labels.count(1),
            not node_labels,
        )
        assert node.prediction == (
            np.bincount(node_labels).argmax() if node_labels else None
        )


def test_forest_importance_ranks_informative_feature_first(spark, odd_dir):
    ranking = (
        classifiers.forest_feature_importance(spark, odd_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    for feature_set, features in FEATURES.items():
        group = ranking[ranking.feature_set == feature_set]
        assert (
            sorted(group.feature) == sorted(features) and group.feature.iloc[0] == "dti"
        )
        assert (
            group.importance.is_monotonic_decreasing
            and group.importance.sum() == pytest.approx(1)
        )
        assert list(group.importance > 0) == list(group.n_splits > 0)


def test_open_loan_predictions_agree_with_reference_tree(spark, sample_dir, book):
    unique_loans = book.open().drop_duplicates("id", keep=False)
    expected_late = (
        brute_force.predict(
            "decision_tree", book.history("mixed20", "train"), unique_loans
        )
        == 1
    )
    scored = forecasts.score_open_loans(spark, sample_dir).toPandas().set_index("id")
    assert ((scored.forecast[unique_loans.id] == "late") == expected_late).mean() > 0.75


def test_open_loan_predictions_match_exported_tree_rules(spark, odd_dir, odd_forecast):
    scored_df = forecasts.score_open_loans(spark, odd_dir).selectExpr(
        "id", "prediction", "forecast = 'late'"
    )
    assert to_sorted_rows(scored_df) == to_sorted_tuples(
        odd_forecast, "id", "prediction", "late"
    )


def test_repayment_forecast(spark, odd_dir, odd_forecast):
    predicted_late = odd_forecast.late
    assert to_sorted_rows(forecasts.repayment_forecast(spark, odd_dir)) == [
        ((~predicted_late).sum(), predicted_late.sum(), len(predicted_late))
    ]


def test_forecast_by_grade(spark, odd_dir, odd_book, odd_forecast):
    def normalize_grades(rows):
        return rows.raw_grade.fillna("").str.replace(" ", "").str.lower()

    expected = []
    for grade, n_open in (
        normalize_grades(odd_book.rows[odd_book.rows.cohort == "open"])
        .value_counts()
        .items()
    ):
        grade_loans = odd_forecast[normalize_grades(odd_forecast) == grade]
        funded_totals = (
            grade_loans.funded_amount.sum(),
            grade_loans.funded_amount[grade_loans.late].sum(),
        )
        expected.append(
            (
                grade,
                n_open,
                len(grade_loans),
                grade_loans.late.sum(),
                (~grade_loans.late).sum(),
                *funded_totals,
            )
        )
    assert to_sorted_rows(forecasts.forecast_by_grade(spark, odd_dir)) == sorted(
        expected
    )


def test_member_forecast(spark, odd_dir, odd_book, odd_forecast):
    expected = []
    for member_id, member_loans in odd_forecast.groupby("member_id"):
        past_outcomes = odd_book.rows.outcome[
            odd_book.rows.member_id == member_id
        ].dropna()
        expected.append(
            (
                member_id,
                len(member_loans),
                member_loans.late.sum(),
                not member_loans.late.any(),
                len(past_outcomes),
                (past_outcomes == "Late").sum(),
            )
        )
    assert to_sorted_rows(forecasts.member_forecast(spark, odd_dir)) == expected


def test_forecast_backtest(spark, odd_dir, odd_book, odd_forecast):
    latest_records = odd_book.feed[odd_book.feed.is_newest].set_index("id")
    states = latest_records.outcome.map({"Late": "late", "Fully Paid": "repaid"}).mask(
        latest_records.cohort == "open", "open"
    )
    later_states = odd_forecast.id.map(states.fillna("other")).fillna("no_record")
    predictions_by_state = {
        state: odd_forecast.late[later_states == state]
        for state in ["late", "no_record", "open", "other", "repaid"]
    }
    expected = [
        (state, len(predicted_late), predicted_late.sum(), (~predicted_late).sum())
        for state, predicted_late in predictions_by_state.items()
    ]
    assert to_sorted_rows(forecasts.forecast_backtest(spark, odd_dir)) == expected


def test_open_loan_model_agreement(spark, odd_dir, odd_forecast):
    counts = forecasts.open_loan_model_agreement(spark, odd_dir).toPandas()
    assert (
        len(set(to_sorted_tuples(counts, "logistic_late", "tree_late", "forest_late")))
        == len(counts)
        == 8
    )
    assert set(counts.n_scored) == {counts.n.sum()} == {len(odd_forecast)}
    assert counts.n[counts.tree_late].sum() == odd_forecast.late.sum()


def test_saved_models_score_open_loans_without_history(
    spark, odd_dir, odd_forecast, tmp_path
):
    scored = forecasts.model_save_and_score(spark, odd_dir, str(tmp_path)).toPandas()
    expected = odd_forecast.assign(
        n_unseen=(odd_forecast[list(CATEGORIES)] == 0).sum(axis=1)
    )
    assert (scored.fitted_prediction == scored.loaded_prediction).all()
    for algorithm in ALGORITHMS:
        assert to_sorted_tuples(
            scored[scored.algorithm == algorithm], "id", "n_unseen"
        ) == to_sorted_tuples(expected, "id", "n_unseen")

    read_loans(spark, odd_dir).where("loan_status = 'Current'").write.parquet(
        f"{tmp_path}/only_open/loans.parquet"
    )
    rescored_df = forecasts.score_open_loans(
        spark, f"{tmp_path}/only_open", models=str(tmp_path)
    )
    assert to_sorted_rows(rescored_df.drop("forecast")) == to_sorted_tuples(
        expected, "id", "prediction"
    )


def test_forecast_counts_are_zero_without_open_loans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loans=[make_loan(id=loan_id) for loan_id in range(9)]
    )
    models_dir = str(tmp_path / "models")
    assert forecasts.model_save_and_score(spark, data_dir, models_dir).isEmpty()
    assert to_sorted_rows(
        forecasts.repayment_forecast(spark, data_dir, models=models_dir)
    ) == [(0, 0, 0)]
    assert to_sorted_rows(
        forecasts.forecast_backtest(spark, data_dir, models_dir).drop("later_state")
    ) == 5 * [(0, 0, 0)]
    assert to_sorted_rows(
        forecasts.open_loan_model_agreement(spark, data_dir, models_dir).select(
            "n", "n_scored"
        )
    ) == 8 * [(0, 0)]


def test_retraining_promotes_candidate_only_if_f1_improves(
    spark, sample_dir, book, tmp_path
):
    candidate, incumbent = sorted(
        refresh.retrain_and_compare(spark, sample_dir, str(tmp_path)).collect()
    )
    refreshed = book.after_feed().query("label >= 0").dropna(subset=FEATURES["mixed20"])
    test = refreshed[refreshed.split == "test"]
    for result, rows in ((incumbent, book.history()), (candidate, refreshed)):
        assert result.n_train == (rows.split == "train").sum()
        assert_metrics_match_reference_fit(
            result, rows[rows.split == "train"], test, "decision_tree"
        )
    assert (incumbent.in_service, candidate.in_service) == (
        incumbent.f1 >= candidate.f1,
        candidate.f1 > incumbent.f1,
    )
    snapshot = Store(spark, str(tmp_path)).current()
    assert {"tree_v1", "tree_v2"} <= set(snapshot.names())
    assert snapshot.notes["tree_in_service"] == (2 if candidate.in_service else 1)


def test_kmeans_assigns_loans_to_nearest_centroid(spark, sample_dir, book):
    rows = segments.kmeans_segments(spark, sample_dir).toPandas()
    assert to_sorted_tuples(rows, "id", *FEATURES["core4"]) == to_sorted_tuples(
        book.history("core4"), "id", *FEATURES["core4"]
    )
    points = feature_matrix(rows, "core4") / feature_matrix(rows, "core4").std(
        axis=0, ddof=1
    )
    distances = [
        np.linalg.norm(points - points[rows.segment == segment].mean(axis=0), axis=1)
        for segment in (0, 1)
    ]
    assert (np.argmin(distances, axis=0) == rows.segment).mean() >= 0.99
    assert 0 < rows.segment.mean() <= 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segment_profiles_count_loans_by_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = (
        segments.segment_profiles(spark, data_dir).toPandas().sort_values("segment")
    )
    history = ReferenceBook(data_dir).history("core4")
    open_loans = ReferenceBook(data_dir).open("core4")
    centroids = feature_matrix(profiles, "core4")
    stddevs = feature_matrix(history, "core4").std(axis=0, ddof=1)

    def assign_segments(rows):
        return np.linalg.norm(
            (feature_matrix(rows, "core4")[:, None] - centroids) / stddevs, axis=2
        ).argmin(axis=1)

    assert (
        list(profiles.segment) == [0, 1] and profiles.n_history.is_monotonic_decreasing
    )
    for profile in profiles.itertuples():
        segment_loans = history[assign_segments(history) == profile.segment]
        n_open = (assign_segments(open_loans) == profile.segment).sum()
        assert (profile.n_history, profile.n_late, profile.n_open) == (
            len(segment_loans),
            (segment_loans.label == 1).sum(),
            n_open,
        )
        assert (
            abs(
                feature_matrix(segment_loans, "core4").mean(axis=0)
                - centroids[profile.segment]
            )
            <= 0.05 * stddevs
        ).all()
