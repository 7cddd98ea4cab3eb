"""Test classifiers and segmentation on small synthetic datasets, including degenerate cases."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanrisk.feature_sets import MIXED20, FeatureSet
from loanrisk.models.base import MAX_CLASSES
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.persistence import load_classifier, save_classifier
from loanrisk.models.segments import Segmentation
from loanrisk.models.training import Examples
from loanrisk.models.trees import DecisionTree, Node, majority_vote
from loanrisk.operators.frames import create_small_df
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.sources.store import Store
from tests import brute_force
from tests.support import assert_same_rows

XY_FEATURE_SET = FeatureSet("plane", ("x", "y"))
GRADE_FEATURE_SET = FeatureSet("graded", ("grade", "x"), nominal=("grade",))


def make_examples(spark, **columns):
    table = pa.Table.from_pandas(pd.DataFrame(columns, dtype=float))
    grades = [("grade", token, code) for code, token in enumerate("abcd", start=1)]
    vocabulary = Vocabulary(
        create_small_df(spark, grades, "attribute string, token string, code bigint")
    )
    return Examples(spark.createDataFrame(table).repartition(4), vocabulary)


def count_misclassified(model, examples):
    return model.predict(examples.rows).where("NOT prediction <=> label").count()


def test_tree_recovers_known_threshold(spark):
    examples = make_examples(
        spark, x=range(20), y=0, label=[x >= 10 for x in range(20)]
    )
    tree = examples.fit(DecisionTree.fit, XY_FEATURE_SET)
    assert tree.nodes() == [Node(1, "x", threshold=9.5), Node(2), Node(3)]
    assert count_misclassified(tree, examples) == 0


def test_single_categorical_split_separates_non_contiguous_codes(spark):
    examples = make_examples(
        spark, grade=10 * [1, 2, 3, 4], x=0, label=10 * [1, 0, 1, 0]
    )
    root, *leaves = examples.fit(DecisionTree.fit, GRADE_FEATURE_SET).nodes()
    assert set(root.left_codes) - {0} in ({1, 3}, {2, 4}) and len(leaves) == 2


def test_max_bins_covers_categorical_cardinality():
    assert MIXED20.max_bins({"purpose": 2, "emp_length": 12}) == 13
    assert MIXED20.max_bins({"purpose": 14, "emp_length": 12}) == 15
    assert MIXED20.max_bins({}) == 2


def test_majority_vote_breaks_ties_by_lowest_label(spark):
    votes = np.random.default_rng(0).integers(4, size=(300, 5))
    df = create_small_df(
        spark,
        votes.astype(float).tolist(),
        ", ".join(f"{name} double" for name in "abcde"),
    )
    assert [row[0] for row in df.select(majority_vote(df.columns)).collect()] == list(
        brute_force.majority(votes)
    )


@pytest.mark.parametrize(
    "second_feature",
    [
        lambda x, noise: 1e5 * noise,
        lambda x, noise: x + noise / 500,
        lambda x, noise: 3 * x,
        lambda x, noise: np.full_like(x, 36),
    ],
    ids=["another scale", "almost equal", "a multiple", "constant"],
)
def test_logistic_fit_finds_maximum_likelihood_weights(spark, second_feature):
    rng = np.random.default_rng(0)
    x = rng.normal(5, 1, 600)
    noise = rng.normal(size=600)
    label = rng.random(600) < 1 / (1 + np.exp(5 - x - noise))
    features = np.column_stack([x, second_feature(x, noise)])
    model = make_examples(spark, x=x, y=features[:, 1], label=label).fit(
        LogisticModel.fit_lateness, XY_FEATURE_SET
    )
    reference_weights = brute_force.fit_logistic_weights(features, label)
    assert features @ model.weights[1] == pytest.approx(
        features @ reference_weights[:, 1], abs=1e-3
    )


@pytest.mark.parametrize("outlier", [1e9, 1e200])
def test_logistic_fit_is_robust_to_outlier_in_informative_feature(spark, outlier):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 2))
    label = rng.random(600) < 1 / (1 + np.exp(-features @ [2, -1]))
    examples = make_examples(
        spark, x=[outlier, *features[:, 0]], y=[0, *features[:, 1]], label=[1, *label]
    )
    model = examples.fit(LogisticModel.fit_lateness, XY_FEATURE_SET)
    assert model.converged
    assert model.weights[1] == pytest.approx(
        brute_force.fit_logistic_weights(features, label)[:, 1], abs=1e-3
    )


@pytest.mark.filterwarnings("ignore:the regression on plane has not converged")
@pytest.mark.parametrize("outlier", [1e9, 1e200])
def test_logistic_fit_with_rare_class_is_robust_to_outlier(spark, outlier):
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(5, 1, 3000), np.ones(3000)])
    label = np.where(
        np.arange(3000) < 5,
        2,
        rng.random(3000) < 1 / (1 + np.exp(-features @ [2, -10])),
    )
    examples = make_examples(
        spark, x=[outlier, *features[:, 0]], y=3001 * [1], label=[1, *label]
    )
    model = examples.fit(LogisticModel.fit, XY_FEATURE_SET)
    assert model.weights[1] == pytest.approx(
        brute_force.fit_logistic_weights(features, label)[:, 1], rel=0.01
    )


def test_logistic_fit_with_rare_class_converges_in_few_iterations(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=6000)
    label = np.where(np.arange(6000) < 5, 2, rng.random(6000) < 1 / (1 + np.exp(-x)))
    examples = make_examples(spark, x=x, y=6000 * [1], label=label)
    assert examples.fit(
        lambda training: LogisticModel.fit(training, max_iterations=6), XY_FEATURE_SET
    ).converged


def test_logistic_fit_warns_when_not_converged(spark):
    examples = make_examples(spark, x=10 * [-1, 1], y=range(20), label=10 * [0, 1])
    with pytest.warns(RuntimeWarning, match="has not converged"):
        model = examples.fit(
            lambda training: LogisticModel.fit(training, max_iterations=1),
            XY_FEATURE_SET,
        )
    assert not model.converged


def test_small_training_set_preserves_row_and_partition_counts(spark):
    def count_rows_and_partitions(training):
        return (
            training.rows.count(),
            training.rows.selectExpr("spark_partition_id()").distinct().count(),
        )

    examples = make_examples(spark, x=range(8), y=0, label=4 * [0, 1])
    n_partitions = examples.rows.selectExpr("spark_partition_id()").distinct().count()
    assert (
        examples.fit(count_rows_and_partitions, XY_FEATURE_SET) == (8, n_partitions)
        and n_partitions > 1
    )


def test_fit_raises_on_too_many_classes(spark):
    with pytest.raises(ValueError, match="status_audit"):
        make_examples(spark, x=0, y=0, label=range(MAX_CLASSES + 1)).fit(
            DecisionTree.fit, XY_FEATURE_SET
        )


def test_fit_handles_non_contiguous_labels(spark):
    examples = make_examples(
        spark, x=20 * [1, -1, 0], y=20 * [1, 1, -1], label=20 * [1, 4, 120]
    )
    assert [
        count_misclassified(model, examples)
        for model in examples.fit_all([XY_FEATURE_SET])
    ] == [0, 0, 0]


def test_fit_handles_extreme_outlier(spark):
    examples = make_examples(
        spark, x=20 * [-1, 1], y=[1e300, *range(39)], label=20 * [0, 1]
    )
    assert [
        count_misclassified(model, examples)
        for model in examples.fit_all([XY_FEATURE_SET])
    ] == [0, 0, 0]


def test_fit_handles_single_row(spark):
    examples = make_examples(spark, grade=[4], x=[2], label=[1])
    models = [
        *examples.fit_all([GRADE_FEATURE_SET]),
        examples.fit(LogisticModel.fit_lateness, GRADE_FEATURE_SET),
    ]
    assert [count_misclassified(model, examples) for model in models] == [0, 0, 0, 0]
    assert np.isfinite(models[-1].weights).all()


def test_fit_raises_without_complete_rows(spark):
    with pytest.raises(ValueError, match="no training row"):
        make_examples(spark, x=[1, None], y=[None, 1], label=[0, 1]).fit_all(
            [XY_FEATURE_SET]
        )


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(1)
    grade = rng.integers(5, size=200)
    x = rng.normal(size=200)
    label = (x + grade % 2 + rng.normal(size=200) > 1) * (1 + (grade == 3))
    examples = make_examples(
        spark, grade=[None, *grade[1:]], x=[*x[:-1], None], label=label
    )
    return examples.rows, examples.fit_all([GRADE_FEATURE_SET])


def test_prediction_is_null_for_rows_with_missing_features(fitted):
    df, models = fitted
    for model in models:
        unscored_df = model.predict(df).where("prediction IS NULL").drop("prediction")
        assert_same_rows(unscored_df, df.where("grade IS NULL OR x IS NULL"))


def test_save_load_round_trip_preserves_predictions(spark, fitted, tmp_path):
    df, models = fitted
    for model in models:
        with Store(spark, str(tmp_path)).update() as transaction:
            save_classifier(transaction, "model", model)
        loaded = load_classifier(Store(spark, str(tmp_path)).current(), "model")
        assert (type(loaded), loaded.feature_set, loaded.n_train) == (
            type(model),
            GRADE_FEATURE_SET,
            198,
        )
        assert_same_rows(loaded.predict(df), model.predict(df))


def test_load_rejects_uncommitted_and_corrupt_models(spark, fitted, tmp_path):
    store, (_, tree, _) = Store(spark, str(tmp_path)), fitted[1]
    with pytest.raises(InterruptedError), store.update() as transaction:
        save_classifier(transaction, "model", tree)
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="no completely written"):
        load_classifier(store.current(), "model")

    with store.update() as transaction:
        save_classifier(transaction, "model", tree)
    next(Path(store.current().artifact("model")).rglob("*.parquet")).write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        load_classifier(store.current(), "model")


def test_segmentation_standardizes_features_and_orders_segments_by_size(spark):
    rng = np.random.default_rng(2)
    in_small_cluster = np.arange(100) < 30
    columns = {name: in_small_cluster + rng.normal(0, 0.01, 100) for name in "xy"}
    df = make_examples(
        spark, **columns, wide=rng.normal(0, 1000, 100), flat=7, label=in_small_cluster
    ).rows
    segmentation = Segmentation.fit(df, FeatureSet("cloud", ("x", "y", "wide", "flat")))
    assert df.where(segmentation.segment() != df.label).isEmpty()


def test_identical_rows_form_one_segment(spark):
    assert Segmentation.fit(
        make_examples(spark, x=[3, 3], y=[4, 4]).rows, XY_FEATURE_SET
    ).centres == [[3, 4]]


def test_extreme_outlier_forms_singleton_segment(spark):
    df = make_examples(spark, x=[1e200, *range(9)], y=4).rows
    segment_counts_df = df.groupBy(
        Segmentation.fit(df, XY_FEATURE_SET).segment()
    ).count()
    assert sorted(segment_counts_df.collect()) == [(0, 9), (1, 1)]
