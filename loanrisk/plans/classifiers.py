"""Jobs that fit a single algorithm and report its predictions or model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import FEATURE_SETS, MIXED20, FeatureSet
from loanrisk.functions.metrics import CONFUSION, metric_columns
from loanrisk.functions.status import is_late
from loanrisk.models import inspection
from loanrisk.models.base import Classifier
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.training import Examples
from loanrisk.models.trees import DecisionTree, RandomForest
from loanrisk.operators.evaluation import (
    compute_calibration,
    compute_percent_threshold_curve,
)
from loanrisk.operators.frames import union_all
from loanrisk.runtime.session import run_concurrently
from loanrisk.sources.tables import read_loans


def _holdout_predictions(loans: DataFrame, algorithm: type[Classifier]) -> DataFrame:
    examples = Examples.from_loans(loans).written()

    def predict_test_set(model: Classifier) -> DataFrame:
        feature_set = model.feature_set
        test_df = examples.test.complete(feature_set)
        test_df = test_df.select(
            F.lit(feature_set.name).alias("feature_set"),
            "id",
            "label",
            *feature_set.features,
        )
        predictions = (
            model.vote(test_df)
            if isinstance(model, RandomForest)
            else model.predict(test_df)
        )
        return predictions.drop(*feature_set.features)

    return union_all(
        map(predict_test_set, examples.train.fit_all(algorithms=[algorithm]))
    )


def logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per feature set and return the label and prediction for each test row."""
    return _holdout_predictions(read_loans(spark, data_dir), LogisticModel)


def tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree per feature set and return the label and prediction for each test row."""
    return _holdout_predictions(read_loans(spark, data_dir), DecisionTree)


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-tree random forest per feature set and return each test row's label, votes and majority prediction."""
    return _holdout_predictions(read_loans(spark, data_dir), RandomForest)


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a late vs. not-late logistic regression per feature set and return its weights for unscaled features."""
    train = Examples.from_loans(read_loans(spark, data_dir)).train.written()

    def build_weight_report(feature_set: FeatureSet) -> DataFrame:
        model = train.fit(LogisticModel.fit_lateness, feature_set)
        return inspection.weight_report(model, train.complete(feature_set))

    return union_all(run_concurrently(spark, build_weight_report, FEATURE_SETS))


def logistic_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve of the 20-feature logistic regression at 1% threshold steps."""
    examples = Examples.from_loans(read_loans(spark, data_dir))
    model = examples.train.fit(LogisticModel.fit_lateness)
    curve = compute_percent_threshold_curve(
        examples.test.complete(MIXED20), model.late_chance(), is_late()
    )
    n_late = F.col("tp") + F.col("fn")
    n_test = n_late + F.col("fp") + F.col("tn")
    return curve.select(
        "threshold_percent",
        n_test.alias("n_test"),
        n_late.alias("n_test_late"),
        *CONFUSION,
        *metric_columns(),
    )


def logistic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the logistic regression's late-payment probabilities on the test set."""
    examples = Examples.from_loans(read_loans(spark, data_dir))
    model = examples.train.fit(LogisticModel.fit_lateness)
    return compute_calibration(
        examples.test.complete(MIXED20), model.late_chance(), is_late()
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forecasting tree's decision rules with row counts, to explain why a loan is predicted late."""
    train = Examples.from_loans(read_loans(spark, data_dir)).train
    return inspection.node_report(train.fit(DecisionTree.fit), train.complete(MIXED20))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each set by the random forest's impurity-based feature importance."""
    train = Examples.from_loans(read_loans(spark, data_dir)).train
    return inspection.importance_report(spark, train.fit_all(algorithms=[RandomForest]))
