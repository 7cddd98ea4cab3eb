"""Jobs that evaluate external scorecards against loan book outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20
from loanrisk.functions.metrics import (
    metric_report_columns,
    precision,
    metric_columns,
    recall,
)
from loanrisk.functions.status import is_late
from loanrisk.functions.values import token
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.training import Examples
from loanrisk.operators import scorecards
from loanrisk.operators.evaluation import (
    compute_auc,
    compute_binary_prediction_curve,
    downsample_curve,
    compute_paired_auc,
    label_count_aggs,
)
from loanrisk.operators.scorecards import SCORECARD_KEY
from loanrisk.runtime.workspace import materialize
from loanrisk.sources.tables import read_loans, read_scorecards, read_scores


def _compute_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.compute_score_curves(
        read_loans(spark, data_dir), read_scores(spark, data_dir)
    )


def score_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical loan's outcome to its latest score from each scorecard."""
    return scorecards.join_scores_to_outcomes(
        read_loans(spark, data_dir), read_scores(spark, data_dir)
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics per scorecard, using each distinct score as a threshold."""
    return _compute_curves(spark, data_dir).select(
        SCORECARD_KEY, "threshold", *metric_report_columns()
    )


def approx_threshold_curve(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Downsample each scorecard's precision-recall curve to evenly spaced points for plotting."""
    return downsample_curve(_compute_curves(spark, data_dir), points).select(
        SCORECARD_KEY,
        F.col("point").cast("int"),
        "threshold",
        "tp",
        "fp",
        recall().alias("recall"),
        precision().alias("precision"),
        F.expr("tp + fp + fn + tn AS n_pairs"),
        F.expr("tp + fn AS n_late"),
    )


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC to compare scorecards independently of their cutoffs."""
    return compute_auc(_compute_curves(spark, data_dir), [SCORECARD_KEY])


def model_vs_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 20-feature logistic regression with each scorecard by ROC AUC on the test loans both scored."""
    examples = Examples.from_loans(read_loans(spark, data_dir), [MIXED20])
    late_probability = examples.train.fit(LogisticModel.fit_lateness).late_chance()
    test_df = (
        examples.test.complete(MIXED20)
        .groupBy("id", late_probability.alias("model"))
        .agg(*label_count_aggs(is_late()))
    )
    scores_df = scorecards.get_latest_scores(
        read_scores(spark, data_dir)
    ).withColumnRenamed("score", "scorecard")
    auc_df = compute_paired_auc(
        materialize(test_df.join(scores_df, "id").drop("id")),
        [SCORECARD_KEY],
        "scorecard",
        "model",
    )
    return auc_df.selectExpr(
        SCORECARD_KEY,
        "n_late + n_other AS n_test",
        "n_late AS n_test_late",
        "scorecard_roc",
        "model_roc",
        "std_error",
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorecard's F1 at its optimal threshold with its F1 at the current cutoff."""
    return scorecards.find_best_thresholds(
        _compute_curves(spark, data_dir), read_scorecards(spark, data_dir)
    )


def predicted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for each scorecard's late/repay predictions in the same format as the fitted models."""
    scorecards_df = read_scorecards(spark, data_dir)
    outcome_counts_df = scorecards.count_outcomes_by_score(
        read_loans(spark, data_dir), read_scores(spark, data_dir)
    )
    curves_df = compute_binary_prediction_curve(
        scorecards.confusion_at_cutoff(
            outcome_counts_df, scorecards_df, by=["scorecard_name"]
        )
    )
    return curves_df.select(
        SCORECARD_KEY, "scorecard_name", "threshold", *metric_report_columns()
    )


def metrics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's classification metrics by loan grade to show where it underperforms."""
    grade = token("grade").alias("grade")
    outcome_counts_df = scorecards.count_outcomes_by_score(
        read_loans(spark, data_dir), read_scores(spark, data_dir), by=[grade]
    )
    confusion_df = scorecards.confusion_at_cutoff(
        outcome_counts_df, read_scorecards(spark, data_dir), by=["grade"]
    )
    return confusion_df.select("*", *metric_columns())


def scorecard_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast open loan outcomes with each external scorecard, for comparison with the decision tree."""
    return scorecards.forecast_by_scorecard(
        read_loans(spark, data_dir),
        read_scores(spark, data_dir),
        read_scorecards(spark, data_dir),
    )
