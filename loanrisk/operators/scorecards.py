"""Evaluation of loan scores from external scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20
from loanrisk.functions.metrics import f1, metric_columns
from loanrisk.functions.status import LATE
from loanrisk.functions.values import is_finite
from loanrisk.operators.changes import get_latest_records
from loanrisk.operators.cleaning import with_usability_flags
from loanrisk.operators.cohorts import history, get_open_loans
from loanrisk.operators.evaluation import (
    best_f1_point,
    confusion_aggs,
    label_count_aggs,
    compute_threshold_curve,
)
from loanrisk.operators.frames import filter_without_pushdown
from loanrisk.operators.joins import lookup_join, salted_join
from loanrisk.runtime.workspace import materialize

SCORECARD_KEY = "scorecard_id"


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest finite ``score`` for each loan ``id`` and scorecard."""
    finite_scores = scores.where(is_finite("score"))
    latest_scores = get_latest_records(
        finite_scores, key=["loan_id", SCORECARD_KEY], version=["scored_at", "score_id"]
    )
    return latest_scores.select(SCORECARD_KEY, F.col("loan_id").alias("id"), "score")


def filter_has_cutoff(scorecards: DataFrame) -> DataFrame:
    """Keep scorecards with a finite cutoff, which is required to classify a loan as late."""
    return scorecards.where(is_finite("cutoff"))


def reaches_cutoff() -> Column:
    return F.col("score") >= F.col("cutoff")


def join_scores_to_outcomes(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each historical loan row to its latest score per scorecard; ``label`` is 1 if the loan went late."""
    outcomes = history(loans).select(
        "id", (F.col("outcome") == LATE).cast("double").alias("label")
    )
    return salted_join(outcomes, get_latest_scores(scores), "id").select(
        SCORECARD_KEY, "id", "score", "label"
    )


def count_outcomes_by_score(
    loans: DataFrame, scores: DataFrame, by: Sequence[Column] = ()
) -> DataFrame:
    """Return ``join_scores_to_outcomes`` as label counts. Duplicate loans are aggregated first to avoid join skew."""
    label_counts = (
        history(loans)
        .groupBy("id", *by)
        .agg(*label_count_aggs(F.col("outcome") == LATE))
    )
    return label_counts.join(get_latest_scores(scores), "id")


def compute_score_curves(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the full threshold curve for each scorecard."""
    return compute_threshold_curve(
        count_outcomes_by_score(loans, scores), [SCORECARD_KEY]
    )


def confusion_at_cutoff(
    label_counts: DataFrame, scorecards: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each scorecard's confusion matrix at its configured cutoff."""
    joined_df = lookup_join(label_counts, filter_has_cutoff(scorecards), SCORECARD_KEY)
    return joined_df.groupBy(SCORECARD_KEY, *by).agg(*confusion_aggs(reaches_cutoff()))


def find_best_thresholds(curves: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Return the threshold that maximizes each scorecard's F1, along with the F1 at its configured cutoff, if any."""
    best_thresholds = (
        lookup_join(curves, filter_has_cutoff(scorecards), SCORECARD_KEY, "left")
        .groupBy(SCORECARD_KEY, "cutoff")
        .agg(
            best_f1_point().alias("best"),
            *confusion_aggs(F.col("threshold") >= F.col("cutoff")),
        )
        .select(
            SCORECARD_KEY,
            "cutoff",
            F.when(F.isnotnull("cutoff"), f1()).alias("f1_at_cutoff"),
            "best.*",
        )
    )
    return best_thresholds.select(
        SCORECARD_KEY, "threshold", *metric_columns(), "cutoff", "f1_at_cutoff"
    )


def forecast_by_scorecard(
    loans: DataFrame, scores: DataFrame, scorecards: DataFrame
) -> DataFrame:
    """Count each scorecard's predictions for the open loans that the forecasting tree can score."""
    eligible_loans = filter_without_pushdown(
        with_usability_flags(get_open_loans(loans), [MIXED20]), F.col(MIXED20.name)
    )
    loan_counts = materialize(eligible_loans.groupBy("id").agg(F.count("*").alias("n")))
    scorecards_with_cutoff = filter_has_cutoff(scorecards)
    prediction_counts = (
        lookup_join(
            loan_counts.join(get_latest_scores(scores), "id"),
            scorecards_with_cutoff,
            SCORECARD_KEY,
        )
        .groupBy(SCORECARD_KEY)
        .agg(
            F.sum("n").alias("n_scored"),
            F.sum(F.when(reaches_cutoff(), F.col("n"))).alias("n_late"),
        )
    )
    n_eligible = loan_counts.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    n_scored = F.zeroifnull("n_scored")
    n_late = F.zeroifnull("n_late")
    return scorecards_with_cutoff.join(prediction_counts, SCORECARD_KEY, "left").select(
        SCORECARD_KEY,
        "scorecard_name",
        (n_scored - n_late).alias("n_repay"),
        n_late.alias("n_late"),
        n_scored.alias("n_scored"),
        (n_eligible - n_scored).alias("n_unscored"),
    )
