"""Binary classification metrics for evaluating scores against loan outcomes.

The input is a table of *label counts*: a ``score`` with ``n_late`` and ``n_other``, the number of loans with that
score that did and did not go late. A row can represent one loan or many, which lets callers
pre-aggregate repeated loans before joining. A loan is predicted late if its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import explode_records
from loanrisk.functions.metrics import CONFUSION, f1, precision
from loanrisk.operators.joins import lookup_join
from loanrisk.operators.running import running_totals
from loanrisk.runtime.workspace import materialize

LABEL_COUNT_COLUMNS = ("n_late", "n_other")


def label_count_aggs(is_late: Column) -> list[Column]:
    """Return aggregate expressions that count rows into ``n_late`` and ``n_other``."""
    return [F.count_if(is_late).alias("n_late"), F.count_if(~is_late).alias("n_other")]


def sum_label_counts() -> list[Column]:
    """Return aggregate expressions that sum the label counts."""
    return [
        F.sum(count_column).alias(count_column) for count_column in LABEL_COUNT_COLUMNS
    ]


def confusion_aggs(predicted_late: Column) -> list[Column]:
    """Return aggregate expressions that sum label counts into ``tp``, ``fp``, ``fn`` and ``tn``."""
    cells = [
        (condition, count_column)
        for condition in (predicted_late, ~predicted_late)
        for count_column in LABEL_COUNT_COLUMNS
    ]
    return [
        F.sum(F.when(condition, F.col(count_column)).otherwise(0)).alias(name)
        for name, (condition, count_column) in zip(CONFUSION, cells)
    ]


def compute_threshold_curve(
    label_counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute the confusion counts with each distinct score as the ``threshold``, along with that score's label counts.

    Scores are neither rounded nor binned, and no group has to fit in a single task.
    """
    per_score = label_counts.groupBy(*group_by, F.col("score").alias("threshold")).agg(
        *sum_label_counts()
    )
    return running_totals(
        per_score, group_by, F.desc("threshold"), LABEL_COUNT_COLUMNS
    ).select(
        *group_by,
        "threshold",
        *LABEL_COUNT_COLUMNS,
        F.col("running_n_late").alias("tp"),
        F.col("running_n_other").alias("fp"),
        (F.col("total_n_late") - F.col("running_n_late")).alias("fn"),
        (F.col("total_n_other") - F.col("running_n_other")).alias("tn"),
    )


def downsample_curve(curve: DataFrame, n_points: int) -> DataFrame:
    """Downsample a threshold curve: ``point`` p is the highest threshold flagging at least p / ``n_points`` of the loans.

    Each row's points are derived from its own counts, so no additional shuffle is needed.
    """
    current_point, previous_point = (
        F.expr(f"({n_flagged}) * {n_points} DIV (tp + fp + fn + tn)")
        for n_flagged in ("tp + fp", "tp + fp - n_late - n_other")
    )
    return curve.where(current_point > previous_point).withColumn(
        "point", F.explode(F.sequence(previous_point + 1, current_point))
    )


def compute_binary_prediction_curve(confusion_counts: DataFrame) -> DataFrame:
    """Build the threshold curve of binary predictions (1 for late, otherwise 0) from their confusion counts.

    Threshold 1 is the confusion matrix itself and threshold 0 predicts every loan as late. A threshold is
    omitted if its class was never predicted. Other columns are passed through.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION)
    zero = F.lit(0).cast("bigint")
    points = explode_records(
        [
            {
                "threshold": 1.0,
                "n_calls": tp + fp,
                "tp": tp,
                "fp": fp,
                "fn": fn,
                "tn": tn,
            },
            {
                "threshold": 0.0,
                "n_calls": fn + tn,
                "tp": tp + fn,
                "fp": fp + tn,
                "fn": zero,
                "tn": zero,
            },
        ]
    )
    passthrough_columns = [
        name for name in confusion_counts.columns if name not in CONFUSION
    ]
    return (
        confusion_counts.select(*passthrough_columns, points)
        .where(F.col("n_calls") > 0)
        .drop("n_calls")
    )


def compute_auc(curve: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall AUCs from the output of ``compute_threshold_curve``.

    Subtracting a row's label counts from its confusion counts gives the previous point, so each trapezoid comes
    from one row and the AUCs are plain sums. An AUC is null if a class it requires is absent.
    """
    n_late, n_other = map(F.col, LABEL_COUNT_COLUMNS)
    prev_tp = F.col("tp") - n_late
    prev_fp = F.col("fp") - n_other
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), precision())
    total_late = F.sum(n_late)
    total_other = F.sum(n_other)
    return curve.groupBy(*group_by).agg(
        (total_late + total_other).alias("n_pairs"),
        total_late.alias("n_late"),
        F.try_divide(
            F.sum(n_other * (prev_tp + n_late / 2)),
            total_late.cast("double") * total_other,
        ).alias("area_roc"),
        F.try_divide(
            F.sum(n_late * (precision() + prev_precision) / 2), total_late
        ).alias("area_pr"),
    )


def compute_paired_auc(
    label_counts: DataFrame, group_by: Sequence[str], score_a: str, score_b: str
) -> DataFrame:
    """Compute two scores' ROC AUCs on the same materialized counts, and the DeLong standard error of their difference.

    A loan's *placement value* is the fraction of the opposite class ranked correctly relative to it, with ties counting
    half. The AUC is the mean placement of either class, and the error is derived from the paired placement differences.
    """
    for score in (score_a, score_b):
        curve = compute_threshold_curve(
            label_counts.select(
                *group_by, F.col(score).alias("score"), *LABEL_COUNT_COLUMNS
            ),
            group_by,
        )
        placements = F.struct(
            F.expr("try_divide(tn + n_other / 2, fp + tn) AS n_late"),
            F.expr("try_divide(tp - n_late / 2, tp + fn) AS n_other"),
        )
        placement_lookup = materialize(
            curve.select(
                F.struct(*group_by, "threshold").alias("at"), placements.alias(score)
            )
        )
        join_key = F.struct(*group_by, F.col(score).alias("threshold"))
        label_counts = lookup_join(
            label_counts.withColumn("at", join_key).drop(score), placement_lookup, "at"
        ).drop("at")

    def weighted_mean(value: Column, count_column: str) -> Column:
        return F.try_divide(F.sum(value * F.col(count_column)), F.sum(count_column))

    def variance_of_mean(count_column: str) -> Column:
        diff = F.col(score_a)[count_column] - F.col(score_b)[count_column]
        return F.try_divide(
            F.abs(
                weighted_mean(diff * diff, count_column)
                - weighted_mean(diff, count_column) ** 2
            ),
            F.sum(count_column) - 1,
        )

    return label_counts.groupBy(*group_by).agg(
        *sum_label_counts(),
        *(
            weighted_mean(F.col(score)["n_late"], "n_late").alias(f"{score}_roc")
            for score in (score_a, score_b)
        ),
        F.sqrt(sum(map(variance_of_mean, LABEL_COUNT_COLUMNS))).alias("std_error"),
    )


def best_f1_point() -> Column:
    """Return an aggregate that selects a threshold curve's best-F1 point, choosing the highest threshold on ties."""
    return F.max_by(F.struct("threshold", *CONFUSION), F.struct(f1(), "threshold"))


def compute_percent_threshold_curve(
    df: DataFrame, probability: Column, is_late: Column
) -> DataFrame:
    """Compute the confusion counts of a predicted probability at each ``threshold_percent`` from 0 to 100."""
    nearest_percent = F.rint(F.col("chance") * 100)
    floor_percent = (
        nearest_percent - (F.col("chance") < nearest_percent / 100).cast("int")
    ).cast("int")
    per_percent = (
        df.withColumn("chance", probability)
        .groupBy(floor_percent.alias("reached"))
        .agg(*label_count_aggs(is_late))
    )
    placeholder = df.sparkSession.range(1).select(F.lit(0), F.lit(0), F.lit(0))
    return (
        per_percent.union(placeholder)
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("threshold_percent")
        .agg(*confusion_aggs(F.col("reached") >= F.col("threshold_percent")))
    )


def compute_calibration(
    df: DataFrame, probability: Column, is_late: Column, n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and the observed late rate for each non-empty, equal-width bin."""
    lower_edge = F.least(F.floor(F.col("chance") * n_bins), F.lit(n_bins - 1)) / n_bins
    return (
        df.select(probability.alias("chance"), is_late.cast("int").alias("late"))
        .groupBy(lower_edge.alias("chance_from"))
        .agg(
            F.count("*").alias("n"),
            F.sum("late").alias("n_late"),
            F.avg("chance").alias("mean_chance"),
            F.avg("late").alias("late_rate"),
        )
    )
