"""Evaluate classifiers on holdout data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    explode_records,
    conditional_counts,
    alias_columns,
)
from loanrisk.functions.metrics import metric_report_columns
from loanrisk.functions.status import LATE_LABEL
from loanrisk.models.base import Classifier
from loanrisk.operators.evaluation import compute_binary_prediction_curve
from loanrisk.operators.frames import create_small_df

MODEL_KEY = ("feature_set", "algorithm")


def holdout_counts(prediction: str = "prediction") -> dict[str, Column]:
    """Build confusion matrix aggregates comparing a prediction column to ``label``. Null predictions are excluded."""
    predicted_late = f"{prediction} = {LATE_LABEL}"
    actual_late = f"label = {LATE_LABEL}"
    return conditional_counts(
        n_test=f"{prediction} IS NOT NULL",
        n_test_late=f"{prediction} IS NOT NULL AND {actual_late}",
        tp=f"{predicted_late} AND {actual_late}",
        fp=f"{predicted_late} AND NOT {actual_late}",
        fn=f"NOT {predicted_late} AND {actual_late}",
        tn=f"NOT {predicted_late} AND NOT {actual_late}",
    )


def count_by_model(
    df: DataFrame,
    models: Sequence[Classifier],
    build_counts: Callable[[str], Mapping[str, Column]],
    tags: Sequence[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Aggregate predictions with ``build_counts`` in a single pass, returning one row per model with its ``tags``."""
    output_cols = [f"prediction_{index}" for index in range(len(models))]
    for model, output_col in zip(models, output_cols):
        df = model.predict(df, output_col)
    totals_df = df.agg(
        *(
            F.struct(*alias_columns(build_counts(output_col))).alias(output_col)
            for output_col in output_cols
        )
    )
    records = [
        {
            "feature_set": model.feature_set.name,
            "algorithm": model.algorithm,
            "n_train": F.lit(model.n_train).cast("bigint"),
            **model_tags,
            "counts": F.col(output_col),
        }
        for model, output_col, model_tags in zip(
            models, output_cols, tags or [{}] * len(models)
        )
    ]
    return (
        totals_df.select(explode_records(records))
        .select("*", "counts.*")
        .drop("counts")
    )


def confusion_by_model(test_df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Compute each model's confusion matrix over the test rows that have all of its features."""
    return count_by_model(test_df, models, holdout_counts)


def metrics_by_threshold(confusion_df: DataFrame) -> DataFrame:
    """Compute recall, precision, F1 and half F1 for each model, using each value it predicted as a threshold."""
    return compute_binary_prediction_curve(confusion_df).select(
        *MODEL_KEY, "threshold", "n_test", "n_test_late", *metric_report_columns()
    )


def flag_first_row(
    report_df: DataFrame, flag_col: str, sort_key: Callable[[Row], Any]
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true only for the first row by ``sort_key``.

    Collects to the driver, so use it only for reports with one row per model.
    """
    sorted_rows = sorted(report_df.collect(), key=sort_key)
    schema = report_df.withColumn(flag_col, F.lit(True)).schema
    return create_small_df(
        report_df.sparkSession,
        [(*row, rank == 0) for rank, row in enumerate(sorted_rows)],
        schema,
    )
