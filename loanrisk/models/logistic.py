"""Logistic regression without an intercept or regularization."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import FeatureSet
from loanrisk.functions.status import LATE_LABEL, REPAID_LABEL, is_late
from loanrisk.models.base import FEATURES_COLUMN, Classifier, TrainingSet
from loanrisk.models.likelihood import MAX_ITERATIONS, fit_max_likelihood


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A logistic model with one row of ``weights`` per label, on unscaled features. The first row is all zeros."""

    algorithm = "logistic_regression"

    labels: list[float]
    weights: list[list[float]]
    converged: bool = True

    @classmethod
    def fit(
        cls, train_set: TrainingSet, max_iterations: int = MAX_ITERATIONS
    ) -> LogisticModel:
        """Fit with one class per label. Warns and sets ``converged`` to false if the solver does not converge."""
        feature_set = train_set.feature_set
        labels = list(train_set.labels)
        weights = np.zeros((len(labels), len(feature_set.features)))
        converged = True
        if len(labels) > 1:
            class_idx = F.array_position(F.lit(labels), F.col("label")) - 1
            train_df = train_set.rows.select(
                class_idx.alias("label"),
                vector_to_array(F.col(FEATURES_COLUMN)).alias("features"),
            )
            weights[1:], converged = fit_max_likelihood(
                train_df, train_set.n_rows, *weights.shape, max_iterations
            )
        if not converged:
            warnings.warn(
                f"the regression on {feature_set.name} has not converged",
                RuntimeWarning,
                stacklevel=2,
            )
        return cls(feature_set, train_set.n_rows, labels, weights.tolist(), converged)

    @classmethod
    def fit_lateness(cls, train_set: TrainingSet) -> LogisticModel:
        """Fit a binary model of late versus all other labels."""
        binary_df = train_set.rows.withColumn("label", is_late().cast("double"))
        return cls.fit(
            replace(train_set, rows=binary_df, labels=(REPAID_LABEL, LATE_LABEL))
        )

    def weights_of(self, label: float) -> dict[str, float]:
        return dict(
            zip(self.feature_set.features, self.weights[self.labels.index(label)])
        )

    def margin(self, label: float) -> Column:
        """Return an encoded row's log odds of ``label`` relative to the first label."""
        return F.expr(
            " + ".join(
                f"`{name}` * {weight!r}D"
                for name, weight in self.weights_of(label).items()
            )
        )

    def late_chance(self) -> Column:
        """Return an encoded row's probability of going late. Requires a model from ``fit_lateness``."""
        return 1 / (1 + F.exp(-self.margin(LATE_LABEL)))

    def log_loss(self) -> Column:
        """Return a labelled row's negative log-likelihood. Requires a model from ``fit_lateness``."""
        neg_margin = self.margin(LATE_LABEL) * F.when(is_late(), -1).otherwise(1)
        return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))

    def _classify(self, df: DataFrame, output_col: str) -> DataFrame:
        margins_df = df.withColumn(output_col, F.array(*map(self.margin, self.labels)))
        argmax_position = F.array_position(output_col, F.array_max(output_col)).cast(
            "int"
        )
        return margins_df.withColumn(
            output_col, F.element_at(F.lit(self.labels), argmax_position)
        )

    def dump(self, folder: str) -> dict[str, Any]:
        return {
            "labels": self.labels,
            "weights": self.weights,
            "converged": self.converged,
        }

    @classmethod
    def restore(
        cls, feature_set: FeatureSet, n_train: int, folder: str, state: dict[str, Any]
    ) -> LogisticModel:
        return cls(feature_set, n_train, **state)
