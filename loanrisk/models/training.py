"""Training of multiple classifiers on historical loans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import (
    FEATURE_SETS,
    MIXED20,
    FeatureSet,
    get_distinct_features,
)
from loanrisk.functions.split import TRAIN_FRACTION, draw, is_in_sample
from loanrisk.models.base import Classifier, TrainingSet, training_set
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.trees import DecisionTree, RandomForest
from loanrisk.operators.features import (
    PassthroughColumns,
    filter_complete_rows,
    encode,
    get_labelled_history,
)
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.runtime.session import run_concurrently
from loanrisk.runtime.workspace import materialize

ALGORITHMS: tuple[type[Classifier], ...] = (LogisticModel, DecisionTree, RandomForest)

Fitted = TypeVar("Fitted")


@dataclass(frozen=True)
class Examples:
    """Labelled, encoded historical loans with their vocabulary and a per-row sampling value, ``drawn``.

    All feature sets share one query plan: unusable features are null, and each set computes only its own
    columns and filters to its own complete rows.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    drawn: Column = field(default_factory=draw)

    @classmethod
    def from_loans(
        cls,
        loans: DataFrame,
        feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
        vocabulary: Vocabulary | None = None,
        keep: PassthroughColumns = (),
    ) -> Examples:
        """Clean and encode raw loans, fitting a vocabulary on them if none is given."""
        vocabulary = vocabulary or Vocabulary.learn(loans)
        history = get_labelled_history(loans, vocabulary)
        return cls(
            encode(
                history,
                vocabulary,
                get_distinct_features(feature_sets),
                ["id", "label", *keep],
            ),
            vocabulary,
        )

    def written(self) -> Examples:
        """Materialize the encoded examples so that repeated training and evaluation parse the raw loans only once."""
        return replace(
            self,
            rows=materialize(self.rows.withColumn("drawn", self.drawn)),
            drawn=F.col("drawn"),
        )

    def where(self, condition: Column) -> Examples:
        return replace(self, rows=self.rows.where(condition))

    @property
    def train(self) -> Examples:
        return self.where(is_in_sample(self.drawn, TRAIN_FRACTION))

    @property
    def test(self) -> Examples:
        return self.where(~is_in_sample(self.drawn, TRAIN_FRACTION))

    def complete(self, feature_set: FeatureSet = MIXED20) -> DataFrame:
        """Return the rows that have every feature in ``feature_set``."""
        return filter_complete_rows(self.rows, feature_set)

    def fit(
        self, fit_fn: Callable[[TrainingSet], Fitted], feature_set: FeatureSet = MIXED20
    ) -> Fitted:
        """Call ``fit_fn``, such as ``DecisionTree.fit``, on the complete rows, caching them while it runs."""
        with training_set(
            self.complete(feature_set), self.vocabulary, feature_set
        ) as training:
            return fit_fn(training)

    def fit_all(
        self,
        feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
        algorithms: Sequence[type[Classifier]] = ALGORITHMS,
    ) -> list[Classifier]:
        """Fit every algorithm on every feature set concurrently."""
        spark = self.rows.sparkSession

        def fit_algorithms(training: TrainingSet) -> list[Classifier]:
            return run_concurrently(
                spark, lambda algorithm: algorithm.fit(training), algorithms
            )

        return list(
            chain(
                *run_concurrently(
                    spark,
                    lambda feature_set: self.fit(fit_algorithms, feature_set),
                    feature_sets,
                )
            )
        )
