"""Classifiers bundled with their training vocabulary so that they can score raw loans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20, FeatureSet
from loanrisk.functions.columns import count_true
from loanrisk.functions.status import is_late
from loanrisk.models.base import Classifier
from loanrisk.models.persistence import (
    load_classifier,
    load_vocabulary,
    save_classifier,
    save_vocabulary,
)
from loanrisk.models.training import ALGORITHMS, Examples
from loanrisk.models.trees import DecisionTree
from loanrisk.operators.cohorts import get_open_loans
from loanrisk.operators.features import (
    PassthroughColumns,
    encode,
    build_open_loan_features,
)
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.runtime.session import run_concurrently
from loanrisk.sources.store import Draft, Version


@dataclass(frozen=True)
class Forecaster:
    """A single classifier and its vocabulary. Defaults to the 20-feature decision tree."""

    vocabulary: Vocabulary
    model: Classifier

    @classmethod
    def fit(
        cls,
        loans_df: DataFrame,
        algorithm: type[Classifier] = DecisionTree,
        feature_set: FeatureSet = MIXED20,
    ) -> Forecaster:
        """Fit on the training split of the loan history, so that holdout metrics apply to this exact model."""
        examples = Examples.from_loans(loans_df, [feature_set])
        return cls(examples.vocabulary, examples.train.fit(algorithm.fit, feature_set))

    @classmethod
    def load(
        cls, version: Version, algorithm: type[Classifier] = DecisionTree
    ) -> Forecaster:
        """Load a model and vocabulary saved by a ``Forecaster`` or a ``ClassifierSuite``."""
        return cls(
            load_vocabulary(version), load_classifier(version, algorithm.algorithm)
        )

    def save(self, draft: Draft) -> None:
        save_vocabulary(draft, self.vocabulary)
        save_classifier(draft, self.model.algorithm, self.model)

    def score(
        self, loans_df: DataFrame, keep: PassthroughColumns = ("id",)
    ) -> DataFrame:
        """Score raw batch or streaming loans, returning the ``keep`` columns, features, ``prediction`` and ``forecast``.

        Rows with missing features are kept with a null prediction. ``n_unseen`` counts a row's blank or unknown
        categories.
        """
        feature_set = self.model.feature_set
        predictions_df = self.model.predict(
            encode(loans_df, self.vocabulary, feature_set.features, keep)
        )
        predicted_late = is_late("prediction")
        return predictions_df.withColumns(
            {
                "n_unseen": _count_unseen(feature_set),
                "forecast": F.when(predicted_late, "late").when(
                    ~predicted_late, "repay"
                ),
            }
        )

    def score_open(
        self, loans_df: DataFrame, keep: PassthroughColumns = ("id",)
    ) -> DataFrame:
        """Apply ``score`` to open loans only, dropping rows without a prediction."""
        return self.score(get_open_loans(loans_df), keep).where(
            F.isnotnull("prediction")
        )


@dataclass(frozen=True)
class ClassifierSuite:
    """One classifier per algorithm, all trained on the same feature set."""

    vocabulary: Vocabulary
    models: list[Classifier]

    @classmethod
    def fit(
        cls, loans_df: DataFrame, feature_set: FeatureSet = MIXED20
    ) -> ClassifierSuite:
        examples = Examples.from_loans(loans_df, [feature_set])
        return cls(examples.vocabulary, examples.train.fit_all([feature_set]))

    @classmethod
    def load(cls, version: Version) -> ClassifierSuite:
        models = run_concurrently(
            version.spark,
            lambda model_cls: load_classifier(version, model_cls.algorithm),
            ALGORITHMS,
        )
        return cls(load_vocabulary(version), models)

    def save(self, draft: Draft) -> None:
        save_vocabulary(draft, self.vocabulary)
        run_concurrently(
            draft.spark,
            lambda model: save_classifier(draft, model.algorithm, model),
            self.models,
        )

    def score_open(
        self, loans_df: DataFrame, keep: PassthroughColumns = ("id",)
    ) -> DataFrame:
        """Return scorable open loans with features, ``n_unseen`` and a prediction column named after each algorithm."""
        feature_set = self.models[0].feature_set
        df = build_open_loan_features(loans_df, self.vocabulary, feature_set, keep)
        for model in self.models:
            df = model.predict(df, model.algorithm)
        return df.withColumn("n_unseen", _count_unseen(feature_set))


def _count_unseen(feature_set: FeatureSet) -> Column:
    return count_true(f"{name} = 0" for name in feature_set.categories)
