"""The training set and base interface shared by all classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import FeatureSet
from loanrisk.functions.columns import prevent_inlining
from loanrisk.operators.features import has_features
from loanrisk.operators.frames import cached
from loanrisk.operators.vocabulary import Vocabulary

FEATURES_COLUMN = "features"

# Every status other than repaid or late is its own class, and training cost grows with the number of classes.
MAX_CLASSES = 100


def with_feature_vector(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Assemble the features into the single vector column that ``pyspark.ml`` expects. Nulls become NaN."""
    assembler = VectorAssembler(
        inputCols=list(feature_set.features),
        outputCol=FEATURES_COLUMN,
        handleInvalid="keep",
    )
    return assembler.transform(df)


def as_nominal(df: DataFrame, column: str, arity: int) -> DataFrame:
    """Set ``pyspark.ml`` metadata marking a column as categorical, with codes below ``arity``."""
    return df.withMetadata(column, {"ml_attr": {"type": "nominal", "num_vals": arity}})


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``label`` and feature vector, plus the metadata that algorithms need before fitting."""

    feature_set: FeatureSet
    rows: DataFrame
    labels: tuple[float, ...]
    n_rows: int
    max_bins: int


@contextmanager
def training_set(
    examples: DataFrame, vocabulary: Vocabulary, feature_set: FeatureSet
) -> Iterator[TrainingSet]:
    """Vectorize complete encoded rows and cache them, since training makes several passes.

    Caching preserves lineage, so Spark can recompute partitions after an executor is lost. Raises ``ValueError``
    if there are no rows or more than ``MAX_CLASSES`` labels.
    """
    df = examples.select("label", *feature_set.features)
    for feature, arity in feature_set.arities(vocabulary.sizes).items():
        df = as_nominal(df, feature, arity)
    with cached(
        with_feature_vector(df, feature_set).select("label", FEATURES_COLUMN)
    ) as vectors_df:
        label_counts = dict(vectors_df.groupBy("label").count().take(MAX_CLASSES + 1))
        if not label_counts:
            raise ValueError(
                f"no training row is usable for the feature set {feature_set.name}"
            )
        if len(label_counts) > MAX_CLASSES:
            raise ValueError(
                f"history has more than {MAX_CLASSES} outcomes; status_audit shows the stray statuses"
            )
        n_rows = sum(label_counts.values())
        max_bins = feature_set.max_bins(vocabulary.sizes)
        yield TrainingSet(
            feature_set, vectors_df, tuple(sorted(label_counts)), n_rows, max_bins
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model that predicts one of the labels it was trained on."""

    algorithm: ClassVar[str]

    feature_set: FeatureSet
    n_train: int

    @classmethod
    @abstractmethod
    def fit(cls, train_set: TrainingSet) -> Classifier:
        """Fit a model with the algorithm's default hyperparameters."""

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted label to encoded rows. The prediction is null if any feature is missing."""
        masked_prediction = F.when(has_features(self.feature_set), F.col(output_col))
        return self._classify(df, output_col).withColumn(
            output_col, prevent_inlining(masked_prediction)
        )

    @abstractmethod
    def _classify(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label. Its value is unspecified for rows with missing features."""

    @abstractmethod
    def dump(self, folder: str) -> dict[str, Any]:
        """Write large artifacts under ``folder`` and return the remaining state as JSON-serializable values."""

    @classmethod
    @abstractmethod
    def restore(
        cls, feature_set: FeatureSet, n_train: int, folder: str, state: dict[str, Any]
    ) -> Classifier:
        """Restore a model from the output of ``dump``."""
