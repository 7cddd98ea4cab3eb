"""Gini decision trees and majority-vote random forests."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import FeatureSet
from loanrisk.functions.columns import count_true
from loanrisk.functions.split import SEED
from loanrisk.models.base import (
    FEATURES_COLUMN,
    Classifier,
    TrainingSet,
    as_nominal,
    with_feature_vector,
)

# Default tree depth and number of trees per forest
MAX_DEPTH = 5
FOREST_SIZE = 5

_LABEL_UPPER_BOUND = 2.0**32
_WEIGHT_COLUMN = "weight"

# Matches a node in Spark's toDebugString output, which lists the nodes in preorder.
_NODE_LINE = re.compile(
    r"If \(feature (?P<slot>\d+) (?:<= (?P<threshold>\S+)|in \{(?P<codes>\S*)\})\)|Predict:"
)


@dataclass(frozen=True)
class Node:
    """A decision tree node. The root has id 1, and node ``n`` has left child ``2n`` and right child ``2n + 1``.

    Rows go left if their ``feature`` is at most ``threshold`` or in ``left_codes``. All three are None for a leaf.
    """

    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_codes: tuple[int, ...] | None = None


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """A greedy decision tree whose leaves predict their most frequent training label."""

    algorithm = "decision_tree"

    model: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, training: TrainingSet, max_depth: int = MAX_DEPTH) -> DecisionTree:
        estimator = DecisionTreeClassifier(
            impurity="gini",
            maxDepth=max_depth,
            maxBins=training.max_bins,
            weightCol=_WEIGHT_COLUMN,
            seed=SEED,
        )
        return cls(
            training.feature_set,
            training.n_rows,
            estimator.fit(_pad_with_zero_weight_rows(training)),
        )

    def _classify(self, df: DataFrame, output_column: str) -> DataFrame:
        return _apply(
            self.model,
            with_feature_vector(df, self.feature_set),
            predictionCol=output_column,
        ).drop(FEATURES_COLUMN)

    def route(self, df: DataFrame, output_column: str = "leaf_id") -> DataFrame:
        """Add the node id of the leaf that each complete encoded row reaches."""
        leaf_ids = [node.node_id for node in self.nodes() if node.feature is None]
        routed = _apply(
            self.model, with_feature_vector(df, self.feature_set), leafCol=output_column
        )
        return routed.withColumn(
            output_column, F.get(F.lit(leaf_ids), F.col(output_column).cast("int"))
        ).drop(FEATURES_COLUMN)

    def nodes(self) -> list[Node]:
        """Return all nodes in preorder."""
        nodes, pending_ids = [], [1]
        for match in _NODE_LINE.finditer(self.model.toDebugString):
            node_id = pending_ids.pop()
            if match["slot"] is None:
                nodes.append(Node(node_id))
                continue
            threshold = float(match["threshold"]) if match["threshold"] else None
            codes = (
                tuple(sorted(int(float(code)) for code in match["codes"].split(",")))
                if match["codes"]
                else None
            )
            nodes.append(
                Node(
                    node_id,
                    self.feature_set.features[int(match["slot"])],
                    threshold,
                    codes,
                )
            )
            pending_ids += [2 * node_id + 1, 2 * node_id]
        return nodes

    def dump(self, folder: str) -> dict[str, Any]:
        self.model.save(f"{folder}/tree")
        return {}

    @classmethod
    def restore(
        cls, feature_set: FeatureSet, n_train: int, folder: str, values: dict[str, Any]
    ) -> DecisionTree:
        return cls(
            feature_set, n_train, DecisionTreeClassificationModel.load(f"{folder}/tree")
        )


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest that uses hard voting (one vote per tree) instead of Spark's probability averaging."""

    algorithm = "random_forest"

    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        n_trees: int = FOREST_SIZE,
        max_depth: int = MAX_DEPTH,
    ) -> RandomForest:
        estimator = RandomForestClassifier(
            numTrees=n_trees,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            maxDepth=max_depth,
            maxBins=training.max_bins,
            weightCol=_WEIGHT_COLUMN,
            seed=SEED,
        )
        return cls(
            training.feature_set,
            training.n_rows,
            estimator.fit(_pad_with_zero_weight_rows(training)),
        )

    def trees(self) -> list[DecisionTree]:
        return [
            DecisionTree(self.feature_set, self.n_train, tree)
            for tree in self.model.trees
        ]

    def vote(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add each tree's prediction (``vote_1``, ``vote_2``, ...) and the majority vote to complete encoded rows."""
        predictions = with_feature_vector(df, self.feature_set)
        for tree, vote_column in zip(self.model.trees, self._votes):
            predictions = _apply(tree, predictions, predictionCol=vote_column)
        return predictions.withColumn(output_column, majority_vote(self._votes)).drop(
            FEATURES_COLUMN
        )

    @property
    def _votes(self) -> list[str]:
        return [f"vote_{number}" for number in range(1, self.model.getNumTrees + 1)]

    def _classify(self, df: DataFrame, output_column: str) -> DataFrame:
        return self.vote(df, output_column).drop(*self._votes)

    def dump(self, folder: str) -> dict[str, Any]:
        self.model.save(f"{folder}/forest")
        return {}

    @classmethod
    def restore(
        cls, feature_set: FeatureSet, n_train: int, folder: str, values: dict[str, Any]
    ) -> RandomForest:
        return cls(
            feature_set,
            n_train,
            RandomForestClassificationModel.load(f"{folder}/forest"),
        )


def majority_vote(votes: Sequence[str]) -> Column:
    """Return the most frequent label across the given columns, choosing the lowest label on ties."""
    # Pack each vote into a numeric sort key: number of disagreeing votes first, then label.
    disagreements = {
        vote: count_true(f"{other} != {vote}" for other in votes if other != vote)
        for vote in votes
    }
    return (
        F.array_min(
            F.array(
                *(
                    disagreements[vote] * _LABEL_UPPER_BOUND + F.col(vote)
                    for vote in votes
                )
            )
        )
        % _LABEL_UPPER_BOUND
    )


def _pad_with_zero_weight_rows(training: TrainingSet) -> DataFrame:
    """Return the training rows with weight 1, plus one zero-weight row per bin that affects no split or prediction.

    Spark caps the bin count at the row count and would otherwise reject the categorical features of a small dataset.
    Setting the number of classes in the label metadata saves a pass over the data.
    """
    zeros = F.array_repeat(F.lit(0.0), len(training.feature_set.features))
    padding = training.rows.sparkSession.range(training.max_bins, numPartitions=1)
    padding = padding.select(
        F.lit(training.labels[0]), array_to_vector(zeros), F.lit(0.0)
    )
    padded = training.rows.select(
        "label", FEATURES_COLUMN, F.lit(1.0).alias(_WEIGHT_COLUMN)
    ).union(padding)
    return as_nominal(padded, "label", max(2, int(max(training.labels)) + 1))


def _apply(
    tree: DecisionTreeClassificationModel, df: DataFrame, **output_columns: str
) -> DataFrame:
    """Transform ``df`` with the tree, adding only the requested ``output_columns``."""
    params = {
        "predictionCol": "",
        "rawPredictionCol": "",
        "probabilityCol": "",
        **output_columns,
    }
    return tree.transform(
        df, {tree.getParam(name): column for name, column in params.items()}
    )
