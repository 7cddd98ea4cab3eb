"""Incremental updates to the training table and the serving decision tree as loan statuses change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20, REQUIRED_COLUMNS
from loanrisk.functions.metrics import f1
from loanrisk.functions.status import NO_LABEL
from loanrisk.models.base import Classifier
from loanrisk.models.comparison import count_by_model, holdout_counts, flag_first_row
from loanrisk.models.persistence import (
    load_classifier,
    load_vocabulary,
    save_classifier,
    save_vocabulary,
)
from loanrisk.models.training import Examples
from loanrisk.models.trees import DecisionTree
from loanrisk.operators.changes import VERSION_COLUMNS
from loanrisk.operators.features import encode, has_features, build_history_features
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.sources.changing import LoanTable
from loanrisk.sources.store import Draft, Store, Version

COMPARISONS = "comparisons"

_EXAMPLES_TABLE = LoanTable("examples")
_SERVING_TREE = "tree_in_service"
_LATEST_TREE = "latest_tree"


def is_trainable() -> Column:
    """Return whether an encoded record has a known outcome and all 20 features."""
    return (F.col("label") != NO_LABEL) & has_features(MIXED20)


class TrainingTable:
    """Persisted 20-feature training examples. The vocabulary is fixed so that all trees share the same encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @classmethod
    def open(cls, store: Store, loans: DataFrame) -> TrainingTable:
        """Open the store's training table, building it from ``loans`` if it does not exist."""
        if _EXAMPLES_TABLE.name in store.current():
            return cls(load_vocabulary(store.current()))
        vocabulary = Vocabulary.learn(loans)
        with store.update() as draft:
            save_vocabulary(draft, vocabulary)
            _EXAMPLES_TABLE.create(
                draft, build_history_features(loans, vocabulary, MIXED20)
            )
        return cls(vocabulary)

    def add(self, draft: Draft, records: DataFrame) -> DataFrame:
        """Ingest change records and return the latest one per loan, excluding stale and already stored records.

        Untrainable records are stored too. They act as tombstones, removing a loan's earlier
        example and preventing an older, late-arriving record from restoring it.
        """
        latest = _EXAMPLES_TABLE.superseding(
            draft,
            _EXAMPLES_TABLE.newest(
                records.select("id", *VERSION_COLUMNS, *REQUIRED_COLUMNS)
            ),
        )
        labelled = self.vocabulary.with_label(latest)
        passthrough_columns = ["id", *VERSION_COLUMNS, "label"]
        return _EXAMPLES_TABLE.add_newest(
            draft,
            encode(labelled, self.vocabulary, MIXED20.features, passthrough_columns),
        )

    def settle(self, draft: Draft) -> None:
        """Compact the table by rewriting it with all records ingested so far."""
        _EXAMPLES_TABLE.settle(draft)

    def examples(self, version: Version) -> Examples:
        """Return the trainable rows. Rows from the change feed have a ``record_id``."""
        return Examples(
            _EXAMPLES_TABLE.read(version).where(is_trainable()), self.vocabulary
        )


class TreeRegistry:
    """Registry of versioned decision trees. A candidate is promoted only if it outperforms the serving tree.

    The serving tree is cached on the instance. Reopen the registry if a draft it wrote to fails.
    """

    def __init__(self, number: int, tree: Classifier):
        self.number_in_service = number
        self.in_service = tree

    @classmethod
    def open(cls, store: Store, table: TrainingTable) -> TreeRegistry:
        """Open the store's registry. If it is empty, fit an initial tree on ``table`` and make it the serving tree."""
        snapshot = store.current()
        if _SERVING_TREE in snapshot.notes:
            model_version = snapshot.notes[_SERVING_TREE]
            return cls(
                model_version, load_classifier(snapshot, _tree_name(model_version))
            )
        with store.update() as draft:
            model_version, tree = _fit_next_version(draft, table.examples(draft))
            draft.notes[_SERVING_TREE] = model_version
        return cls(model_version, tree)

    def challenge(self, draft: Draft, examples: Examples) -> DataFrame:
        """Fit and save a candidate, and promote it if its test F1 is higher than the incumbent's.

        Returns the comparison, which is also appended to the ``comparisons`` table. The train/test split
        is deterministic per id, so neither model has been trained on the test rows.
        """
        candidate_version, candidate = _fit_next_version(draft, examples)
        tags = [
            {
                "model": "incumbent",
                "model_version": self.number_in_service,
                "challenger": candidate_version,
            },
            {
                "model": "candidate",
                "model_version": candidate_version,
                "challenger": candidate_version,
            },
        ]
        counts = count_by_model(
            examples.test.rows, [self.in_service, candidate], holdout_counts, tags
        )
        comparison = flag_first_row(
            counts.withColumn("f1", f1()),
            "in_service",
            lambda row: (-row.f1, row.model_version),
        )
        if comparison.where("in_service").first().model_version == candidate_version:
            draft.notes[_SERVING_TREE] = candidate_version
            self.number_in_service, self.in_service = candidate_version, candidate
        return draft.append(COMPARISONS, comparison)


def _fit_next_version(draft: Draft, examples: Examples) -> tuple[int, DecisionTree]:
    model_version = draft.notes[_LATEST_TREE] = draft.notes.get(_LATEST_TREE, 0) + 1
    tree = examples.train.fit(DecisionTree.fit)
    save_classifier(draft, _tree_name(model_version), tree)
    return model_version, tree


def _tree_name(number: int) -> str:
    return f"tree_v{number}"
