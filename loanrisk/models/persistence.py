"""Save and load classifiers and vocabularies, so downstream jobs need neither the loan history nor retraining."""

from __future__ import annotations

import json
from dataclasses import asdict

from loanrisk.feature_sets import FeatureSet
from loanrisk.models.base import Classifier
from loanrisk.models.training import ALGORITHMS
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.sources.store import Draft, Version

VOCABULARY = "vocabulary"

_METADATA_FILE = "classifier.json"


def save_vocabulary(draft: Draft, vocabulary: Vocabulary) -> None:
    draft.replace(VOCABULARY, vocabulary.table)


def load_vocabulary(version: Version) -> Vocabulary:
    return Vocabulary(version.read(VOCABULARY))


def save_classifier(draft: Draft, name: str, model: Classifier) -> None:
    """Save a model with its feature order, so that it stays valid if the feature set definitions change."""
    with draft.new_artifact(name) as folder:
        metadata = {
            "algorithm": model.algorithm,
            "feature_set": asdict(model.feature_set),
            "n_train": model.n_train,
            "values": model.dump(folder),
        }
        HadoopFileSystem(draft.spark, folder).publish_text(
            f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
        )


def load_classifier(version: Version, name: str) -> Classifier:
    """Load a saved model. Raises ``FileNotFoundError`` if it is missing or partially written."""
    folder = version.artifact(name)
    metadata = json.loads(
        HadoopFileSystem(version.spark, folder).read_text(f"{folder}/{_METADATA_FILE}")
    )
    feature_spec = metadata["feature_set"]
    feature_set = FeatureSet(
        feature_spec["name"],
        tuple(feature_spec["features"]),
        tuple(feature_spec["nominal"]),
        feature_spec["bins_from"],
    )
    model_cls = {cls.algorithm: cls for cls in ALGORITHMS}[metadata["algorithm"]]
    return model_cls.restore(
        feature_set, metadata["n_train"], folder, metadata["values"]
    )
