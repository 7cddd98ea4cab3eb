"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labellers vote on every text. A label model estimates their accuracy from their agreement, and
its posterior labels train a linear classifier on hashed words and word shapes. Only the classifier is used for
scoring, so it also covers texts on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import concat_ranges, rebatch_by_bytes
from loanrisk.llm.frames import (
    map_text_batches,
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_text,
)
from loanrisk.llm.label_model import LabelModel
from loanrisk.llm.quality_signals import LABELLERS, N_FEATURES, Labeller, WordSignals

SAMPLE_BYTES = 2**25
MIN_SCORE = 0.5

# Vote pattern counts are collected to the driver, and there can be up to 3 ** MAX_LABELLERS patterns.
MAX_LABELLERS = 12

# SGD hyperparameters. Feature vectors have a bounded norm, so one learning rate suits every corpus.
_N_STEPS = 3000
_BATCH_SIZE = 32
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one weight per hashed feature and the label model's prior as its intercept."""

    weights: np.ndarray
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> QualityModel:
        """Fit the label model on the votes for all texts, and the classifier on a sample of about ``sample_bytes``.

        Whole texts are sampled by hash, and only their features leave the executors. Texts are deduplicated for both
        fits so that heavily duplicated ones are not overweighted. If the corpus has no words, the fitted classifier
        predicts 0.5.
        """
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"there must be from 1 to {MAX_LABELLERS} labellers")

        def apply_labellers(texts: pa.Array) -> pa.Array:
            return pa.array(
                _votes(WordSignals(texts), labellers).tolist(), pa.list_(pa.int8())
            )

        texts = docs.select(
            F.xxhash64("text").alias("hash"), sanitize_text().alias("text")
        )
        votes = map_text_batches(apply_labellers, "array<tinyint>").alias("votes")
        text_votes = texts.select(
            "hash", F.octet_length("text").alias("n_bytes"), votes
        ).distinct()
        patterns = sorted(
            text_votes.groupBy("votes")
            .agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size"))
            .collect()
        )
        vote_matrix = np.reshape(
            [pattern.votes for pattern in patterns], (-1, len(labellers))
        )
        label_model = LabelModel.fit(
            vote_matrix, np.array([pattern.n for pattern in patterns], float)
        )

        sample_fraction = sample_bytes / max(
            sum(pattern.size for pattern in patterns), 1
        )
        sample = texts.where(
            F.shiftrightunsigned("hash", 11) < sample_fraction * 2.0**53
        ).distinct()
        build_examples = partial(
            _build_training_examples, labellers=labellers, label_model=label_model
        )
        examples = sample.mapInArrow(
            build_examples,
            "hash long, good double, numbers array<int>, values array<float>",
        ).toArrow()
        return cls(
            _fit_weights(examples.sort_by("hash"), label_model.prior_log_odds),
            label_model,
        )

    def score(self) -> Column:
        """Return the probability that ``text`` as a whole is high quality, or 0 if it is null or has no words."""
        weights = self.weights
        intercept = self.label_model.prior_log_odds

        def score_texts(texts: pa.Array) -> pa.Array:
            signals = WordSignals(texts)
            feature_ids, values = signals.features()
            logits = intercept + np.bincount(
                feature_ids.owners, weights[feature_ids.values] * values, len(texts)
            )
            return pa.array((signals.n_words > 0) / (1 + np.exp(-logits)))

        return map_text_batches(score_texts, "double")


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag for scores of at least ``min_score``.

    By default a model is fitted on ``docs``. Text that is null or has no words scores 0. Scores do not depend on ids,
    so duplicate rows get equal scores. Other columns are preserved unless an added column overwrites them. Empty
    input produces empty output.
    """
    scored = alias_passthrough_columns(docs, "text").withColumn(
        "score", (model or QualityModel.fit(docs)).score()
    )
    return restore_passthrough_columns(
        scored, docs, quality_score=F.col("score"), kept=F.col("score") >= min_score
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` flags as ``kept``, unchanged."""
    return restore_passthrough_columns(
        score_quality(alias_passthrough_columns(docs, "text"), model, min_score).where(
            "kept"
        ),
        docs,
    )


def _votes(signals: WordSignals, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.column_stack([labeller.vote(signals) for labeller in labellers])


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    labellers: Sequence[Labeller],
    label_model: LabelModel,
) -> Iterator[pa.RecordBatch]:
    """Yield the features and soft label (the posterior probability ``good``) of each text that has words."""
    for batch in rebatch_by_bytes(batches):
        signals = WordSignals(batch["text"])
        votes, (feature_ids, values) = _votes(signals, labellers), signals.features()
        examples = {
            "hash": batch["hash"],
            "good": label_model.posterior(votes),
            "numbers": pa.ListArray.from_arrays(
                feature_ids.offsets, feature_ids.values.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                feature_ids.offsets, values.astype(np.float32)
            ),
        }
        yield pa.record_batch(examples).filter(signals.n_words > 0)


def _fit_weights(examples: pa.Table, intercept: float) -> np.ndarray:
    """Fit logistic regression weights to soft labels using stochastic gradient descent."""
    weights = np.zeros(N_FEATURES)
    if not examples.num_rows:
        return weights
    labels = examples["good"].to_numpy()
    offsets = examples["numbers"].combine_chunks().offsets.to_numpy()
    feature_ids, values = (
        examples[name].combine_chunks().values.to_numpy()
        for name in ("numbers", "values")
    )
    for batch_rows in np.random.default_rng(0).integers(
        len(labels), size=(_N_STEPS, _BATCH_SIZE)
    ):
        lengths = offsets[batch_rows + 1] - offsets[batch_rows]
        positions = concat_ranges(offsets[batch_rows], lengths)
        row_indices = np.repeat(np.arange(len(batch_rows)), lengths)
        logits = intercept + np.bincount(
            row_indices,
            weights[feature_ids[positions]] * values[positions],
            len(batch_rows),
        )
        scaled_residuals = (labels[batch_rows] - 1 / (1 + np.exp(-logits))) * (
            _LEARNING_RATE / len(batch_rows)
        )
        np.add.at(
            weights,
            feature_ids[positions],
            scaled_residuals[row_indices] * values[positions],
        )
    return weights
