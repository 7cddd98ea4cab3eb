"""Combine labelling functions without ground truth, using expectation-maximisation (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

# The prior assumes a labelling function flags half of the bad texts and passes nearly all good ones. The pseudo-count
# is its weight in texts. The prior prevents label switching, even when the corpus contains only one class.
_PRIOR_ACCURACIES = np.array([[0.5], [0.98]])
_PRIOR_PSEUDO_COUNT = 10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each labelling function's accuracy by class (bad, good), excluding abstentions."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to ``votes`` (vote patterns by labelling functions) and ``counts`` (texts per pattern)."""
        model = cls(0.5, np.repeat(_PRIOR_ACCURACIES, votes.shape[1], axis=1))
        for _ in range(MAX_ITERATIONS):
            good_counts = counts * model.posterior(votes)
            bad_counts = counts - good_counts
            correct_votes = np.array(
                [bad_counts @ (votes == BAD), good_counts @ (votes == GOOD)]
            )
            total_votes = np.array([bad_counts, good_counts]) @ (votes != ABSTAIN)
            accuracies = (correct_votes + _PRIOR_PSEUDO_COUNT * _PRIOR_ACCURACIES) / (
                total_votes + _PRIOR_PSEUDO_COUNT
            )
            max_delta = np.abs(accuracies - model.accuracies).max()
            model = cls((good_counts.sum() + 1) / (counts.sum() + 2), accuracies)
            if max_delta < TOLERANCE:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        specificity, sensitivity = self.accuracies
        log_likelihood_ratio = (votes == GOOD) @ np.log(
            sensitivity / (1 - specificity)
        ) + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        return 1 / (1 + np.exp(-log_likelihood_ratio - self.prior_log_odds))
