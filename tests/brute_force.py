"""Single-machine reference implementations used to verify the library's Spark results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from loanrisk.plans.common_sql import (
    FEATURES,
    FEED_CTES,
    WITH_BOOK,
    encoded_rows_sql,
    feature_columns,
)
from tests.support import sql_to_pandas

Predictor = Callable[[np.ndarray], np.ndarray]

NOMINAL = ("home_ownership", "grade", "emp_length")


class ReferenceBook:
    """Encoded rows of a data directory, computed from the reference SQL."""

    def __init__(self, data_dir: str):
        columns = f"id, member_id, cohort, outcome, label, split, draw, {feature_columns('mixed20')}"
        self.rows = sql_to_pandas(
            f"{WITH_BOOK} SELECT issue_d, grade AS raw_grade, {columns} FROM coded",
            data_dir,
        )
        self.feed = sql_to_pandas(
            f"{WITH_BOOK}, {FEED_CTES} SELECT record_id, record_id IN (SELECT record_id FROM newest) AS is_newest,"
            f" {columns} FROM ({encoded_rows_sql('feed')})",
            data_dir,
        )

    def history(
        self, feature_set: str = "mixed20", split: str | None = None
    ) -> pd.DataFrame:
        rows = self.rows[self.rows.label >= 0].dropna(subset=FEATURES[feature_set])
        return rows[rows.split == split] if split else rows

    def open(self, feature_set: str = "mixed20") -> pd.DataFrame:
        return self.rows[self.rows.cohort == "open"].dropna(
            subset=FEATURES[feature_set]
        )

    def after_feed(self) -> pd.DataFrame:
        return pd.concat(
            [
                self.rows[~self.rows.id.isin(self.feed.id)],
                self.feed[self.feed.is_newest],
            ]
        )


def feature_matrix(rows: pd.DataFrame, feature_set: str = "mixed20") -> np.ndarray:
    return rows[FEATURES[feature_set]].to_numpy(float)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood weights (one column per label, no intercept) using per-label Newton steps."""
    scale = np.sqrt((x**2).mean(axis=0)).clip(1e-12)
    z, one_hot = x / scale, y[:, None] == np.unique(y)
    weights = np.zeros((x.shape[1], one_hot.shape[1]))

    def loss(candidate: np.ndarray) -> float:
        return -np.log(softmax(z @ candidate)[one_hot].clip(1e-300)).mean()

    for _ in range(30):
        for label in range(1, one_hot.shape[1]):
            probs = softmax(z @ weights)[:, label]
            step = np.zeros_like(weights)
            hessian = (z.T * probs * (1 - probs)) @ z
            step[:, label] = np.linalg.lstsq(
                hessian, z.T @ (probs - one_hot[:, label]), rcond=1e-12
            )[0]
            while loss(weights - step) > loss(weights) + 1e-12:
                step /= 2
            weights -= step
    return weights / scale[:, None]


def predict_late_probabilities(
    train: pd.DataFrame, rows: pd.DataFrame, feature_set: str = "mixed20"
) -> np.ndarray:
    weights = fit_logistic_weights(
        feature_matrix(train, feature_set), train.label.to_numpy() == 1
    )
    return softmax(feature_matrix(rows, feature_set) @ weights)[:, 1]


def logistic_regression(x: np.ndarray, y: np.ndarray) -> Predictor:
    weights = fit_logistic_weights(x, y)
    return lambda rows: np.unique(y)[(rows @ weights).argmax(axis=1)]


def decision_tree(
    x: np.ndarray,
    y: np.ndarray,
    nominal: list[int],
    n_bins: int,
    rng: np.random.Generator | None = None,
) -> Predictor:
    """Fit a greedy Gini tree of depth 5, splitting numeric features at quantiles and ``nominal`` ones by category.

    If ``rng`` is given, each node considers a random subset of the features.
    """
    edges = [
        np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins)) for column in x.T
    ]

    def impurity(labels: np.ndarray) -> float:
        return len(labels) - (np.bincount(labels) ** 2).sum() / max(len(labels), 1)

    def get_splits(col: int, x: np.ndarray, y: np.ndarray) -> list[Predictor]:
        """Return candidate splits. The best categorical split is a prefix of the categories sorted by late rate."""
        if col not in nominal:
            return [
                lambda rows, threshold=threshold: rows[:, col] <= threshold
                for threshold in edges[col]
            ]
        codes = sorted(
            set(x[:, col]), key=lambda code: (y[x[:, col] == code] == 1).mean()
        )
        return [
            lambda rows, left=codes[:size]: np.isin(rows[:, col], left)
            for size in range(1, len(codes))
        ]

    def build_tree(x: np.ndarray, y: np.ndarray, depth: int) -> Predictor:
        def split_cost(split: Predictor) -> float:
            left_mask = split(x)
            return impurity(y[left_mask]) + impurity(y[~left_mask])

        cols = (
            range(len(edges))
            if rng is None
            else rng.permutation(len(edges))[: int(np.ceil(len(edges) ** 0.5))]
        )
        best = min(
            (split for col in cols if depth for split in get_splits(col, x, y)),
            key=split_cost,
            default=None,
        )
        if best is None or split_cost(best) >= impurity(y) - 1e-9:
            return lambda rows: np.full(len(rows), np.bincount(y).argmax())
        left, right = (
            build_tree(x[mask], y[mask], depth - 1) for mask in (best(x), ~best(x))
        )
        return lambda rows: np.where(best(rows), left(rows), right(rows))

    return build_tree(x, y.astype(int), 5)


def random_forest(
    x: np.ndarray, y: np.ndarray, nominal: list[int], n_bins: int
) -> Predictor:
    rng = np.random.default_rng(0)
    bootstrap_samples = rng.integers(len(y), size=(5, len(y)))
    trees = [
        decision_tree(x[indices], y[indices], nominal, n_bins, rng)
        for indices in bootstrap_samples
    ]
    return lambda rows: majority(np.column_stack([tree(rows) for tree in trees]))


def majority(votes: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(row).argmax() for row in votes.astype(int)])


def predict(
    algorithm: str,
    train: pd.DataFrame,
    rows: pd.DataFrame,
    feature_set: str = "mixed20",
) -> np.ndarray:
    x = feature_matrix(train, feature_set)
    y = train.label.to_numpy()
    if algorithm == "logistic_regression":
        return logistic_regression(x, y)(feature_matrix(rows, feature_set))
    nominal, n_bins = [], 32
    if feature_set == "mixed20":
        nominal = [FEATURES[feature_set].index(name) for name in NOMINAL]
        n_bins = int(train[["purpose", *NOMINAL]].to_numpy().max()) + 1
    fit = {"decision_tree": decision_tree, "random_forest": random_forest}[algorithm]
    return fit(x, y, nominal, n_bins)(feature_matrix(rows, feature_set))
