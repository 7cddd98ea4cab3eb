"""Classification metrics from the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``. Late is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION = ("tp", "fp", "fn", "tn")


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")


def recall() -> Column:
    """Return the fraction of late loans predicted as late, or 0 if there are no late loans."""
    return _safe_divide("tp", "tp + fn")


def precision() -> Column:
    """Return the fraction of late predictions that are correct, or 0 if no loan is predicted as late."""
    return _safe_divide("tp", "tp + fp")


def f1() -> Column:
    """Return the harmonic mean of recall and precision, or 0 if there are no true positives.

    The score uses a single division of integer counts, so equal fractions give equal doubles and ties
    between models or thresholds are exact.
    """
    return _safe_divide("2 * tp", "2 * tp + fp + fn")


def half_f1() -> Column:
    """Return ``precision * recall / (precision + recall)``, or null if both are 0."""
    return F.try_divide(precision() * recall(), precision() + recall())


def metric_columns() -> list[Column]:
    """Return the ``recall``, ``precision`` and ``f1`` columns."""
    return [recall().alias("recall"), precision().alias("precision"), f1().alias("f1")]


def metric_report_columns() -> list[Column | str]:
    """Return the confusion counts and all four metric columns."""
    return [*CONFUSION, *metric_columns(), half_f1().alias("half_f1")]
