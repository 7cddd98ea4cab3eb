"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def count_true(conditions: Iterable[str]) -> Column:
    """Count the true conditions in each row. The result is null if any condition is null."""
    return F.expr(" + ".join(f"int({condition})" for condition in conditions) or "0")


def conditional_counts(**conditions: str) -> dict[str, Column]:
    """Return an aggregate for each named condition that counts the matching rows."""
    return {
        name: F.expr(f"count(if({condition}, 1, NULL))")
        for name, condition in conditions.items()
    }


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    case_exprs = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return F.expr(f"concat_ws(',', {case_exprs})")


def prevent_inlining(column: Column) -> Column:
    """Wrap an expensive column, such as a prediction, in an optimization barrier. Use it in ``withColumn``.

    Spark inlines a column's expression into every filter that references it, and fuses adjacent projections
    into one Java method that can grow too large for the JVM to compile. ``explode`` blocks both optimizations.
    """
    return F.explode(F.array(column))


def alias_columns(values: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record, e.g. to unpivot a wide aggregate into a report."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))
