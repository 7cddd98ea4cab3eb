"""Deduplication and upserts of loan change records, which may arrive out of order or more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These columns order the records of a loan: the record that compares greater is newer.
VERSION_COLUMNS = ("changed_at", "record_id")

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_records(
    records: DataFrame,
    key: Sequence[str] = ("id",),
    version: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Return the latest record per key. Partial aggregation shuffles one row per key per task, avoiding hot-key skew."""
    payload = F.struct(*(name for name in records.columns if name not in key))
    latest = records.groupBy(*key).agg(
        F.max_by(payload, F.struct(*version)).alias("state")
    )
    return latest.select(
        *(name if name in key else f"state.{name}" for name in records.columns)
    )


def with_baseline_version(df: DataFrame) -> DataFrame:
    """Set the version columns to null so that the rows compare as older than any change record."""
    null = F.lit(None)
    return df.withColumns(
        {"changed_at": null.cast("timestamp"), "record_id": null.cast("bigint")}
    )


def prepare_initial_rows(df: DataFrame) -> DataFrame:
    """Add the baseline version and ``row_state`` columns that ``upsert`` expects to an initial snapshot."""
    return with_baseline_version(df).withColumn("row_state", F.lit(KEPT))


def upsert(
    target: DataFrame, changes: DataFrame, change_versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes by id: replace all matching target rows unless they are newer, or insert if there is no match.

    Returns the retained target rows and the applied changes. ``changes`` has one row per id. ``change_versions`` holds
    their versions keyed by the partitioning columns of ``target``, which avoids shuffling it. ``row_state`` is relative
    to the initial snapshot: ``kept`` (unchanged), ``updated``, or ``inserted`` (even if updated afterwards).
    """
    version = F.struct(*VERSION_COLUMNS)
    join_keys = [
        name for name in change_versions.columns if name not in VERSION_COLUMNS
    ]
    joined = target.join(
        change_versions.select(*join_keys, version.alias("_offered")).hint(
            "shuffle_hash"
        ),
        join_keys,
        "left",
    )
    retained = joined.where(
        F.isnull("_offered") | (version > F.col("_offered"))
    ).select(target.columns)

    target_versions = (
        joined.where(F.isnotnull("_offered"))
        .groupBy("id")
        .agg(
            # Per-column max is safe: an id has either unversioned initial rows or a single applied change.
            F.struct(*(F.max(name).alias(name) for name in VERSION_COLUMNS)).alias(
                "_held"
            ),
            F.bool_or(F.col("row_state") != INSERTED).alias("_from_start"),
        )
    )
    applied = (
        changes.join(target_versions, "id", "left")
        .where(F.isnull("_held") | (version >= F.col("_held")))
        .withColumn(
            "row_state", F.when(F.col("_from_start"), UPDATED).otherwise(INSERTED)
        )
    )
    return retained, applied.drop("_held", "_from_start")
