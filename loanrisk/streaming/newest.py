"""Track the latest records per loan in Spark's keyed state and emit the changes from each micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ids that differ only in this many low bits share a state entry, so a single Python call handles all of them.
_ID_BITS_PER_ENTRY = 10

_MIN_VERSION = -(2**63)
_FIELDS = {
    "id": "long",
    "slot": "string",
    "changed_at": "long",
    "record_id": "long",
    "content": "string",
}


def stream_revisions(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Emit before and after images for each id whose latest records change in a batch. ``is_new`` marks the latter.

    Each id has one latest record per value of the ``per`` columns; stale and duplicate records are ignored.
    The output omits ``changed_at`` and ``record_id``. State is read only for the ids in the batch, and each task
    deduplicates locally to reduce hot-key skew before the shuffle.
    """
    schema = records.drop("changed_at", "record_id").schema
    serialized = records.select(
        F.coalesce("id", F.lit(_MIN_VERSION)).alias("id"),
        F.to_json(F.struct(*per)).alias("slot"),
        F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_VERSION)).alias(
            "changed_at"
        ),
        F.coalesce("record_id", F.lit(_MIN_VERSION)).alias("record_id"),
        F.to_json(F.struct(*schema.names)).alias("content"),
    )
    deduplicated = serialized.mapInPandas(_deduplicate_batches, serialized.schema)
    grouped = deduplicated.withColumn(
        "entry", F.shiftright("id", _ID_BITS_PER_ENTRY)
    ).groupBy("entry")
    state_ddl = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _FIELDS.items()
    )
    out_ddl = "is_new boolean, content string"
    df = grouped.applyInPandasWithState(
        _update_latest_state, out_ddl, state_ddl, "update", GroupStateTimeout.NoTimeout
    )
    return df.select("is_new", F.from_json("content", schema).alias("content")).select(
        "is_new", "content.*"
    )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.sort_values(["changed_at", "record_id", "content"]).drop_duplicates(
            ["id", "slot"], keep="last"
        )


def _update_latest_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    before = {row[:2]: row for row in zip(*state.get)} if state.exists else {}
    after, changed_ids = dict(before), set()
    for batch in batches:
        for row in zip(*(batch[name].tolist() for name in _FIELDS)):
            if row > after.get(row[:2], ()):
                after[row[:2]] = row
                changed_ids.add(row[0])
    if changed_ids:
        state.update(tuple(map(list, zip(*after.values()))))
        images = [
            (is_new, row)
            for is_new, snapshot in ((False, before), (True, after))
            for row in snapshot.values()
        ]
        changes = [(is_new, row[-1]) for is_new, row in images if row[0] in changed_ids]
        yield pd.DataFrame(changes, columns=["is_new", "content"])
