"""Merge-on-read tables that ingest change batches without a full rewrite per batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanrisk.operators.changes import (
    VERSION_COLUMNS,
    get_latest_records,
    prepare_initial_rows,
    upsert,
)
from loanrisk.operators.frames import union_all
from loanrisk.runtime.workspace import materialize
from loanrisk.sources.buckets import SaltedBuckets
from loanrisk.sources.store import Draft, Store, Version

# Compact pending changes into the base table once they exceed this fraction of its size.
MAX_PENDING_SHARE = 0.5
# Compact pending batches into a single batch once there are this many.
MAX_PENDING_BATCHES = 16


@dataclass(frozen=True)
class LatestTable:
    """A merge-on-read table holding the latest record per ``key``.

    Change batches are appended to a pending table and merged at read time, so ingestion cost is
    proportional to the batch size. The base table is rewritten only during compaction.
    """

    name: str
    key: tuple[str, ...] = ("id",)
    version: tuple[str, ...] = VERSION_COLUMNS

    @property
    def pending(self) -> str:
        return f"{self.name}_pending"

    def declare(self, store: Store, schema: StructType) -> None:
        """Create empty base and pending tables if they do not exist."""
        store.declare(**{self.name: schema, self.pending: schema})

    def add(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        """Deduplicate unordered changes to the latest record per key, append them and return the written rows."""
        return self.add_newest(draft, self.newest(changes_df))

    def add_newest(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        """Like ``add``, but for changes that are already deduplicated by key."""
        if draft.size(self.pending) > MAX_PENDING_SHARE * draft.size(self.name):
            self.settle(draft)
        elif len(draft.folders(self.pending)) >= MAX_PENDING_BATCHES:
            draft.replace(self.pending, self.newest(draft.read(self.pending)))
        return draft.append(self.pending, changes_df)

    def settle(self, draft: Draft) -> None:
        """Compact pending changes into the base table so that subsequent reads are plain scans."""
        draft.replace(self.name, self.read(draft))
        draft.clear(self.pending, draft.schema(self.pending))

    def read(self, version: Version) -> DataFrame:
        """Read the table with all pending changes applied."""
        if not version.folders(self.pending):
            return version.read(self.name)
        return self._with_pending(version)

    def newest(self, records: DataFrame) -> DataFrame:
        return get_latest_records(records, self.key, self.version)

    def _with_pending(self, version: Version) -> DataFrame:
        return self.newest(
            version.read(self.name).unionByName(version.read(self.pending))
        )


class LoanTable(LatestTable):
    """A table keyed by loan id whose initial rows may have duplicate ids. A change replaces all rows with its id.

    The table is bucketed by id, so a merge shuffles only the changes, never the stored rows.
    """

    def create(self, draft: Draft, rows: DataFrame) -> None:
        """Create or replace the table. This is the only time the base rows are shuffled."""
        buckets = SaltedBuckets.suiting(rows)
        draft.clear(self.pending, prepare_initial_rows(rows).schema)
        draft.replace_bucketed(
            self.name, buckets.place(prepare_initial_rows(rows)), buckets
        )

    def settle(self, draft: Draft) -> None:
        draft.replace_bucketed(self.name, self.read(draft), draft.buckets(self.name))
        draft.clear(self.pending, draft.schema(self.pending))

    def superseding(self, version: Version, changes_df: DataFrame) -> DataFrame:
        """Return the changes that are newer than every stored record with the same id."""
        stored_df = union_all(
            version.read(name).select("id", *VERSION_COLUMNS)
            for name in (self.name, self.pending)
        )
        stored_versions_df = stored_df.where("record_id IS NOT NULL").select(
            F.col("id").alias("_id"), F.struct(*VERSION_COLUMNS).alias("_held")
        )
        return changes_df.join(
            stored_versions_df,
            (F.col("id") == F.col("_id"))
            & (F.struct(*VERSION_COLUMNS) <= F.col("_held")),
            "left_anti",
        )

    def _with_pending(self, version: Version) -> DataFrame:
        changes_df = version.read(self.pending)
        buckets = version.buckets(self.name)
        if len(version.folders(self.pending)) > 1:
            changes_df = materialize(self.newest(changes_df))
        unchanged_df, upserted_df = upsert(
            version.read(self.name),
            changes_df,
            buckets.reach(changes_df.select("id", *VERSION_COLUMNS)),
        )
        return unchanged_df.union(
            buckets.place(upserted_df).select(unchanged_df.columns)
        )
