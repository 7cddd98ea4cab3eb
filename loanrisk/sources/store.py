"""A versioned output directory with atomic multi-table commits.

Overwriting Parquet in place deletes the old data before the new data exists, and is not atomic across
tables. A job therefore writes to new subdirectories and then commits one small manifest that
lists the directories of every table::

    <root>/<table>/<part>/*.parquet
    <root>/versions/0000000007.json

A job that stops before committing leaves the previous version intact.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanrisk.operators.frames import create_small_df
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.runtime.session import run_concurrently, configured
from loanrisk.runtime.workspace import new_folder_path
from loanrisk.sources.buckets import SaltedBuckets

# Retain superseded parts for this many versions so that in-flight reads can finish.
KEPT_VERSIONS = 20

# Without this, Spark sorts all of a task's rows before writing them to two partition directories.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class Version:
    """A snapshot of a store's tables, with free-form metadata in ``notes``, such as a stream's last batch id."""

    def __init__(self, spark: SparkSession, root: str, listing: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.listing = listing
        self.number: int = listing["number"]
        self.notes: dict[str, Any] = listing["notes"]
        self._entries: dict[str, dict[str, Any]] = listing["entries"]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no completely written {name!r}")
        return self._entries[name]

    def names(self) -> list[str]:
        return sorted(self._entries)

    def folders(self, name: str) -> list[str]:
        return [f"{self.root}/{name}/{part}" for part in self._entry(name)["parts"]]

    def size(self, name: str) -> int:
        """Return a table's size on disk, in bytes."""
        return sum(self._entry(name)["parts"].values())

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def buckets(self, name: str) -> SaltedBuckets | None:
        bucket_spec = self._entry(name).get("buckets")
        return bucket_spec and SaltedBuckets(*bucket_spec)

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        folders = self.folders(name)
        if not folders:
            return create_small_df(self.spark, [], schema)
        if buckets := self.buckets(name):
            return buckets.read(self.spark, *folders, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def artifact(self, name: str) -> str:
        """Return the directory of a non-table artifact. Raise if files are missing, as after an interrupted copy."""
        (folder,) = self.folders(name)
        if HadoopFileSystem(self.spark, folder).size(folder) < self.size(name):
            raise FileNotFoundError(f"{folder} is incomplete")
        return folder


class Draft(Version):
    """The next, uncommitted version. Its changes are visible only to its own reads."""

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.root,
            {**copy.deepcopy(base.listing), "number": base.number + 1},
        )
        self.created: list[str] = []

    @contextmanager
    def _new_part(self, name: str, subfolder: str = "") -> Iterator[str]:
        """Yield a directory to write to, then register it as a part. With ``subfolder``, register that if non-empty."""
        part = f"{self.number}-{uuid.uuid4().hex}"
        folder = f"{self.root}/{name}/{part}"
        yield folder
        if (
            size := HadoopFileSystem(self.spark, folder).size(folder + subfolder)
        ) or not subfolder:
            self.created.append(folder + subfolder)
            self._entries[name]["parts"][part + subfolder] = size

    def clear(self, name: str, schema: StructType) -> None:
        """Create or replace ``name`` as an empty table with the given schema."""
        self._entries[name] = {"schema": schema.toNullable().jsonValue(), "parts": {}}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        if name not in self:
            self.clear(name, rows.schema)
        with self._new_part(name) as folder:
            rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def append_where(
        self, name: str, rows: DataFrame, columns: Sequence[str], condition: Column
    ) -> DataFrame:
        """Append ``columns`` of the rows matching ``condition`` and return the non-matching rows, in a single pass."""
        if name not in self:
            self.clear(name, rows.select(*columns).schema)
        flagged = rows.withColumn("taken", condition)
        with self._new_part(name, "/taken=true") as folder, configured(
            rows.sparkSession, _CONCURRENT_WRITER_SETTINGS
        ):
            flagged.write.partitionBy("taken").parquet(folder)
        return (
            self.spark.read.schema(flagged.schema)
            .parquet(folder)
            .where("NOT taken")
            .drop("taken")
        )

    def replace_bucketed(
        self, name: str, rows: DataFrame, buckets: SaltedBuckets
    ) -> DataFrame:
        """Overwrite a table with rows already partitioned by ``buckets``. Bucketed tables do not support appends."""
        self.clear(name, rows.schema)
        self._entries[name]["buckets"] = buckets
        with self._new_part(name) as folder:
            buckets.write(rows, folder)
        return self.read(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, which may derive from it, and return them, read back from storage."""
        self.clear(name, rows.schema)
        return self.append(name, rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    @contextmanager
    def new_artifact(self, name: str) -> Iterator[str]:
        """Yield a directory for writing a non-table artifact, such as a fitted model."""
        self._entries[name] = {"parts": {}}
        with self._new_part(name) as folder:
            yield folder


class Store:
    """A single-writer versioned table store. ``root`` defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder_path(spark, "results")
        self._files = HadoopFileSystem(spark, self.root)
        self._last_used: dict[str, int] = {}

    def current(self) -> Version:
        """Return the latest committed version, or the empty version 0 if there is none."""
        path = self._files.last_match(f"{self.root}/versions/*.json")
        manifest = (
            json.loads(self._files.read_text(path))
            if path
            else {"number": 0, "notes": {}, "entries": {}}
        )
        return Version(self.spark, self.root, manifest)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes as one version, unless the block raises."""
        draft = Draft(self.current())
        yield draft
        manifest_path = f"{self.root}/versions/{draft.number:010d}.json"
        self._files.publish_text(manifest_path, json.dumps(draft.listing))
        self._last_used.update(
            dict.fromkeys([manifest_path, *draft.created], draft.number)
        )
        self._remove_superseded(draft)

    def publish(self, **tables: DataFrame) -> Version:
        """Overwrite the given tables in one atomic commit."""
        with self.update() as draft:
            draft.replace_all(tables)
        return self.current()

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and committing it first if it does not exist."""
        current = self.current()
        return (current if name in current else self.publish(**{name: build()})).read(
            name
        )

    def declare(self, **schemas: StructType) -> None:
        """Create an empty table for each given name that does not exist yet."""
        missing = schemas.keys() - set(self.current().names())
        if missing:
            with self.update() as draft:
                for name in missing:
                    draft.clear(name, schemas[name])

    def _remove_superseded(self, committed: Version) -> None:
        """Delete this instance's superseded files once past retention. Files from earlier runs are never deleted."""
        active_paths = {
            folder for name in committed.names() for folder in committed.folders(name)
        }
        for path, last_used_version in list(self._last_used.items()):
            if path in active_paths:
                self._last_used[path] = committed.number
            elif committed.number - last_used_version > KEPT_VERSIONS:
                self._files.remove(path)
                del self._last_used[path]
