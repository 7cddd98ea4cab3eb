"""Exactly-once stream processing: idempotent micro-batch commits and record deduplication."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.runtime.workspace import scratch_scope
from loanrisk.sources.store import Draft, Store

_LAST_BATCH_KEY = "last_batch"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily changes the session config, so queries must start one at a time.
_query_start_lock = threading.Lock()


def start_store_query(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` to write each micro-batch of ``stream`` to a new store version.

    The batch id is committed atomically with the tables, so a batch that Spark replays after a restart
    is detected and not applied twice. With a trigger ``interval`` such as ``"1 minute"`` the query keeps
    running; without one it stops after processing all available data.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_id = store.current().notes.get(_LAST_BATCH_KEY, -1)
        if batch_id not in (last_id, last_id + 1):
            raise RuntimeError(
                f"the checkpoint in {store.root} is at batch {batch_id}, but its tables at {last_id}"
            )
        if batch_id == last_id:
            # Run the replayed batch against a noop sink: Spark only saves a batch's state if it is executed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.update() as draft:
            write_batch(batch, draft)
            draft.notes[_LAST_BATCH_KEY] = batch_id

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, _use_rocksdb_state_store(store.spark):
        return writer.start(checkpointLocation=f"{store.root}/checkpoint")


def deduplicate_stream(records: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Read each batch only once.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them before
    the shuffle and tracks when each row was first seen. There is no watermark to evict state, because a
    duplicate may arrive at any time, so keep the rows narrow.
    """
    timestamped = records.withColumn("_batch_time", F.current_timestamp())
    seen = timestamped.groupBy(*records.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return seen.where("_is_new").drop("_is_new")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
