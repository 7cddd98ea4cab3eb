"""Streaming jobs that ingest CSV exports and upsert changes into the stored loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from loanrisk.functions.status import STATUS, cohort
from loanrisk.schema import LOAN_SCHEMA, QUARANTINE_SCHEMA
from loanrisk.sources.book import BOOK, read_book_overview, initialize_book
from loanrisk.sources.csv_exports import CsvExports, stream_lines
from loanrisk.sources.store import Draft, Store
from loanrisk.sources.tables import read_loans, stream_feed
from loanrisk.streaming.delivery import start_store_query


def start_csv_ingest_query(
    lines: DataFrame,
    store: Store,
    interval: str | None = None,
    ignore_ids: bool = False,
) -> StreamingQuery:
    """Append valid records from incoming CSV files to ``loans`` and rejected lines to ``quarantine``."""
    schema = StructType([StructField("file_name", StringType()), *LOAN_SCHEMA])
    store.declare(loans=schema, quarantine=QUARANTINE_SCHEMA)

    def ingest_batch(batch: DataFrame, draft: Draft) -> None:
        CsvExports(batch, ignore_ids).append_to(draft, schema.names)

    return start_store_query(lines, store, ingest_batch, interval)


def start_book_upsert_query(
    loans: DataFrame, feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the feed into a ``book`` initialized from ``loans``. Late-arriving records never overwrite newer ones."""
    initialize_book(store, loans)
    return start_store_query(
        feed, store, lambda batch, draft: BOOK.add(draft, batch), interval
    )


def stream_csv_ingest(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    ignore_ids: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Ingest the exports added to a directory since the last run, and return all loans ingested so far."""
    store = Store(spark, output)
    start_csv_ingest_query(
        stream_lines(spark, csv_dir, in_parts), store, ignore_ids=ignore_ids
    ).awaitTermination()
    return store.read("loans").select(
        "file_name",
        "id",
        cohort().alias("cohort"),
        STATUS,
        "loan_amnt",
        "emp_title",
        "revol_util",
        "total_acc",
    )


def stream_book_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored loan book, and report how each row was affected."""
    store = Store(spark, output)
    start_book_upsert_query(
        read_loans(spark, data_dir), stream_feed(spark, data_dir), store
    ).awaitTermination()
    return read_book_overview(store)
