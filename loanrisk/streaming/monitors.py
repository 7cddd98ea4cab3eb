"""Streaming jobs that monitor the quality of incoming loan records and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.feature_sets import CATEGORIES
from loanrisk.functions.columns import alias_columns
from loanrisk.functions.metrics import f1
from loanrisk.functions.status import (
    HISTORY,
    LATE,
    OPEN,
    OPEN_STATUS,
    STATUS,
    is_open,
    outcome,
)
from loanrisk.functions.values import is_finite
from loanrisk.operators.categories import find_unknown_values
from loanrisk.operators.changes import VERSION_COLUMNS
from loanrisk.operators.cleaning import with_stage_flags
from loanrisk.operators.evaluation import label_count_aggs
from loanrisk.operators.scorecards import SCORECARD_KEY, confusion_at_cutoff
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.sources.store import Draft, Store
from loanrisk.sources.tables import (
    read_loans,
    read_scorecards,
    stream_feed,
    stream_scores,
)
from loanrisk.streaming.delivery import deduplicate_stream, start_store_query
from loanrisk.streaming.totals import add_to_totals, start_totals_query

DAY_MICROSECONDS = 24 * 60 * 60 * 10**6


def start_class_counts_query(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``classes``: loan counts per class (open or each outcome), based on each loan's latest record."""

    def count_by_class(loans: DataFrame) -> DataFrame:
        return (
            loans.dropna(subset=STATUS)
            .groupBy(STATUS)
            .agg(F.count("*").alias("n_loans"))
        )

    statuses = feed.select(
        "id",
        *VERSION_COLUMNS,
        F.when(is_open(), OPEN_STATUS).otherwise(outcome()).alias(STATUS),
    )
    return start_totals_query(
        statuses, store, "classes", count_by_class, by=[STATUS], interval=interval
    )


def start_funnel_query(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_funnel``: the number of records passing each cleaning stage, per UTC change date."""
    changed_us = F.unix_micros("changed_at")
    sent_us = F.unix_micros("sent_at")
    change_date = F.date_from_unix_date(
        F.floor(changed_us / DAY_MICROSECONDS).cast("int")
    )
    flags = ("raw", HISTORY, OPEN, "core4", "numeric13", "mixed20", "delayed")
    records = (
        with_stage_flags(feed)
        .withColumns(
            {
                "change_date": change_date,
                OPEN: is_open(),
                "delayed": sent_us - changed_us > DAY_MICROSECONDS,
            }
        )
        .select("record_id", "change_date", *flags)
    )

    def count_by_date(df: DataFrame) -> DataFrame:
        return df.groupBy("change_date").agg(
            *(F.count_if(flag).alias(f"n_{flag}") for flag in flags)
        )

    def update_funnel(batch: DataFrame, draft: Draft) -> None:
        add_to_totals(draft, "daily_funnel", ["change_date"], count_by_date(batch))

    store.declare(daily_funnel=count_by_date(records).schema)
    return start_store_query(
        deduplicate_stream(records), store, update_funnel, interval
    )


def start_unknown_categories_query(
    loans: DataFrame, feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``findings``: feed category tokens not in the vocabulary fitted on historical ``loans`` on first run."""
    vocabulary = Vocabulary(
        store.ensure("vocabulary", lambda: Vocabulary.learn(loans, CATEGORIES).table)
    )
    unknown_values = find_unknown_values(feed, vocabulary, keep=VERSION_COLUMNS).where(
        F.col("token") != ""
    )

    def to_findings(occurrences: DataFrame) -> DataFrame:
        changed_at = F.col("changed_at")
        stats = {
            "n_records": F.lit(1).cast("bigint"),
            "first_changed_at": changed_at,
            "last_changed_at": changed_at,
        }
        return occurrences.select("attribute", "token", *alias_columns(stats))

    def merge_findings(batch: DataFrame, draft: Draft) -> None:
        combined = draft.read("findings").union(to_findings(batch))
        findings = combined.groupBy("attribute", "token").agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_changed_at").alias("first_changed_at"),
            F.max("last_changed_at").alias("last_changed_at"),
        )
        draft.replace("findings", findings)

    store.declare(findings=to_findings(unknown_values).schema)
    return start_store_query(
        deduplicate_stream(unknown_values), store, merge_findings, interval
    )


def start_scorecard_confusion_query(
    feed: DataFrame,
    scores: DataFrame,
    scorecards: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``confusions``: a confusion matrix per scorecard, based on the latest scores and outcomes.

    A stream-stream join cannot retract a match when one side is superseded. Both streams therefore
    share one state keyed by loan, where the outcome is the row with a null scorecard. The cutoffs are
    frozen on the first run, because the accumulated counts depend on them.
    """
    cutoffs = store.ensure("scorecards", lambda: scorecards)
    outcomes = feed.select(
        "id", *VERSION_COLUMNS, (outcome() == LATE).alias("went_late")
    )
    valid_scores = scores.where(is_finite("score")).withColumnsRenamed(
        {"loan_id": "id", "scored_at": "changed_at", "score_id": "record_id"}
    )
    events = outcomes.unionByName(valid_scores, allowMissingColumns=True)

    def compute_confusion(df: DataFrame) -> DataFrame:
        label_counts = (
            df.dropna(subset="went_late")
            .groupBy("id")
            .agg(*label_count_aggs(F.col("went_late")))
        )
        return confusion_at_cutoff(
            label_counts.join(df.dropna(subset=SCORECARD_KEY), "id"), cutoffs
        )

    return start_totals_query(
        events,
        store,
        "confusions",
        compute_confusion,
        by=[SCORECARD_KEY],
        per=[SCORECARD_KEY],
        interval=interval,
    )


def stream_class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the loans in the feed by class, reclassifying each loan when its status changes."""
    store = Store(spark, output)
    start_class_counts_query(stream_feed(spark, data_dir), store).awaitTermination()
    return store.read("classes")


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed records that pass each cleaning stage per day, to help detect bad exports."""
    store = Store(spark, output)
    start_funnel_query(stream_feed(spark, data_dir), store).awaitTermination()
    return store.read("daily_funnel")


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report category values in the feed that were not seen in training, and when each first appeared."""
    store = Store(spark, output)
    start_unknown_categories_query(
        read_loans(spark, data_dir), stream_feed(spark, data_dir), store
    ).awaitTermination()
    return store.read("findings")


def stream_scorecard_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each scorecard as scores and outcomes arrive, in either order and with any delay."""
    store = Store(spark, output)
    feed = stream_feed(spark, data_dir)
    scores = stream_scores(spark, data_dir)
    start_scorecard_confusion_query(
        feed, scores, read_scorecards(spark, data_dir), store
    ).awaitTermination()
    return store.read("confusions").withColumn("f1", f1())
