"""Streaming jobs that score open loans as their records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.functions.columns import alias_columns
from loanrisk.functions.status import is_late, is_open
from loanrisk.models.forecaster import Forecaster
from loanrisk.models.trees import DecisionTree
from loanrisk.operators.changes import VERSION_COLUMNS, with_baseline_version
from loanrisk.operators.cohorts import get_open_loans
from loanrisk.sources.store import Draft, Store
from loanrisk.sources.tables import read_loans, stream_feed, stream_files
from loanrisk.streaming.delivery import deduplicate_stream, start_store_query
from loanrisk.streaming.totals import start_totals_query


def start_predictions_query(
    loans: DataFrame, feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append one row to ``predictions`` for each scorable record of an open loan."""
    scored = _load_or_fit_forecaster(store, loans).score_open(
        feed, keep=["id", *VERSION_COLUMNS]
    )
    predictions = scored.select(
        "record_id", "id", "changed_at", "n_unseen", "prediction", "forecast"
    )

    def append_predictions(batch: DataFrame, draft: Draft) -> None:
        draft.append("predictions", batch)

    store.declare(predictions=predictions.schema)
    return start_store_query(
        deduplicate_stream(predictions), store, append_predictions, interval
    )


def start_forecast_query(
    loans: DataFrame, feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``forecast`` for a loan book initialized from ``loans`` and updated by the change feed.

    The state holds only each loan's contribution to the four counts, so each record is scored once.
    The initial book's contributions are streamed in as baseline records, older than any feed record.
    """
    forecaster = _load_or_fit_forecaster(store, loans)
    late = is_late("prediction")
    metrics = {
        "n_repay": ~late,
        "n_late": late,
        "n_scored": late.isNotNull(),
        "n_unscored": late.isNull(),
    }
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]

    def to_contributions(df: DataFrame) -> DataFrame:
        scored = forecaster.score(
            df, keep=["id", *VERSION_COLUMNS, is_open().alias("is_open")]
        )
        flags = {
            name: F.when(F.col("is_open") & cond, 1).otherwise(0).cast("bigint")
            for name, cond in metrics.items()
        }
        return scored.select("id", *VERSION_COLUMNS, *alias_columns(flags))

    def build_baseline() -> DataFrame:
        return (
            to_contributions(with_baseline_version(get_open_loans(loans)))
            .groupBy("id", *VERSION_COLUMNS)
            .agg(*sums)
        )

    schema = store.ensure("starting_contributions", build_baseline).schema
    baseline = stream_files(
        store.spark, *store.current().folders("starting_contributions"), schema
    )
    records = baseline.unionByName(to_contributions(feed))
    return start_totals_query(
        records, store, "forecast", lambda df: df.agg(*sums), interval=interval
    )


def stream_score_open_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming open-loan record once, using a decision tree saved before the stream started."""
    store = Store(spark, output)
    start_predictions_query(
        read_loans(spark, data_dir), stream_feed(spark, data_dir), store
    ).awaitTermination()
    return store.read("predictions")


def stream_repayment_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the repayment forecast as loans are opened, changed and closed."""
    store = Store(spark, output)
    start_forecast_query(
        read_loans(spark, data_dir), stream_feed(spark, data_dir), store
    ).awaitTermination()
    return store.read("forecast")


def _load_or_fit_forecaster(store: Store, loans: DataFrame) -> Forecaster:
    """Load the stored model, or fit it on ``loans`` and save it on first run. A restart must not change predictions."""
    if DecisionTree.algorithm in store.current():
        return Forecaster.load(store.current())
    forecaster = Forecaster.fit(loans)
    with store.update() as draft:
        forecaster.save(draft)
    return forecaster
