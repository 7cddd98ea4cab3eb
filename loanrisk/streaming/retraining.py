"""Streaming query that scores open loans and retrains the model on closed loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanrisk.models.forecaster import Forecaster
from loanrisk.models.service import TrainingTable, TreeRegistry, is_trainable
from loanrisk.operators.changes import VERSION_COLUMNS
from loanrisk.sources.changing import LatestTable
from loanrisk.sources.store import Draft, Store
from loanrisk.sources.tables import read_loans, stream_feed
from loanrisk.streaming.delivery import start_store_query

# Train a challenger once the number of new outcomes reaches this fraction of the serving model's training rows.
REFIT_SHARE = 0.03

# A redelivered record keeps the prediction from the earlier model: seniority is the negated model version.
_PREDICTIONS = LatestTable("predictions", key=("record_id",), version=("seniority",))
_PREDICTION_SCHEMA = (
    "record_id bigint, id bigint, changed_at timestamp, model_version int, prediction double, forecast string,"
    " seniority int"
)


def start_retraining_query(
    loans: DataFrame,
    feed: DataFrame,
    store: Store,
    interval: str | None = None,
    refit_share: float = REFIT_SHARE,
) -> StreamingQuery:
    """Score each micro-batch with the serving model, then add its outcomes to the training table.

    Once enough outcomes have accumulated, a challenger is trained and promoted if it has a higher F1 score.
    Predictions, examples, models and the promotion are committed atomically, so they stay consistent across restarts.
    """
    table = TrainingTable.open(store, loans)
    registry = TreeRegistry.open(store, table)
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    _PREDICTIONS.declare(store, schema)

    def score_and_retrain(batch: DataFrame, draft: Draft) -> None:
        model = registry.in_service
        version = registry.number_in_service
        scored = Forecaster(table.vocabulary, model).score_open(
            batch, keep=["id", *VERSION_COLUMNS]
        )
        predictions = scored.withColumns(
            {"model_version": F.lit(version), "seniority": F.lit(-version)}
        )
        _PREDICTIONS.add(draft, predictions.select(schema.names))

        n_pending = (
            draft.notes.get("unlearned_outcomes", 0)
            + table.add(draft, batch).where(is_trainable()).count()
        )
        if n_pending >= refit_share * model.n_train:
            registry.challenge(draft, table.examples(draft))
            n_pending = 0
        draft.notes["unlearned_outcomes"] = n_pending

    return start_store_query(feed, store, score_and_retrain, interval)


def read_served_predictions(store: Store) -> DataFrame:
    """Return one row per scored record, with the ``model_version`` that was serving when it first arrived."""
    return _PREDICTIONS.read(store.current()).drop("seniority")


def stream_model_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the feed's open loans and use its outcomes to retrain, and possibly replace, the forecasting model."""
    store = Store(spark, output)
    start_retraining_query(
        read_loans(spark, data_dir), stream_feed(spark, data_dir), store
    ).awaitTermination()
    return read_served_predictions(store)
