"""Jobs that apply the change feed to tables stored by previous runs.

Each job initializes from the loan book if its output directory is empty, and otherwise resumes from the stored state.
The jobs are idempotent: reapplying the same feed has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES, MIXED20
from loanrisk.functions.metrics import CONFUSION
from loanrisk.models.service import TrainingTable, TreeRegistry
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.sources.book import BOOK, read_book_overview, initialize_book
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_feed, read_loans


def loan_book_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each loan's latest feed record into the stored ``book`` and return each row with its merge status."""
    store = Store(spark, output)
    initialize_book(store, read_loans(spark, data_dir))
    with store.update() as draft:
        BOOK.add(draft, read_feed(spark, data_dir))
        BOOK.settle(draft)
    return read_book_overview(store)


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed's new category tokens to the stored ``categories``, preserving existing codes."""

    def build_initial_vocabulary() -> DataFrame:
        return Vocabulary.learn(
            read_loans(spark, data_dir), CATEGORIES
        ).table.withColumn("is_new", F.lit(False))

    store = Store(spark, output)
    new_tokens_df = Vocabulary(
        store.ensure("categories", build_initial_vocabulary)
    ).additions(read_feed(spark, data_dir))
    with store.update() as draft:
        draft.append("categories", new_tokens_df.withColumn("is_new", F.lit(True)))
    return store.read("categories").withColumn("code", F.col("code").cast("int"))


def features_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the stored 20-feature training table as inserts, updates and deletes."""
    store = Store(spark, output)
    training_table = TrainingTable.open(store, read_loans(spark, data_dir))
    with store.update() as draft:
        training_table.add(draft, read_feed(spark, data_dir))
        training_table.settle(draft)
    examples_df = training_table.examples(store.current()).rows
    return examples_df.select(
        "id", F.isnotnull("record_id").alias("refreshed"), "label", *MIXED20.features
    )


def retrain_and_compare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the forecasting tree on refreshed history and promote it only if its F1 beats the current model's."""
    store = Store(spark, output)
    training_table = TrainingTable.open(store, read_loans(spark, data_dir))
    registry = TreeRegistry.open(store, training_table)
    with store.update() as draft:
        training_table.add(draft, read_feed(spark, data_dir))
        comparison_df = registry.challenge(draft, training_table.examples(draft))
    return comparison_df.select(
        "model", "n_train", "n_test", "n_test_late", *CONFUSION, "f1", "in_service"
    )
