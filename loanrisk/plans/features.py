"""Jobs that build, split and publish the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.feature_sets import (
    CATEGORIES,
    CORE4,
    FEATURE_SETS,
    MIXED20,
    NUMERIC13,
    FeatureSet,
)
from loanrisk.functions.split import split_by_id, split_by_row
from loanrisk.functions.status import OPEN, STATUS
from loanrisk.operators.cohorts import history
from loanrisk.operators.features import (
    describe_slots,
    build_history_features,
    build_open_loan_features,
    assign_splits,
)
from loanrisk.operators.frames import union_all
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans


def _build_history_features(loans: DataFrame, feature_set: FeatureSet) -> DataFrame:
    return build_history_features(
        loans, Vocabulary.learn(loans, [STATUS, *feature_set.categories]), feature_set
    )


def features_core4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smallest training set: debt-to-income ratio, loan amount, funded amount and annual income."""
    return _build_history_features(read_loans(spark, data_dir), CORE4)


def features_numeric13(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from all 13 numeric columns."""
    return _build_history_features(read_loans(spark, data_dir), NUMERIC13)


def features_mixed20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full training set: the numeric features plus zip prefix, term and encoded categorical features."""
    return _build_history_features(read_loans(spark, data_dir), MIXED20)


def features_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature set for open loans, using the vocabulary learned from historical loans."""
    loans = read_loans(spark, data_dir)
    return build_open_loan_features(loans, Vocabulary.learn(loans, CATEGORIES))


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature set's vector slots with the arities and bin counts used by tree models."""
    return describe_slots(Vocabulary.learn(read_loans(spark, data_dir), CATEGORIES))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 70/30 train/test split by id, consistent across feature sets."""
    loans = read_loans(spark, data_dir)
    return assign_splits(loans, Vocabulary.learn(loans, [STATUS]))


def random_split_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded row-level 70/30 random split to the four-feature set, for datasets without reliable ids."""
    loans = read_loans(spark, data_dir)
    split_df = history(loans).withColumn("split", split_by_row())
    features = build_history_features(
        split_df, Vocabulary.learn(loans, [STATUS]), CORE4, keep=["id", "split"]
    )
    return features.select("id", "label", "split")


def training_tables_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a train/test table per feature set and the shared ``vocabulary``, and report the class balance.

    The ``mixed20`` table also contains the open loans, with ``split`` set to ``open``.
    """
    loans = read_loans(spark, data_dir)
    vocabulary = Vocabulary.learn(loans)
    passthrough_columns = ["id", split_by_id().alias("split")]
    tables = {
        fs.name: build_history_features(loans, vocabulary, fs, passthrough_columns)
        for fs in FEATURE_SETS
    }
    open_features = build_open_loan_features(
        loans, vocabulary, keep=["id", F.lit(OPEN).alias("split")]
    )
    tables[MIXED20.name] = tables[MIXED20.name].unionByName(open_features)
    published = Store(spark, output).publish(**tables, vocabulary=vocabulary.table)

    combined_df = union_all(
        published.read(name).select(
            F.lit(name).alias("feature_set"), "split", "label", "id", "funded_amount"
        )
        for name in tables
    )
    counts = combined_df.groupBy("feature_set", "split", "label").agg(
        F.count("*").alias("n"),
        F.count_distinct("id").alias("n_loans"),
        F.sum("funded_amount").alias("funded_total"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("feature_set", "split"))
    return counts.select(
        "feature_set",
        "split",
        "label",
        "n",
        "n_loans",
        share.alias("label_share"),
        "funded_total",
    )
