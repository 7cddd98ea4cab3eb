"""Jobs that build, apply and profile the vocabularies of string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES, TITLES
from loanrisk.operators import categories
from loanrisk.operators.cohorts import combine_cohorts
from loanrisk.operators.vocabulary import (
    MODEL_ATTRIBUTES,
    Vocabulary,
    count_tokens,
    assign_high_cardinality_codes,
)
from loanrisk.runtime.workspace import materialize
from loanrisk.sources.tables import read_loans

TEXT_COLUMNS = (*CATEGORIES, "zip_code", *TITLES, "description")


def token_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which spellings of categories and titles normalize to the same token."""
    return categories.count_spelling_variants(
        read_loans(spark, data_dir), (*CATEGORIES, *TITLES)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary for outcomes and the five categorical features from historical loans."""
    vocabulary = Vocabulary.learn(read_loans(spark, data_dir))
    return vocabulary.table.withColumn("code", F.col("code").cast("int"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tokens and spellings per attribute. Token counts determine classes, arities and bins."""
    return categories.compute_cardinalities(
        read_loans(spark, data_dir), MODEL_ATTRIBUTES
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token cardinality of each text column to identify candidate categorical features."""
    return categories.estimate_cardinalities(read_loans(spark, data_dir), TEXT_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label and five categorical features of every historical and open loan, without dropping any."""
    loans = read_loans(spark, data_dir)
    vocabulary = Vocabulary.learn(loans)
    encoded_df = vocabulary.with_codes(
        vocabulary.with_label(combine_cohorts(loans)), CATEGORIES
    )
    return encoded_df.selectExpr(
        "id", "cohort", "label", *(f"int({name}_code) AS {name}" for name in CATEGORIES)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in open loans that are absent from historical loans and so unseen in training."""
    loans = read_loans(spark, data_dir)
    return categories.find_unknown_categories(
        loans, Vocabulary.learn(loans, CATEGORIES)
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of all historical employer and loan titles, however rare. It grows with the data."""
    vocabulary_df = assign_high_cardinality_codes(
        count_tokens(read_loans(spark, data_dir), TITLES)
    )
    return vocabulary_df.select("attribute", "token", "code", "n")


def encode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the employer title and loan title of every historical and open loan."""
    vocabulary = Vocabulary(materialize(title_vocabulary(spark, data_dir)))
    encoded_df = vocabulary.with_codes(
        combine_cohorts(read_loans(spark, data_dir)), TITLES
    )
    return encoded_df.select("id", "cohort", "emp_title_code", "title_code")
