"""Profiling of categorical loan columns: spelling variants, cardinality, unknown values and late rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES
from loanrisk.functions.columns import explode_records, alias_columns
from loanrisk.functions.status import HISTORY, LATE, OPEN, REPAID
from loanrisk.functions.values import token
from loanrisk.operators.cohorts import (
    combine_cohorts,
    history,
    get_open_loans,
    get_recoded_history,
)
from loanrisk.operators.frames import coalesce_for_sketches, create_small_df
from loanrisk.operators.vocabulary import (
    Vocabulary,
    unpivot_attributes,
    assign_token_codes,
)

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def _count_raw_values(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    values = unpivot_attributes(get_recoded_history(loans), attributes)
    counts = values.groupBy("attribute", "raw_value").agg(F.count("*").alias("n"))
    return counts.select(
        "attribute", "raw_value", token("raw_value").alias("token"), "n"
    )


def count_spelling_variants(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each raw value in historical loans with its token, its row count and the token's number of spellings."""
    # Values are already aggregated to one row each, so frequent values cannot skew the window partitions.
    token_window = Window.partitionBy("attribute", "token")
    return _count_raw_values(loans, attributes).withColumn(
        "n_spellings", F.count("*").over(token_window)
    )


def compute_cardinalities(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute exact distinct counts of non-empty tokens and their spellings per attribute in historical loans."""
    tokens = _count_raw_values(loans, attributes).select("attribute", "token")
    placeholders = create_small_df(
        loans.sparkSession, [(name, "") for name in attributes], tokens.schema
    )
    non_empty_token = F.nullif("token", F.lit(""))
    return (
        tokens.union(placeholders)
        .groupBy("attribute")
        .agg(
            F.count_distinct(non_empty_token).alias("n_tokens"),
            F.count(non_empty_token).alias("n_spellings"),
        )
    )


def estimate_cardinalities(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count non-empty values and estimate distinct tokens per attribute for historical loans, open loans and ``both``.

    Only fixed-size HyperLogLog sketches are shuffled, and ``both`` is the union of the two cohorts' sketches.
    """
    tokens = combine_cohorts(loans).withColumns(
        {name: F.nullif(token(name), F.lit("")) for name in attributes}
    )
    summaries = {
        name: F.expr(
            f"struct(count({name}) AS n, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
        )
        for name in attributes
    }
    per_cohort = (
        coalesce_for_sketches(tokens).groupBy("cohort").agg(*alias_columns(summaries))
    )
    sketches = per_cohort.unpivot(
        "cohort", list(attributes), "attribute", "summary"
    ).select(
        "attribute",
        F.explode(F.array("cohort", F.lit("both"))).alias("cohort"),
        "summary.n",
        "summary.sketch",
    )
    placeholders = [
        (name, cohort, 0, None)
        for name in attributes
        for cohort in (HISTORY, OPEN, "both")
    ]
    return (
        sketches.union(
            create_small_df(
                loans.sparkSession, placeholders, sketches.schema.toNullable()
            )
        )
        .groupBy("attribute", "cohort")
        .agg(
            F.sum("n").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tokens"),
        )
    )


def find_unknown_values(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str]
) -> DataFrame:
    """Return the ``attribute`` and ``token`` of every out-of-vocabulary categorical value (encoded as 0)."""
    values = explode_records(
        {"attribute": name, "raw_value": F.col(name), "code": F.col(f"{name}_code")}
        for name in CATEGORIES
    )
    unknown = (
        vocabulary.with_codes(df, CATEGORIES)
        .select(*keep, values)
        .where(F.col("code") == 0)
    )
    return unknown.select(*keep, "attribute", token("raw_value").alias("token"))


def find_unknown_categories(loans: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the blank and out-of-vocabulary tokens in open loans, with counts of the affected rows and loans."""
    open_loans = get_open_loans(loans)
    n_open = open_loans.agg(F.count("*")).scalar()
    return (
        find_unknown_values(open_loans, vocabulary, keep=["id"])
        .groupBy("attribute", "token")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_loans"))
        .withColumn("share_of_open", F.col("n_rows") / n_open)
    )


def compute_late_rates(
    loans: DataFrame, attributes: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the code, outcome counts and late rate of each category token in historical loans."""
    counts = (
        unpivot_attributes(history(loans), attributes, keep=["outcome"])
        .groupBy("attribute", "token")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("outcome") == LATE).alias("n_late"),
            F.count_if(F.col("outcome") == REPAID).alias("n_paid"),
        )
    )
    late_rate = (F.col("n_late") / F.col("n")).alias("late_rate")
    code = F.col("code").cast("int")
    return assign_token_codes(counts).select(
        "attribute", "token", code, "n", "n_late", "n_paid", late_rate
    )
