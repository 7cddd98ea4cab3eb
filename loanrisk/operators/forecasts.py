"""Summaries of predictions for open loans. A loan that could not be scored has a null ``prediction``."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    explode_records,
    conditional_counts,
    alias_columns,
)
from loanrisk.functions.status import (
    LATE,
    LATE_LABEL,
    REPAID,
    is_late,
    is_open,
    outcome,
)
from loanrisk.operators.changes import VERSION_COLUMNS, get_latest_records
from loanrisk.operators.cohorts import history
from loanrisk.operators.frames import create_small_df

LATER_STATES = ("late", "repaid", "open", "other", "no_record")


def forecast_count_aggs(prediction_col: str = "prediction") -> dict[str, Column]:
    """Build aggregates counting repaid, late and scored predictions. Any class other than late counts as repaid."""
    is_late_sql = f"{prediction_col} = {LATE_LABEL}"
    return conditional_counts(
        n_repay=f"NOT {is_late_sql}",
        n_late=is_late_sql,
        n_scored=f"{prediction_col} IS NOT NULL",
    )


def summarize_forecast(predictions: DataFrame) -> DataFrame:
    """Aggregate the predictions into a single row of counts."""
    return predictions.agg(*alias_columns(forecast_count_aggs()))


def summarize_by_group(predictions: DataFrame, group_col: Column) -> DataFrame:
    """Return prediction counts, ``funded_amount`` totals and the total number of open loans per group."""
    count_aggs = forecast_count_aggs()
    funded_amount = F.col("funded_amount")
    return predictions.groupBy(group_col).agg(
        F.count("*").alias("n_open"),
        *(count_aggs[name].alias(name) for name in ("n_scored", "n_late", "n_repay")),
        F.sum(F.when(F.isnotnull("prediction"), funded_amount).otherwise(0.0)).alias(
            "funded_scored"
        ),
        F.sum(F.when(is_late("prediction"), funded_amount).otherwise(0.0)).alias(
            "funded_late"
        ),
    )


def summarize_by_member(predictions: DataFrame, loans: DataFrame) -> DataFrame:
    """Return prediction counts and historical counts from ``loans`` for each member with a scored loan."""
    # Aggregating the union needs only one shuffle, and partial aggregation reduces a hot key to one row per task.
    history_df = history(loans).select("member_id", "outcome")
    combined_df = predictions.select("member_id", "prediction").unionByName(
        history_df, allowMissingColumns=True
    )
    count_aggs = forecast_count_aggs()
    return (
        combined_df.where(F.isnotnull("member_id"))
        .groupBy("member_id")
        .agg(
            count_aggs["n_scored"].alias("n_scored"),
            count_aggs["n_late"].alias("n_late"),
            (count_aggs["n_late"] == 0).alias("will_repay"),
            F.count("outcome").alias("n_history"),
            F.count_if(F.col("outcome") == LATE).alias("n_history_late"),
        )
        .where(F.col("n_scored") > 0)
    )


def summarize_by_later_state(predictions: DataFrame, feed: DataFrame) -> DataFrame:
    """Count predictions for each of the ``LATER_STATES``, based on each loan's latest change feed record."""
    state_expr = (
        F.when(outcome() == LATE, "late")
        .when(outcome() == REPAID, "repaid")
        .when(is_open(), "open")
    )
    latest_states = get_latest_records(
        feed.select(
            "id", *VERSION_COLUMNS, state_expr.otherwise("other").alias("later_state")
        )
    )
    joined_df = (
        predictions.groupBy("id")
        .agg(*alias_columns(forecast_count_aggs()))
        .join(latest_states, "id", "left")
        .fillna({"later_state": "no_record"})
        .select("later_state", "n_scored", "n_late", "n_repay")
    )
    zero_counts = create_small_df(
        predictions.sparkSession,
        [(name, 0, 0, 0) for name in LATER_STATES],
        joined_df.schema,
    )
    return (
        joined_df.union(zero_counts)
        .groupBy("later_state")
        .agg(
            F.sum("n_scored").alias("n"),
            F.sum("n_late").alias("n_forecast_late"),
            F.sum("n_repay").alias("n_forecast_repay"),
        )
    )


def count_prediction_agreement(
    predictions: DataFrame, flags: Mapping[str, Column]
) -> DataFrame:
    """Return the row count ``n`` for each combination of the boolean ``flags``, along with the total row count."""
    combinations = [
        dict(zip(flags, values)) for values in product([False, True], repeat=len(flags))
    ]
    flag_array = F.array(*flags.values())
    counts = F.array(
        *(
            F.count_if(flag_array == F.lit(list(combo.values())))
            for combo in combinations
        )
    )
    totals = predictions.agg(counts.alias("sizes"), F.count("*").alias("n_scored"))
    explode_expr = explode_records(
        {**combo, "n": F.col("sizes")[index]}
        for index, combo in enumerate(combinations)
    )
    return totals.select(explode_expr, "n_scored")


def get_riskiest_loans(
    probabilities: DataFrame, group_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` loans per group by maximum ``late_chance``, with the group's distinct loan count."""
    loan_risks = probabilities.groupBy(group_col, "id").agg(
        F.max("late_chance").alias("late_chance")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its local top N.
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("late_chance"), "id")
    )
    ranked_df = loan_risks.withColumn("risk_rank", rank).where(
        F.col("risk_rank") <= top_n
    )
    # Counting ``late_chance`` instead of rows keeps both ``loan_risks`` subplans identical, so Spark computes it once.
    group_sizes = loan_risks.groupBy(group_col).agg(
        F.count("late_chance").alias("n_loans")
    )
    return ranked_df.join(group_sizes, group_col).select(
        group_col, "risk_rank", "id", "late_chance", "n_loans"
    )
