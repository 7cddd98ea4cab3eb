"""Jobs that forecast which open loans will be repaid and which will become late.

Jobs that use the 20-feature tree refit it unless ``models`` points to a directory written by
``model_save_and_score``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20, REQUIRED_COLUMNS
from loanrisk.functions.columns import explode_records
from loanrisk.functions.metrics import CONFUSION, f1
from loanrisk.functions.status import NO_LABEL, is_late
from loanrisk.functions.values import token
from loanrisk.models.comparison import (
    MODEL_KEY,
    count_by_model,
    holdout_counts,
    flag_first_row,
)
from loanrisk.models.forecaster import Forecaster, ClassifierSuite
from loanrisk.models.logistic import LogisticModel
from loanrisk.models.training import Examples
from loanrisk.operators import forecasts
from loanrisk.operators.cohorts import get_open_loans
from loanrisk.operators.features import build_open_loan_features
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_feed, read_loans

LOANS_PER_ZIP = 10


def _load_or_fit_forecaster(loans: DataFrame, models: str | None) -> Forecaster:
    return (
        Forecaster.load(Store(loans.sparkSession, models).current())
        if models
        else Forecaster.fit(loans)
    )


def repayment_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Publish the ``forecast``: counts of open loans that the 20-feature tree predicts as repaid or late."""
    loans = read_loans(spark, data_dir)
    scored = _load_or_fit_forecaster(loans, models).score(get_open_loans(loans))
    return (
        Store(spark, output)
        .publish(forecast=forecasts.summarize_forecast(scored))
        .read("forecast")
    )


def score_open_loans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Publish the ``predictions`` of the 20-feature tree for every open loan with complete features."""
    loans = read_loans(spark, data_dir)
    predictions = (
        _load_or_fit_forecaster(loans, models)
        .score_open(loans)
        .select("id", "prediction", "forecast")
    )
    return Store(spark, output).publish(predictions=predictions).read("predictions")


def forecast_by_grade(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Aggregate forecast loan counts and amounts by grade, including the number of unscored loans."""
    loans = read_loans(spark, data_dir)
    scored = _load_or_fit_forecaster(loans, models).score(
        get_open_loans(loans), keep=[token("grade").alias("grade_token")]
    )
    return forecasts.summarize_by_group(scored, F.col("grade_token").alias("grade"))


def member_forecast(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Report whether each member is predicted to repay all open loans, along with their historical outcomes."""
    loans = read_loans(spark, data_dir)
    return forecasts.summarize_by_member(
        _load_or_fit_forecaster(loans, models).score(
            get_open_loans(loans), keep=["member_id"]
        ),
        loans,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Backtest the forecast against each loan's latest state in the change feed."""
    loans = read_loans(spark, data_dir)
    return forecasts.summarize_by_later_state(
        _load_or_fit_forecaster(loans, models).score(get_open_loans(loans)),
        read_feed(spark, data_dir),
    )


def riskiest_open_loans_by_zip(
    spark: SparkSession, data_dir: str, top: int = LOANS_PER_ZIP
) -> DataFrame:
    """Select the ``top`` open loans per zip prefix for follow-up, ranked by the logistic model's late probability."""
    loans = read_loans(spark, data_dir)
    examples = Examples.from_loans(loans)
    model = examples.train.fit(LogisticModel.fit_lateness)
    scored = build_open_loan_features(loans, examples.vocabulary).withColumn(
        "late_chance", model.late_chance()
    )
    return forecasts.get_riskiest_loans(
        scored.withColumnRenamed("zip_code", "zip_prefix"), "zip_prefix", top
    )


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with all nine models and flag the one with the best F1.

    All models are evaluated on the same rows and score the same loans: those that have all 20 features.
    """
    loans = read_loans(spark, data_dir)
    examples = Examples.from_loans(loans).written()
    scoring_df = (
        examples.test.complete(MIXED20)
        .drop("drawn")
        .unionByName(build_open_loan_features(loans, examples.vocabulary))
    )

    def build_count_aggs(prediction: str) -> dict[str, Column]:
        return {
            **holdout_counts(f"if(label != {NO_LABEL}, {prediction}, NULL)"),
            **forecasts.forecast_count_aggs(
                f"if(label = {NO_LABEL}, {prediction}, NULL)"
            ),
        }

    report = count_by_model(
        scoring_df, examples.train.fit_all(), build_count_aggs
    ).select(
        *MODEL_KEY,
        "n_test",
        *CONFUSION,
        f1().alias("f1"),
        "n_scored",
        "n_late",
        "n_repay",
    )
    return flag_first_row(
        report, "chosen", lambda row: (-row.f1, row.feature_set, row.algorithm)
    )


def open_loan_model_agreement(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Count open loans by which of the three algorithms predict late. Disagreement indicates low confidence."""
    loans = read_loans(spark, data_dir)
    suite = (
        ClassifierSuite.load(Store(spark, models).current())
        if models
        else ClassifierSuite.fit(loans)
    )
    late_flags = {
        "logistic_late": is_late("logistic_regression"),
        "tree_late": is_late("decision_tree"),
        "forest_late": is_late("random_forest"),
    }
    return forecasts.count_prediction_agreement(suite.score_open(loans), late_flags)


def model_save_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the three 20-feature models with their vocabulary, then reload them and score the open loans.

    Returns predictions from both the fitted and the reloaded models to verify the save/load round trip.
    """
    loans = read_loans(spark, data_dir)
    store = Store(spark, output)
    fitted = ClassifierSuite.fit(loans)
    with store.update() as txn:
        fitted.save(txn)
    loaded = ClassifierSuite.load(store.current())

    # Ids are not unique, so they cannot be used as a join key. Pass the raw row through both scoring steps instead.
    algorithms = [model.algorithm for model in fitted.models]
    scored = fitted.score_open(
        loans, keep=[F.struct("id", *REQUIRED_COLUMNS).alias("raw")]
    )
    rescored = loaded.score_open(
        scored.select("raw.*", F.struct(*algorithms).alias("fitted")),
        keep=["id", "fitted"],
    )
    pairs = explode_records(
        {
            "algorithm": name,
            "fitted_prediction": F.col(f"fitted.{name}"),
            "loaded_prediction": F.col(name),
        }
        for name in algorithms
    )
    return rescored.select("*", pairs).select(
        "algorithm", "id", "n_unseen", "fitted_prediction", "loaded_prediction"
    )
