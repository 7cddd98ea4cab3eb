"""Jobs that read CSV exports. ``csv_path`` is a single file or a directory of files.

Set ``ignore_ids`` to also accept exports whose ``id`` column is missing or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import MIXED20, REQUIRED_COLUMNS
from loanrisk.functions.metrics import metric_report_columns
from loanrisk.functions.status import HISTORY, STATUS, is_history, is_open
from loanrisk.models.comparison import (
    MODEL_KEY,
    confusion_by_model,
    metrics_by_threshold,
)
from loanrisk.models.forecaster import Forecaster
from loanrisk.models.training import Examples
from loanrisk.models.trees import DecisionTree
from loanrisk.operators.cleaning import count_funnel
from loanrisk.operators.cohorts import count_classes, get_open_loans
from loanrisk.operators.forecasts import summarize_forecast
from loanrisk.operators.profiles import summarize_columns
from loanrisk.operators.vocabulary import (
    MODEL_ATTRIBUTES,
    count_tokens,
    assign_token_codes,
)
from loanrisk.runtime.session import configured
from loanrisk.runtime.workspace import materialize
from loanrisk.schema import LOAN_SCHEMA, QUARANTINE_SCHEMA
from loanrisk.sources.csv_exports import (
    REASON_BAD_QUOTING,
    CsvExports,
    filter_valid_records,
    rejected_lines,
)
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_file_audit(
    spark: SparkSession, csv_path: str, ignore_ids: bool = False
) -> DataFrame:
    """Audit each export for missing columns, malformed lines and records with the wrong field count."""
    return CsvExports.read(spark, csv_path, ignore_ids).audit()


def csv_schema_inference(
    spark: SparkSession, csv_path: str, ignore_ids: bool = False
) -> DataFrame:
    """Infer each column's type from all of its values, and count the values that force a fallback to string."""
    return CsvExports.read(spark, csv_path, ignore_ids).infer_types()


def csv_ingest(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    ignore_ids: bool = False,
) -> DataFrame:
    """Ingest the exports into one typed ``loans`` table and publish rejected lines to ``quarantine``."""
    exports = CsvExports.read(spark, csv_path, ignore_ids)
    store = Store(spark, output)
    with store.update() as txn:
        txn.clear("loans", LOAN_SCHEMA)
        txn.clear("quarantine", QUARANTINE_SCHEMA)
        exports.append_to(txn)
    return store.read("loans")


def csv_typed_table(
    spark: SparkSession, csv_path: str, output: str | None = None
) -> DataFrame:
    """Publish all export columns with their inferred types as ``records``, and summarize each column per file.

    Ids are not validated. Lines with malformed quoting go to ``quarantine``. Column names may differ only by case;
    reading such a table requires ``spark.sql.caseSensitive``.
    """
    exports = CsvExports.read(spark, csv_path)
    quarantine = rejected_lines(
        exports.parsed([STATUS]).where(F.col("rejection.reason") == REASON_BAD_QUOTING)
    )
    with configured(spark, {"spark.sql.caseSensitive": "true"}):
        published = Store(spark, output).publish(
            records=exports.typed_table(), quarantine=quarantine
        )
        return materialize(summarize_columns(published.read("records")))


def csv_forecast_export(
    spark: SparkSession,
    csv_path: str,
    history: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write every input line to CSV with its loan's forecast or the reason it was not scored.

    The tree is loaded from ``models`` if given, or fitted on the loans in the ``history`` directory. Ids are ignored.
    """
    if not (models or history):
        raise ValueError(
            "a forecast needs saved models, or a data folder with the history to learn from"
        )
    saved_forecaster = models and Forecaster.load(Store(spark, models).current())
    forecaster = saved_forecaster or Forecaster.fit(read_loans(spark, history))
    lines = CsvExports.read(spark, csv_path).numbered(REQUIRED_COLUMNS)
    scored = forecaster.score(
        lines, keep=["file_name", "record_no", "line", "is_well_quoted", STATUS]
    )
    state = (
        F.when(~F.col("is_well_quoted"), "bad_quoting")
        .when(is_open(), F.when(F.isnull("prediction"), "unusable").otherwise("scored"))
        .otherwise("not_open")
    )
    forecast_columns = (
        F.when(state == "scored", F.col(name)).alias(name)
        for name in ("n_unseen", "forecast")
    )
    result = scored.select(
        "file_name", "record_no", state.alias("state"), *forecast_columns, "line"
    )

    with Store(spark, output).update() as txn, txn.new_artifact(
        "forecast_csv"
    ) as artifact_dir:
        result.write.options(**_CSV_DIALECT).csv(artifact_dir)
    exported_df = spark.read.options(**_CSV_DIALECT).csv(
        artifact_dir, result.schema, multiLine=True
    )
    return exported_df.drop("line").fillna({"file_name": ""})


def csv_class_profile(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    ignore_ids: bool = False,
) -> DataFrame:
    """Profile the exports and publish their ``row_counts``, ``classes`` and ``vocabulary``.

    Returns the union of the three tables, keyed by ``section`` and ``item``.
    """
    loans = materialize(
        CsvExports.read(spark, csv_path, ignore_ids).loans(MODEL_ATTRIBUTES)
    )
    row_counts = loans.agg(
        F.count("*").alias("raw"), F.count_if(is_history()).alias(HISTORY)
    )
    published = Store(spark, output).publish(
        row_counts=row_counts.unpivot([], None, "stage", "n"),
        classes=count_classes(loans),
        vocabulary=assign_token_codes(count_tokens(loans, MODEL_ATTRIBUTES)),
    )
    null_code = F.lit(None).cast("int")
    return (
        published.read("row_counts")
        .select(F.lit("rows"), "stage", "n", null_code)
        .union(published.read("classes").select(F.lit("class"), STATUS, "n", null_code))
        .union(
            published.read("vocabulary").select(
                "attribute", "token", "n", F.col("code").cast("int")
            )
        )
        .toDF("section", "item", "n", "code")
    )


def loan_risk_report(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    ignore_ids: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline: count and clean the loans, compare nine models and score the open loans.

    Publishes ``row_counts``, ``rejected_lines`` by reason, ``classes``, ``vocabulary``, ``confusions``, ``metrics``
    and ``forecast`` in one transaction, and returns a summary with one row per model.
    """
    exports = CsvExports.read(spark, csv_path, ignore_ids)
    exports.require(REQUIRED_COLUMNS)
    # Materialize so the CSV is parsed only once and downstream steps benefit from column pruning.
    parsed = materialize(exports.parsed(["id", *REQUIRED_COLUMNS]))
    loans = filter_valid_records(parsed)
    examples = Examples.from_loans(loans).written()
    models = examples.train.fit_all()
    (tree,) = (
        model
        for model in models
        if isinstance(model, DecisionTree) and model.feature_set == MIXED20
    )
    predictions = Forecaster(examples.vocabulary, tree).score(get_open_loans(loans))

    store = Store(spark, output)
    with store.update() as txn:
        txn.replace_all(
            {
                "row_counts": count_funnel(loans),
                "rejected_lines": rejected_lines(parsed)
                .groupBy("reason")
                .agg(F.count("*").alias("n")),
                "classes": count_classes(loans),
                "vocabulary": examples.vocabulary.table,
                "confusions": confusion_by_model(examples.test.rows, models),
                "forecast": summarize_forecast(predictions),
            }
        )
        txn.replace("metrics", metrics_by_threshold(txn.read("confusions")))

    published = store.current()
    row_counts = dict(published.read("row_counts").collect())
    forecast = published.read("forecast").first()
    return published.read("confusions").select(
        *MODEL_KEY,
        *(
            F.lit(row_counts[stage]).cast("bigint").alias(f"n_{stage}")
            for stage in ("raw", HISTORY)
        ),
        "n_train",
        "n_test",
        "n_test_late",
        *metric_report_columns(),
        *(
            F.lit(forecast[name]).cast("bigint").alias(name)
            for name in ("n_scored", "n_late", "n_repay")
        ),
    )
