"""Jobs that assign loans to cohorts by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.status import HISTORY, OPEN, STATUS
from loanrisk.operators import cohorts
from loanrisk.operators.frames import union_all
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.schema import READABLE_NAMES
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans


def status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw status to its cohort and outcome to catch invalid values and unexpected classes before training."""
    return cohorts.audit_statuses(read_loans(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical loans by outcome: repaid, late, and any unmapped status."""
    return cohorts.count_classes(read_loans(spark, data_dir))


def history_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical loan with its raw status, outcome and training label."""
    loans = read_loans(spark, data_dir)
    labelled = Vocabulary.learn(loans, [STATUS]).with_label(cohorts.history(loans))
    return labelled.select("id", STATUS, "outcome", "label")


def renamed_cohorts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ``history`` and ``open`` tables with readable column names.

    The tables keep every column. The returned DataFrame contains the status and renamed columns of both.
    """
    loans = cohorts.with_readable_names(read_loans(spark, data_dir))
    tables = {
        HISTORY: cohorts.get_recoded_history(loans),
        OPEN: cohorts.get_open_loans(loans),
    }
    published = Store(spark, output).publish(**tables)
    renamed_columns = [
        name for name in READABLE_NAMES.values() if name in loans.columns
    ]
    return union_all(
        published.read(name).select(
            F.lit(name).alias("cohort"), "id", STATUS, *renamed_columns
        )
        for name in tables
    )
