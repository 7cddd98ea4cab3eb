"""Schemas for the loan book, its change feed and external scores."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAN_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("member_id", LongType()),
        StructField("loan_amnt", DoubleType()),
        StructField("funded_amnt", DoubleType()),
        StructField("funded_amnt_inv", DoubleType()),
        StructField("term", StringType()),
        StructField("int_rate", DoubleType()),
        StructField("installment", DoubleType()),
        StructField("grade", StringType()),
        StructField("sub_grade", StringType()),
        StructField("emp_title", StringType()),
        StructField("emp_length", StringType()),
        StructField("home_ownership", StringType()),
        StructField("annual_inc", StringType()),
        StructField("issue_d", StringType()),
        StructField("loan_status", StringType()),
        StructField("description", StringType()),
        StructField("purpose", StringType()),
        StructField("title", StringType()),
        StructField("zip_code", StringType()),
        StructField("dti", StringType()),
        StructField("delinq_2yrs", StringType()),
        StructField("earliest_cr_line", StringType()),
        StructField("inq_last_6mths", StringType()),
        StructField("mths_since_last_delinq", StringType()),
        StructField("open_acc", StringType()),
        StructField("pub_rec", StringType()),
        StructField("revol_bal", StringType()),
        StructField("revol_util", StringType()),
        StructField("total_acc", StringType()),
    ]
)

# Each feed record is a full snapshot of one loan after a change. Records with the same record_id are duplicates.
FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("sent_at", TimestampType()),
        *LOAN_SCHEMA.fields,
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("loan_id", LongType()),
        StructField("scorecard_id", LongType()),
        StructField("score", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "reason", "line")]
)

# Maps abbreviated export column names to the names used in features and reports.
READABLE_NAMES = {
    "loan_amnt": "loan_amount",
    "funded_amnt": "funded_amount",
    "funded_amnt_inv": "investor_funds",
    "int_rate": "interest_rate",
    "annual_inc": "annual_income",
    "delinq_2yrs": "delinquent_2_years",
    "earliest_cr_line": "earliest_credit_line",
    "inq_last_6mths": "inquiries_last_6_months",
    "mths_since_last_delinq": "months_since_last_delinquent",
    "open_acc": "open_account",
    "pub_rec": "public_records",
}

_SOURCE_NAMES = {readable: source for source, readable in READABLE_NAMES.items()}


def source_column(name: str) -> str:
    """Return the loan book's source column name for a readable name."""
    return _SOURCE_NAMES.get(name, name)
