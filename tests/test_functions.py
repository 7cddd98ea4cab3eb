"""Test column expressions against hand-computed values."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from loanrisk.functions import split, status, values
from loanrisk.operators.frames import create_small_df


def results(spark, expression, inputs, schema="value string"):
    rows = (
        create_small_df(spark, [(value,) for value in inputs], schema)
        .select(expression)
        .collect()
    )
    return dict(zip(inputs, (row[0] for row in rows)))


def test_statuses_map_to_cohorts_and_outcomes(spark):
    late_statuses = [
        "Late (16-30 days)",
        "Default",
        "In Grace Period",
        "Inactive",
        "Charged Off",
    ]
    unrecognized_statuses = [
        "current",
        "Current ",
        "Nov-2015",
        "FULLY PAID",
        "late",
        " Late",
        " ",
        "",
    ]
    expected = {
        "Current": ("open", None),
        **dict.fromkeys([None, "Oct-2015", "Issued", "Iss"], ("dropped", None)),
        **dict.fromkeys(
            [*late_statuses, "Does not meet the credit policy. Status:Charged Off"],
            ("history", "Late"),
        ),
        "Fully Paid": ("history", "Fully Paid"),
        "Does not meet the credit policy. Status:Fully Paid": ("history", "Fully Paid"),
        **{raw_status: ("history", raw_status) for raw_status in unrecognized_statuses},
    }
    assert (
        results(
            spark,
            F.struct(status.cohort(), status.outcome()),
            expected,
            "loan_status string",
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "reader, converted, refused",
    [
        (
            values.number,
            {
                " 36 ": 36,
                "007": 7,
                "1E3": 1000,
                "+5": 5,
                ".5": 0.5,
                "5.": 5,
                "-1": -1,
                "\t2\n": 2,
                "1e308": 1e308,
            },
            [
                None,
                "",
                " ",
                "83.7%",
                "1,000",
                "$5",
                "NaN",
                "nan",
                "Infinity",
                "-inf",
                "1e999",
                "1_000",
                " 5",
            ],
        ),
        (
            values.whole_number,
            {
                "7": 7,
                "+007": 7,
                "-3": -3,
                "9223372036854775807": 2**63 - 1,
                "0" * 30 + "1": 1,
            },
            [None, "", "+", " 7", "7\n", "7.0", "1e3", "9223372036854775808"],
        ),
        (
            values.zip_prefix,
            {"860xx": 860, "007xx": 7, "92 xx": 92, "00731": 7},
            [None, "", "12", "ABCxx", "NaNxx"],
        ),
        (
            values.term_months,
            {" 36 months": 36, "60": 60},
            [None, "months", "36 Months", "3 years"],
        ),
        (
            values.issue_year,
            {"Jan-2010": 2010, "xyz-0001": 1},
            [None, "2014-03", " Jan-2010", "Jan-2010\n"],
        ),
        (
            values.token,
            {
                "Fully Paid": "fullypaid",
                "< 1 year": "<1year",
                "A\tÉ": "a\té",
                "  ": "",
                None: "",
            },
            [],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, configured, ansi, reader, converted, refused
):
    expected = {**converted, **dict.fromkeys(refused)}
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert results(spark, reader("value"), expected) == expected


def test_non_finite_doubles_become_null(spark):
    expected = {
        1.5: 1.5,
        -1e308: -1e308,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    assert results(spark, values.number("value"), expected, "value double") == expected


def test_split_and_fold_are_derived_from_id_hash(spark):
    ids = [*range(-5, 300), 2**40, -(2**63)]
    hash_by_id = {
        loan_id: int(hashlib.md5(f"{loan_id}:25896".encode()).hexdigest()[:8], 16)
        for loan_id in ids
    }
    expected = {
        loan_id: ("train" if id_hash < 0xB3333333 else "test", id_hash % 3)
        for loan_id, id_hash in hash_by_id.items()
    }
    assert (
        results(spark, F.struct(split.split_by_id(), split.fold(3)), ids, "id bigint")
        == expected
    )


def test_tokens_are_independent_of_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert (
            spark.range(1).select(values.token("'INGÉNIEUR ' || id")).first()[0]
            == "ingénieur0"
        )
    finally:
        locale.setDefault(original_locale)
