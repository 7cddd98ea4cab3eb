"""Builders for small loan test tables. All loans, members and scores, including corrupted values, are synthetic."""

from __future__ import annotations

import csv
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loanrisk.schema import FEED_SCHEMA, LOAN_SCHEMA, SCORE_SCHEMA

START = datetime(2016, 1, 1, tzinfo=timezone.utc)
HOT_ID = 5_000_000_007

SCHEMAS = {
    "loans": to_arrow_schema(LOAN_SCHEMA),
    "loan_feed": to_arrow_schema(FEED_SCHEMA),
    "bureau_scores": to_arrow_schema(SCORE_SCHEMA),
    "scorecards": pa.schema(
        {
            "scorecard_id": pa.int64(),
            "scorecard_name": pa.string(),
            "cutoff": pa.float64(),
        }
    ),
}

SCORECARDS = [
    {
        "scorecard_id": scorecard_id,
        "scorecard_name": f"card {scorecard_id}",
        "cutoff": cutoff,
    }
    for scorecard_id, cutoff in enumerate(
        [0.5, 1.0, None, math.nan, 2.0, math.inf, 0.3], start=1
    )
]

_DEFAULT_LOAN = {
    "id": 1,
    "member_id": 1,
    "loan_amnt": 5000.0,
    "funded_amnt": 5000.0,
    "funded_amnt_inv": 4975.0,
    "term": " 36 months",
    "int_rate": 10.5,
    "installment": 162.5,
    "grade": "B",
    "sub_grade": "B2",
    "emp_title": "Nurse",
    "emp_length": "10+ years",
    "home_ownership": "RENT",
    "annual_inc": "48000",
    "issue_d": "Dec-2014",
    "loan_status": "Fully Paid",
    "description": None,
    "purpose": "car",
    "title": "Car",
    "zip_code": "417xx",
    "dti": "17.5",
    "delinq_2yrs": "0",
    "earliest_cr_line": "Jan-1999",
    "inq_last_6mths": "1",
    "mths_since_last_delinq": None,
    "open_acc": "6",
    "pub_rec": "0",
    "revol_bal": "9000",
    "revol_util": "55.5",
    "total_acc": "14",
}

_BAD_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "83.7%",
    "52,000",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1_000",
    "１２",
]
_EDGE_CASE_NUMBERS = ["6.5e1", "+5", ".5", "5.", "03", "-1", " 36 ", "\t7\n"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "Café",
    "CAFÉ ",
    "会计",
    "￮",
    "plan 🏠",
    'a "b", c',
    "it's",
    "back\\slash",
]
_EDGE_CASE_VALUES = {
    "loan_status": [
        None,
        "",
        " ",
        "Oct-2015",
        "Nov-2015",
        "Issued",
        "Inactive",
        "current",
        "Current ",
        "FULLY PAID",
        "late",
        "Fully Paid ",
        "Default",
        "In Grace Period",
        "Does not meet the credit policy. Status:Fully Paid",
        "Does not meet the credit policy. Status:Charged Off",
    ],
    "member_id": [None],
    "term": [None, "60", "36 Months", "3 years", "months", "12months of 36 months"],
    "zip_code": [None, "12", "ABCxx", "92 xx", "00731", "1e2xx", "NaNxx", "1.5xx"],
    "issue_d": [None, "2014-03", "Jan-2019\n"],
    **dict.fromkeys(
        ["loan_amnt", "funded_amnt", "installment"],
        [None, math.nan, math.inf, -math.inf, -5.0],
    ),
    **dict.fromkeys(
        ["annual_inc", "dti", "revol_util", "total_acc"],
        _BAD_NUMBERS + _EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        ["home_ownership", "grade", "purpose"],
        [*_EDGE_CASE_TEXTS, "R ent", "RENT\t", "b"],
    ),
    **dict.fromkeys(["emp_title", "title"], _EDGE_CASE_TEXTS),
}


def make_loan(**overrides) -> dict:
    """Build a default fully paid loan with the given field overrides."""
    return {**_DEFAULT_LOAN, **overrides}


def make_feed_record(
    record_id: int, hours: float = 0, delay_hours: float = 0, **overrides
) -> dict:
    """Build a feed record whose event time is ``hours`` after the start of 2016."""
    changed_at = START + timedelta(hours=hours)
    timestamps = {
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(hours=delay_hours),
    }
    return {"record_id": record_id, **timestamps, **make_loan(**overrides)}


def make_random_loan(rng: random.Random, loan_id: int) -> dict:
    """Build a valid random loan whose delinquency probability increases with its debt-to-income ratio."""
    dti = rng.randint(0, 80) / 2
    amount = 500.0 * rng.randint(2, 40)
    grade = rng.choice("ABCD")
    outcome = (
        rng.choice(["Charged Off", "Late (16-30 days)"])
        if rng.gauss(dti, 5) > 25
        else "Fully Paid"
    )
    return make_loan(
        id=loan_id,
        member_id=rng.choice([7, rng.randint(1, 200), rng.randint(1, 200)]),
        loan_status=rng.choice(["Current", outcome, outcome]),
        dti=str(dti),
        loan_amnt=amount,
        funded_amnt=amount - 25 * rng.randint(0, 3),
        annual_inc=str(1000 * rng.randint(20, 150)),
        grade=grade,
        sub_grade=f"{grade}{rng.randint(1, 3)}",
        home_ownership=rng.choice(["RENT", "Rent", "OWN", "MORTGAGE"]),
        purpose=rng.choice(["car", "house", "medical", "moving"]),
        emp_title=rng.choice(["Nurse", f"Clerk {rng.randint(1, 90)}"]),
        zip_code=rng.choice(["417xx", f"{rng.randint(1, 12):03d}xx"]),
        issue_d=f"{rng.choice(['Jan', 'Jul'])}-{rng.randint(2013, 2015)}",
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with malformed values, duplicates, ties and a hot key that accounts for a third of the rows."""
    rng = random.Random(seed)

    def sample_id(max_id: int) -> int:
        return HOT_ID if rng.random() < 1 / 3 else rng.randint(-20, max_id)

    def make_dirty_loan(max_id: int) -> dict:
        overrides = {
            col: rng.choice(vals)
            for col, vals in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.05
        }
        return {**make_random_loan(rng, sample_id(max_id)), **overrides}

    loans = [make_dirty_loan(400) for _ in range(400)]
    loans += [
        {**make_random_loan(rng, sample_id(400)), col: val}
        for col, vals in _EDGE_CASE_VALUES.items()
        for val in vals
    ]
    loans += [
        {"id": 999},
        make_loan(
            id=998,
            loan_status="Current",
            home_ownership="ANY",
            zip_code="999xx",
            dti="x",
        ),
    ]

    feed = [
        make_feed_record(
            record_id,
            6 * rng.randint(-4, 12),
            rng.choice([0, 24, 24.5, 900]),
            **make_dirty_loan(500),
        )
        for record_id in range(400)
    ]
    feed += [
        make_feed_record(400 + n, n, id=600 + n, purpose=purpose)
        for n, purpose in enumerate(["Boat", "boat ", "aid"])
    ]

    score_choices = {
        1: [n / 50 for n in range(50)],
        2: [0.0, 1.0],
        3: [0.2, 0.7],
        5: [0.0],
        6: [1.0],
        9: [-3.0, 4.0],
    }
    scores = []
    for score_id in range(900):
        scorecard_id = rng.choice(list(score_choices))
        is_valid = rng.random() > 0.1
        scores.append(
            {
                "score_id": score_id,
                "loan_id": sample_id(500),
                "scorecard_id": scorecard_id,
                "score": rng.choice(
                    score_choices[scorecard_id]
                    if is_valid
                    else [None, math.nan, math.inf]
                ),
                "scored_at": START + timedelta(days=rng.randint(0, 3)),
            }
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(all_rows, len(all_rows))

    tables = {"loans": loans, "loan_feed": feed, "bureau_scores": scores}
    return {
        **{name: add_duplicates(rows) for name, rows in tables.items()},
        "scorecards": SCORECARDS,
    }


def append_table_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append a file to a table atomically, so a streaming reader never sees a partial write."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a data directory with two files per table and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(2):
            append_table_file(folder, name, tables.get(name, [])[part::2])
    return str(folder)


def write_csv(
    path: Path, loans: list[dict], columns: list[str] = LOAN_SCHEMA.names, **dialect
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(loans)


def make_df(spark: SparkSession, rows: list[dict], table: str = "loans") -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))
