"""Core business rules in DuckDB SQL, shared by the other ``*_sql`` modules.

Nothing is imported from the Spark code, so bugs there cannot propagate to the reference queries.
"""

from collections.abc import Iterable

CATEGORIES = ("home_ownership", "grade", "sub_grade", "emp_length", "purpose")

# Numeric features mapped to their source columns, in feature vector order
NUMBERS = {
    "dti": "dti",
    "delinquent_2_years": "delinq_2yrs",
    "inquiries_last_6_months": "inq_last_6mths",
    "installment": "installment",
    "loan_amount": "loan_amnt",
    "funded_amount": "funded_amnt",
    "investor_funds": "funded_amnt_inv",
    "annual_income": "annual_inc",
    "open_account": "open_acc",
    "public_records": "pub_rec",
    "revol_bal": "revol_bal",
    "revol_util": "revol_util",
    "total_acc": "total_acc",
}

FEATURES = {
    "core4": ["dti", "loan_amount", "funded_amount", "annual_income"],
    "numeric13": list(NUMBERS),
    "mixed20": """dti delinquent_2_years inquiries_last_6_months zip_code home_ownership grade installment term
        loan_amount funded_amount investor_funds sub_grade emp_length annual_income purpose open_account
        public_records revol_bal revol_util total_acc""".split(),
}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def token(expr: str) -> str:
    return f"lower(replace(coalesce({expr}, ''), ' ', ''))"


def number(expr: str) -> str:
    pattern = r"^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$"
    parsed = (
        f"try_cast(regexp_extract(CAST({expr} AS VARCHAR), '{pattern}', 1) AS DOUBLE)"
    )
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def parsed_rows_sql(source: str) -> str:
    """Build a query that adds cohort, outcome, hash-based split, parsed ``x_*`` values and ``has_*`` flags."""
    numeric_columns = ", ".join(
        f"{number(column)} AS x_{feature}" for feature, column in NUMBERS.items()
    )
    flags = ", ".join(
        f"({expand_template('x_@ IS NOT NULL', features, ' AND ')}) AS has_{name}"
        for name, features in FEATURES.items()
    )
    return f"""
    SELECT *, {flags}, CASE WHEN draw < '0xb3333333'::BIGINT THEN 'train' ELSE 'test' END AS split,
        CASE WHEN cohort <> 'history' THEN NULL
             WHEN regexp_matches(loan_status, '^(Late|Default|I|Cha)') THEN 'Late'
             WHEN loan_status = 'Does not meet the credit policy. Status:Charged Off' THEN 'Late'
             WHEN loan_status = 'Does not meet the credit policy. Status:Fully Paid' THEN 'Fully Paid'
             ELSE loan_status END AS outcome
    FROM (
        SELECT *, {numeric_columns}, {expand_template("@ AS x_@", CATEGORIES)},
            CASE WHEN length(zip_code) >= 3 THEN {number("left(zip_code, 3)")} END AS x_zip_code,
            {number("split_part(term, 'months', 1)")} AS x_term,
            ('0x' || left(md5(id || ':25896'), 8))::BIGINT AS draw,
            CASE WHEN loan_status = 'Current' THEN 'open'
                 WHEN loan_status IS NULL OR loan_status = 'Oct-2015' OR loan_status LIKE 'Iss%' THEN 'dropped'
                 ELSE 'history' END AS cohort
        FROM {source})"""


def encoded_rows_sql(source: str) -> str:
    """Build a query that adds ``label`` to parsed rows and encodes their categorical ``x_*`` columns."""
    code_lookup = (
        "(SELECT code FROM vocabulary v WHERE v.attribute = '{}' AND v.token = {})"
    )
    encoded_columns = expand_template(
        f"CASE WHEN s.@ IS NOT NULL THEN coalesce({code_lookup.format('@', token('s.@'))}, 0) END AS x_@",
        CATEGORIES,
    )
    return f"""
    SELECT * REPLACE ({encoded_columns}),
        CASE {token("outcome")} WHEN 'fullypaid' THEN 0 WHEN 'late' THEN 1
             ELSE coalesce({code_lookup.format("loan_status", token("s.outcome"))}, -1) END::DOUBLE AS label
    FROM {source} s"""


def feature_columns(feature_set: str) -> str:
    return expand_template("x_@::DOUBLE AS @", FEATURES[feature_set])


def book_ctes(source: str) -> str:
    """Build the ``book``, ``history``, ``vocabulary`` and ``coded`` CTEs for a loan table."""
    category_tokens = union_all_sql(
        f"SELECT '@', {token('@')} FROM history", CATEGORIES
    )
    return f"""
    book AS ({parsed_rows_sql(source)}),
    history AS (SELECT * FROM book WHERE cohort = 'history'),
    tokens(attribute, token) AS (SELECT 'loan_status', {token("outcome")} FROM history UNION ALL {category_tokens}),
    token_counts AS (
        SELECT attribute, token, count(*) AS n, attribute = 'loan_status' AND token IN ('fullypaid', 'late') AS fixed
        FROM tokens WHERE token <> '' GROUP BY attribute, token),
    vocabulary AS (
        SELECT attribute, token, n,
            CASE WHEN fixed THEN (token = 'late')::INT
                 ELSE (attribute = 'loan_status')::INT
                     + row_number() OVER (PARTITION BY attribute, fixed ORDER BY token)
            END::INT AS code
        FROM token_counts),
    coded AS ({encoded_rows_sql("book")})"""


WITH_BOOK = f"WITH {book_ctes('loans')}"

FEED_CTES = f"""
    feed AS ({parsed_rows_sql("(SELECT DISTINCT * FROM loan_feed)")}),
    newest AS (
        SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, record_id DESC) = 1)"""

SCORE_CTES = """
    scores AS (
        SELECT scorecard_id, loan_id AS id, score FROM bureau_scores WHERE isfinite(score)
        QUALIFY row_number() OVER (PARTITION BY scorecard_id, loan_id ORDER BY scored_at DESC, score_id DESC) = 1),
    cutoffs AS (SELECT * FROM scorecards WHERE isfinite(cutoff))"""

CONFUSION_AT_CUTOFF = """
    count(*) FILTER (score >= cutoff AND label = 1) AS tp, count(*) FILTER (score >= cutoff AND label = 0) AS fp,
    count(*) FILTER (score < cutoff AND label = 1) AS fn, count(*) FILTER (score < cutoff AND label = 0) AS tn"""
