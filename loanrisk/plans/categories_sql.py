"""DuckDB reference queries for the ``categories`` jobs."""

from loanrisk.plans.common_sql import (
    CATEGORIES,
    WITH_BOOK,
    expand_template,
    union_all_sql,
    token,
)

_TITLES = ("emp_title", "title")

_WITH_VALUES = f"""{WITH_BOOK},
    texts(cohort, id, attribute, raw_value, token) AS (
        {union_all_sql(f"SELECT cohort, id, '@', @, {token('@')} FROM book", CATEGORIES + _TITLES)}
        UNION ALL SELECT cohort, id, 'loan_status', outcome, {token("outcome")} FROM history),
    titles AS (
        SELECT attribute, token, row_number() OVER (PARTITION BY attribute ORDER BY token) AS code, count(*) AS n
        FROM texts WHERE cohort = 'history' AND attribute IN {_TITLES} AND token <> '' GROUP BY attribute, token)"""

TOKEN_SPELLINGS = f"""{_WITH_VALUES}
SELECT attribute, raw_value, token, count(*) AS n, count(*) OVER (PARTITION BY attribute, token) AS n_spellings
FROM texts WHERE cohort = 'history' AND attribute <> 'loan_status' GROUP BY attribute, raw_value, token
"""

CATEGORY_VOCABULARY = f"""{WITH_BOOK}
SELECT attribute, token, code FROM vocabulary
"""

CATEGORY_CARDINALITY = f"""{_WITH_VALUES}
SELECT attribute, count(DISTINCT token) AS n_tokens, count(DISTINCT raw_value) AS n_spellings
FROM unnest({["loan_status", *CATEGORIES]}) t(attribute)
LEFT JOIN (SELECT * FROM texts WHERE cohort = 'history' AND token <> '') USING (attribute)
GROUP BY attribute
"""

ENCODE_CATEGORIES = f"""{WITH_BOOK}
SELECT id, cohort, label, {expand_template("x_@ AS @", CATEGORIES)} FROM coded WHERE cohort <> 'dropped'
"""

UNSEEN_CATEGORIES = f"""{_WITH_VALUES}
SELECT attribute, token, count(*) AS n_rows, count(DISTINCT id) AS n_loans,
    count(*) / (SELECT count(*) FROM book WHERE cohort = 'open') AS share_of_open
FROM texts ANTI JOIN vocabulary USING (attribute, token)
WHERE cohort = 'open' AND attribute IN {CATEGORIES} AND raw_value IS NOT NULL
GROUP BY attribute, token
"""

TITLE_VOCABULARY = f"""{_WITH_VALUES}
SELECT attribute, token, code, n FROM titles
"""

ENCODE_TITLES = f"""{_WITH_VALUES}
SELECT id, cohort,
    CASE WHEN emp_title IS NOT NULL THEN coalesce(e.code, 0) END AS emp_title_code,
    CASE WHEN title IS NOT NULL THEN coalesce(t.code, 0) END AS title_code
FROM book
LEFT JOIN titles e ON e.attribute = 'emp_title' AND e.token = {token("emp_title")}
LEFT JOIN titles t ON t.attribute = 'title' AND t.token = {token("title")}
WHERE cohort <> 'dropped'
"""
