"""DuckDB reference queries for the ``cleaning`` jobs."""

from loanrisk.plans.common_sql import (
    FEATURES,
    NUMBERS,
    WITH_BOOK,
    expand_template,
    feature_columns,
    union_all_sql,
)

_SOURCE_COLUMNS = {
    name: [NUMBERS.get(feature, feature) for feature in features]
    for name, features in FEATURES.items()
}

_CHECKS = ", ".join(
    f"{{'name': '{source}', 'missing': {source} IS NULL, 'unusable': x_{feature} IS NULL}}"
    for feature, source in zip(FEATURES["mixed20"], _SOURCE_COLUMNS["mixed20"])
)

_WITH_VALIDATION_ERRORS = f"""{WITH_BOOK},
    faults AS (
        SELECT id, cohort, list_sort([c.name FOR c IN checks IF c.missing]) AS missing,
            list_sort([c.name FOR c IN checks IF c.unusable AND NOT c.missing]) AS unparsable
        FROM (SELECT id, cohort, [{_CHECKS}] AS checks FROM book WHERE cohort <> 'dropped'))"""

PARSE_NUMBERS = f"""{WITH_BOOK}
SELECT id, {feature_columns("numeric13")} FROM book
"""

PARSE_ZIP_AND_TERM = f"""{WITH_BOOK}
SELECT id, x_zip_code AS zip_prefix, x_term AS term_months FROM book
"""

COMPLETE_CASES = WITH_BOOK + " UNION ALL ".join(
    f" SELECT '{name}' AS feature_set, id, outcome FROM history WHERE {expand_template('@ IS NOT NULL', sources, ' AND ')}"
    for name, sources in _SOURCE_COLUMNS.items()
)

REJECTED_LOANS = f"""{_WITH_VALIDATION_ERRORS}
SELECT id, cohort, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(unparsable, ','), '') AS unparsable_columns
FROM faults WHERE len(missing) + len(unparsable) > 0
"""

CLEANING_LOSS_BY_COLUMN = f"""{_WITH_VALIDATION_ERRORS},
    cells AS (SELECT cohort, unnest({_SOURCE_COLUMNS["mixed20"]}) AS column_name FROM unnest(['history', 'open']) t(cohort))
SELECT cohort, column_name, count(id) AS n_rows,
    count(*) FILTER (list_contains(missing, column_name)) AS n_missing,
    count(*) FILTER (list_contains(unparsable, column_name)) AS n_unparsable,
    count(*) FILTER (missing || unparsable = [column_name]) AS n_sole_cause
FROM cells LEFT JOIN faults USING (cohort) GROUP BY ALL
"""

ROW_FUNNEL = f"""{WITH_BOOK}
SELECT 'raw' AS stage, count(*) AS n FROM book
UNION ALL SELECT 'history', count(*) FROM history
UNION ALL {union_all_sql("SELECT '@', count(*) FROM coded WHERE label >= 0 AND has_@", FEATURES)}
"""
