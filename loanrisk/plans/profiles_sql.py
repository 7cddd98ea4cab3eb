"""DuckDB reference queries for the ``profiles`` jobs."""

from loanrisk.plans.common_sql import (
    CATEGORIES,
    FEATURES,
    FEED_CTES,
    WITH_BOOK,
    union_all_sql,
    token,
)

LATE_RATE_BY_CATEGORY = f"""{WITH_BOOK},
    outcomes(attribute, token, outcome) AS ({union_all_sql(f"SELECT '@', {token('@')}, outcome FROM history", CATEGORIES)})
SELECT attribute, token, coalesce(code, 0) AS code, count(*) AS n, count(*) FILTER (outcome = 'Late') AS n_late,
    count(*) FILTER (outcome = 'Fully Paid') AS n_paid, count(*) FILTER (outcome = 'Late') / count(*) AS late_rate
FROM outcomes LEFT JOIN vocabulary USING (attribute, token) GROUP BY attribute, token, code
"""

LATE_RATE_BY_ZIP = f"""{WITH_BOOK}
SELECT x_zip_code AS zip_prefix, count(outcome) AS n_history, count(*) FILTER (cohort = 'open') AS n_open,
    count(*) FILTER (outcome = 'Late') AS n_late, n_late / nullif(n_history, 0) AS late_rate,
    count(DISTINCT member_id) AS n_members, median(x_dti) AS median_dti
FROM book WHERE cohort <> 'dropped' AND x_zip_code IS NOT NULL GROUP BY x_zip_code
"""

LATE_RATE_BY_VINTAGE = f"""{WITH_BOOK}
SELECT CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{{3}}-[0-9]{{4}}') THEN issue_d[5:]::INT END AS issue_year,
    x_term AS term_months, count(outcome) AS n_history, count(*) - n_history AS n_open,
    count(*) FILTER (outcome = 'Late') AS n_late, n_history / count(*) AS share_ended,
    n_late / nullif(n_history, 0) AS late_rate
FROM book WHERE cohort <> 'dropped' GROUP BY 1, 2
"""

STATUS_TRANSITIONS = f"""WITH {FEED_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY from_status) AS share
FROM (
    SELECT loans.loan_status AS from_status,
        CASE WHEN newest.id IS NULL THEN loans.loan_status ELSE newest.loan_status END AS to_status, count(*) AS n
    FROM loans LEFT JOIN newest ON loans.id = newest.id GROUP BY 1, 2)
"""

FEATURE_DRIFT = f"""{WITH_BOOK},
    usable AS (SELECT *, cohort = 'open' AS is_open FROM coded WHERE has_mixed20 AND (label >= 0 OR cohort = 'open')),
    long(feature, x, is_open) AS ({union_all_sql("SELECT '@', x_@::DOUBLE, is_open FROM usable", FEATURES["mixed20"])}),
    gaps AS (
        SELECT feature, x, count(*) FILTER (is_open) / (SELECT nullif(count(*), 0) FROM usable WHERE is_open)
            - count(*) FILTER (NOT is_open) / (SELECT nullif(count(*), 0) FROM usable WHERE NOT is_open) AS gap
        FROM long GROUP BY feature, x)
SELECT feature, CASE WHEN feature IN {CATEGORIES} THEN sum(gap * (gap > 0)::INT) ELSE max(abs(gap_so_far)) END AS drift
FROM (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY x) AS gap_so_far FROM gaps) GROUP BY feature
"""

FEATURE_PROFILE = f"""{WITH_BOOK},
    grouped AS (
        SELECT *, CASE label WHEN 0 THEN 'repaid' WHEN 1 THEN 'late' ELSE 'open' END AS loan_group
        FROM coded WHERE has_mixed20 AND (label IN (0, 1) OR cohort = 'open')),
    long(loan_group, feature, x) AS ({union_all_sql("SELECT loan_group, '@', x_@::DOUBLE FROM grouped", FEATURES["mixed20"])})
SELECT loan_group, feature, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM long GROUP BY loan_group, feature
"""

BEST_SINGLE_CUTOFFS = f"""{WITH_BOOK},
    training AS (SELECT * FROM coded WHERE label >= 0 AND has_numeric13 AND split = 'train'),
    long(feature, cutoff, late) AS ({union_all_sql("SELECT '@', x_@, label = 1 FROM training", FEATURES["numeric13"])}),
    sides AS (
        SELECT DISTINCT feature, cutoff,
            count(*) OVER up_to AS n_left, count(*) FILTER (late) OVER up_to AS n_left_late,
            count(*) OVER whole - n_left AS n_right, count(*) FILTER (late) OVER whole - n_left_late AS n_right_late
        FROM long WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY cutoff))
SELECT feature, cutoff,
    2 * (n_left_late * (1 - n_left_late / n_left) + n_right_late * (1 - n_right_late / n_right))
        / (n_left + n_right) AS gini,
    n_left, n_left_late, n_right, n_right_late
FROM sides WHERE n_right > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gini::DECIMAL(18, 14), cutoff) = 1
"""
