"""DuckDB SQL queries that reproduce the final results of the ``monitors`` jobs."""

from loanrisk.plans.common_sql import (
    CATEGORIES,
    CONFUSION_AT_CUTOFF,
    FEATURES,
    FEED_CTES,
    SCORE_CTES,
    WITH_BOOK,
    expand_template,
    union_all_sql,
    token,
)

LIVE_CLASS_DISTRIBUTION = f"""WITH {FEED_CTES}
SELECT coalesce(outcome, loan_status) AS loan_status, count(*) AS n_loans
FROM newest WHERE cohort <> 'dropped' GROUP BY 1
"""

DAILY_FUNNEL = f"""WITH {FEED_CTES}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS n_raw, count(outcome) AS n_history,
    count(*) FILTER (cohort = 'open') AS n_open,
    {expand_template(f"count(*) FILTER (has_@ AND {token('outcome')} <> '') AS n_@", FEATURES)},
    count(*) FILTER (epoch_us(sent_at) - epoch_us(changed_at) > 86400000000) AS n_delayed
FROM feed GROUP BY change_date
"""

UNKNOWN_FEED_CATEGORIES = f"""{WITH_BOOK}, {FEED_CTES},
    sightings(attribute, token, changed_at) AS (
        {union_all_sql(f"SELECT '@', {token('@')}, changed_at FROM feed", CATEGORIES)})
SELECT attribute, token, count(*) AS n_records, make_timestamp(epoch_us(min(changed_at))) AS first_changed_at,
    make_timestamp(epoch_us(max(changed_at))) AS last_changed_at
FROM sightings ANTI JOIN vocabulary USING (attribute, token) WHERE token <> '' GROUP BY attribute, token
"""

LIVE_SCORECARD_CONFUSION = f"""WITH {FEED_CTES}, {SCORE_CTES},
    ended AS (SELECT id, (outcome = 'Late')::INT AS label FROM newest WHERE cohort = 'history')
SELECT *, CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (
    SELECT scorecard_id, {CONFUSION_AT_CUTOFF}
    FROM ended JOIN scores USING (id) JOIN cutoffs USING (scorecard_id) GROUP BY scorecard_id)
"""
