"""DuckDB SQL equivalents of the ``refresh`` jobs."""

from loanrisk.plans.common_sql import (
    CATEGORIES,
    FEED_CTES,
    WITH_BOOK,
    encoded_rows_sql,
    feature_columns,
    union_all_sql,
    token,
)

_FEED_TOKENS = union_all_sql(
    f"SELECT '@' AS attribute, {token('@')} AS token FROM feed WHERE cohort = 'history'",
    CATEGORIES,
)

MERGED_BOOK = f"""WITH {FEED_CTES}
SELECT id, record_id, CASE WHEN id IN (SELECT id FROM loans) THEN 'updated' ELSE 'inserted' END AS row_state,
    loan_status, funded_amnt, home_ownership, dti, revol_bal
FROM newest
UNION ALL
SELECT id, NULL, 'kept', loan_status, funded_amnt, home_ownership, dti, revol_bal
FROM loans ANTI JOIN loan_feed USING (id)
"""

EXTENDED_VOCABULARY = f"""{WITH_BOOK}, {FEED_CTES},
    added AS (
        SELECT DISTINCT attribute, token FROM ({_FEED_TOKENS}) ANTI JOIN vocabulary USING (attribute, token)
        WHERE token <> '')
SELECT attribute, token, code, false AS is_new FROM vocabulary WHERE attribute <> 'loan_status'
UNION ALL
SELECT attribute, token,
    (row_number() OVER (PARTITION BY attribute ORDER BY token)
        + (SELECT count(*) FROM vocabulary v WHERE v.attribute = added.attribute))::INT,
    true
FROM added
"""

REFRESHED_FEATURES = f"""{WITH_BOOK}, {FEED_CTES}
SELECT id, false AS refreshed, label, {feature_columns("mixed20")}
FROM coded ANTI JOIN loan_feed USING (id) WHERE label >= 0 AND has_mixed20
UNION ALL
SELECT id, true, label, {feature_columns("mixed20")} FROM ({encoded_rows_sql("newest")}) WHERE label >= 0 AND has_mixed20
"""
