"""DuckDB reference queries for the ``features`` jobs."""

from loanrisk.plans.common_sql import (
    FEATURES,
    WITH_BOOK,
    feature_columns,
    union_all_sql,
)

_SPLIT_MEMBERSHIP = union_all_sql(
    "SELECT '@' AS feature_set, id, label, split, x_funded_amount FROM coded WHERE label >= 0 AND has_@",
    FEATURES,
)

_SLOTS = ", ".join(
    str((name, slot, feature))
    for name in FEATURES
    for slot, feature in enumerate(FEATURES[name])
)

FEATURES_CORE4 = f"""{WITH_BOOK}
SELECT id, label, {feature_columns("core4")} FROM coded WHERE label >= 0 AND has_core4
"""

FEATURES_NUMERIC13 = f"""{WITH_BOOK}
SELECT id, label, {feature_columns("numeric13")} FROM coded WHERE label >= 0 AND has_numeric13
"""

FEATURES_MIXED20 = f"""{WITH_BOOK}
SELECT id, label, {feature_columns("mixed20")} FROM coded WHERE label >= 0 AND has_mixed20
"""

FEATURES_OPEN_LOANS = f"""{WITH_BOOK}
SELECT id, label, {feature_columns("mixed20")} FROM coded WHERE cohort = 'open' AND has_mixed20
"""

FEATURE_SLOTS = f"""{WITH_BOOK},
    slots AS (
        SELECT *, feature IN ('home_ownership', 'grade', 'emp_length') AS nominal,
            (SELECT count(*)::INT + 1 FROM vocabulary WHERE attribute = feature) AS n_codes
        FROM (VALUES {_SLOTS}) t(feature_set, slot, feature))
SELECT feature_set, slot, feature, nominal, CASE WHEN nominal THEN n_codes END AS arity,
    CASE WHEN feature_set <> 'mixed20' THEN 32
         ELSE (SELECT greatest(2, max(n_codes)) FROM slots WHERE nominal OR feature = 'purpose') END AS max_bins
FROM slots
"""

TRAIN_TEST_SPLIT = f"""{WITH_BOOK}
SELECT feature_set, id, label, split FROM ({_SPLIT_MEMBERSHIP})
"""

TRAINING_TABLE_BALANCE = f"""{WITH_BOOK}
SELECT feature_set, split, label, count(*) AS n, count(DISTINCT id) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY feature_set, split) AS label_share,
    sum(x_funded_amount) AS funded_total
FROM ({_SPLIT_MEMBERSHIP}
    UNION ALL SELECT 'mixed20', id, label, 'open', x_funded_amount FROM coded WHERE cohort = 'open' AND has_mixed20)
GROUP BY feature_set, split, label
"""
