"""DuckDB SQL equivalents of the ``scorecards`` jobs."""

from loanrisk.plans.common_sql import CONFUSION_AT_CUTOFF, SCORE_CTES, WITH_BOOK

_WITH_PAIRS = f"""{WITH_BOOK}, {SCORE_CTES},
    pairs AS (
        SELECT scorecard_id, id, score, (outcome = 'Late')::DOUBLE AS label, grade
        FROM history JOIN scores USING (id))"""


def _threshold_curve_sql(pairs_table: str) -> str:
    return f"""
    SELECT *, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall, tp / (tp + fp) AS precision,
        CASE WHEN tp = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
        CASE WHEN tp > 0 THEN precision * recall / (precision + recall) END AS half_f1
    FROM (
        SELECT DISTINCT scorecard_id, score AS threshold,
            count(*) FILTER (label = 1) OVER reaching AS tp, count(*) FILTER (label = 0) OVER reaching AS fp,
            count(*) FILTER (label = 1) OVER whole - tp AS fn, count(*) FILTER (label = 0) OVER whole - fp AS tn
        FROM {pairs_table}
        WINDOW whole AS (PARTITION BY scorecard_id), reaching AS (PARTITION BY scorecard_id ORDER BY score DESC))"""


SCORE_OUTCOME_PAIRS = f"""{_WITH_PAIRS}
SELECT scorecard_id, id, score, label FROM pairs
"""

THRESHOLD_METRICS = _WITH_PAIRS + _threshold_curve_sql("pairs")

HUNDRED_POINT_CURVES = f"""{_WITH_PAIRS}
SELECT scorecard_id, point::INT AS point, threshold, tp, fp, recall, precision, tp + fp + fn + tn AS n_pairs,
    tp + fn AS n_late
FROM (SELECT *, unnest(range(1, 101)) AS point FROM ({_threshold_curve_sql("pairs")}))
WHERE 100 * (tp + fp) >= point * n_pairs
QUALIFY row_number() OVER (PARTITION BY scorecard_id, point ORDER BY threshold DESC) = 1
"""

CURVE_AREAS = f"""{_WITH_PAIRS},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY scorecard_id ORDER BY score)
            + (count(*) OVER (PARTITION BY scorecard_id, score) - 1) / 2 AS mean_rank
        FROM pairs),
    roc AS (
        SELECT scorecard_id, count(*) AS n_pairs, count(*) FILTER (label = 1) AS n_late,
            (sum(mean_rank * label) - n_late * (n_late + 1) / 2) / nullif(n_late * (n_pairs - n_late), 0) AS area_roc
        FROM ranked GROUP BY scorecard_id),
    trapezoids AS (
        SELECT scorecard_id,
            (recall - lag(recall, 1, 0) OVER falling)
                * (precision + lag(precision, 1, precision) OVER falling) / 2 AS area
        FROM ({_threshold_curve_sql("pairs")}) WINDOW falling AS (PARTITION BY scorecard_id ORDER BY threshold DESC))
SELECT roc.*, CASE WHEN n_late > 0 THEN area END AS area_pr
FROM roc JOIN (SELECT scorecard_id, sum(area) AS area FROM trapezoids GROUP BY scorecard_id) USING (scorecard_id)
"""

BEST_F1_THRESHOLD = f"""{_WITH_PAIRS},
    best AS (
        SELECT * FROM ({_threshold_curve_sql("pairs")})
        QUALIFY row_number()
            OVER (PARTITION BY scorecard_id ORDER BY tp / (2 * tp + fp + fn) DESC, threshold DESC) = 1),
    in_use AS (
        SELECT scorecard_id, cutoff, {CONFUSION_AT_CUTOFF} FROM pairs JOIN cutoffs USING (scorecard_id) GROUP BY ALL)
SELECT scorecard_id, threshold, recall, precision, f1, cutoff,
    CASE WHEN u.tp = 0 THEN 0 ELSE 2 * u.tp / (2 * u.tp + u.fp + u.fn) END AS f1_at_cutoff
FROM best LEFT JOIN in_use u USING (scorecard_id)
"""

PREDICTED_CLASS_METRICS = f"""{_WITH_PAIRS},
    calls AS (
        SELECT scorecard_id, (score >= cutoff)::DOUBLE AS score, label FROM pairs JOIN cutoffs USING (scorecard_id))
SELECT scorecard_id, scorecard_name, curve.* EXCLUDE (scorecard_id)
FROM ({_threshold_curve_sql("calls")}) curve JOIN cutoffs USING (scorecard_id)
"""

METRICS_BY_GRADE = f"""{_WITH_PAIRS}
SELECT *, CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (
    SELECT scorecard_id, lower(replace(coalesce(grade, ''), ' ', '')) AS grade, {CONFUSION_AT_CUTOFF}
    FROM pairs JOIN cutoffs USING (scorecard_id) GROUP BY 1, 2)
"""

SCORECARD_FORECAST = f"""{WITH_BOOK}, {SCORE_CTES},
    covered AS (SELECT id FROM book WHERE cohort = 'open' AND has_mixed20)
SELECT scorecard_id, scorecard_name, count(*) FILTER (score < cutoff) AS n_repay,
    count(*) FILTER (score >= cutoff) AS n_late, count(score) AS n_scored,
    (SELECT count(*) FROM covered) - count(score) AS n_unscored
FROM cutoffs LEFT JOIN (SELECT * FROM covered JOIN scores USING (id)) USING (scorecard_id)
GROUP BY scorecard_id, scorecard_name
"""
