"""DuckDB reference queries for univariate ROC metrics."""

from riskframe.plans.assembly_sql import FEATURES_OF_ALL_CASES
from riskframe.plans.common_sql import auc_by, number

_LATE_SHARES = f"""
SELECT 0 AS everyone, WEEK_NUM, target, {number("pctinstlsallpaidlate1d_3546856L")} + 0 AS score
FROM case_base FULL JOIN static_0 USING (case_id)
"""

OVERALL_AUC = f"""
SELECT coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives, max(auc) AS auc,
       (SELECT count(target) FROM ({_LATE_SHARES}) WHERE score IS NULL) AS unscored_cases,
       (SELECT count(score) FROM ({_LATE_SHARES}) WHERE target IS NULL) AS unlabelled_scores
FROM ({auc_by(_LATE_SHARES, "everyone")})
"""

ROC_POINTS = f"""
SELECT score AS threshold,
       (sum(sum(target)) OVER (ORDER BY score DESC))::BIGINT AS true_positives,
       (sum(sum(1 - target)) OVER (ORDER BY score DESC))::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(target)) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(sum(1 - target)) OVER (), 0) AS false_positive_rate
FROM ({_LATE_SHARES}) WHERE score IS NOT NULL AND target IS NOT NULL GROUP BY score
"""

AUC_BY_WEEK = auc_by(_LATE_SHARES, "WEEK_NUM")


def _auc_by_feature(label_expr: str) -> str:
    return f"""
    WITH feature_values AS (
        SELECT feature, target,
               if(feature = 'deposit' OR starts_with(feature, 'all_'), round(amount, 4), amount) AS score
        FROM (SELECT {label_expr} AS target, COLUMNS(* EXCLUDE (case_id, target))::DOUBLE FROM ({FEATURES_OF_ALL_CASES}))
        UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (target))))
    )
    SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
    FROM (SELECT DISTINCT feature FROM feature_values)
    LEFT JOIN ({auc_by("FROM feature_values", "feature")}) USING (feature)
    """


AUC_BY_FEATURE = _auc_by_feature("target")

DRIFT_BY_FEATURE = f"""
SELECT feature, positives AS new_cases, negatives AS labelled_cases, auc AS new_higher_share
FROM ({_auc_by_feature("(target IS NULL)::INTEGER")})
"""
