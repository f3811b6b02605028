"""DuckDB SQL equivalents of the missing-value pattern and training pool queries."""

from riskframe.plans.assembly_sql import FEATURES_OF_ALL_CASES
from riskframe.plans.common_sql import union_queries

_PRESENCE = f"SELECT case_id, COLUMNS(* EXCLUDE (case_id, target)) IS NOT NULL FROM ({FEATURES_OF_ALL_CASES})"

_CASES_CTE = f"""
WITH presence AS ({_PRESENCE}), cases AS (
    SELECT case_id, target, holdout, flags,
           list_sum(list_transform(flags, lambda flag, place: flag::BIGINT << (place - 1)))::BIGINT AS pattern
    FROM (SELECT case_id, list_value(*COLUMNS(* EXCLUDE (case_id))) AS flags FROM presence)
    JOIN case_base USING (case_id)
), scored AS (
    SELECT pattern, count(*) AS scored_cases FROM cases WHERE holdout AND target IS NOT NULL GROUP BY pattern
), training AS (
    SELECT case_id, pattern AS case_pattern, target FROM cases WHERE NOT holdout AND target IS NOT NULL
)"""

CASE_PATTERNS = f"{_CASES_CTE} SELECT case_id, pattern, bit_count(pattern)::INTEGER AS present_features FROM cases"

DISTINCT_PATTERNS = f"""{_CASES_CTE}, names AS (
    SELECT list(column_name) AS names FROM (DESCRIBE {_PRESENCE}) WHERE column_name != 'case_id'
)
SELECT pattern, array_to_string(list_where(any_value(names), any_value(flags)), ',') AS features,
       count(target) AS labelled_cases, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target IS NULL) AS unlabelled_cases, min(case_id) AS first_case_id, labelled_cases = 0 AS unseen
FROM (SELECT *, (FROM names) AS names FROM cases) GROUP BY pattern
"""

POOL_MEMBERS = f"""{_CASES_CTE}
SELECT pattern, case_id, case_pattern, target FROM scored JOIN training ON case_pattern & pattern = pattern
"""

TRAINING_PLAN = f"""{_CASES_CTE}
SELECT pattern, scored_cases,
       count(*) FILTER (target = 1) AS pool_positives, count(*) FILTER (target = 0) AS pool_negatives,
       pool_positives >= 4 AND pool_negatives >= 4 AS trainable,
       CASE WHEN trainable THEN least(pool_negatives, 7 * pool_positives) ELSE 0 END AS sample_negatives,
       trainable AND pool_negatives < 7 * pool_positives AS short_of_negatives
FROM scored LEFT JOIN training ON case_pattern & pattern = pattern GROUP BY pattern, scored_cases
"""

_WIDE_HISTORY_TABLES = (
    "person_1",
    "applprev_1",
    "credit_bureau_a_1",
    "credit_bureau_b_1",
)
_WIDE_RECORDS = [
    "static_0",
    "static_cb_0",
    *(f"{table} WHERE num_group1 = 0" for table in _WIDE_HISTORY_TABLES),
]
_VALUES = "COLUMNS('[0-9][A-Z]$')"
_WIDE_DIGITS = union_queries(f"""
    FROM (
        SELECT case_id, CASE WHEN {_VALUES} IS NULL THEN '0'
                             WHEN typeof({_VALUES}) = 'DOUBLE' AND {_VALUES}::VARCHAR IN ('nan', '-nan') THEN '0'
                             ELSE '1' END
        FROM (SELECT case_id FROM case_base) LEFT JOIN (SELECT DISTINCT * FROM {records}) USING (case_id)
    ) UNPIVOT (digit FOR column_name IN (COLUMNS(* EXCLUDE (case_id))))
    """ for records in _WIDE_RECORDS)
WIDE_CASE_PATTERNS = f"""
SELECT case_id, string_agg(digit, '' ORDER BY column_name) AS pattern FROM ({_WIDE_DIGITS}) GROUP BY case_id
"""

WIDE_PATTERNS = f"""
SELECT pattern, length(replace(pattern, '0', ''))::INTEGER AS present_columns, count(*) AS cases,
       min(case_id) AS first_case_id
FROM ({WIDE_CASE_PATTERNS}) GROUP BY pattern
"""
