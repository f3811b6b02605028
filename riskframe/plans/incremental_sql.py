"""DuckDB SQL that reproduces the final state of the incremental tables with a full rebuild."""

from riskframe.plans.assembly_sql import APPROVALS, CURRENT_DEBT
from riskframe.plans.common_sql import cast_numbers, primary_subquery
from riskframe.plans.patterns_sql import CASE_PATTERNS

FEATURES_FROM_ALL_SHARDS = f"""
SELECT case_id, current_debt, mainoccupationinc_437A, approved_applications, debtoutstand_525A, debtoverdue_47A
FROM case_base
LEFT JOIN (SELECT case_id, {CURRENT_DEBT} FROM static_0) USING (case_id)
LEFT JOIN {primary_subquery("applprev_1", cast_numbers("mainoccupationinc_437A"))} USING (case_id)
LEFT JOIN {APPROVALS} USING (case_id)
LEFT JOIN {primary_subquery("credit_bureau_a_1", cast_numbers("debtoutstand_525A", "debtoverdue_47A"))} USING (case_id)
WHERE case_id IN (
    SELECT case_id FROM static_0 UNION SELECT case_id FROM applprev_1 UNION SELECT case_id FROM credit_bureau_a_1
)
"""

MODEL_TABLE_BY_MONTH = f"""
SELECT MONTH, count(*) AS cases, count(*) FILTER (target = 1) AS positives,
       sum(present_features)::BIGINT AS filled_values, count(DISTINCT pattern) AS patterns
FROM ({CASE_PATTERNS}) JOIN case_base USING (case_id) WHERE target IS NOT NULL GROUP BY MONTH
"""
