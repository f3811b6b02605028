"""DuckDB reference queries for the data quality reports on sources and features."""

from riskframe.plans.assembly_sql import FEATURES_OF_ALL_CASES
from riskframe.plans.cleaning_sql import PARSED_TEXT_COLUMNS
from riskframe.plans.common_sql import WEEK_OF_YEAR, union_queries, date_of

_HISTORY_TABLES = [
    "person_1",
    "applprev_1",
    "other_1",
    "deposit_1",
    "debitcard_1",
    "credit_bureau_a_1",
    "credit_bureau_b_1",
]
_RECORD_KEYS = {
    "static_0": "case_id",
    "static_cb_0": "case_id",
    **dict.fromkeys(_HISTORY_TABLES, "case_id, num_group1"),
    "credit_bureau_b_2": "case_id, num_group1, num_group2",
    "tax_registry_1": "case_id, registry, num_group1",
}

KEY_FINDINGS = union_queries(f"""
    SELECT '{table}' AS source, count(*) AS row_count, count(DISTINCT case_id) AS cases,
           count(*) - count(DISTINCT ({key})) AS repeated_rows,
           count(*) FILTER (is_primary) - count(DISTINCT ({key})) FILTER (is_primary) AS repeated_primary_rows,
           count(*) FILTER (case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
           count(DISTINCT case_id) FILTER (is_primary IS NOT NULL) - count(DISTINCT case_id) FILTER (is_primary)
               AS cases_without_primary,
           coalesce(max(case_rows), 0) AS max_case_rows
    FROM (
        SELECT {key}, {"num_group1 = 0" if "num_group1" in key else "NULL::BOOLEAN"} AS is_primary,
               count(*) OVER (PARTITION BY case_id) AS case_rows
        FROM {table}
    )
    """ for table, key in _RECORD_KEYS.items())

NULL_PROFILE = union_queries(f"""
    SELECT '{table}' AS source, column_name, count(*) AS row_count,
           count(*) FILTER (text IS NULL OR (is_numeric AND text IN ('nan', '-nan'))) AS null_rows,
           null_rows / row_count AS null_share, is_numeric, is_numeric AND 3 * null_rows <= row_count AS kept
    FROM (
        FROM (SELECT COLUMNS('[0-9][A-Z]$')::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    )
    JOIN (
        SELECT column_name, column_type IN ('DOUBLE', 'BIGINT') AS is_numeric FROM (DESCRIBE {table})
    ) USING (column_name)
    GROUP BY column_name, is_numeric
    """ for table in _RECORD_KEYS)

_COVERING_ROWS = {
    **{table: table for table in ("static_0", "static_cb_0", "credit_bureau_b_2")},
    **{table: f"{table} WHERE num_group1 = 0" for table in _HISTORY_TABLES},
    **{
        f"tax_registry_{registry}_1": f"tax_registry_1 WHERE num_group1 = 0 AND registry = '{registry}'"
        for registry in "abc"
    },
}
SOURCE_COVERAGE = union_queries(f"""
    SELECT '{source}' AS source, count(*) FILTER (covered) AS covered_cases,
           count(*) FILTER (covered AND target = 1) AS covered_positives, avg(covered::DOUBLE) AS coverage,
           avg(target) FILTER (covered) AS covered_default_rate,
           avg(target) FILTER (NOT covered) AS uncovered_default_rate
    FROM (SELECT target, case_id IN (SELECT case_id FROM {from_clause}) AS covered FROM case_base WHERE target IS NOT NULL)
    """ for source, from_clause in _COVERING_ROWS.items())

CLASSES_BY_WEEK = f"""
SELECT week AS WEEK_NUM, count(DISTINCT WEEK_NUM) AS weeks_folded, count(*) FILTER (target = 0) AS negatives,
       count(*) FILTER (target = 1) AS positives, count(*) FILTER (target IS NULL) AS unlabelled,
       avg(target) AS default_rate
FROM (SELECT *, {WEEK_OF_YEAR} AS week FROM case_base) GROUP BY week
"""

NULLS_BY_MONTH = f"""
SELECT MONTH, feature, count(*) AS cases, count(*) FILTER (is_null) AS null_cases, null_cases / cases AS null_share,
       3 * null_cases > cases AS too_sparse
FROM (
    FROM (SELECT case_id, COLUMNS(* EXCLUDE (case_id, target)) IS NULL FROM ({FEATURES_OF_ALL_CASES}))
    UNPIVOT (is_null FOR feature IN (COLUMNS(* EXCLUDE (case_id))))
)
JOIN case_base USING (case_id) GROUP BY MONTH, feature
"""

RECORDS_AFTER_DECISION = union_queries(
    f"""
    SELECT '{table}' AS source, '{column}' AS column_name, count(days) AS dated_rows,
           count(*) FILTER (days > 0) AS rows_after_decision, greatest(max(days), 0)::INTEGER AS most_days_after
    FROM (SELECT {date_of(column)} - {date_of("date_decision")} AS days FROM {table} JOIN case_base USING (case_id))
    """
    for table, columns in PARSED_TEXT_COLUMNS.items()
    for column in columns
    if column.endswith("D")
)
