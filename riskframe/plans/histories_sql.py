"""DuckDB SQL equivalents of the history table views."""

from riskframe.plans.common_sql import (
    date_of,
    number,
    cast_numbers,
    primary_subquery,
    sum_columns,
)

APPROVAL_COUNTS = """
SELECT case_id, count(*) AS applications, count(*) FILTER (status_219L = 'A') AS approved_applications
FROM applprev_1 GROUP BY case_id
"""

CARD_TOTALS = f"""
SELECT * FROM {primary_subquery("debitcard_1", date_of("openingdate_24D") + " AS openingdate_24D")}
JOIN (
    SELECT case_id,
           {sum_columns("last180dayaveragebalance_704A", "last180dayturnover_1134A", "last30dayturnover_651A", from_text=True)}
    FROM debitcard_1 GROUP BY case_id
) USING (case_id)
"""

PAYMENTS_WITH_TOTALS = f"""
SELECT case_id, num_group1, num_group2, {cast_numbers("pmts_dpdvalue_108P", "pmts_pmtsoverdue_635A")},
       coalesce(sum({number("pmts_dpdvalue_108P")}) OVER (PARTITION BY case_id), 0) AS all_pmts_dpdvalue_108P,
       coalesce(sum({number("pmts_pmtsoverdue_635A")}) OVER (PARTITION BY case_id), 0) AS all_pmts_pmtsoverdue_635A
FROM credit_bureau_b_2
"""

FIRST_PAYMENTS = f"""
SELECT * FROM ({PAYMENTS_WITH_TOTALS})
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY num_group1, num_group2) = 1
"""

LABELLED_BUREAU_RECORDS = f"""
SELECT case_id, target, num_group1, {cast_numbers("dpdmax_139P", "monthlyinstlamount_332A")}
FROM case_base LEFT JOIN credit_bureau_a_1 USING (case_id)
"""
