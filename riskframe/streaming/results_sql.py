"""DuckDB reference queries for the streaming jobs' results after all files are processed."""

from riskframe.plans.assembly_sql import APPLICATION_COLUMNS, APPROVALS
from riskframe.plans.common_sql import (
    date_of,
    number,
    number_of,
    cast_numbers,
    primary_subquery,
    sum_columns,
)

PAYMENT_TOTALS = f"""
SELECT case_id, count(*) AS payment_rows, {sum_columns("pmts_dpdvalue_108P", "pmts_pmtsoverdue_635A")}
FROM credit_bureau_b_2 GROUP BY case_id
"""

PUBLISHED_APPROVALS = f"""
SELECT * FROM {primary_subquery("applprev_1", cast_numbers("mainoccupationinc_437A", "annuity_853A"))}
JOIN {APPROVALS} USING (case_id)
"""

_BITS = (
    f"({number(name)} IS NOT NULL)::BIGINT * {2**bit}"
    for bit, name in enumerate(APPLICATION_COLUMNS, 1)
)
PATTERNS_BY_MONTH = f"""
SELECT MONTH, 1 + {" + ".join(_BITS)} AS pattern, count(*) AS cases, min(case_id) AS first_case_id
FROM static_0 JOIN case_base USING (case_id) GROUP BY ALL
"""

_CARD_VALUES = {
    "last180dayaveragebalance_704A": number_of,
    "last180dayturnover_1134A": number_of,
    "last30dayturnover_651A": number_of,
    "openingdate_24D": date_of,
}
TYPED_CARDS = f"""
SELECT case_id, num_group1, {", ".join(f"{parse(name)} AS {name}" for name, parse in _CARD_VALUES.items())},
       {" OR ".join(f"({name} IS NOT NULL AND {parse(name)} IS NULL)" for name, parse in _CARD_VALUES.items())}
           AS quarantined
FROM debitcard_1
"""
