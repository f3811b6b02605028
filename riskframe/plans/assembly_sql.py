"""DuckDB reference queries for the wide feature tables."""

from riskframe.plans.common_sql import (
    WEEK_OF_YEAR,
    number,
    cast_numbers,
    primary_subquery,
    sum_columns,
)

APPLICATION_COLUMNS = """
    price_1097A numrejects9m_859L pctinstlsallpaidlate1d_3546856L totalsettled_863A maxannuity_159A
    disbursedcredamount_1113A maxdpdlast24m_143P maxdpdlast12m_727P avgdpdtolclosure24_3658938P numinstlswithdpd10_728L
    annuity_780A maxdpdtolerance_374P credamount_770A maxdebt4_972A
""".split()
_BUREAU_A_COLUMNS = """
    debtoutstand_525A totaloutstanddebtvalue_39A overdueamountmax2_14A overdueamountmax_155A monthlyinstlamount_332A
    dpdmax_139P numberofoverdueinstlmax_1039L
""".split()

CURRENT_DEBT = f"coalesce({number('currdebt_22A')}, {number('currdebtcredtyperange_828A')}) AS current_debt"
APPROVALS = """(
    SELECT case_id, count(*) FILTER (status_219L = 'A') AS approved_applications
    FROM applprev_1 GROUP BY case_id HAVING bool_or(num_group1 = 0)
)"""
_DEPOSITS = f"""(
    SELECT case_id, coalesce(sum({number("amount_416A")}), 0) AS deposit
    FROM deposit_1 GROUP BY case_id HAVING bool_or(num_group1 = 0)
)"""
_ACCOUNTS = primary_subquery(
    "other_1",
    cast_numbers(
        "amtdepositbalance_4809441A",
        "amtdebitincoming_4809443A",
        "amtdebitoutgoing_4809440A",
    ),
)
_APPLICANTS = primary_subquery(
    "person_1",
    f"""
    (list_position(['SINGLE', 'MARRIED', 'DIVORCED', 'LIVING_WITH_PARTNER', 'WIDOWED'], familystate_447L) - 1)::DOUBLE
        AS familystate_447L,
    (list_position(['SALARIED_GOVT', 'EMPLOYED', 'PRIVATE_SECTOR_EMPLOYEE', 'RETIRED_PENSIONER', 'SELFEMPLOYED',
                    'OTHER', 'HANDICAPPED_2', 'HANDICAPPED_3'], incometype_1044T) - 1)::DOUBLE AS incometype_1044T,
    {cast_numbers("mainoccupationinc_384A")}, safeguarantyflag_411L::DOUBLE AS safeguarantyflag_411L
    """,
)

CREDIT_SUMMARY = f"""
SELECT case_id, {WEEK_OF_YEAR} AS WEEK_NUM, target, {cast_numbers("credamount_770A", "eir_270L")}, {CURRENT_DEBT},
       approved_applications, deposit
FROM case_base
LEFT JOIN static_0 USING (case_id) LEFT JOIN {APPROVALS} USING (case_id) LEFT JOIN {_DEPOSITS} USING (case_id)
"""

_JOINED_SOURCES = f"""
SELECT * FROM (SELECT case_id, {WEEK_OF_YEAR} AS WEEK_NUM, target FROM case_base)
LEFT JOIN (
    SELECT case_id, {cast_numbers("actualdpdtolerance_344P", "amtinstpaidbefduel24m_4187115A", "annuity_780A")},
           {cast_numbers("credamount_770A", "disbursedcredamount_1113A", "eir_270L")},
           {cast_numbers("currdebt_22A", "currdebtcredtyperange_828A")}, {CURRENT_DEBT},
           {cast_numbers("totalsettled_863A", "pmtnum_254L")}
    FROM static_0
) USING (case_id)
LEFT JOIN (
    SELECT case_id, {cast_numbers("days30_165L")},
           {number("days90_310L - days30_165L")} AS days30_90, {number("days120_123L - days90_310L")} AS days90_120,
           {number("days180_256L - days120_123L")} AS days120_180,
           {number("days360_512L - days180_256L")} AS days180_360
    FROM static_cb_0
) USING (case_id)
LEFT JOIN {_APPLICANTS} USING (case_id)
LEFT JOIN {primary_subquery("applprev_1", cast_numbers("mainoccupationinc_437A"))} USING (case_id)
LEFT JOIN {APPROVALS} USING (case_id)
LEFT JOIN {_DEPOSITS} USING (case_id)
LEFT JOIN {_ACCOUNTS} USING (case_id)
LEFT JOIN {primary_subquery("credit_bureau_a_1", cast_numbers("debtoutstand_525A", "debtoverdue_47A"))} USING (case_id)
"""

TRAIN_TABLE = f"""
SELECT *, CASE WHEN eir_270L IS NULL THEN 'special' ELSE 'base' END AS segment
FROM ({_JOINED_SOURCES}) WHERE target IS NOT NULL
"""

TEST_TABLE = f"""
SELECT * EXCLUDE (target, currdebt_22A, currdebtcredtyperange_828A)
         REPLACE (nullif(approved_applications, 0) AS approved_applications)
FROM ({_JOINED_SOURCES}) WHERE target IS NULL
"""

FEATURES_OF_ALL_CASES = f"""
SELECT * FROM (SELECT case_id, {WEEK_OF_YEAR} AS WEEK_NUM, target FROM case_base)
LEFT JOIN (SELECT case_id, {cast_numbers(*APPLICATION_COLUMNS)} FROM static_0) USING (case_id)
LEFT JOIN {primary_subquery("person_1", cast_numbers("mainoccupationinc_384A"))} USING (case_id)
LEFT JOIN {_ACCOUNTS} USING (case_id)
LEFT JOIN {_DEPOSITS} USING (case_id)
LEFT JOIN {primary_subquery("credit_bureau_a_1", cast_numbers(*_BUREAU_A_COLUMNS))} USING (case_id)
LEFT JOIN {primary_subquery("credit_bureau_b_1", cast_numbers("totalamount_881A", "dpdmax_851P"))} USING (case_id)
LEFT JOIN (
    SELECT case_id, {sum_columns("pmts_dpdvalue_108P", "pmts_pmtsoverdue_635A")} FROM credit_bureau_b_2 GROUP BY case_id
) USING (case_id)
LEFT JOIN {primary_subquery("tax_registry_1", cast_numbers("amount_4527230A"), "registry = 'a'")} USING (case_id)
LEFT JOIN {primary_subquery("tax_registry_1", cast_numbers("amount_4917619A"), "registry = 'b'")} USING (case_id)
LEFT JOIN {primary_subquery("tax_registry_1", cast_numbers("pmtamount_36A"), "registry = 'c'")} USING (case_id)
LEFT JOIN (
    SELECT case_id, {sum_columns("last180dayaveragebalance_704A", "last180dayturnover_1134A", from_text=True)}
    FROM debitcard_1 GROUP BY case_id HAVING bool_or(num_group1 = 0)
) USING (case_id)
LEFT JOIN {primary_subquery("applprev_1", cast_numbers("annuity_853A", "mainoccupationinc_437A"))} USING (case_id)
"""

MODEL_TABLE = f"SELECT * FROM ({FEATURES_OF_ALL_CASES}) WHERE target IS NOT NULL"

_FEATURES = "COLUMNS(* EXCLUDE (case_id, target))"
NARROWED_FEATURES = f"""
SELECT case_id, coalesce(try_cast({_FEATURES} AS FLOAT), sign({_FEATURES}) * 'inf'::FLOAT) FROM ({MODEL_TABLE})
"""


def _column_stats(query: str, excluded_columns: str) -> str:
    return f"""
    SELECT feature, avg((amount IS NULL)::DOUBLE) AS null_share, avg(amount) AS mean
    FROM (SELECT COLUMNS(* EXCLUDE ({excluded_columns}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(*))) GROUP BY feature
    """


TRAIN_TEST_COMPARISON = f"""
SELECT feature, test.feature IS NOT NULL AS in_test, train.null_share AS train_null_share,
       test.null_share AS test_null_share, train.mean AS train_mean, test.mean AS test_mean
FROM ({_column_stats(TRAIN_TABLE, "case_id, target, segment")}) train
LEFT JOIN ({_column_stats(TEST_TABLE, "case_id")}) test USING (feature)
"""
