"""Test reports on six synthetic applications against manually calculated results."""

import pyarrow as pa
import pytest

from riskframe.plans import assembly, audits, patterns, screening, separation
from tests.comparing import rows_of
from tests.made_up import SIGNAL_COLUMN, lender_tables, write_parquet

# Pattern bit flags for the week, late payment rate and total deposits features.
WEEK_BIT = 1
LATE_BIT = 1 << 3
DEPOSIT_BIT = 1 << 19
BASE_COLUMNS = "case_id date_decision MONTH WEEK_NUM target holdout"
TABLE_ROWS = {
    "case_base": [
        BASE_COLUMNS,
        (1, "2021-01-25", 202101, 3, 1, False),
        (2, "2021-01-25", 202101, 3, 0, False),
        (3, "2021-01-25", 202101, 3, 0, False),
        (4, "2022-01-24", 202201, 55, 0, False),
        (5, "2022-01-24", 202201, 55, None, False),
        (6, "2022-01-31", 202201, 56, None, False),
    ],
    "static_0": [
        f"case_id {SIGNAL_COLUMN} currdebt_22A currdebtcredtyperange_828A",
        (1, 0.5, 10.0, 99.0),
        (2, 0.5, float("nan"), 20.0),
        (3, 0.1, None, None),
        (4, 0.3, 60.0, None),
        (5, 0.2, 7.0, None),
    ],
    "applprev_1": [
        "case_id num_group1 status_219L",
        (1, 0, "A"),
        (1, 1, "A"),
        (1, 2, "a"),
        (2, 1, "A"),
        (5, 0, "D"),
    ],
    "deposit_1": [
        "case_id num_group1 amount_416A openingdate_313D contractenddate_991D",
        (1, 0, 5.0, "2021-01-25", "2021-02-30"),
        (1, 1, 2.0, "2021-02-04", None),
        (1, 1, 2.0, "2021-02-04", None),
        (2, 3, 8.0, "2021-01-26", None),
        (6, 0, None, "2021-06-01", None),
        (99, 0, 1.0, "2030-01-01", "2030-01-01"),
    ],
}


def write_lender_tables(rows_by_table: dict[str, list], output_dir) -> str:
    """Write Parquet tables, each from a header followed by rows. Omitted columns are null; omitted tables are empty."""
    tables = {}
    for name, table in lender_tables().items():
        header, *rows = rows_by_table.get(name, [""])
        tables[name] = pa.Table.from_pylist(
            [dict(zip(header.split(), row)) for row in rows], table.schema
        )
    return write_parquet(tables, output_dir)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    input_dir = write_lender_tables(TABLE_ROWS, tmp_path_factory.mktemp("by_hand"))
    return lambda job, condition="true": rows_of(
        job(spark, input_dir).filter(condition)
    )


def test_date_audit_counts_records_dated_after_decision(report):
    assert report(audits.audit_record_dates, "source = 'deposit_1'") == [
        ("deposit_1", "contractenddate_991D", 0, 0, 0),
        ("deposit_1", "openingdate_313D", 5, 3, 10),
    ]


def test_feature_drift_is_pairwise_auc_of_new_versus_labelled_cases(report):
    assert report(separation.feature_drift, "new_cases > 0") == [
        ("WEEK_NUM", 2, 4, (4 * 0.5 + 4) / 8),
        ("deposit", 1, 1, 0.0),
        (SIGNAL_COLUMN, 1, 4, 1 / 4),
    ]


def test_feature_auc_counts_ties_as_half(report):
    assert report(separation.feature_auc, "positives > 0") == [
        ("WEEK_NUM", 1, 3, 0.5),
        ("deposit", 1, 0, None),
        (SIGNAL_COLUMN, 1, 3, (0.5 + 1 + 1) / 3),
    ]


def test_weekly_auc_groups_by_absolute_week_number(report):
    assert report(separation.weekly_auc) == [(3, 1, 2, 0.75), (55, 0, 1, None)]


def test_class_counts_group_by_week_of_year(report):
    assert report(audits.class_counts_by_week) == [
        (3, 2, 3, 1, 1, 0.25),
        (4, 1, 0, 0, 1, None),
    ]


def test_monthly_feature_null_rates(report):
    assert report(
        audits.monthly_feature_gaps, f"feature IN ('deposit', '{SIGNAL_COLUMN}')"
    ) == [
        (202101, "deposit", 3, 2, 2 / 3, True),
        (202101, SIGNAL_COLUMN, 3, 0, 0.0, False),
        (202201, "deposit", 3, 2, 2 / 3, True),
        (202201, SIGNAL_COLUMN, 3, 1, 1 / 3, False),
    ]


def test_raw_debt_columns_and_zero_approval_counts_are_missing_from_test_table(report):
    feature_filter = (
        "feature IN ('approved_applications', 'currdebt_22A', 'current_debt')"
    )
    assert report(assembly.compare_train_and_test_tables, feature_filter) == [
        ("approved_applications", True, 0.75, 1.0, 2.0, None),
        ("currdebt_22A", False, 0.5, None, 35.0, None),
        ("current_debt", True, 0.25, 0.5, 30.0, 7.0),
    ]


def test_credit_summary_requires_primary_records_and_counts_duplicates(report):
    assert [(*row[:3], *row[5:]) for row in report(assembly.case_credit_summary)] == [
        (1, 3, 1, 10.0, 2, 9.0),
        (2, 3, 0, 20.0, None, None),
        (3, 3, 0, None, None, None),
        (4, 3, 0, 60.0, None, None),
        (5, 3, None, 7.0, 0, None),
        (6, 4, None, None, None, 0.0),
    ]


def test_case_null_patterns(report):
    assert report(patterns.case_null_patterns, "case_id IN (1, 2, 6)") == [
        (1, WEEK_BIT | LATE_BIT | DEPOSIT_BIT, 3),
        (2, WEEK_BIT | LATE_BIT, 2),
        (6, WEEK_BIT | DEPOSIT_BIT, 2),
    ]


def test_distinct_patterns_flags_unseen_patterns(report):
    assert report(patterns.distinct_patterns) == [
        (WEEK_BIT | LATE_BIT, f"WEEK_NUM,{SIGNAL_COLUMN}", 3, 0, 1, 2, False),
        (WEEK_BIT | DEPOSIT_BIT, "WEEK_NUM,deposit", 0, 0, 1, 6, True),
        (
            WEEK_BIT | LATE_BIT | DEPOSIT_BIT,
            f"WEEK_NUM,{SIGNAL_COLUMN},deposit",
            1,
            1,
            0,
            1,
            False,
        ),
    ]


def test_wide_patterns_order_columns_by_name(report):
    columns = sorted(
        name
        for source in patterns.WIDE_SOURCES
        for name in lender_tables()[source].column_names
    )
    columns = [name for name in columns if name[-1].isupper()]
    present_columns_by_case = {
        first_case_id: {
            name for name, bit in zip(columns, pattern, strict=True) if bit == "1"
        }
        for pattern, _, _, first_case_id in report(patterns.wide_null_patterns)
    }
    assert present_columns_by_case == {
        1: {SIGNAL_COLUMN, "currdebt_22A", "currdebtcredtyperange_828A", "status_219L"},
        2: {SIGNAL_COLUMN, "currdebtcredtyperange_828A"},
        3: {SIGNAL_COLUMN},
        4: {SIGNAL_COLUMN, "currdebt_22A"},
        5: {SIGNAL_COLUMN, "currdebt_22A", "status_219L"},
        6: set(),
    }


def test_sparse_columns_are_dropped_before_incomplete_cases(report):
    expected_cases = {1: (10.0, 0.5, 1), 2: (20.0, 0.5, 0), 4: (60.0, 0.3, 0)}
    assert report(screening.static_complete_cases) == [
        (case_id, feature, value, target)
        for case_id, (debt, late_rate, target) in expected_cases.items()
        for feature, value in (
            ("WEEK_NUM", 3.0),
            ("current_debt", debt),
            (SIGNAL_COLUMN, late_rate),
        )
    ]
