"""Views of individual history tables: previous applications, debit cards, credit bureau contracts and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INDEX_COL, KEY_COL, LABEL_COL, SUB_INDEX_COL
from riskframe.operators.joins import attach_group_totals, join_history
from riskframe.operators.reduce import (
    select_first_per_key,
    select_primary_with_totals,
    build_sum_aggregates,
)
from riskframe.operators.tables import aggregate
from riskframe.plans.features import APPROVED_APPLICATIONS, CARD_AMOUNTS, PAYMENT_VALUES
from riskframe.sources.dataset import Dataset
from riskframe.sources.schema import cast_by_suffix

CARD_OPENED = "openingdate_24D"


def count_approved_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and approved previous applications for each case with an application history."""
    history = Dataset(spark, input_dir).delivered(
        "applprev_1", [KEY_COL, *APPROVED_APPLICATIONS.inputs]
    )
    return aggregate(
        history,
        [KEY_COL],
        {
            "applications": "count(*)",
            "approved_applications": APPROVED_APPLICATIONS.sql,
        },
    )


def debitcard_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast card amounts from strings and return each case's totals with its primary card's opening date."""
    cards = Dataset(spark, input_dir).delivered(
        "debitcard_1", [KEY_COL, INDEX_COL, CARD_OPENED, *CARD_AMOUNTS]
    )
    return select_primary_with_totals(
        cast_by_suffix(cards),
        {CARD_OPENED: CARD_OPENED},
        build_sum_aggregates(CARD_AMOUNTS),
    )


def attach_payment_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the case's total days past due and total overdue amount to each payment row."""
    return attach_group_totals(
        _read_payments(spark, input_dir), build_sum_aggregates(PAYMENT_VALUES)
    )


def first_payment_per_case(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first payment of each case's first contract, along with the case's payment totals."""
    return select_first_per_key(
        _read_payments(spark, input_dir),
        [INDEX_COL, SUB_INDEX_COL],
        summed=PAYMENT_VALUES,
    )


def join_unreduced_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left-join case labels to unaggregated credit bureau records, keeping cases without any records."""
    dataset = Dataset(spark, input_dir)
    bureau_records = dataset.delivered(
        "credit_bureau_a_1",
        [KEY_COL, INDEX_COL, "dpdmax_139P", "monthlyinstlamount_332A"],
    )
    return join_history(dataset.cases(LABEL_COL), cast_by_suffix(bureau_records))


def _read_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    columns = [KEY_COL, INDEX_COL, SUB_INDEX_COL, *PAYMENT_VALUES]
    return cast_by_suffix(
        Dataset(spark, input_dir).delivered("credit_bureau_b_2", columns)
    )
