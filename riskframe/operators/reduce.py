"""Aggregation of one-to-many histories to one row per case.

All reductions are grouped aggregates. Spark partially aggregates before the shuffle, so a skewed case with a third of
a table's rows costs no more than any other. A case's *primary* record is the one with index 0. Rows with the same
indexes are treated as duplicates: they count towards totals but never duplicate a case in the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.columns import INDEX_COL, KEY_COL
from riskframe.functions.aggregates import total
from riskframe.functions.text import quoted
from riskframe.operators.tables import aggregate

HAS_PRIMARY = "has_primary"


def build_sum_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Build a sum expression named ``all_<column>`` for each column."""
    return {f"all_{name}": total(quoted(name)) for name in columns}


def sum_by_key(
    history: DataFrame,
    columns: Sequence[str],
    count_as: str | None = None,
    key: str = KEY_COL,
) -> DataFrame:
    """Sum ``columns`` over all rows of each case, primary or not. Prepend a row count named ``count_as`` if given."""
    return aggregate(
        history,
        [key],
        ({count_as: "count(*)"} if count_as else {}) | build_sum_aggregates(columns),
    )


def select_primary_records(
    history: DataFrame, key: str = KEY_COL, index_col: str = INDEX_COL
) -> DataFrame:
    """Return each case's deduplicated primary record without the index. The filter is pushed down to the file scan."""
    primary_df = history.filter(f"{quoted(index_col)} = 0").drop(index_col)
    value_aggs = {
        name: f"max({quoted(name)})" for name in primary_df.columns if name != key
    }
    return (
        aggregate(primary_df, [key], value_aggs)
        if value_aggs
        else primary_df.distinct()
    )


def select_primary_with_totals(
    history: DataFrame,
    value_exprs: Mapping[str, str],
    total_aggs: Mapping[str, str],
    key: str = KEY_COL,
    index_col: str = INDEX_COL,
) -> DataFrame:
    """Evaluate ``value_exprs`` on each case's primary record and ``total_aggs`` over all of its rows.

    Cases without a primary record are dropped. In a streaming query, a case is emitted once its primary record arrives,
    and its totals include any earlier rows.
    """
    is_primary = f"{quoted(index_col)} = 0"
    primary_aggs = {
        name: f"max(IF({is_primary}, {sql}, NULL))" for name, sql in value_exprs.items()
    }
    aggregated_df = aggregate(
        history,
        [key],
        {**primary_aggs, **total_aggs, HAS_PRIMARY: f"bool_or({is_primary})"},
    )
    return aggregated_df.filter(HAS_PRIMARY).drop(HAS_PRIMARY)


def select_first_per_key(
    history: DataFrame,
    order_by: Sequence[str],
    summed: Sequence[str] = (),
    key: str = KEY_COL,
) -> DataFrame:
    """Return each case's first row by ``order_by``, with an ``all_<column>`` total for each ``summed`` column.

    The ``order_by`` columns must be non-null. They are aggregated one at a time, from last to first, so Spark uses hash
    aggregation and avoids a sort.
    """
    total_aggs, value_cols = build_sum_aggregates(summed), [
        name for name in history.columns if name != key and name not in order_by
    ]
    for level, column in reversed(list(enumerate(order_by))):
        first_aggs = {
            name: f"min_by({quoted(name)}, {quoted(column)})" for name in value_cols
        }
        history = aggregate(
            history,
            [key, *order_by[:level]],
            {column: f"min({quoted(column)})", **first_aggs, **total_aggs},
        )
        total_aggs, value_cols = {
            name: f"sum({quoted(name)})" for name in total_aggs
        }, [column, *value_cols]
    return history


def first_non_null(expr: str, order_by: Sequence[str]) -> str:
    """Build an aggregate that returns the first non-null value of ``expr``, ordered by ``order_by``."""
    return f"min_by({expr}, struct({', '.join(map(quoted, order_by))})) FILTER (WHERE {expr} IS NOT NULL)"
