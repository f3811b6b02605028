"""Null profiling and null-based column and row filters. NaN is treated as missing throughout."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskframe.functions.missing import without_nan
from riskframe.functions.text import literal, quoted
from riskframe.operators.tables import aggregate, derive_columns, stack

MAX_NULL_RATE = Fraction(1, 3)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the columns with a numeric type. Booleans, dates and strings are excluded."""
    return df.selectExpr(
        *(
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        )
    )


def compute_null_rates(
    df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    limit: Fraction = MAX_NULL_RATE,
) -> DataFrame:
    """Compute ``row_count``, ``null_rows``, ``null_share`` and ``too_sparse`` per group and column in one pass.

    ``limit`` is compared using integer arithmetic, so a column exactly at the limit (e.g. one third) is not flagged.
    """
    non_null_aggs = {
        f"_filled_{index}": f"count({without_nan(df.schema[name])})"
        for index, name in enumerate(columns)
    }
    counts = aggregate(df, groups, {"row_count": "count(*)", **non_null_aggs})
    column_stats = [
        {
            "column_name": literal(name),
            "row_count": "row_count",
            "null_rows": f"row_count - {count_col}",
        }
        for name, count_col in zip(columns, non_null_aggs)
    ]
    return derive_columns(
        stack(counts, column_stats, keep=groups),
        {
            "null_share": "try_divide(null_rows, row_count)",
            "too_sparse": f"null_rows * {limit.denominator} > row_count * {limit.numerator}",
        },
    )


def drop_sparse_columns(
    df: DataFrame, columns: Sequence[str] | None = None, limit: Fraction = MAX_NULL_RATE
) -> DataFrame:
    """Drop any of ``columns`` (all by default) whose null rate exceeds ``limit``."""
    null_rates = compute_null_rates(
        df, df.columns if columns is None else columns, limit=limit
    )
    return df.drop(
        *(row.column_name for row in null_rates.filter("too_sparse").collect())
    )


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no missing values in ``columns`` (all by default)."""
    required_cols = df.columns if columns is None else columns
    return df.filter(
        " AND ".join(
            f"{without_nan(df.schema[name])} IS NOT NULL" for name in required_cols
        )
        or "true"
    )


def split_by_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those where ``column`` is present and those where it is missing."""
    value = without_nan(df.schema[column])
    return df.filter(f"{value} IS NOT NULL"), df.filter(f"{value} IS NULL")
