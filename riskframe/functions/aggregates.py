"""Aggregate expressions with the null semantics used by the feature tables."""

from __future__ import annotations

from riskframe.columns import LABEL_COL


def total(expr: str) -> str:
    """Sum ``expr``, defaulting to 0 if all values are null, so that null after a left join means "no records"."""
    return f"coalesce(sum({expr}), 0)"


def count_where(condition: str, fill_zero: bool = True) -> str:
    """Count rows matching ``condition``. If none match, return 0 when ``fill_zero`` is set and null otherwise."""
    return f"count_if({condition})" if fill_zero else f"sum(IF({condition}, 1L, NULL))"


def class_counts(label_col: str = LABEL_COL) -> dict[str, str]:
    """Return expressions that count defaulted and repaid loans, keyed by output column name."""
    return {
        "positives": f"count_if({label_col} = 1)",
        "negatives": f"count_if({label_col} = 0)",
    }
