"""Expressions for row-level derived features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from riskframe.functions.text import literal, fail_on_invalid_cast

WEEKS_PER_YEAR = 52


def encode_category(expr: str, categories: Sequence[str], strict: bool = False) -> str:
    """Encode a value as its 0-based index in ``categories``. Unknown values become null, or fail the job if ``strict``."""
    when_clauses = " ".join(
        f"WHEN {literal(category)} THEN {index}D"
        for index, category in enumerate(categories)
    )
    encoded_expr = f"CASE {expr} {when_clauses} END"
    return (
        fail_on_invalid_cast(encoded_expr, expr, f"unknown category in {expr}")
        if strict
        else encoded_expr
    )


def encode_flag(flag: str) -> str:
    """Encode a boolean as 0.0 for false and 1.0 for true."""
    return f"CAST({flag} AS DOUBLE)"


def wrap_period(expr: str, period: int = WEEKS_PER_YEAR) -> str:
    """Convert a running week number to a week of the year. Values below ``period``, including negatives, are unchanged."""
    return f"IF({expr} >= {period}, {expr} % {period}, {expr})"


def cumulative_to_buckets(cumulative_exprs: Sequence[str]) -> list[str]:
    """Return the differences between consecutive lookback windows. Nulls propagate and negative values are kept."""
    return [f"({longer} - {shorter})" for shorter, longer in pairwise(cumulative_exprs)]


def coalesce_with_fallback(primary: str, fallback: str) -> str:
    """Return ``primary`` if it is not null, even when it is 0, and ``fallback`` otherwise."""
    return f"coalesce({primary}, {fallback})"
