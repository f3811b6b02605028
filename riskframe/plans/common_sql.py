"""Shared SQL fragments for the DuckDB reference queries, deliberately independent of the Spark implementation."""

from __future__ import annotations

from collections.abc import Iterable

WEEK_OF_YEAR = "CASE WHEN WEEK_NUM >= 52 THEN WEEK_NUM % 52 ELSE WEEK_NUM END"


def number(column: str) -> str:
    """Map non-finite values to null. DuckDB would optimise ``isnan`` away, as Parquet column statistics omit NaN."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def cast_numbers(*columns: str) -> str:
    return ", ".join(f"{number(column)} AS {column}" for column in columns)


def number_of(text: str) -> str:
    is_well_formed = (
        rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')"
    )
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN {is_well_formed} AND isfinite({value}) THEN {value} END"


def date_of(text: str) -> str:
    is_well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def sum_columns(*columns: str, from_text: bool = False) -> str:
    to_number = number_of if from_text else number
    return ", ".join(
        f"coalesce(sum({to_number(column)}), 0) AS all_{column}" for column in columns
    )


def primary_subquery(table: str, select_list: str, condition: str = "true") -> str:
    """Build a subquery that selects a table's distinct primary records (``num_group1 = 0``)."""
    return f"(SELECT DISTINCT case_id, {select_list} FROM {table} WHERE num_group1 = 0 AND {condition})"


def union_queries(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def auc_by(scores_query: str, group_by: str) -> str:
    """Build a query for class counts and rank-sum AUC per group from a query with ``score`` and ``target`` columns."""
    return f"""
    SELECT {group_by}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM ({scores_query}) WHERE score IS NOT NULL AND target IS NOT NULL
    ) GROUP BY {group_by}
    """
