"""DataFrame projection, aggregation and reshaping using named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.columns import KEY_COL, LABEL_COL, drop_columns
from riskframe.functions.text import literal, quoted


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
    ]


def project(
    df: DataFrame, expressions: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the named expressions."""
    return df.selectExpr(*map(quoted, keep), *_alias_expressions(expressions))


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add the named expressions, replacing columns of the same name in place."""
    return project(df, {name: quoted(name) for name in df.columns} | dict(expressions))


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates grouped by ``keys``, or globally if ``keys`` is empty."""
    return df.groupBy(*map(quoted, keys)).agg(
        *map(expr, _alias_expressions(aggregates))
    )


def stack(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], keep: Iterable[str] = ()
) -> DataFrame:
    """Explode each row into one row per name-to-expression mapping. Aggregates are computed over the whole table."""
    structs = (
        ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        for row in row_exprs
    )
    array = ", ".join(f"named_struct({fields})" for fields in structs)
    return df.selectExpr(*map(quoted, keep), f"inline(array({array}))")


def melt(
    df: DataFrame, keep: Sequence[str], feature_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot ``feature_cols`` to long format, with the name in ``feature`` and the value as a double in ``value_col``."""
    cast_df = project(
        df, {name: f"CAST({quoted(name)} AS DOUBLE)" for name in feature_cols}, keep
    )
    return cast_df.unpivot(list(keep), None, "feature", value_col)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def split_features_label(
    df: DataFrame, key: str = KEY_COL, label: str = LABEL_COL
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into features and labels. Both keep the key column."""
    return drop_columns(df, [label]), df.select(key, label)


def require_unique(
    df: DataFrame, key: str = KEY_COL, table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming a null or duplicate key."""
    counts = aggregate(df, [key], {"_rows": "count(*)"})
    if violation := counts.filter(f"_rows > 1 OR {quoted(key)} IS NULL").first():
        raise ValueError(
            f"{table_name} needs one row per {key}, but has {violation[1]} with {key} {violation[0]}"
        )
    return df
