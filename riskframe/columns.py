"""Structural column names and helpers for selecting and validating columns."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

KEY_COL = "case_id"
LABEL_COL = "target"
WEEK_COL = "WEEK_NUM"
MONTH = "MONTH"
DECISION_DATE_COL = "date_decision"
HOLDOUT_COL = "holdout"
INDEX_COL = "num_group1"
SUB_INDEX_COL = "num_group2"
SHARD_COL = "shard"
REGISTRY_COL = "registry"

PATTERN_COL = "pattern"
FEATURES_COL = "features"
USED_FEATURES_COL = "used_features"
FOLD_COL = "fold"
SCORE_COL = "score"

STRUCTURAL_COLUMN_TYPES = {
    KEY_COL: "bigint",
    LABEL_COL: "bigint",
    WEEK_COL: "bigint",
    MONTH: "bigint",
    HOLDOUT_COL: "boolean",
    INDEX_COL: "bigint",
    SUB_INDEX_COL: "bigint",
    SHARD_COL: "bigint",
    REGISTRY_COL: "string",
}

_FEATURE_NAME_RE = re.compile(r"[0-9][A-Z]\Z")


class SchemaError(ValueError):
    """Raised when a table does not have the columns a job requires."""


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature columns, identified by names that end in digits followed by an uppercase letter."""
    return [name for name in df.columns if _FEATURE_NAME_RE.search(name)]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing columns."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing_cols)}")
    return df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on unknown names so that a typo cannot cause label leakage."""
    columns = list(columns)
    return require_columns(df, columns).drop(*columns)
