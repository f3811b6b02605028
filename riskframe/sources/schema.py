"""Suffix-based column casting, type inference and type widening across shards."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from riskframe.columns import STRUCTURAL_COLUMN_TYPES, SchemaError, require_columns
from riskframe.functions.missing import without_nan
from riskframe.functions.text import (
    is_numeric_string,
    fail_on_invalid_cast,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
    quoted,
)
from riskframe.operators.tables import aggregate, project, union_all

# Column name suffixes: D = date, M = masked text, T = category, P = days past due, A = amount.
SUFFIX_TYPES = {"D": "date", "M": "string", "T": "string", "P": "double", "A": "double"}
LOOSE_SUFFIX = "L"

_PARSERS = {
    "double": parse_number,
    "bigint": parse_integer,
    "date": parse_date,
    "boolean": parse_boolean,
}
_INTEGER_WIDTHS = ("boolean", "tinyint", "smallint", "int", "bigint")
_NOT_FINITE = r"(?i)\A(nan|[+-]?inf|[+-]?infinity)\z"


def cast_expr(field: StructField, type_name: str, strict: bool = False) -> str:
    """Build a SQL cast expression. NaN becomes null. Malformed strings become null, or fail the job if ``strict``."""
    value = without_nan(field)
    if field.dataType.simpleString() == type_name:
        return value
    if isinstance(field.dataType, StringType) and type_name in _PARSERS:
        result = _PARSERS[type_name](value)
    elif type_name == "date" and isinstance(field.dataType, (NumericType, BooleanType)):
        result = "CAST(NULL AS DATE)"
    else:
        result = f"try_cast({value} AS {type_name})"
    return (
        fail_on_invalid_cast(result, value, f"{field.name} holds no valid {type_name}")
        if strict
        else result
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the given columns and replace NaN with null in all columns."""
    require_columns(df, types)
    return project(
        df,
        {
            field.name: (
                cast_expr(field, types[field.name], strict)
                if field.name in types
                else without_nan(field)
            )
            for field in df.schema
        },
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns."""
    return cast_columns(df, {})


def to_float32(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Downcast numeric columns to the nearest 32-bit float."""
    return cast_columns(df, dict.fromkeys(features, "float"))


def suffix_type(field: StructField, loose_text: str = "string") -> str | None:
    """Return the type implied by a column's name, if any. For loosely typed columns it depends on the stored type."""
    if field.name in STRUCTURAL_COLUMN_TYPES:
        return STRUCTURAL_COLUMN_TYPES[field.name]
    if not field.name.endswith(LOOSE_SUFFIX):
        return SUFFIX_TYPES.get(field.name[-1:])
    if isinstance(field.dataType, NumericType):
        return "double"
    return loose_text if isinstance(field.dataType, StringType) else None


def cast_by_suffix(
    df: DataFrame,
    exempt: Collection[str] = (),
    declared: Mapping[str, str] | None = None,
    loose_text: str = "string",
    strict: bool = False,
) -> DataFrame:
    """Cast each column according to the last letter of its name. This operation is idempotent.

    ``exempt`` columns keep their type, and ``declared`` types override the suffix. Loosely typed string columns are
    cast to ``loose_text``. Key, index and calendar columns are matched by full name, so ``WEEK_NUM`` stays numeric.
    """
    types = {field.name: suffix_type(field, loose_text) for field in df.schema} | dict(
        declared or {}
    )
    return cast_columns(
        df,
        {name: dtype for name, dtype in types.items() if dtype and name not in exempt},
        strict,
    )


def malformed_conditions(df: DataFrame) -> dict[str, str]:
    """Map each string column expected to contain dates or doubles to a SQL predicate matching malformed values."""
    return {
        field.name: f"({quoted(field.name)} IS NOT NULL AND {cast_expr(field, suffix_type(field))} IS NULL)"
        for field in df.schema
        if isinstance(field.dataType, StringType)
        and suffix_type(field) in ("date", "double")
    }


def any_malformed(df: DataFrame) -> str:
    """Return a SQL predicate matching rows with any malformed date or number."""
    return f"({' OR '.join(malformed_conditions(df).values()) or 'false'})"


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer boolean, bigint, double or string for each given string column in a single pass over all rows.

    All-null columns are omitted. ``NaN`` and ``inf`` count as doubles, since tools serialize non-finite values that way.
    """
    if not columns:
        return {}
    type_masks = aggregate(
        df, [], {name: f"bit_or({_type_bit_expr(quoted(name))})" for name in columns}
    ).first()
    type_by_mask = {
        0b0001: "boolean",
        0b0010: "bigint",
        0b0100: "double",
        0b0110: "double",
    }
    return {
        name: type_by_mask.get(type_masks[name], "string")
        for name in columns
        if type_masks[name]
    }


def _type_bit_expr(expr: str) -> str:
    return f"""CASE
        WHEN {expr} IS NULL THEN 0
        WHEN NOT contains({expr}, '.') AND {parse_integer(expr)} IS NOT NULL THEN 2
        WHEN {is_numeric_string(expr)} OR {expr} RLIKE r'{_NOT_FINITE}' THEN 4
        WHEN {parse_boolean(expr)} IS NOT NULL THEN 1
        ELSE 8 END"""


def resolve_loose_types(df: DataFrame) -> dict[str, str]:
    """Infer the types of loosely typed string columns from all rows, widening bigint to double."""
    types = infer_types(
        df, [name for name in text_columns(df) if name.endswith(LOOSE_SUFFIX)]
    )
    return {
        name: "double" if dtype == "bigint" else dtype for name, dtype in types.items()
    }


def common_type(types: Iterable[DataType]) -> str:
    """Return the narrowest common type, widening in the order boolean, integer types, double, string."""
    non_null_types = {dtype for dtype in types if not isinstance(dtype, NullType)}
    if len(non_null_types) <= 1:
        return next(iter(non_null_types), NullType()).simpleString()
    if all(isinstance(dtype, (BooleanType, IntegralType)) for dtype in non_null_types):
        return max(
            (dtype.simpleString() for dtype in non_null_types),
            key=_INTEGER_WIDTHS.index,
        )
    return (
        "double"
        if all(
            isinstance(dtype, (BooleanType, NumericType)) for dtype in non_null_types
        )
        else "string"
    )


def union_relaxed(shards: Sequence[DataFrame]) -> DataFrame:
    """Union shards by column name, widening each column to its common type across shards."""
    columns = shards[0].columns
    for shard in shards:
        if mismatched_columns := set(columns) ^ set(shard.columns):
            raise SchemaError(
                f"the shards differ in the columns {', '.join(sorted(mismatched_columns))}"
            )
    if len(shards) == 1:
        return shards[0]
    types = {
        name: common_type(shard.schema[name].dataType for shard in shards)
        for name in columns
    }
    return union_all(cast_columns(shard, types) for shard in shards)
