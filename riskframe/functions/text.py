"""SQL quoting helpers and strict parsers for numeric, date and boolean strings."""

from __future__ import annotations

_NUMBER_REGEX = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_INTEGER_REGEX = r"\A *[+-]?[0-9]+(\.0+)? *\z"
_DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_numeric_string(text: str) -> str:
    """Check whether a string is formatted as a decimal number, regardless of magnitude."""
    return f"{text} RLIKE r'{_NUMBER_REGEX}'"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces. Invalid input becomes null."""
    double_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {is_numeric_string(text)} AND abs({double_expr}) < double('inf') THEN {double_expr} END"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer without precision loss, accepting forms like ``12.0``. Invalid input becomes null."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_REGEX}' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT) END"


def parse_date(text: str) -> str:
    """Parse a calendar date in strict ``yyyy-MM-dd`` format. Invalid input becomes null."""
    return f"CASE WHEN {text} RLIKE r'{_DATE_REGEX}' THEN try_cast({text} AS DATE) END"


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring case. Invalid input becomes null."""
    return (
        f"CASE WHEN {text} RLIKE r'(?i)\\A(true|false)\\z' THEN length({text}) = 4 END"
    )


def fail_on_invalid_cast(
    converted_expr: str, source_expr: str, error_prefix: str
) -> str:
    """Return ``converted_expr``, failing the job if the conversion turns a non-null value into null."""
    message = f"concat({literal(error_prefix + ': ')}, '\"', CAST({source_expr} AS STRING), '\"')"
    return f"CASE WHEN {source_expr} IS NOT NULL THEN coalesce({converted_expr}, raise_error({message})) END"
