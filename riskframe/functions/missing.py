"""Expressions for missing values and null patterns, which record the features present in a row.

A pattern is either a bitmask or, for any number of features, a string with a 1 or 0 per feature. Functions that read
a pattern accept both forms; Spark resolves the applicable branch during query planning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DoubleType, FloatType, StructField

from riskframe.functions.text import literal, quoted

PATTERN_BITS = 63
_FLOAT_MAX = "3.4028234663852886E38D"


def without_nan(field: StructField) -> str:
    """Replace NaN with null so that missing values have a single representation."""
    column = quoted(field.name)
    return (
        f"nanvl({column}, NULL)"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else column
    )


def null_pattern_mask(exprs: Sequence[str], first_bit: int = 0) -> str:
    """Build a bitmask in which bit ``first_bit + i`` is set if ``exprs[i]`` is not null."""
    if first_bit + len(exprs) > PATTERN_BITS:
        raise ValueError(
            f"a bit mask covers at most {PATTERN_BITS} features, not {first_bit + len(exprs)}"
        )
    bits = [
        f"IF({expr} IS NULL, 0L, {1 << position}L)"
        for position, expr in enumerate(exprs, first_bit)
    ]
    return f"({' | '.join(bits) or '0L'})"


def null_pattern_string(exprs: Sequence[str]) -> str:
    """Build a string in which character ``i`` is 1 if ``exprs[i]`` is not null and 0 otherwise."""
    flags = [f"IF({expr} IS NULL, '0', '1')" for expr in exprs]
    return f"concat({', '.join(flags)})"


def _dispatch_on_pattern_type(pattern: str, string_expr: str, mask_expr: str) -> str:
    return f"IF(typeof({pattern}) = 'string', {string_expr}, {mask_expr})"


def has_feature(pattern: str, index: int | str) -> str:
    """Check whether the pattern includes the feature at ``index``."""
    char_expr = f"substr(string({pattern}), {index} + 1, 1)"
    bit_expr = f"getbit(bigint({pattern}), {index})"
    return _dispatch_on_pattern_type(pattern, f"{char_expr} = '1'", f"{bit_expr} = 1")


def feature_count(pattern: str) -> str:
    return _dispatch_on_pattern_type(
        pattern,
        f"length(replace(string({pattern}), '0'))",
        f"bit_count(bigint({pattern}))",
    )


def feature_indices(pattern: str) -> str:
    """Return the indices of the pattern's features as an array."""
    width = _dispatch_on_pattern_type(
        pattern, f"length(string({pattern}))", str(PATTERN_BITS)
    )
    return f"filter(sequence(0, {width} - 1), place -> {has_feature(pattern, 'place')})"


def pattern_mask_chunk(pattern: str, chunk_index: int) -> str:
    """Return the bitmask for one chunk of ``PATTERN_BITS`` features. ``chunk_index`` is 0-based."""
    digits = f"concat('0', reverse(substr(string({pattern}), {chunk_index * PATTERN_BITS + 1}, {PATTERN_BITS})))"
    return _dispatch_on_pattern_type(
        pattern,
        f"bigint(conv({digits}, 2, 10))",
        "0L" if chunk_index else f"bigint({pattern})",
    )


def contains_pattern(outer: str, inner: str) -> str:
    """Check whether the ``outer`` pattern includes every feature in ``inner``."""
    string_expr = (
        f"forall({feature_indices(inner)}, needed -> {has_feature(outer, 'needed')})"
    )
    return _dispatch_on_pattern_type(
        inner, string_expr, f"bigint({inner}) & ~bigint({outer}) = 0"
    )


def pattern_feature_names(pattern: str, features: Sequence[str]) -> str:
    """Return the names of the pattern's features as an array, in feature order."""
    return pattern_values(f"array({', '.join(map(literal, features))})", pattern)


def pattern_values(array_expr: str, pattern: str) -> str:
    """Filter an array to the elements at the pattern's feature indices."""
    return f"filter({array_expr}, (element, place) -> {has_feature(pattern, 'place')})"


def to_float_vector(exprs: Sequence[str]) -> str:
    """Build an array of 32-bit floats. Out-of-range values are clipped because learners require finite input."""
    double_exprs = ", ".join(f"CAST({expr} AS DOUBLE)" for expr in exprs)
    clipped_expr = (
        f"IF(abs(number) > {_FLOAT_MAX}, sign(number) * {_FLOAT_MAX}, number)"
    )
    return f"transform(array({double_exprs}), number -> CAST({clipped_expr} AS FLOAT))"
