import pytest

from riskframe.operators.profile import (
    complete_cases,
    drop_sparse_columns,
    compute_null_rates,
    select_numeric,
    split_by_null,
)
from riskframe.operators.recode import map_values, pipe
from riskframe.session import create_small_table
from tests.comparing import rows_of

NAN = float("nan")


@pytest.fixture
def table(spark):
    rows = zip(
        range(6),
        [None, NAN, 1, 2, 3, 4],
        [1, 2, None, NAN, None, 3],
        ["", None, *"abcd"],
        [True] * 6,
    )
    return create_small_table(
        spark, rows, "id bigint, third double, half double, text string, flag boolean"
    )


def test_keeps_column_with_null_rate_of_exactly_one_third(table):
    assert drop_sparse_columns(select_numeric(table)).columns == ["id", "third"]


def test_empty_table_has_undefined_null_rate_and_no_sparse_columns(table):
    assert rows_of(compute_null_rates(table.limit(0), ["half"])) == [
        ("half", 0, 0, None, False)
    ]


def test_nan_is_missing_and_empty_string_is_not(table):
    assert rows_of(complete_cases(table, ["half", "text"]).select("id")) == [(0,), (5,)]
    assert [split_df.count() for split_df in split_by_null(table, "third")] == [4, 2]


def test_map_values_skips_missing_values_and_preserves_bigint_precision(spark):
    input_df = create_small_table(
        spark, [(2**60 + 1, 4.0), (None, NAN), (2**60 + 1, None)], "n bigint, x double"
    )
    steps = [
        map_values("n", lambda value: value + 1, "bigint"),
        map_values("x", lambda value: "#" * int(value), "string", into="bar"),
        lambda df: df.drop("x"),
    ]
    assert rows_of(pipe(input_df.coalesce(1), steps)) == [
        (None, None),
        (2**60 + 2, None),
        (2**60 + 2, "####"),
    ]
