from datetime import date

import pytest

from riskframe.columns import SchemaError, drop_columns
from riskframe.session import create_small_table
from riskframe.sources.schema import (
    cast_by_suffix,
    infer_types,
    resolve_loose_types,
    to_float32,
    union_relaxed,
)
from tests.comparing import rows_of

NAN = float("nan")


@pytest.fixture
def raw(spark):
    schema = """case_id bigint, WEEK_NUM bigint, a_1D string, b_2M int, c_3A string, d_4L boolean, e_5L int,
        f_6L string, g_7P double, lower_d string"""
    rows = [
        (1, 60, "2020-01-31", 7, "1", True, 3, " x", NAN, "a"),
        (2, 3, "soon", None, "n/a", None, 4, "", 2.0, "b"),
    ]
    return create_small_table(spark, rows, schema)


def test_column_suffix_determines_type(raw):
    typed_df = cast_by_suffix(raw)
    assert [dtype for _, dtype in typed_df.dtypes] == (
        "bigint bigint date string double boolean double string double string".split()
    )
    assert rows_of(typed_df) == [
        (1, 60, date(2020, 1, 31), "7", 1.0, True, 3.0, " x", None, "a"),
        (2, 3, None, None, None, None, 4.0, "", 2.0, "b"),
    ]
    assert rows_of(cast_by_suffix(typed_df)) == rows_of(typed_df)


def test_cast_respects_exempt_columns_and_declared_types(raw):
    types = dict(
        cast_by_suffix(raw, exempt=["a_1D"], declared={"b_2M": "double"}).dtypes
    )
    assert (types["a_1D"], types["b_2M"]) == ("string", "double")


def test_strict_cast_reports_malformed_column(raw):
    assert len(cast_by_suffix(raw.filter("case_id = 1"), strict=True).collect()) == 1
    with pytest.raises(Exception, match="a_1D holds no valid date"):
        cast_by_suffix(raw, strict=True).collect()


def test_type_inference_falls_back_to_string_for_mixed_values(spark):
    columns = {
        "whole_1L": [None, "1", "-2"],
        "real_2L": ["1", "2.0", "NaN"],
        "flag_3L": ["TRUE", None, "false"],
        "stray_4L": ["1", "2", "true"],
        "empty_5L": [None] * 3,
    }
    df = create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    expected_types = {
        "whole_1L": "bigint",
        "real_2L": "double",
        "flag_3L": "boolean",
        "stray_4L": "string",
    }
    assert infer_types(df, df.columns) == expected_types
    assert resolve_loose_types(df) == expected_types | {"whole_1L": "double"}


def test_to_float32_rounds_to_nearest_float(spark):
    df = create_small_table(spark, [(16777217.0,), (1e300,), (None,)], "x double")
    assert rows_of(to_float32(df, ["x"])) == [(None,), (16777216.0,), (float("inf"),)]


def test_union_widens_types_regardless_of_shard_order(spark):
    first_df = create_small_table(
        spark,
        [(3, 12, True, 1)],
        "amount bigint, code bigint, flag boolean, n smallint",
    )
    second_df = create_small_table(
        spark,
        [(2**40, NAN, "CASH", 1.5)],
        "n bigint, flag double, code string, amount double",
    )
    for shards in ([first_df, second_df], [second_df, first_df]):
        union_df = union_relaxed(shards).select("amount", "code", "flag", "n")
        assert [dtype for _, dtype in union_df.dtypes] == [
            "double",
            "string",
            "double",
            "bigint",
        ]
        assert rows_of(union_df) == [(1.5, "CASH", None, 2**40), (3.0, "12", 1.0, 1)]


def test_missing_columns_raise_schema_error(raw):
    with pytest.raises(SchemaError, match="a_1D"):
        union_relaxed([raw, raw.drop("a_1D")])
    with pytest.raises(SchemaError, match="taget"):
        drop_columns(raw, ["taget"])
