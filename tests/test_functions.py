from datetime import date

import pytest

from riskframe.functions.derived import (
    cumulative_to_buckets,
    encode_category,
    encode_flag,
    wrap_period,
    coalesce_with_fallback,
)
from riskframe.functions.missing import (
    to_float_vector,
    null_pattern_mask,
    pattern_feature_names,
)
from riskframe.functions.text import (
    literal,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
    quoted,
)
from riskframe.session import create_small_table


def evaluate_sql_expr(spark, sql, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_table(spark, rows, schema)
        .selectExpr(sql)
        .collect()
    ]


@pytest.mark.parametrize(
    ("parse", "valid", "malformed"),
    [
        (
            parse_number,
            {"7": 7.0, " -1.5 ": -1.5, "+2E3": 2000.0, "007.50": 7.5, "1e-999": 0.0},
            [
                "",
                " ",
                "NaN",
                "Infinity",
                "1e999",
                "12,50",
                ".5",
                "5.",
                "1d",
                "0x10",
                "１２",
                "4\n",
                "\t4",
                "1 2",
            ],
        ),
        (
            parse_integer,
            {"-3": -3, " +12.00 ": 12, str(2**63 - 1): 2**63 - 1},
            ["", "1.5", "1e3", str(2**63), "x"],
        ),
        (
            parse_date,
            {
                "2020-02-29": date(2020, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "",
                "2021-02-29",
                "0000-01-01",
                "2021-1-4",
                "31.01.2021",
                " 2021-01-04",
                "2021-01-04\n",
                "2021-01-04T1",
            ],
        ),
        (
            parse_boolean,
            {"true": True, "FALSE": False, "tRuE": True},
            ["", " true", "t", "1", "yes", "falſe"],
        ),
    ],
)
def test_parsers_accept_only_well_formed_strings(spark, parse, valid, malformed):
    parsed = evaluate_sql_expr(
        spark, parse("text"), "text string", [*valid, *malformed, None]
    )
    assert parsed == [*valid.values()] + [None] * (len(malformed) + 1)


def test_weeks_wrap_only_at_or_above_period(spark):
    weeks = [0, 51, 52, 91, 104, -3, None]
    assert evaluate_sql_expr(spark, wrap_period("week"), "week bigint", weeks) == [
        0,
        51,
        0,
        39,
        0,
        -3,
        None,
    ]


def test_buckets_keep_negative_differences_and_propagate_nulls(spark):
    sql = f"array({', '.join(cumulative_to_buckets('abcde'))})"
    buckets = evaluate_sql_expr(
        spark,
        sql,
        "a int, b int, c int, d int, e int",
        [(1, 3, 3, 7, 6), (1, None, 3, 4, 9)],
    )
    assert buckets == [[2, 0, 4, -1], [None, None, 1, 5]]


def test_coalesce_prefers_non_null_primary_even_when_zero(spark):
    rows = [(None, 5), (5, None), (5, 0), (0, 5), (3, 5), (None, None)]
    assert evaluate_sql_expr(
        spark, coalesce_with_fallback("a", "b"), "a int, b int", rows
    ) == [5, 5, 5, 0, 3, None]


def test_categories_are_matched_exactly(spark):
    values = ["SINGLE", "it's", None, "single", "SINGLE ", ""]
    assert (
        evaluate_sql_expr(
            spark, encode_category("c", ["SINGLE", "it's"]), "c string", values
        )
        == [0, 1] + [None] * 4
    )


def test_strict_encoding_rejects_unknown_categories_but_allows_null(spark):
    strict_expr = encode_category("state", ["SINGLE"], strict=True)
    assert evaluate_sql_expr(spark, strict_expr, "state string", ["SINGLE", None]) == [
        0,
        None,
    ]
    with pytest.raises(Exception, match='unknown category in state: "UNSEEN"'):
        evaluate_sql_expr(spark, strict_expr, "state string", ["UNSEEN"])


def test_flags_are_encoded_as_zero_and_one(spark):
    assert evaluate_sql_expr(
        spark, encode_flag("f"), "f boolean", [False, True, None]
    ) == [0.0, 1.0, None]


def test_null_patterns_distinguish_features_whose_concatenated_names_collide(spark):
    names = ["a", "a_b", "b_c", "c"]
    rows = [(None, 1, None, 0), (0, None, 1, None), (None,) * 4]
    schema = ", ".join(f"{name} int" for name in names)
    assert evaluate_sql_expr(spark, null_pattern_mask(names), schema, rows) == [
        0b1010,
        0b0101,
        0,
    ]
    assert evaluate_sql_expr(
        spark, pattern_feature_names(null_pattern_mask(names), names), schema, rows
    ) == [["a_b", "c"], ["a", "b_c"], []]


def test_null_pattern_mask_supports_at_most_63_features(spark):
    assert evaluate_sql_expr(spark, null_pattern_mask(["a"] * 63), "a int", [1]) == [
        2**63 - 1
    ]
    with pytest.raises(ValueError, match="at most 63"):
        null_pattern_mask(["a"] * 64)


def test_feature_vectors_are_finite_floats(spark):
    vectors = evaluate_sql_expr(
        spark,
        to_float_vector("abc"),
        "a double, b double, c double",
        [(16777217.0, -1e300, None)],
    )
    assert vectors == [[16777216.0, -3.4028234663852886e38, None]]


def test_identifiers_and_literals_with_special_characters_are_quoted(spark):
    text = "it's a `back\\slash`-30.90"
    df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}")
    assert df.selectExpr(quoted(text)).first().asDict() == {text: text}
