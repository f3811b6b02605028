"""Cast and recode raw columns, and report malformed or unmapped values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INDEX_COL, KEY_COL
from riskframe.functions.derived import encode_category
from riskframe.functions.text import literal, parse_boolean, parse_number, quoted
from riskframe.operators.recode import map_values, pipe
from riskframe.operators.reduce import first_non_null
from riskframe.operators.tables import aggregate, project, stack, union_all
from riskframe.plans.features import CATEGORIES
from riskframe.session import map_concurrently, create_small_table
from riskframe.sources.csv_files import overwrite_output
from riskframe.sources.dataset import SOURCE_TABLES, Dataset
from riskframe.sources.schema import (
    LOOSE_SUFFIX,
    any_malformed,
    cast_columns,
    malformed_conditions,
    suffix_type,
    text_columns,
)
from riskframe.storage import resolve_output_folder, subpath

_LOOSELY_TYPED_SOURCES = ("static_0", "static_cb_0", "person_1", "applprev_1")
_CATEGORICAL_COLUMNS = {
    "familystate_447L": "person_1",
    "incometype_1044T": "person_1",
    "status_219L": "applprev_1",
}
_PRODUCT_CODES = {"GOODS": 0.0, "CASH": 1.0, "REVOLVING": 2.0}
_FLAG_CODES = {"false": 0.0, "true": 1.0}

_MALFORMED_VALUES_SCHEMA = f"{KEY_COL} bigint, source string, column_name string, raw_value string, expected_type string"
_TYPE_INFERENCE_SCHEMA = """source string, column_name string, filled_rows bigint, boolean_rows bigint, number_rows bigint,
    resolved_type string, first_value string"""


class MalformedValuesError(ValueError):
    """Raised when a string cannot be parsed as the date or numeric type implied by its column's suffix."""


def type_bureau_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast each column of the credit bureau summary to the type implied by its suffix."""
    return Dataset(spark, input_dir).typed("static_cb_0")


def infer_loose_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer whether each loosely typed string column is boolean, double or string by scanning all its values."""
    dataset = Dataset(spark, input_dir).open(_LOOSELY_TYPED_SOURCES)
    report_dfs = [create_small_table(spark, [], _TYPE_INFERENCE_SCHEMA)]
    for source in _LOOSELY_TYPED_SOURCES:
        raw_df = dataset.delivered(source)
        order_by = [name for name in (KEY_COL, INDEX_COL) if name in raw_df.columns]
        if columns_to_infer := [
            name for name in text_columns(raw_df) if name.endswith(LOOSE_SUFFIX)
        ]:
            report_dfs.append(
                stack(
                    raw_df,
                    [
                        _type_inference_exprs(source, name, order_by)
                        for name in columns_to_infer
                    ],
                )
            )
    return union_all(report_dfs)


def _type_inference_exprs(
    source: str, column: str, order_by: list[str]
) -> dict[str, str]:
    non_null_count = f"count({quoted(column)})"
    boolean_count, numeric_count = (
        f"count({parse(quoted(column))})" for parse in (parse_boolean, parse_number)
    )
    return {
        "source": literal(source),
        "column_name": literal(column),
        "filled_rows": non_null_count,
        "boolean_rows": boolean_count,
        "number_rows": numeric_count,
        "resolved_type": f"""CASE {non_null_count}
            WHEN 0 THEN 'unchanged' WHEN {boolean_count} THEN 'boolean' WHEN {numeric_count} THEN 'double' ELSE 'string' END""",
        "first_value": first_non_null(quoted(column), order_by),
    }


def quarantine_malformed_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write rows with a malformed date or amount to ``quarantine`` and return a report of the malformed values.

    Rows are written unchanged, as Parquet per source. If ``strict``, any such row raises ``MalformedValuesError``.
    """
    dataset = Dataset(spark, input_dir).open(SOURCE_TABLES)
    output_path = resolve_output_folder(spark, output_dir)

    def quarantine_source(source: str) -> DataFrame:
        raw_df = dataset.delivered(source)
        path = subpath(output_path, "quarantine", source)
        overwrite_output(raw_df.filter(any_malformed(raw_df)), path, "parquet")
        violation_exprs = [
            {
                "source": literal(source),
                "column_name": literal(name),
                "raw_value": f"IF({is_malformed}, {quoted(name)}, NULL)",
                "expected_type": literal(suffix_type(raw_df.schema[name])),
            }
            for name, is_malformed in malformed_conditions(raw_df).items()
        ]
        return stack(
            spark.read.schema(raw_df.schema).parquet(path),
            violation_exprs,
            keep=[KEY_COL],
        ).filter("raw_value IS NOT NULL")

    sources_to_validate = [
        source
        for source in SOURCE_TABLES
        if malformed_conditions(dataset.delivered(source))
    ]
    report_df = aggregate(
        union_all(
            [
                create_small_table(spark, [], _MALFORMED_VALUES_SCHEMA),
                *map_concurrently(spark, quarantine_source, sources_to_validate),
            ]
        ),
        ["source", "column_name", "raw_value", "expected_type"],
        {"row_count": "count(*)", "first_case_id": f"min({KEY_COL})"},
    )
    if strict and (
        malformed_columns := sorted(
            report_df.select("source", "column_name").distinct().collect()
        )
    ):
        raise MalformedValuesError(
            f"malformed values in {', '.join('.'.join(column) for column in malformed_columns)}"
        )
    return report_df


def audit_category_codes(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Report each category's code and row count. Unknown categories get a null code, or fail if ``strict``."""
    dataset = Dataset(spark, input_dir).open(_CATEGORICAL_COLUMNS.values())
    return union_all(
        project(
            aggregate(
                dataset.delivered(source, [name]), [name], {"row_count": "count(*)"}
            ).dropna(),
            {
                "column_name": literal(name),
                "raw_value": name,
                "code": encode_category(name, CATEGORIES[name], strict),
                "row_count": "row_count",
            },
        )
        for name, source in _CATEGORICAL_COLUMNS.items()
    )


def apply_custom_recodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recode product type, cardholder flag and loan term using Python functions chained as DataFrame transforms."""
    columns = [KEY_COL, "producttype_17L", "iscardholder_29L", "pmtnum_254L"]
    transforms = [
        lambda df: cast_columns(df, {"pmtnum_254L": "double"}),
        map_values(
            "producttype_17L", _PRODUCT_CODES.get, "double", into="product_code"
        ),
        map_values(
            "iscardholder_29L",
            lambda text: _FLAG_CODES.get(text.lower()),
            "double",
            into="cardholder_flag",
        ),
        map_values(
            "pmtnum_254L", lambda months: months / 12, "double", into="loan_years"
        ),
    ]
    recoded_df = pipe(
        Dataset(spark, input_dir).delivered("static_0", columns), transforms
    )
    return recoded_df.select(KEY_COL, "product_code", "cardholder_flag", "loan_years")
