"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, table.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            rtol = 1e-9 if field.type == pa.float64() else 2e-7
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def pairwise_auc(scores, labels) -> float | None:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def read_csv_lines(output_dir: Path) -> list[str]:
    """Return the CSV header followed by the data lines of all part files, in file name order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]
    return [parts[0][0], *(line for lines in parts for line in lines[1:])]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, for checking that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
