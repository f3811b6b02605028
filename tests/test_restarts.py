"""Test that incremental jobs resume from stored output without reprocessing or duplicating data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from riskframe.plans import assembly_sql, incremental
from riskframe.plans.screening import SCREENINGS
from riskframe.storage import materialize
from tests.comparing import assert_same_table, get_file_mtimes, physical_plan, run_sql
from tests.made_up import lender_tables, write_parquet


def simulate_io_failure(*_, **__):
    raise OSError("power cut")


def test_upsert_scans_only_affected_key_ranges(spark, configure, odd_tables, tmp_path):
    configure("spark.sql.maxMetadataStringLength", "2000")
    incremental.upsert_late_shards(spark, odd_tables, tmp_path)
    table = incremental.case_features(spark, tmp_path)
    updates_df = materialize(
        table.read().filter("case_id = 7 OR case_id BETWEEN 1900 AND 1990")
    )
    plan = physical_plan(incremental.merge_with_stored(table, updates_df))
    (scan,) = (line for line in plan.splitlines() if "case_features" in line)
    for min_key, max_key in [(7, 7), (1900, 1990)]:
        assert (
            f"And(GreaterThanOrEqual(case_id,{min_key}),LessThanOrEqual(case_id,{max_key}))"
            in scan
        )


def test_rebuilding_months_leaves_other_partitions_unchanged(
    spark, odd_tables, tmp_path
):
    table_path = tmp_path / "out" / "model_by_month"
    incremental.load_months(spark, odd_tables, tmp_path / "out", range(202101, 202106))
    original_mtimes = get_file_mtimes(table_path / "MONTH=202101") | get_file_mtimes(
        table_path / "MONTH=202104"
    )

    corrections = {202102: {"target": 1}, 202103: {"target": None}}
    base_rows = [
        row | corrections.get(row["MONTH"], {})
        for row in lender_tables()["case_base"].to_pylist()
    ]
    corrected_dir = write_parquet(
        lender_tables() | {"case_base": pa.Table.from_pylist(base_rows)},
        tmp_path / "in",
    )
    result_df = incremental.load_months(
        spark, corrected_dir, tmp_path / "out", list(corrections)
    )
    assert_same_table(
        result_df.drop("MONTH"), run_sql(corrected_dir, assembly_sql.MODEL_TABLE)
    )
    assert original_mtimes.items() <= get_file_mtimes(table_path).items()
