import re

import pyarrow.parquet as pq
import pytest

from riskframe.operators.joins import with_key_range_filter
from riskframe.plans import assembly, audits, cleaning
from riskframe.plans.features import MODEL_FEATURES, assemble_features
from riskframe.sources.dataset import Dataset
from tests.comparing import read_csv_lines, physical_plan, rows_of
from tests.made_up import lender_tables


def parse_case_ids(lines):
    return [int(line.partition(",")[0]) for line in lines[1:]]


def test_training_segments_overwrite_separate_outputs_sorted_by_case_id(
    spark, sample_tables, odd_tables, tmp_path
):
    assembly.build_train_table(spark, sample_tables, tmp_path)
    train_df = assembly.build_train_table(spark, odd_tables, tmp_path)
    segment_lines = [
        read_csv_lines(tmp_path / name) for name in ("train_base", "train_special")
    ]
    assert all(lines[0].split(",") == train_df.columns[:-1] for lines in segment_lines)
    assert all(
        parse_case_ids(lines) == sorted(parse_case_ids(lines))
        for lines in segment_lines
    )
    labelled_ids = lender_tables()["case_base"].drop_null()["case_id"].to_pylist()
    assert (
        sorted(parse_case_ids(segment_lines[0]) + parse_case_ids(segment_lines[1]))
        == labelled_ids
    )


def test_features_and_labels_are_written_for_the_same_cases(
    spark, odd_tables, tmp_path
):
    assembly.split_features_and_labels(spark, odd_tables, tmp_path)
    model, features, labels = (
        read_csv_lines(tmp_path / name) for name in ("model", "features", "labels")
    )
    assert labels[0] == "case_id,target" and features[0] == model[0].replace(
        ",target", ""
    )
    assert (
        parse_case_ids(model)
        == sorted(parse_case_ids(features))
        == sorted(parse_case_ids(labels))
    )


def test_without_broadcasts_each_table_is_scanned_and_shuffled_once(
    spark, configure, sample_tables
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataset = Dataset(spark, sample_tables)
    plan = physical_plan(
        assemble_features(dataset, dataset.labelled("WEEK_NUM"), MODEL_FEATURES)
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 11
    assert plan.count("EqualTo(num_group1,0)") == 6
    assert not re.search(r"Python|SortAggregate|Window|_\d+[DM]\b", plan)


def test_incremental_key_range_filter_is_pushed_down_to_every_scan(
    spark, configure, sample_tables
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    dataset = Dataset(spark, sample_tables)
    plan = physical_plan(
        assemble_features(
            dataset,
            with_key_range_filter(dataset.unlabelled("WEEK_NUM")),
            MODEL_FEATURES,
        )
    )
    assert (
        sum("GreaterThanOrEqual(case_id" in line for line in plan.splitlines())
        == plan.count("FileScan")
        == 11
    )


def test_quarantined_rows_are_stored_unaltered(spark, odd_tables, tmp_path):
    with pytest.raises(
        cleaning.MalformedValuesError, match="debitcard_1.last30dayturnover_651A"
    ):
        cleaning.quarantine_malformed_values(spark, odd_tables, tmp_path, strict=True)
    quarantined_rows = pq.read_table(tmp_path / "quarantine" / "person_1").to_pylist()
    valid_dates = (None, "2021-03-04", "0001-01-01", "9999-12-31")
    expected = [
        row
        for row in lender_tables()["person_1"].to_pylist()
        if row["birth_33D"] not in valid_dates
    ]
    assert sorted(map(repr, quarantined_rows)) == sorted(map(repr, expected))


def test_strict_category_audit_fails_on_unknown_value(spark, odd_tables):
    with pytest.raises(Exception, match="unknown category"):
        cleaning.audit_category_codes(spark, odd_tables, strict=True).collect()


def test_empty_sources_are_still_reported(spark, empty_tables):
    assert [
        row[1:] for row in rows_of(audits.audit_source_keys(spark, empty_tables))
    ] == [(0,) * 7] * 11
    assert [
        row[1:] for row in rows_of(audits.source_coverage(spark, empty_tables))
    ] == [(0, 0, None, None, None)] * 13
    profile = audits.null_profile(spark, empty_tables).collect()
    assert len(profile) == 83 and all(
        row.null_share is None and row.kept == row.is_numeric for row in profile
    )
    assert {
        row.resolved_type
        for row in cleaning.infer_loose_types(spark, empty_tables).collect()
    } == {"unchanged"}
