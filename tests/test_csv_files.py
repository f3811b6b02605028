import gzip
from datetime import date

import pyarrow as pa
import pytest

from riskframe.columns import SchemaError
from riskframe.session import create_small_table
from riskframe.sources.csv_files import (
    read_features,
    read_shards,
    read_table,
    write_scores,
    write_table,
)
from tests.comparing import read_csv_lines, rows_of
from tests.made_up import EDGE_CASE_STRINGS, write_csv


def test_round_trip_preserves_edge_case_strings_and_values_after_leading_nulls(
    spark, tmp_path
):
    rows = [(key, None, None, None, None) for key in range(200)]
    rows += [
        (200 + key, text, key / 3, key % 2 == 0, None)
        for key, text in enumerate([*EDGE_CASE_STRINGS, "\r", '"', " "])
    ]
    df = create_small_table(
        spark, rows, "id bigint, text string, amount double, flag boolean, never double"
    )
    path = str(tmp_path / "table")
    assert rows_of(write_table(df, path, order_by=["id"])) == rows
    inferred_df = read_table(
        spark, path, declared={"text": "string"}, if_empty={"never": "double"}
    )
    assert (inferred_df.dtypes, rows_of(inferred_df)) == (df.dtypes, rows)


def test_nan_and_empty_strings_are_written_as_empty_fields(spark, tmp_path):
    write_table(
        create_small_table(
            spark, [(1, float("nan"), "")], "id int, x double, text string"
        ),
        tmp_path / "table",
    )
    assert read_csv_lines(tmp_path / "table") == ["id,x,text", "1,,"]


def test_write_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(100).repartition(4), tmp_path / "output")
    assert rows_of(write_table(spark.range(1), tmp_path / "output")) == [(0,)]
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "project" / ".git").mkdir(parents=True)
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "project"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scores_are_sorted_by_case_id_across_part_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_scores(
        spark.range(500).selectExpr(
            "id * 7 % 500 AS case_id", "0.5D AS score", "1 AS extra"
        ),
        tmp_path / "s",
    )
    assert len(list((tmp_path / "s").glob("part-*"))) > 1
    assert read_csv_lines(tmp_path / "s") == [
        "case_id,score",
        *(f"{case_id},0.5" for case_id in range(500)),
    ]


def test_shards_are_matched_by_header_and_typed_by_suffix(spark, tmp_path):
    table = pa.table(
        {
            "case_id": [1, 2],
            "paid_1A": ["3", "x"],
            "on_2D": ["2021-01-04", ""],
            "n_3L": [1, 2.5],
        }
    )
    first_path = write_csv(table.slice(0, 1), tmp_path / "paid_1_0.csv")
    second_path = write_csv(
        table.slice(1).select(table.column_names[::-1]),
        tmp_path / "paid_1_4.csv",
        line_end="\r\n",
    )
    assert rows_of(read_shards(spark, [first_path, second_path], numbered=True)) == [
        (1, 3.0, date(2021, 1, 4), 1.0, 0),
        (2, None, None, 2.5, 4),
    ]


def test_multiline_values_are_preserved_with_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress('\N{BYTE ORDER MARK}id,note\r\n1,"a\r\nb"\r\n2,c\r\n'.encode())
    )
    assert rows_of(read_table(spark, str(tmp_path / "a.csv.gz"))) == [
        (1, "a\r\nb"),
        (2, "c"),
    ]


def test_mismatched_shard_columns_raise_schema_error(spark, tmp_path):
    shards = [
        write_csv(pa.table({"case_id": [1], name: [2]}), tmp_path / f"{name}.csv")
        for name in ("x", "y")
    ]
    with pytest.raises(SchemaError, match="x, y"):
        read_shards(spark, shards)


def test_part_files_with_swapped_columns_fail_instead_of_swapping_values(
    spark, tmp_path
):
    write_csv(pa.table({"x": [1], "y": [2]}), tmp_path / "part-0.csv")
    write_csv(pa.table({"y": [2], "x": [1]}), tmp_path / "part-1.csv")
    with pytest.raises(Exception, match="part-1.csv"):
        read_shards(spark, [str(tmp_path)]).collect()


def test_read_features_rejects_duplicate_case_ids(spark, tmp_path):
    table = pa.table({"case_id": [1, 2, 2], "target": [0, 1, 1], "x": [None, 1.5, 1.5]})
    unique_df = read_features(
        spark, write_csv(table.slice(0, 2), tmp_path / "unique.csv")
    )
    assert rows_of(unique_df) == [(1, 0, None), (2, 1, 1.5)]
    with pytest.raises(ValueError, match="has 2 with case_id 2"):
        read_features(spark, write_csv(table, tmp_path / "repeated.csv"))


@pytest.mark.parametrize(
    ("last_note", "is_split"), [('a "quoted", plain note', True), ("two\nlines", False)]
)
def test_large_file_is_split_into_partitions_unless_it_has_multiline_values(
    spark, configure, tmp_path, last_note, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    notes = ["note"] * 9999 + [last_note]
    df = read_shards(
        spark,
        [
            write_csv(
                pa.table({"case_id": range(10_000), "note_1M": notes}),
                tmp_path / "a.csv",
            )
        ],
    )
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == is_split
    assert rows_of(df) == list(enumerate(notes))
