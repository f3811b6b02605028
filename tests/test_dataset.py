import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskframe.columns import SchemaError
from riskframe.plans import assembly, assembly_sql, screening
from riskframe.session import map_concurrently
from riskframe.sources.dataset import BASE, LINE_BREAKS_CONF, SOURCE_TABLES, Dataset
from tests.comparing import assert_same_table, physical_plan, rows_of, run_sql
from tests.made_up import lender_tables, write_csv, write_parquet


@pytest.fixture(scope="module")
def csv_delivery(tmp_path_factory):
    """Write the synthetic lender dataset as prefixed CSV shards with mixed layouts and one table per tax registry."""
    csv_dir = tmp_path_factory.mktemp("delivery")
    tables = dict(lender_tables())
    tables["base"], tax_table = tables.pop("case_base"), tables.pop("tax_registry_1")
    for registry, amount_col in {
        "a": "amount_4527230A",
        "b": "amount_4917619A",
        "c": "pmtamount_36A",
    }.items():
        registry_table = tax_table.filter(pc.field("registry") == registry)
        tables[f"tax_registry_{registry}_1"] = registry_table.select(
            ["case_id", "num_group1", amount_col]
        )
    for name, table in tables.items():
        if "shard" not in table.column_names:
            write_csv(table, csv_dir / f"train_{name}.csv")
            continue
        for shard in table["shard"].unique().to_pylist():
            shard_table = table.filter(pc.field("shard") == shard).drop_columns("shard")
            shard_table = shard_table.select(
                shard_table.column_names[:: -1 if shard else 1]
            )
            path = (
                csv_dir / name / f"delivery_{shard}.csv"
                if name == "static_0"
                else csv_dir / f"{name}_{shard}.csv"
            )
            write_csv(shard_table, path, "\r\n" if shard == 3 else "\n")
    return str(csv_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (assembly.build_train_table, assembly_sql.TRAIN_TABLE),
        (assembly.build_test_table, assembly_sql.TEST_TABLE),
        (assembly.build_model_table, assembly_sql.MODEL_TABLE),
    ],
    ids=["train", "test", "model"],
)
def test_csv_shards_assemble_to_the_same_tables(
    spark, csv_delivery, odd_tables, job, sql
):
    assert_same_table(job(spark, csv_delivery), run_sql(odd_tables, sql))


@pytest.mark.parametrize(
    "job",
    [
        screening.screen_static_cb,
        screening.screen_applprev,
        screening.screen_tax_registries,
    ],
)
def test_csv_and_parquet_inputs_produce_the_same_rankings(
    spark, csv_delivery, odd_tables, job
):
    assert_same_table(
        *map_concurrently(
            spark, lambda input_dir: job(spark, input_dir), [csv_delivery, odd_tables]
        )
    )


def test_shard_numbers_are_parsed_from_file_names(spark, csv_delivery):
    dataset = Dataset(spark, csv_delivery)
    for source in ("static_0", "applprev_1"):
        assert rows_of(dataset.delivered(source, ["shard"]).distinct()) == [
            (0,),
            (1,),
            (3,),
        ]
        assert dataset.shard_numbers(source) == {0, 1, 3}


def test_parquet_shards_with_differing_types_are_widened(spark, tmp_path):
    accounts = lender_tables()["other_1"].slice(0, 1).select(["case_id", "num_group1"])
    shards = {
        "other_1_0": accounts.append_column("x_1A", [[3]]),
        "other_1_1": accounts.append_column("x_1A", [[0.5]]),
    }
    assert rows_of(
        Dataset(spark, write_parquet(shards, tmp_path)).delivered("other_1", ["x_1A"])
    ) == [(0.5,), (3.0,)]


@pytest.mark.parametrize(
    ("write", "extension"), [(write_csv, "csv"), (pq.write_table, "parquet")]
)
def test_shards_with_same_schema_are_read_in_one_scan(
    spark, tmp_path, write, extension
):
    for shard in range(30):
        write(
            lender_tables()["other_1"].slice(shard, 1),
            tmp_path / f"other_1_{shard}.{extension}",
        )
    shards_df = Dataset(spark, tmp_path).delivered("other_1", ["shard"])
    assert physical_plan(shards_df).count("FileScan") == 1
    assert rows_of(shards_df) == [(shard,) for shard in range(30)]


def test_csv_is_typed_by_suffix_and_preserves_strings(spark, tmp_path):
    write_csv(
        pa.table(
            {"case_id": [1], "region_1T": ["007"], "n_2L": [3], "flag_3L": [True]}
        ),
        tmp_path / "x_0.csv",
    )
    assert rows_of(Dataset(spark, tmp_path).typed("x_0")) == [(1, "007", 3.0, True)]


def test_base_table_without_target_column_is_unlabelled(spark, tmp_path):
    base_table = lender_tables()["case_base"].drop_columns(["target", "holdout"])
    dataset = Dataset(spark, write_parquet({"test_base": base_table}, tmp_path))
    assert dataset.unlabelled().count() == base_table.num_rows
    with pytest.raises(SchemaError, match="target"):
        dataset.labelled()


def test_missing_table_or_column_fails_before_writing_output(spark, tmp_path):
    tables = dict(lender_tables())
    tables["deposit_1"] = tables["deposit_1"].drop_columns("amount_416A")
    with pytest.raises(SchemaError, match="deposit_1 lacks the columns amount_416A"):
        assembly.build_model_table(
            spark, write_parquet(tables, tmp_path / "a"), tmp_path / "output"
        )
    del tables["deposit_1"]
    with pytest.raises(FileNotFoundError, match="deposit_1"):
        assembly.build_train_table(
            spark, write_parquet(tables, tmp_path / "b"), tmp_path / "output"
        )
    assert not (tmp_path / "output").exists()


def test_csv_converted_to_parquet_assembles_to_the_same_table(
    spark, csv_delivery, odd_tables
):
    converted_dir, original_dir = (
        Dataset(spark, input_dir).as_parquet([BASE, *SOURCE_TABLES])
        for input_dir in (csv_delivery, odd_tables)
    )
    assert original_dir == odd_tables and converted_dir != csv_delivery
    assert_same_table(
        assembly.build_train_table(spark, converted_dir),
        run_sql(odd_tables, assembly_sql.TRAIN_TABLE),
    )


def test_train_and_test_base_tables_are_combined_with_stable_holdout(spark, tmp_path):
    write_csv(
        pa.table({"case_id": range(2000), "target": [0, 1] * 1000}),
        tmp_path / "train_base.csv",
    )
    train_only_holdout = rows_of(
        Dataset(spark, tmp_path).cases("holdout").filter("holdout")
    )
    write_csv(pa.table({"case_id": range(2000, 2100)}), tmp_path / "test_base.csv")
    dataset = Dataset(spark, tmp_path)
    assert (dataset.labelled().count(), dataset.unlabelled().count()) == (2000, 100)
    assert (
        rows_of(dataset.cases("holdout").filter("holdout")) == train_only_holdout
        and 340 < len(train_only_holdout) < 460
    )


def test_streamed_csv_files_are_split_when_multiline_is_disabled(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    configure(LINE_BREAKS_CONF, "false")
    write_csv(pa.table({"case_id": range(20_000)}), tmp_path / "in" / "other_1.csv")
    stream_df = Dataset(spark, tmp_path / "in").stream("other_1", {"case_id": "bigint"})
    partition_ids = []
    writer = stream_df.selectExpr("spark_partition_id()").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: partition_ids.extend(batch_df.collect())
    )
    writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(partition_ids) == 20_000 and len(set(partition_ids)) > 1
