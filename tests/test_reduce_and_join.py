import pytest

from riskframe.functions.aggregates import count_where
from riskframe.operators.joins import (
    BLOCK,
    align_labels,
    attach_group_totals,
    exclude_keys,
    join_history,
    join_lookup,
    salt_skewed_keys,
    star_join,
)
from riskframe.operators.reduce import (
    select_first_per_key,
    select_primary_records,
    select_primary_with_totals,
    sum_by_key,
    build_sum_aggregates,
)
from riskframe.operators.tables import aggregate
from riskframe.session import create_small_table
from tests.comparing import assert_same_table, physical_plan, rows_of


@pytest.fixture
def history(spark):
    rows = [
        (1, 0, 10.0),
        (1, 0, 10.0),
        (1, 1, 5.0),
        (2, 0, None),
        (3, 4, 7.0),
        (3, 2, None),
        (9, 0, 1.0),
    ]
    return create_small_table(
        spark, rows, "case_id bigint, num_group1 bigint, x double"
    )


@pytest.fixture
def cases(spark):
    return spark.range(1, 5).toDF("case_id")


@pytest.fixture
def lopsided(spark, configure):
    """Build skewed data where a third of the rows are identical, with auto-broadcast and AQE coalescing disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 2000) AS case_id", "1D AS x"
    )


def get_max_partition_size(df):
    return (
        df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


def test_totals_are_zero_without_values_and_null_without_primary_record(history, cases):
    primary_df = select_primary_with_totals(
        history, {"x": "x"}, build_sum_aggregates(["x"])
    )
    assert rows_of(star_join(cases, [primary_df])) == [
        (1, 10.0, 25.0),
        (2, None, 0.0),
        (3, None, None),
        (4, None, None),
    ]
    assert rows_of(star_join(cases, [sum_by_key(history, ["x"])])) == [
        (1, 25.0),
        (2, 0.0),
        (3, 7.0),
        (4, None),
    ]


def test_primary_records_are_deduplicated(history):
    assert rows_of(select_primary_records(history)) == [(1, 10.0), (2, None), (9, 1.0)]


def test_first_row_per_key_preserves_nulls(history):
    first_df = select_first_per_key(history, ["num_group1"], summed=["x"])
    assert rows_of(first_df) == [
        (1, 0, 10.0, 25.0),
        (2, 0, None, 0.0),
        (3, 2, None, 7.0),
        (9, 0, 1.0, 1.0),
    ]


def test_count_where_without_matches_returns_zero_or_null_as_configured(history):
    counts_df = aggregate(
        history,
        ["case_id"],
        {"zero": count_where("x > 7"), "null": count_where("x > 7", False)},
    )
    assert rows_of(counts_df)[:2] == [(1, 2, 2), (2, 0, None)]


@pytest.mark.parametrize("heavy_rows", [0, 2, 1000])
def test_join_results_are_independent_of_skew_threshold(history, cases, heavy_rows):
    assert_same_table(
        join_history(cases, history, heavy_rows=heavy_rows),
        cases.join(history, "case_id", "left"),
    )
    with_totals_df = attach_group_totals(
        history, build_sum_aggregates(["x"]), heavy_rows=heavy_rows
    )
    assert_same_table(
        with_totals_df, history.join(sum_by_key(history, ["x"]), "case_id")
    )


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, lopsided):
    assert (
        get_max_partition_size(
            join_history(spark.range(2500).toDF("case_id"), lopsided)
        )
        < 4000
    )
    assert (
        get_max_partition_size(
            attach_group_totals(lopsided, build_sum_aggregates(["x"]))
        )
        < 4000
    )


def test_salting_splits_skewed_keys_and_replicates_lookup_rows(spark):
    df = spark.range(9000).selectExpr(
        "id AS case_id", "IF(id < 8000, 0, id % 10) AS kind"
    )
    salted_df, replicated_lookup_df = salt_skewed_keys(
        df, spark.range(12).toDF("kind"), ["kind"], block_rows=1000
    )
    assert (
        max(row["count"] for row in salted_df.groupBy("kind", BLOCK).count().collect())
        < 1100
    )
    assert replicated_lookup_df.count() == 9 + 11


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, lopsided, how):
    df = spark.range(3000).selectExpr(
        "id AS case_id", "IF(id < 2000, 0, id % 10) AS kind"
    )
    lookup_df = spark.range(16).selectExpr("id % 8 AS kind", "id AS detail")
    salted_df = join_lookup(
        df, lookup_df, ["kind"], how, broadcast_rows=15, block_rows=300
    )
    assert "SortMergeJoin" in physical_plan(salted_df)
    assert "SortMergeJoin" not in physical_plan(
        join_lookup(df, lookup_df, ["kind"], how, broadcast_rows=16)
    )
    assert_same_table(salted_df, df.join(lookup_df, "kind", how))


def test_exclude_keys_ignores_unmatched_keys(history, cases):
    assert rows_of(exclude_keys(cases, history)) == [(4,)]


def test_align_labels_joins_by_key_and_raises_on_missing_label(spark):
    labels_df = create_small_table(
        spark, [(2, 1), (1, 0), (3, None)], "case_id bigint, target bigint"
    )
    scores_df = create_small_table(
        spark, [(1, 0.1), (2, 0.9), (3, 0.5), (4, 0.5)], "case_id bigint, score double"
    )
    assert rows_of(align_labels(scores_df.filter("case_id < 3"), labels_df)) == [
        (1, 0.1, 0),
        (2, 0.9, 1),
    ]
    for case_id in (3, 4):
        with pytest.raises(Exception, match=f"no label for case_id {case_id}"):
            align_labels(scores_df.filter(f"case_id = {case_id}"), labels_df).collect()


@pytest.mark.parametrize("join", [align_labels, exclude_keys])
def test_keys_and_labels_are_not_broadcast_despite_small_size_estimate(spark, join):
    labels_df = spark.range(50).selectExpr("id AS case_id", "id % 2 AS target")
    assert "Broadcast" not in physical_plan(
        join(spark.range(20).toDF("case_id"), labels_df)
    )


def test_star_join_does_not_broadcast(spark, history):
    joined_df = star_join(
        spark.range(20).toDF("case_id"),
        [select_primary_records(history), sum_by_key(history, [], "records")],
    )
    assert len(joined_df.collect()) == 20 and "Broadcast" not in physical_plan(
        joined_df
    )
