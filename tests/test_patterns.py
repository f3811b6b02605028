import numpy as np
import pytest

from riskframe.learning.by_pattern import (
    draw_samples,
    plan_samples,
    build_training_pools,
)
from riskframe.operators.patterns import (
    build_pools,
    join_contained_patterns,
    assign_model_pattern,
    with_patterns,
)
from riskframe.plans import patterns, patterns_sql
from riskframe.session import create_small_table
from tests.comparing import to_pandas, physical_plan, rows_of, run_sql


def make_pattern_cases_df(spark, *groups):
    """Expand (pattern, target, count) tuples into cases with sequential IDs starting at 0."""
    pattern_targets = [
        (pattern, target) for pattern, target, count in groups for _ in range(count)
    ]
    rows = [(case_id, *pair) for case_id, pair in enumerate(pattern_targets)]
    return create_small_table(
        spark, rows, "case_id bigint, pattern bigint, target bigint"
    )


def make_masks_df(spark, masks, col_name="pattern"):
    return create_small_table(spark, [(mask,) for mask in masks], f"{col_name} bigint")


def test_pattern_treats_nan_as_missing_and_zero_as_present(spark):
    df = create_small_table(
        spark,
        [(1, 0.0, float("nan"), 2)],
        "case_id bigint, a double, b double, c bigint",
    )
    assert rows_of(with_patterns(df, ["a", "b", "c"])) == [(1, 0b101, [0.0, None, 2.0])]


def test_containment_join_matches_brute_force_and_avoids_nested_loop(spark):
    rng = np.random.default_rng(2)
    dense, sparse = (
        {
            sum(1 << bit for bit in range(63) if rng.random() < density)
            for _ in range(200)
        }
        | {0, 2**63 - 1}
        for density in (0.85, 0.15)
    )
    pairs_df = join_contained_patterns(
        make_masks_df(spark, dense, "case_pattern"), make_masks_df(spark, sparse)
    )
    assert rows_of(pairs_df) == sorted(
        (mask, subset) for mask in dense for subset in sparse if mask & subset == subset
    )
    assert "NestedLoop" not in physical_plan(
        pairs_df
    ) and "Cartesian" not in physical_plan(pairs_df)


def test_wide_string_patterns_are_matched_and_routed(spark):
    rng = np.random.default_rng(3)
    dense, sparse = (
        {"".join(rng.choice(["1", "0"], 150, p=[p, 1 - p])) for _ in range(99)}
        for p in (0.9, 0.1)
    )
    cases_df, patterns_df = (
        create_small_table(spark, enumerate(masks), "case_id bigint, pattern string")
        for masks in (dense, sparse)
    )
    subsets = {
        mask: [subset for subset in sparse if all(map(str.__ge__, mask, subset))]
        for mask in dense
    }
    pairs_df = join_contained_patterns(
        cases_df.selectExpr("pattern AS case_pattern"), patterns_df.select("pattern")
    )
    assert rows_of(pairs_df) == sorted(
        (mask, subset) for mask in dense for subset in subsets[mask]
    )
    expected = [
        (
            mask,
            min(subsets[mask], key=lambda bits: (-bits.count("1"), bits), default=None),
        )
        for mask in sorted(dense)
    ]
    assert (
        rows_of(
            assign_model_pattern(cases_df, patterns_df).select(
                "pattern", "model_pattern"
            )
        )
        == expected
    )


def test_pools_overlap_and_empty_pools_report_zero_size(spark):
    train_df = make_pattern_cases_df(spark, (0b01, 0, 1), (0b11, 1, 1), (0b10, 0, 1))
    pools = build_pools(train_df, make_masks_df(spark, [0b01, 0b01, 0b11, 0b100]))
    assert rows_of(pools.rows.select("pattern", "case_id")) == [
        (0b01, 0),
        (0b01, 1),
        (0b11, 1),
    ]
    assert rows_of(pools.sizes) == [(0b01, 1, 1), (0b11, 1, 0), (0b100, 0, 0)]


def test_trainable_pool_requires_one_feature_and_four_rows_per_class(spark):
    train_df = make_pattern_cases_df(
        spark, (0b11, 1, 3), (0b01, 1, 1), (0b11, 0, 100), (0b100, 1, 9), (0b100, 0, 5)
    )
    pools = build_pools(train_df, make_masks_df(spark, [0, 0b01, 0b11, 0b100]))
    plan_df = plan_samples(pools).select("pattern", "trainable", "sample_negatives")
    assert rows_of(plan_df) == [
        (0, False, 0),
        (0b01, True, 28),
        (0b11, False, 0),
        (0b100, True, 5),
    ]
    samples = draw_samples(pools)
    assert (
        rows_of(samples.rows.groupBy("pattern").count())
        == rows_of(samples.sizes)
        == [(0b01, 32), (0b100, 14)]
    )


def test_holdout_rule_controls_which_scored_cases_are_excluded_from_training(spark):
    labelled_df = make_pattern_cases_df(spark, (0b01, 0, 2), (0b11, 1, 3))
    scoring_df = labelled_df.where("case_id IN (1, 2, 3)")
    members = {
        rule: rows_of(
            build_training_pools(labelled_df, scoring_df, rule).rows[
                "pattern", "case_id"
            ]
        )
        for rule in ("all", "first")
    }
    assert members["all"] == [(0b01, 0), (0b01, 4), (0b11, 4)]
    assert members["first"] == [
        (0b01, 0),
        (0b01, 2),
        (0b01, 3),
        (0b01, 4),
        (0b11, 3),
        (0b11, 4),
    ]
    with pytest.raises(ValueError, match="none is left"):
        build_training_pools(labelled_df, labelled_df, "all")


def test_case_is_routed_to_contained_pattern_with_most_features(spark):
    cases_df = make_pattern_cases_df(
        spark, (0b0111, 0, 1), (0b1111, 0, 1), (0b0001, 0, 1), (0b1000, 0, 1)
    )
    routed_df = assign_model_pattern(
        cases_df, make_masks_df(spark, [0b0001, 0b0101, 0b0011, 0b1111])
    )
    assert rows_of(routed_df.select("case_id", "model_pattern")) == [
        (0, 0b0011),
        (1, 0b1111),
        (2, 0b0001),
        (3, None),
    ]


def test_samples_are_drawn_from_pools_with_planned_sizes(spark, odd_tables):
    samples = to_pandas(patterns.pattern_training_samples(spark, odd_tables))
    members = to_pandas(run_sql(odd_tables, patterns_sql.POOL_MEMBERS))
    plan = (
        to_pandas(run_sql(odd_tables, patterns_sql.TRAINING_PLAN))
        .query("trainable")
        .set_index("pattern")
    )
    assert len(samples.drop_duplicates(["pattern", "case_id"]).merge(members)) == len(
        samples
    )
    assert (
        set(samples.pattern) == set(plan.index)
        and (samples.fold == (samples.draw - 1) % 4).all()
    )
    for (pattern, target), group in samples.groupby(["pattern", "target"]):
        planned_size = plan.loc[
            pattern, "pool_positives" if target else "sample_negatives"
        ]
        assert sorted(group.draw) == list(range(1, planned_size + 1))


def test_approx_pattern_growth_is_close_to_exact_counts(spark, odd_tables):
    cases = to_pandas(
        run_sql(
            odd_tables,
            f"FROM ({patterns_sql.WIDE_CASE_PATTERNS}) JOIN case_base USING (case_id)",
        )
    )
    monthly_counts = patterns.approx_pattern_growth(spark, odd_tables).collect()
    assert {
        row.MONTH: row.cases for row in monthly_counts
    } == cases.MONTH.value_counts().to_dict()
    for row in monthly_counts:
        assert row.patterns == pytest.approx(
            cases[cases.MONTH == row.MONTH].pattern.nunique(), rel=0.02
        )
        assert row.patterns_so_far == pytest.approx(
            cases[cases.MONTH <= row.MONTH].pattern.nunique(), rel=0.02
        )


def test_wide_patterns_are_matched_by_bitmask_across_all_bits(spark):
    bits = (
        np.random.default_rng(5).random((60, 130)) < np.repeat([0.02, 0.9], 30)[:, None]
    )
    bits = np.vstack(
        [bits, np.eye(130, dtype=bool)[[0, 62, 63, 125, 126, 129]], np.ones(130, bool)]
    )
    masks = {"".join(map(str, row.astype(int))): row for row in bits}
    patterns_df = create_small_table(
        spark, [(pattern,) for pattern in masks], "pattern string"
    ).repartition(2)
    pairs_df = join_contained_patterns(patterns_df.toDF("case_pattern"), patterns_df)
    expected = [
        (pattern, subset)
        for pattern in masks
        for subset in masks
        if (masks[pattern] >= masks[subset]).all()
    ]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)
    assert "forall" not in physical_plan(pairs_df)
