"""Profile missing-value patterns and plan the training of one model per pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    FOLD_COL,
    HOLDOUT_COL,
    KEY_COL,
    LABEL_COL,
    MONTH,
    PATTERN_COL,
    WEEK_COL,
    get_feature_columns,
)
from riskframe.functions.missing import (
    PATTERN_BITS,
    null_pattern_mask,
    pattern_feature_names,
)
from riskframe.functions.text import quoted
from riskframe.learning.by_pattern import SEVEN_TO_ONE_SAMPLING, plan_samples
from riskframe.operators.patterns import CASE_PATTERN, TrainingPools, build_pools
from riskframe.operators.sampling import downsample, has_min_class_counts, assign_fold
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.plans.assembly import build_model_patterns
from riskframe.plans.features import (
    RAW_TYPE,
    MODEL_FEATURES,
    Feature,
    assemble_features,
    feature_names,
)
from riskframe.sources.dataset import BASE, Dataset

WIDE_SOURCES = (
    "static_0",
    "static_cb_0",
    "person_1",
    "applprev_1",
    "credit_bureau_a_1",
    "credit_bureau_b_1",
)
_SKETCH_BITS = 14


def build_holdout_pools(labelled: DataFrame) -> TrainingPools:
    """Build a training pool for each pattern in the holdout set."""
    return build_pools(
        labelled.filter(f"NOT {HOLDOUT_COL}"),
        labelled.filter(HOLDOUT_COL).select(PATTERN_COL),
    )


def case_null_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each case's missing-value pattern, which determines the model used to score it."""
    dataset = Dataset(spark, input_dir)
    cases = build_model_patterns(dataset, dataset.cases(WEEK_COL))
    return project(
        cases,
        {"present_features": f"bit_count({PATTERN_COL})"},
        keep=[KEY_COL, PATTERN_COL],
    )


def distinct_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count labelled and unlabelled cases per pattern to show how many models are needed and flag unseen patterns."""
    dataset = Dataset(spark, input_dir)
    return aggregate(
        build_model_patterns(dataset, dataset.cases(WEEK_COL, LABEL_COL)),
        [PATTERN_COL],
        {
            "features": f"array_join({pattern_feature_names(PATTERN_COL, feature_names(MODEL_FEATURES))}, ',')",
            "labelled_cases": f"count({LABEL_COL})",
            "positives": f"count_if({LABEL_COL} = 1)",
            "unlabelled_cases": f"count_if({LABEL_COL} IS NULL)",
            "first_case_id": f"min({KEY_COL})",
            "unseen": f"count({LABEL_COL}) = 0",
        },
    )


def pattern_pools(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the training cases available for each pattern in the holdout set."""
    return build_holdout_pools(_load_labelled_patterns(spark, input_dir)).rows.select(
        PATTERN_COL, KEY_COL, CASE_PATTERN, LABEL_COL
    )


def plan_pattern_training(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each holdout pattern's pool size, sample size and whether it is trainable, without fitting models."""
    labelled = _load_labelled_patterns(spark, input_dir)
    holdout_counts = aggregate(
        labelled.filter(HOLDOUT_COL), [PATTERN_COL], {"scored_cases": "count(*)"}
    )
    has_too_few_negatives = (
        f"trainable AND pool_negatives < {SEVEN_TO_ONE_SAMPLING.ratio} * pool_positives"
    )
    return derive_columns(
        holdout_counts.join(plan_samples(build_holdout_pools(labelled)), PATTERN_COL),
        {"short_of_negatives": has_too_few_negatives},
    )


def pattern_training_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample all holdout patterns' pools to a 7:1 negative-to-positive ratio and split each into four folds."""
    pools = build_holdout_pools(_load_labelled_patterns(spark, input_dir))
    (row_count,) = aggregate(
        pools.sizes, [], {"rows": "coalesce(sum(pool_positives + pool_negatives), 0)"}
    ).first()
    samples = downsample(pools.rows, pools.keys, rows=row_count).filter(
        has_min_class_counts()
    )
    return project(
        samples,
        {FOLD_COL: assign_fold()},
        keep=[PATTERN_COL, LABEL_COL, "draw", KEY_COL],
    )


def wide_null_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patterns over all value columns of six sources to estimate how many models a wider feature set needs.

    Each pattern is encoded as a bit string with one digit per column, sorted by column name.
    """
    return Dataset(spark, input_dir).summarise(
        [BASE, *WIDE_SOURCES], _summarise_wide_patterns
    )


def _summarise_wide_patterns(dataset: Dataset) -> DataFrame:
    cases, masks = _build_wide_masks(dataset)
    bit_exprs = {
        name: f"getbit({mask.name}, {bit_index})"
        for mask in masks
        for bit_index, name in enumerate(mask.inputs)
    }
    agg_exprs = {
        PATTERN_COL: f"concat({', '.join(f'string({bit_exprs[name]})' for name in sorted(bit_exprs))})",
        "present_columns": " + ".join(f"bit_count({mask.name})" for mask in masks),
        "cases": "count(*)",
        "first_case_id": f"min({KEY_COL})",
    }
    return aggregate(cases, [mask.name for mask in masks], agg_exprs).select(*agg_exprs)


def approx_pattern_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of wide patterns with HyperLogLog, typically within 1 percent.

    Only one small sketch per month and task is shuffled, and the running union is over one row per calendar month.
    """
    return Dataset(spark, input_dir).summarise(
        [BASE, *WIDE_SOURCES], _estimate_pattern_growth
    )


def _estimate_pattern_growth(dataset: Dataset) -> DataFrame:
    cases, masks = _build_wide_masks(dataset, MONTH)
    sketch_expr = f"hll_sketch_agg(xxhash64({', '.join(mask.name for mask in masks)}), {_SKETCH_BITS})"
    estimate_exprs = {
        "patterns": "hll_sketch_estimate(sketch)",
        "patterns_so_far": f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY {MONTH}))",
    }
    return project(
        aggregate(cases, [MONTH], {"cases": "count(*)", "sketch": sketch_expr}),
        estimate_exprs,
        [MONTH, "cases"],
    )


def _load_labelled_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    sources = [BASE, *(feature.source for feature in MODEL_FEATURES)]
    return Dataset(spark, input_dir).summarise(
        sources,
        lambda dataset: build_model_patterns(
            dataset, dataset.labelled(WEEK_COL, HOLDOUT_COL)
        ),
    )


def _build_wide_masks(
    dataset: Dataset, *columns: str
) -> tuple[DataFrame, list[Feature]]:
    """Build bitmasks of the non-missing raw columns for every case. Only the masks are shuffled, not the values."""
    masks = []
    for source in WIDE_SOURCES:
        source_df = dataset.open(WIDE_SOURCES).delivered(source)
        feature_cols = get_feature_columns(source_df)
        for start in range(0, len(feature_cols), PATTERN_BITS):
            mask_cols = tuple(feature_cols[start : start + PATTERN_BITS])
            mask_expr = null_pattern_mask([quoted(name) for name in mask_cols])
            masks.append(
                Feature(
                    f"mask_{len(masks)}",
                    source,
                    mask_cols,
                    mask_expr,
                    input_type=RAW_TYPE,
                )
            )
    cases = assemble_features(dataset, dataset.cases(*columns), masks)
    return cases.fillna(0, [mask.name for mask in masks]), masks
