"""Feature screening: find the columns in each source that predict default better than the week of the year.

Each source is aggregated to one row per labelled case. Columns missing in more than a third of those cases are dropped,
followed by cases that still have missing values. A random forest is fitted on the result, and each feature's importance
is divided by that of the week-of-year baseline. This ratio makes rankings comparable across sources.

Each screening writes its complete cases to ``screening/<name>/table`` and its ranking to ``screening/<name>/ranking``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import KEY_COL, LABEL_COL, STRUCTURAL_COLUMN_TYPES, WEEK_COL
from riskframe.functions.aggregates import class_counts
from riskframe.learning.forest import Forest
from riskframe.operators.joins import disable_broadcast
from riskframe.operators.profile import (
    complete_cases,
    drop_sparse_columns,
    select_numeric,
)
from riskframe.operators.tables import aggregate, melt
from riskframe.plans.assembly import SEGMENTS, split_segments
from riskframe.plans.features import (
    APPLICANT_FEATURES,
    CARD_TOTALS,
    CURRENT_DEBT,
    DEPOSIT,
    MODEL_FEATURES,
    PAYMENT_TOTALS,
    TAX_AMOUNTS,
    Feature,
    assemble_features,
    categorical_feature,
    passthrough_features,
    aggregate_source,
    with_week_of_year,
)
from riskframe.session import map_concurrently, run_concurrently, create_small_table
from riskframe.sources.csv_files import write_table
from riskframe.sources.dataset import BASE, TAX_REGISTRIES, Dataset
from riskframe.storage import materialize, resolve_output_folder, scratch_scope, subpath

FOREST = Forest()


@dataclass(frozen=True)
class ScreeningConfig:
    """Candidate features for one ranking, in order: ``leading``, all numeric columns if ``all_numeric``, ``trailing``.

    Missing values are counted over the cases present in the source, or over all labelled cases if ``all_cases`` is set.
    ``segment`` filters the cases to those with or without an interest rate.
    """

    source: str
    leading: tuple[Feature, ...] = ()
    all_numeric: bool = False
    trailing: tuple[Feature, ...] = ()
    all_cases: bool = False
    segment: str | None = None

    def candidates(self, dataset: Dataset) -> list[Feature]:
        numeric_cols = (
            select_numeric(dataset.table(self.source)).columns
            if self.all_numeric
            else []
        )
        feature_cols = [
            name for name in numeric_cols if name not in STRUCTURAL_COLUMN_TYPES
        ]
        return [
            *self.leading,
            *passthrough_features(self.source, *feature_cols, input_type="double"),
            *self.trailing,
        ]

    def population(self, dataset: Dataset, cases: DataFrame) -> DataFrame:
        """Return the labelled cases to screen, across both segments, with week of year and all candidate features."""
        source_df = disable_broadcast(
            aggregate_source(dataset, self.source, self.candidates(dataset))
        )
        return with_week_of_year(cases).join(
            source_df, KEY_COL, "left" if self.all_cases else "inner"
        )


def _application_screening(segment: str | None = None) -> ScreeningConfig:
    return ScreeningConfig(
        "static_0",
        all_numeric=True,
        trailing=(CURRENT_DEBT,),
        all_cases=True,
        segment=segment,
    )


SCREENINGS = {
    "static_joined": _application_screening(),
    **{
        f"static_segments_{segment}": _application_screening(segment)
        for segment in SEGMENTS
    },
    "static_cb": ScreeningConfig("static_cb_0", all_numeric=True),
    "person": ScreeningConfig("person_1", APPLICANT_FEATURES),
    "applprev": ScreeningConfig(
        "applprev_1",
        (categorical_feature("applprev_1", "status_219L"),),
        all_numeric=True,
    ),
    "bureau_a": ScreeningConfig("credit_bureau_a_1", all_numeric=True),
    "bureau_b": ScreeningConfig("credit_bureau_b_1", all_numeric=True),
    "bureau_payments": ScreeningConfig("credit_bureau_b_2", PAYMENT_TOTALS),
    **{
        f"tax_registries_{registry}": ScreeningConfig(
            source, tuple(passthrough_features(source, TAX_AMOUNTS[registry]))
        )
        for source, registry in TAX_REGISTRIES.items()
    },
    "debitcard": ScreeningConfig("debitcard_1", CARD_TOTALS),
    "deposit": ScreeningConfig("deposit_1", (DEPOSIT,)),
    "other": ScreeningConfig("other_1", all_numeric=True),
}


class RankedFeature(NamedTuple):
    """One row of a feature importance ranking."""

    feature: str
    importance: float
    ratio: float | None
    feature_rank: int
    fit_rows: int
    fit_positives: int


_RANKING_SCHEMA = "feature string, importance double, ratio double, feature_rank int, fit_rows bigint, fit_positives bigint"
_MERGED_RANKING_SCHEMA = "ranking string, feature string, ratio double, fit_rows bigint, beats_baseline boolean, overall_rank int"


def build_screening_table(population_df: DataFrame) -> DataFrame:
    """Drop sparse columns from a materialized population, then drop cases with missing values."""
    return complete_cases(
        drop_sparse_columns(population_df, _feature_columns(population_df))
    )


def rank_features(
    df: DataFrame, forest: Forest = FOREST, baseline_col: str = WEEK_COL
) -> list[RankedFeature]:
    """Rank a screening table's columns by importance, excluding the key and label. Ties keep column order."""
    feature_cols = _feature_columns(df)
    positives, negatives = aggregate(df, [], class_counts()).first()
    row_count = positives + negatives
    importances = (
        forest.importance(df, feature_cols, row_count)
        if positives and negatives
        else [0.0] * len(feature_cols)
    )
    importance = dict(zip(feature_cols, importances))
    baseline = importance.get(baseline_col)
    return [
        RankedFeature(
            name,
            importance[name],
            importance[name] / baseline if baseline else None,
            rank,
            row_count,
            positives,
        )
        for rank, name in enumerate(
            sorted(feature_cols, key=importance.get, reverse=True), 1
        )
    ]


@scratch_scope()
def run_screenings(
    dataset: Dataset,
    cases: DataFrame,
    screenings: Mapping[str, ScreeningConfig],
    output_dir: str,
    forest: Forest = FOREST,
) -> dict[str, list[RankedFeature]]:
    """Run screenings concurrently on labelled cases with a week column. An empty segment yields an empty ranking."""
    dataset.open([BASE, *(config.source for config in screenings.values())])
    map_concurrently(
        dataset.spark,
        dataset.table,
        {config.source for config in screenings.values() if config.all_numeric},
    )
    unsegmented_configs = list(
        {replace(config, segment=None) for config in screenings.values()}
    )
    population_dfs = map_concurrently(
        dataset.spark,
        lambda config: materialize(config.population(dataset, cases)),
        unsegmented_configs,
    )

    def run_screening(name: str) -> list[RankedFeature]:
        population_df = population_dfs[
            unsegmented_configs.index(replace(screenings[name], segment=None))
        ]
        segment = screenings[name].segment
        population_df = (
            split_segments(population_df)[segment] if segment else population_df
        )
        screening_df = build_screening_table(population_df)
        ranking, _ = run_concurrently(
            dataset.spark,
            lambda: rank_features(screening_df, forest),
            lambda: write_table(
                screening_df, subpath(output_dir, "screening", name, "table")
            ),
        )
        if segment and not ranking[0].fit_rows and population_df.isEmpty():
            ranking = []
        ranking_df = create_small_table(
            dataset.spark, ranking, _RANKING_SCHEMA
        ).coalesce(1)
        write_table(
            ranking_df,
            subpath(output_dir, "screening", name, "ranking"),
            order_by=["feature_rank"],
        )
        return ranking

    return dict(
        zip(screenings, map_concurrently(dataset.spark, run_screening, screenings))
    )


def merge_rankings(
    spark: SparkSession, rankings: Mapping[str, Sequence[RankedFeature]]
) -> DataFrame:
    """Combine rankings in descending order of importance ratio, excluding the baseline feature."""
    entries = [
        (name, row)
        for name, ranking in rankings.items()
        for row in ranking
        if row.feature != WEEK_COL
    ]
    entries.sort(
        key=lambda entry: (
            entry[1].ratio is None,
            -(entry[1].ratio or 0),
            entry[0],
            entry[1].feature,
        )
    )
    merged_rows = [
        (name, row.feature, row.ratio, row.fit_rows, (row.ratio or 0) > 1, rank)
        for rank, (name, row) in enumerate(entries, 1)
    ]
    return create_small_table(spark, merged_rows, _MERGED_RANKING_SCHEMA)


def _feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (KEY_COL, LABEL_COL)]


def _run_named_screenings(
    spark: SparkSession, input_dir: str, output_dir: str | None, names: Sequence[str]
) -> dict[str, list[RankedFeature]]:
    dataset = Dataset(spark, input_dir)
    configs = {name: SCREENINGS[name] for name in names}
    return run_screenings(
        dataset,
        dataset.labelled(WEEK_COL),
        configs,
        resolve_output_folder(spark, output_dir),
    )


def _screen(
    spark: SparkSession, input_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    return create_small_table(
        spark,
        _run_named_screenings(spark, input_dir, output_dir, [name])[name],
        _RANKING_SCHEMA,
    )


def _screen_parts(
    spark: SparkSession, input_dir: str, output_dir: str | None, prefix: str, part: str
) -> DataFrame:
    rankings = _run_named_screenings(
        spark,
        input_dir,
        output_dir,
        [name for name in SCREENINGS if name.startswith(prefix)],
    )
    rows = [
        (name.removeprefix(prefix), *row)
        for name, ranking in rankings.items()
        for row in ranking
    ]
    return create_small_table(spark, rows, f"{part} string, {_RANKING_SCHEMA}")


def screen_applprev(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the encoded status and numeric features of the most recent previous application."""
    return _screen(spark, input_dir, output_dir, "applprev")


def screen_bureau_a(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric features of the primary record at bureau A."""
    return _screen(spark, input_dir, output_dir, "bureau_a")


def screen_bureau_b(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric features of the primary contract at bureau B."""
    return _screen(spark, input_dir, output_dir, "bureau_b")


def screen_bureau_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the per-case payment delay and overdue amount totals by feature importance."""
    return _screen(spark, input_dir, output_dir, "bureau_payments")


def screen_debitcard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the per-case card balance and turnover totals by feature importance."""
    return _screen(spark, input_dir, output_dir, "debitcard")


def screen_deposit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the per-case deposit total against the baseline feature."""
    return _screen(spark, input_dir, output_dir, "deposit")


def screen_other(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric current account features."""
    return _screen(spark, input_dir, output_dir, "other")


def screen_person(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the applicant's income, encoded categorical features and guarantee flag."""
    return _screen(spark, input_dir, output_dir, "person")


def screen_static_cb(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric features of the credit bureau summary."""
    return _screen(spark, input_dir, output_dir, "static_cb")


def screen_static_joined(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric application features and current debt, counting missing values over all labelled cases."""
    return _screen(spark, input_dir, output_dir, "static_joined")


def screen_static_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the numeric application features separately for cases with and without an interest rate."""
    return _screen_parts(spark, input_dir, output_dir, "static_segments_", "segment")


def screen_tax_registries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the tax amount reported by each registry, fitting one random forest per registry."""
    return _screen_parts(spark, input_dir, output_dir, "tax_registries_", "registry")


def screen_all_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all screenings and write the combined ranking to ``rankings``, highest importance ratio first."""
    output_path = resolve_output_folder(spark, output_dir)
    merged_df = merge_rankings(
        spark, _run_named_screenings(spark, input_dir, output_path, list(SCREENINGS))
    )
    return write_table(
        merged_df.coalesce(1),
        subpath(output_path, "rankings"),
        order_by=["overall_rank"],
    )


def screen_model_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the dense model features from all sources using a single random forest."""
    dataset = Dataset(spark, input_dir)
    screening_df = build_screening_table(
        materialize(
            assemble_features(dataset, dataset.labelled(WEEK_COL), MODEL_FEATURES)
        )
    )
    return create_small_table(spark, rank_features(screening_df), _RANKING_SCHEMA)


def static_complete_cases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the application screening table to ``complete_cases`` and return it unpivoted by case and feature."""
    dataset = Dataset(spark, input_dir)
    screening_df = build_screening_table(
        materialize(
            SCREENINGS["static_joined"].population(dataset, dataset.labelled(WEEK_COL))
        )
    )
    write_table(
        screening_df,
        subpath(resolve_output_folder(spark, output_dir), "complete_cases"),
    )
    long_df = melt(
        screening_df,
        [KEY_COL, LABEL_COL],
        _feature_columns(screening_df),
        "feature_value",
    )
    return long_df.select(KEY_COL, "feature", "feature_value", LABEL_COL)
