"""Missing-value patterns and the overlapping training pools used to fit one model per pattern.

A pattern is the set of features present in a case. Its *pool* is every training case that has at least those features,
so no imputation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from riskframe.columns import PATTERN_COL, FEATURES_COL
from riskframe.functions.aggregates import class_counts
from riskframe.functions.missing import (
    PATTERN_BITS,
    contains_pattern,
    feature_count,
    feature_indices,
    to_float_vector,
    has_feature,
    null_pattern_mask,
    null_pattern_string,
    pattern_mask_chunk,
    without_nan,
)
from riskframe.operators.joins import join_lookup
from riskframe.operators.tables import aggregate, derive_columns, project, union_all
from riskframe.storage import materialize

CASE_PATTERN = "case_pattern"
_SIGNATURE_BITS = 8


def with_patterns(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Replace the feature columns with each row's ``pattern`` and a ``features`` array of 32-bit floats.

    The pattern is a bitmask if the features fit in one, and a string otherwise. Both encodings yield the same models.
    """
    values = [without_nan(df.schema[name]) for name in feature_cols]
    other_cols = [name for name in df.columns if name not in feature_cols]
    pattern = (
        null_pattern_mask(values)
        if len(values) <= PATTERN_BITS
        else null_pattern_string(values)
    )
    return project(
        df,
        {PATTERN_COL: pattern, FEATURES_COL: to_float_vector(values)},
        keep=other_cols,
    )


def join_contained_patterns(
    case_patterns: DataFrame, patterns: DataFrame, pattern_count: int | None = None
) -> DataFrame:
    """Join each distinct ``case_pattern`` to the rows of ``patterns`` whose ``pattern`` is a subset of it.

    This is an equi-join on a signature built from the few most discriminating features. Each case pattern is exploded
    into the subsets of its signature, and the candidate matches are filtered on the remaining features using bitmasks
    computed once per pattern. ``patterns`` is read several times, so it should be materialized.
    """
    ranked_features = _rank_features_by_balance(patterns)
    signature_features = ranked_features[:_SIGNATURE_BITS]
    chunks = range(max(ranked_features, default=0) // PATTERN_BITS + 1)

    def build_signature(pattern: str) -> str:
        bits = (
            f"IF({has_feature(pattern, index)}, {1 << bit}, 0)"
            for bit, index in enumerate(signature_features)
        )
        return " | ".join(["0", *bits])

    subset_signatures = (
        "filter(sequence(0, _own), signature -> signature & _own = signature)"
    )
    case_masks = {
        f"_has_{chunk}": pattern_mask_chunk(CASE_PATTERN, chunk) for chunk in chunks
    }
    required_masks = {
        f"_needs_{chunk}": pattern_mask_chunk(PATTERN_COL, chunk) for chunk in chunks
    }
    probe_df = derive_columns(
        case_patterns, {"_own": build_signature(CASE_PATTERN), **case_masks}
    )
    probe_df = project(
        probe_df,
        {"_signature": f"explode({subset_signatures})"},
        keep=[*case_patterns.columns, *case_masks],
    )
    lookup_df = derive_columns(
        patterns, {"_signature": build_signature(PATTERN_COL), **required_masks}
    )
    matches = join_lookup(
        probe_df,
        lookup_df,
        ["_signature"],
        spread_by=CASE_PATTERN,
        at_most=pattern_count,
    )
    return matches.filter(
        " AND ".join(map(contains_pattern, case_masks, required_masks))
    ).drop("_signature", *case_masks, *required_masks)


def _rank_features_by_balance(patterns: DataFrame) -> list[int]:
    """Return the indices of the features in use, starting with those that split the patterns most evenly.

    The sentinel index -1 is used to count all patterns.
    """
    indices_df = project(
        patterns,
        {"place": f"explode(array_append({feature_indices(PATTERN_COL)}, -1))"},
    )
    counts = dict(aggregate(indices_df, ["place"], {"patterns": "count(*)"}).collect())
    half_total = counts.pop(-1, 0) / 2
    return sorted(counts, key=lambda index: (abs(counts[index] - half_total), index))


@dataclass(frozen=True)
class TrainingPools:
    """Up to ``count`` pools of the training ``cases``, each identified by its ``keys`` columns.

    ``rows`` has one row per pool and case, with the case's own pattern as ``case_pattern``. ``sizes`` has each pool's
    ``pool_positives`` and ``pool_negatives``.
    """

    keys: tuple[str, ...]
    count: int
    cases: DataFrame
    rows: DataFrame
    sizes: DataFrame

    def only(self, condition: Column | str) -> TrainingPools:
        """Return the pools whose keys satisfy ``condition``."""
        return replace(
            self, rows=self.rows.filter(condition), sizes=self.sizes.filter(condition)
        )

    def without(self, condition: str) -> TrainingPools:
        """Exclude cases matching ``condition`` from each pool. It may reference case columns and pool keys."""
        rows = self.rows.filter(f"NOT ({condition})")
        count_aggs = {f"pool_{name}": expr for name, expr in class_counts().items()}
        return replace(
            self, rows=rows, sizes=materialize(aggregate(rows, self.keys, count_aggs))
        )


def build_pools(train_df: DataFrame, requested_pools: DataFrame) -> TrainingPools:
    """Build a training pool, possibly empty, for each distinct row of ``requested_pools`` (``pattern`` plus other keys).

    Containment is checked between distinct patterns, and pool sizes are summed from their counts. Individual cases are
    joined on their own pattern only when ``rows`` is evaluated.
    """
    keys = requested_pools.columns
    requested_pools = materialize(requested_pools.distinct())
    pool_count = requested_pools.count()
    cases = train_df.withColumnRenamed(PATTERN_COL, CASE_PATTERN)
    matches = materialize(
        join_contained_patterns(
            aggregate(cases, [CASE_PATTERN], class_counts()),
            requested_pools,
            pool_count,
        )
    )
    sizes = aggregate(
        union_all([matches, requested_pools], fill_missing=True),
        keys,
        {f"pool_{name}": f"coalesce(sum({name}), 0)" for name in class_counts()},
    )
    rows = join_lookup(cases, matches.select(CASE_PATTERN, *keys), [CASE_PATTERN])
    return TrainingPools(tuple(keys), pool_count, train_df, rows, sizes)


def assign_model_pattern(cases: DataFrame, available_patterns: DataFrame) -> DataFrame:
    """Add ``model_pattern``, the available pattern with the most features that is a subset of the case's pattern.

    Ties are broken by the smallest pattern value. Cases with no matching pattern get null.
    """
    case_patterns = project(cases, {CASE_PATTERN: PATTERN_COL}).distinct()
    best_match_agg = {
        "model_pattern": f"min_by({PATTERN_COL}, struct(-{feature_count(PATTERN_COL)}, {PATTERN_COL}))"
    }
    mapping_df = aggregate(
        join_contained_patterns(case_patterns, available_patterns.select(PATTERN_COL)),
        [CASE_PATTERN],
        best_match_agg,
    )
    return join_lookup(
        cases,
        materialize(mapping_df).withColumnRenamed(CASE_PATTERN, PATTERN_COL),
        [PATTERN_COL],
        "left",
    )
