"""Deterministic sampling and fold assignment for labelled cases.

Cases are randomly ordered by a seeded hash of their key, so the order is independent of partitioning and stable when
Spark recomputes a lost partition. Keys must be unique within a group, and labels must be 0 or 1. Label 0 is always the
downsampled class, even when it is the minority.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.columns import FOLD_COL, KEY_COL, LABEL_COL
from riskframe.functions.aggregates import class_counts
from riskframe.functions.text import literal, quoted
from riskframe.operators.joins import join_lookup
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.session import SORTED_TASK_ROWS, parallelism, repartition_for_sort
from riskframe.storage import materialize

SEED = 10
NEGATIVES_PER_POSITIVE = 7
NUM_FOLDS = 4
MIN_CLASS_ROWS = 4
HOLDOUT_ONE_IN = 5

_SLICES_PER_TASK = 4
# The quantiles of n uniform hashes deviate from their expected values by over margin / sqrt(n) with probability < 1e-21.
_HASH_CUTOFF_MARGIN = 5


def _sampling_hash(key: str, seed: int, purpose: str) -> str:
    return f"xxhash64({literal(f'{purpose}:{seed}')}, {quoted(key)})"


def with_random_rank(
    cases: DataFrame,
    purpose: str,
    groups: Sequence[str] = (),
    seed: int = SEED,
    key: str = KEY_COL,
    label: str = LABEL_COL,
    rows: int = 0,
) -> DataFrame:
    """Add ``draw``, a 1-based random rank within each group and class, along with the group's class counts.

    To avoid sorting a whole class in one task, the hash range is split into buckets. Rows are ranked within their
    bucket and offset by the counts of the preceding buckets. Each ``purpose`` gives an independent order. Passing the
    row count as ``rows`` scales the number of buckets and tasks without affecting the order.
    """
    num_tasks = max(parallelism(cases.sparkSession), rows // SORTED_TASK_ROWS)
    bucket_bits = (_SLICES_PER_TASK * num_tasks - 1).bit_length()
    hash_expr = _sampling_hash(key, seed, purpose)
    bucketed_df = derive_columns(
        cases, {"_slice": f"shiftright({hash_expr}, {64 - bucket_bits})"}
    )
    counts = aggregate(bucketed_df, [*groups, "_slice"], class_counts(quoted(label)))
    class_partition = f"PARTITION BY {', '.join(map(quoted, [*groups, label]))}"
    class_count = f"IF({quoted(label)} = 1, positives, negatives)"
    offsets = derive_columns(
        derive_columns(counts, {label: "explode(array(0L, 1L))"}),
        {
            "_before": f"sum({class_count}) OVER ({class_partition} ORDER BY _slice) - {class_count}",
            "positives": f"sum(positives) OVER ({class_partition})",
            "negatives": f"sum(negatives) OVER ({class_partition})",
        },
    )
    rank_expr = f"_before + row_number() OVER ({class_partition}, _slice ORDER BY {hash_expr}, {quoted(key)})"
    bucket_keys = [*groups, label, "_slice"]
    joined_df = repartition_for_sort(bucketed_df, bucket_keys, rows).join(
        offsets, bucket_keys
    )
    return project(
        joined_df, {"draw": rank_expr}, keep=[*cases.columns, "positives", "negatives"]
    )


def in_sample(ratio: int = NEGATIVES_PER_POSITIVE, label: str = LABEL_COL) -> str:
    """Build a predicate that selects the downsampled rows from the output of ``with_random_rank``."""
    return f"({quoted(label)} = 1 OR draw <= {ratio} * positives)"


def in_holdout(num_buckets: int = HOLDOUT_ONE_IN, seed: int = SEED) -> str:
    """Build a predicate that selects the labelled holdout cases. Membership does not depend on other cases."""
    return f"({LABEL_COL} IS NOT NULL AND pmod({_sampling_hash(KEY_COL, seed, 'holdout')}, {num_buckets}) = 0)"


def has_min_class_counts(
    positives: str = "positives",
    negatives: str = "negatives",
    min_rows: int = MIN_CLASS_ROWS,
) -> str:
    """Build a predicate that checks whether both classes have enough cases to fit a model."""
    return f"(least({positives}, {negatives}) >= {min_rows})"


def assign_fold(folds: int = NUM_FOLDS) -> str:
    """Build an expression that assigns ranked rows to folds round-robin. Fold sizes per class differ by at most 1."""
    return f"CAST((draw - 1) % {folds} AS INT)"


def downsample(
    cases: DataFrame,
    groups: Sequence[str] = (),
    ratio: int = NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
    key: str = KEY_COL,
    label: str = LABEL_COL,
    rows: int = 0,
) -> DataFrame:
    """Keep all positives and exactly ``ratio`` negatives per positive in each group, or all negatives if there are fewer."""
    return with_random_rank(cases, "sample", groups, seed, key, label, rows).filter(
        in_sample(ratio, label)
    )


def filter_by_quotas(
    cases: DataFrame,
    quotas: DataFrame,
    groups: Sequence[str],
    group_count: int,
    seed: int = SEED,
) -> DataFrame:
    """Select the same sample as ``downsample`` with a filter, for groups of known size. The cases are not shuffled.

    ``quotas`` has at most ``group_count`` rows, each with a group's ``negatives`` count and a positive ``quota`` of
    negatives to keep. Groups not in ``quotas`` are dropped.

    Each group needs a cutoff: the largest hash within its quota. Hashes are uniform, so the cutoff lies in a narrow
    interval. Hashes below the interval are only counted, and just the few inside it are sorted.
    """
    hash_expr = _sampling_hash(KEY_COL, seed, "sample")

    def build_hash_bound(sign: str, overflow_value: int) -> str:
        quantile = f"quota / negatives {sign} {_HASH_CUTOFF_MARGIN} / sqrt(negatives)"
        return f"coalesce(try_cast(({quantile} - 0.5) * {2.0**64}D AS BIGINT), {overflow_value}L)"

    bounds = {
        "_low": build_hash_bound("-", -(2**63)),
        "_high": build_hash_bound("+", 2**63 - 1),
        "_quota": "quota",
    }
    negatives, _ = split_by_class(cases)
    negatives = join_lookup(
        negatives, project(quotas, bounds, groups), groups, at_most=group_count
    )
    candidates = project(
        negatives.filter(f"{hash_expr} <= _high"),
        {"_last_lot": f"greatest({hash_expr}, _low)"},
        [*groups, "_quota"],
    )
    counts = aggregate(candidates, candidates.columns, {"_cases": "count(*)"})
    cumulative_count = f"sum(_cases) OVER (PARTITION BY {', '.join(map(quoted, groups))} ORDER BY _last_lot)"
    cutoff_rows = derive_columns(counts, {"_drawn": cumulative_count}).filter(
        "_drawn - _cases < _quota AND _quota <= _drawn"
    )
    cutoffs = materialize(cutoff_rows.select(*groups, "_last_lot"))
    sampled_df = join_lookup(cases, cutoffs, groups, at_most=group_count).filter(
        f"{LABEL_COL} = 1 OR {hash_expr} <= _last_lot"
    )
    return sampled_df.drop("_last_lot")


def assign_folds(
    cases: DataFrame,
    groups: Sequence[str] = (),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    key: str = KEY_COL,
    label: str = LABEL_COL,
    purpose: str = "folds",
) -> DataFrame:
    """Add ``fold`` and ``class_rows``. Folds are stratified by label within each group."""
    ranked_df = with_random_rank(cases, purpose, groups, seed, key, label)
    fold_exprs = {
        FOLD_COL: assign_fold(folds),
        "class_rows": f"IF({quoted(label)} = 1, positives, negatives)",
    }
    return project(ranked_df, fold_exprs, keep=cases.columns)


def thin_independently(
    cases: DataFrame,
    ratio: int = NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
    key: str = KEY_COL,
    label: str = LABEL_COL,
) -> DataFrame:
    """Add ``keep_rate`` and ``kept`` for a Bernoulli sample of about ``ratio`` negatives per positive.

    The cases are not shuffled.
    """
    positives, negatives = aggregate(cases, [], class_counts(quoted(label))).first()
    rate = f"IF({quoted(label)} = 1, 1D, {min(1.0, ratio * positives / max(negatives, 1))!r}D)"
    uniform = (
        f"shiftrightunsigned({_sampling_hash(key, seed, 'thinning')}, 11) / {2**53}D"
    )
    return derive_columns(cases, {"keep_rate": rate, "kept": f"{uniform} < {rate}"})


def split_by_class(
    cases: DataFrame, label: str = LABEL_COL
) -> tuple[DataFrame, DataFrame]:
    """Split cases into negatives (repaid loans) and positives (defaults)."""
    return cases.filter(f"{quoted(label)} = 0"), cases.filter(f"{quoted(label)} = 1")
