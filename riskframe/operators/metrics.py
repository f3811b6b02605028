"""ROC curves and AUC. Rows with a missing score or label are excluded.

Exact metrics need cumulative counts in score order. Rows are first aggregated by score, then the distinct scores are
range-partitioned. Cumulative counts are computed within each range and combined using one summary row per range, so
no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskframe.columns import LABEL_COL, SCORE_COL
from riskframe.functions.aggregates import class_counts
from riskframe.functions.text import quoted
from riskframe.operators.profile import complete_cases
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.session import parallelism, create_small_table
from riskframe.storage import materialize

_CLASS_SUMS = {
    "positives": "coalesce(sum(positives), 0)",
    "negatives": "coalesce(sum(negatives), 0)",
}

# Each positive forms a concordant pair with every negative in a lower score range.
_CROSS_RANGE_CONCORDANT_PAIRS = """aggregate(
    array_sort(collect_list(struct(_range, positives, negatives))),
    named_struct('below', 0D, 'wins', 0D),
    (seen, part) -> named_struct('below', seen.below + part.negatives, 'wins', seen.wins + seen.below * part.positives)
).wins"""


def _select_scores_and_labels(
    table: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    return project(
        complete_cases(table, [score, label]),
        {SCORE_COL: quoted(score), LABEL_COL: quoted(label)},
        keep=groups,
    )


def _count_classes_by_score(
    table: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    """Count each class per distinct score, adding a ``_range`` ID that increases with the score within each group."""
    counts = aggregate(
        _select_scores_and_labels(table, groups, score, label),
        [*groups, SCORE_COL],
        class_counts(),
    )
    partitioned_df = counts.repartitionByRange(
        parallelism(table.sparkSession), *map(quoted, groups), SCORE_COL
    )
    return derive_columns(partitioned_df, {"_range": "spark_partition_id()"})


def _repartition_by_score_range(counts: DataFrame) -> DataFrame:
    """Partition directly by range ID. Hash partitioning would give some tasks several ranges and others none."""
    return counts.repartitionById(parallelism(counts.sparkSession), "_range")


def _with_concordant_pairs(
    counts: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add ``wins``, the concordant pairs between each score's positives and its group's negatives. Ties count as half."""
    cumulative_negatives = f"sum(negatives) OVER (PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY {SCORE_COL})"
    return derive_columns(
        counts, {"wins": f"positives * ({cumulative_negatives} - negatives / 2)"}
    )


def area_under_roc(
    table: DataFrame,
    groups: Sequence[str] = (),
    score: str = SCORE_COL,
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc`` per group or overall. AUC is null with only one class."""
    range_keys = [*groups, "_range"]
    counts = _with_concordant_pairs(
        _repartition_by_score_range(
            _count_classes_by_score(table, groups, score, label)
        ),
        range_keys,
    )
    per_range = aggregate(counts, range_keys, {**_CLASS_SUMS, "wins": "sum(wins)"})
    per_group = aggregate(
        per_range,
        groups,
        {**_CLASS_SUMS, "auc": f"sum(wins) + {_CROSS_RANGE_CONCORDANT_PAIRS}"},
    )
    return derive_columns(
        per_group, {"auc": "try_divide(auc, double(positives) * negatives)"}
    )


def compute_roc_curve(
    table: DataFrame, score: str = SCORE_COL, label: str = LABEL_COL
) -> DataFrame:
    """Compute the full ROC curve, using each distinct score as a ``threshold`` and counting cases at or above it."""
    counts = materialize(_count_classes_by_score(table, [], score, label))
    positives, negatives, offset_rows = 0, 0, []
    for summary in sorted(
        aggregate(counts, ["_range"], _CLASS_SUMS).collect(), reverse=True
    ):
        offset_rows.append((summary["_range"], positives, negatives))
        positives += summary.positives
        negatives += summary.negatives
    offsets = create_small_table(
        table.sparkSession,
        offset_rows,
        "_range int, positives_above bigint, negatives_above bigint",
    )
    descending_window = f"OVER (PARTITION BY _range ORDER BY {SCORE_COL} DESC)"
    points = project(
        _repartition_by_score_range(counts).join(broadcast(offsets), "_range"),
        {
            "threshold": SCORE_COL,
            "true_positives": f"positives_above + sum(positives) {descending_window}",
            "false_positives": f"negatives_above + sum(negatives) {descending_window}",
        },
    )
    return derive_columns(
        points,
        {
            "true_positive_rate": f"try_divide(true_positives, {positives}L)",
            "false_positive_rate": f"try_divide(false_positives, {negatives}L)",
        },
    )


def estimate_area_under_roc(
    table: DataFrame,
    groups: Sequence[str],
    score: str = SCORE_COL,
    label: str = LABEL_COL,
    tolerance: float = 0.004,
) -> DataFrame:
    """Compute exact class counts and an ``auc`` within ``tolerance`` per group, in one pass that shuffles only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The error in its CDF is at most half the
    quantile spacing plus the sketch's rank error. The AUC error is at most the sum of the two classes' CDF errors,
    regardless of ties or skew in the scores.
    """
    num_quantiles = round(2 / tolerance)
    accuracy = round(4 / tolerance)
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    sketches = aggregate(
        _select_scores_and_labels(table, groups, score, label),
        [*groups, LABEL_COL],
        {
            "cases": "count(*)",
            "quantiles": f"percentile_approx({SCORE_COL}, array({probabilities}), {accuracy})",
        },
    )
    quantiles_df = project(
        sketches, {SCORE_COL: "explode(quantiles)"}, keep=[*groups, LABEL_COL, "cases"]
    )
    exact_counts = {
        "all_positives": f"max(IF({LABEL_COL} = 1, cases, 0))",
        "all_negatives": f"max(IF({LABEL_COL} = 0, cases, 0))",
    }
    counts = aggregate(
        quantiles_df.repartition(*map(quoted, groups)),
        [*groups, SCORE_COL],
        class_counts() | exact_counts,
    )
    return aggregate(
        _with_concordant_pairs(counts, groups),
        groups,
        {
            "positives": "max(all_positives)",
            "negatives": "max(all_negatives)",
            "auc": "try_divide(sum(wins), sum(positives) * sum(negatives))",
        },
    )
