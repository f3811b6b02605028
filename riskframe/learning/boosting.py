"""Gradient-boosted trees with log loss, fitted on many training sets at once.

Rows stay in blocks distributed across the cluster. In each pass, every block builds histograms, the histograms are
summed per set, and the best splits return to the driver. A single pass covers all training sets.

Each tree needs one pass per level, so trees are pipelined: several grow at once, each one level behind the previous.
Every pass completes one tree. Splits and leaf values are based on the loss of the trees completed so far.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.columns import SCORE_COL, FEATURES_COL
from riskframe.learning.arrays import to_feature_matrix, sigmoid
from riskframe.learning.blocks import Blocks
from riskframe.learning.quantiles import compute_quantile_cuts
from riskframe.learning.sets import Fitter, TrainingSets
from riskframe.learning.trees import (
    TreeEnsemble,
    TreeParams,
    find_best_splits,
    compute_loss_derivatives,
    build_histograms,
)
from riskframe.operators.joins import BLOCK, salt_skewed_keys
from riskframe.session import parallelism

_TREES_PER_REFRESH = 6
_TREES_PER_CHECKPOINT = 30
_MAX_THRESHOLD = np.finfo(np.float32).max


@dataclass(frozen=True)
class Boosted:
    """Learner that grows ``trees`` trees level-wise, with tree parameters ``shape`` and learning rate ``rate``.

    There is no row or feature subsampling and all sums are exact, so each model is deterministic regardless of the
    cluster or the other sets fitted with it. Each model row stores the initial log-odds and the trees as JSON.
    """

    trees: int = 300
    rate: float = 0.05
    shape: TreeParams = field(default_factory=TreeParams)
    sets_per_wave: int = 1024
    scoring_rows: int = 50_000

    def fit(self, sets: TrainingSets) -> DataFrame:
        fit_models = partial(_fit_boosted_models, self.trees, self.rate, self.shape)
        return Fitter(
            "base_margin double, trees string", fit_models, self.sets_per_wave
        ).fit(sets)

    def score(
        self, df: DataFrame, models_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Score by cogrouping models with blocks of about ``scoring_rows`` rows, as models are too large to join per row."""
        row_cols = [name for name in df.columns if name != FEATURES_COL]
        model_cols = [
            name
            for name in models_df.columns
            if name not in (*keys, "base_margin", "trees")
        ]
        fields = [
            *(df.schema[name] for name in row_cols),
            *(models_df.schema[name] for name in model_cols),
        ]
        schema = StructType(fields).add(SCORE_COL, "double").toNullable()
        arrow_schema = to_arrow_schema(schema)

        def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
            if block.num_rows and model.num_rows:
                extra_arrays = [
                    pa.repeat(model[name][0], block.num_rows) for name in model_cols
                ] + [_predict(block, model)]
            else:
                extra_arrays = [pa.nulls(block.num_rows)] * (len(model_cols) + 1)
            return pa.table(
                [*(block[name] for name in row_cols), *extra_arrays], arrow_schema
            )

        group_cols = [*keys, BLOCK]
        num_partitions = parallelism(df.sparkSession)
        grouped_rows, grouped_models = (
            salted_df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
            for salted_df in salt_skewed_keys(df, models_df, keys, self.scoring_rows)
        )
        return grouped_rows.cogroup(grouped_models).applyInArrow(score_block, schema)

    def settings(self) -> dict:
        return {
            "learner": "boosted",
            "trees": self.trees,
            "rate": self.rate,
            **asdict(self.shape),
        }


def _predict(block: pa.Table, model: pa.Table) -> pa.Array:
    margins = np.full(block.num_rows, model["base_margin"][0].as_py())
    if tree_data := json.loads(model["trees"][0].as_py()):
        trees = TreeEnsemble(
            np.array(tree_data["features"]),
            np.float32(tree_data["thresholds"]),
            np.array(tree_data["values"]),
        )
        margins = trees.added_to(
            margins, to_feature_matrix(block).astype(np.float32, order="F")
        )
    return pa.array(sigmoid(margins))


def _trees_to_json(trees: TreeEnsemble, cuts: np.ndarray) -> str:
    """Serialize trees to JSON, converting thresholds from bin indices to feature values."""
    bin_upper_bounds = np.column_stack([cuts, np.full(len(cuts), _MAX_THRESHOLD)])
    arrays = trees._replace(
        thresholds=bin_upper_bounds[trees.features, trees.thresholds]
    )._asdict()
    return json.dumps(
        {name: array.tolist() for name, array in arrays.items()}, separators=(",", ":")
    )


def _fit_boosted_models(
    count: int, rate: float, shape: TreeParams, blocks: Blocks
) -> Iterator[tuple[int, tuple]]:
    """Fit one model per set. A set with too few rows for two leaves gets no trees and predicts its base default rate."""
    sizes = blocks.sizes
    base_margins = {
        set_number: math.log(size.positives / (size.rows - size.positives))
        for set_number, size in sizes.items()
    }
    splittable_sets = [
        set_number
        for set_number, size in sizes.items()
        if size.rows >= 2 * shape.leaf_rows
    ]
    yield from (
        (set_number, (base_margins[set_number], "null"))
        for set_number in sizes.keys() - splittable_sets
    )
    if splittable_sets:
        cuts = compute_quantile_cuts(blocks, splittable_sets, shape.bins)
        blocks.rewrite(splittable_sets, partial(_bin_block, cuts, base_margins))
        trees = _grow_trees(blocks, splittable_sets, count, rate, shape)
        yield from (
            (
                set_number,
                (
                    base_margins[set_number],
                    _trees_to_json(trees.part(set_number), cuts[set_number]),
                ),
            )
            for set_number in splittable_sets
        )


def _grow_trees(
    blocks: Blocks, sets: list[int], count: int, rate: float, shape: TreeParams
) -> TreeEnsemble:
    """Grow the trees, indexed by set number. Block margins are updated only periodically, as each update copies them."""
    ensemble_shape = (max(sets) + 1, count)
    num_leaves = 2**shape.depth
    num_applied = 0
    splits_shape = (*ensemble_shape, num_leaves - 1)
    trees = TreeEnsemble(
        np.zeros(splits_shape, np.int16),
        np.zeros(splits_shape, np.uint8),
        np.zeros((*ensemble_shape, num_leaves)),
    )
    for step in range(count + shape.depth - 1):
        active_trees = range(max(step - shape.depth + 1, 0), min(step + 1, count))
        should_checkpoint = (
            active_trees[0] > num_applied
            and active_trees[0] % _TREES_PER_CHECKPOINT == 0
        )
        if should_checkpoint or active_trees[0] - num_applied == _TREES_PER_REFRESH:
            update_blocks = blocks.rewrite if should_checkpoint else blocks.refresh
            update_blocks(
                sets,
                partial(
                    _update_margins,
                    trees.part(slice(None), slice(num_applied, active_trees[0])),
                ),
            )
            num_applied = active_trees[0]
        levels = [step - tree for tree in active_trees]
        compute_histograms = partial(
            _compute_level_histograms,
            trees.part(slice(None), slice(num_applied, active_trees.stop)),
            levels,
            shape.bins,
        )
        splits_by_set = blocks.total(
            sets,
            compute_histograms,
            lambda _, histograms: find_best_splits(histograms, shape),
        )
        splits = np.array([splits_by_set[set_number] for set_number in sets])
        for tree, level in zip(active_trees, levels):
            (level_splits, splits), nodes = np.hsplit(splits, [2**level]), slice(
                2**level - 1, 2 ** (level + 1) - 1
            )
            trees.features[sets, tree, nodes], trees.thresholds[sets, tree, nodes] = (
                level_splits[..., 0],
                level_splits[..., 1],
            )
            if level == shape.depth - 1:
                trees.values[sets, tree] = rate * level_splits[..., 2:].reshape(
                    len(sets), num_leaves
                )
    return trees


def _bin_block(
    cuts: Mapping[int, np.ndarray],
    base: Mapping[int, float],
    number: int,
    matrix: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Bin a block's features and initialize its margins. Bins are stored by column to match how each pass reads them."""
    bins = [
        feature_cuts.searchsorted(column).astype(np.uint8)
        for feature_cuts, column in zip(cuts[number], matrix.T.astype(np.float32))
    ]
    return np.array(bins), labels, np.full(len(labels), base[number])


def _update_margins(
    trees: TreeEnsemble,
    number: int,
    columns: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
) -> tuple[np.ndarray, ...]:
    return columns, labels, trees.part(number).added_to(margins, columns.T)


def _compute_level_histograms(
    recent: TreeEnsemble,
    levels: list[int],
    bins: int,
    number: int,
    columns: np.ndarray,
    labels: np.ndarray,
    stale: np.ndarray,
) -> np.ndarray:
    """Compute a block's histograms. The last trees in ``recent`` are still growing, at ``levels``; the rest are complete."""
    num_completed = recent.features.shape[1] - len(levels)
    matrix = columns.T
    derivatives = compute_loss_derivatives(
        recent.part(number, slice(num_completed)).added_to(stale, matrix), labels
    )
    node_offsets = np.cumsum(
        [0, *(2**level for level in levels)],
        dtype=np.min_scalar_type(2 ** (levels[0] + 1)),
    )
    nodes = recent.part(number, slice(num_completed, None)).nodes(matrix, levels[0])
    for row_nodes, level in zip(nodes, levels):
        row_nodes >>= levels[0] - level
    return build_histograms(
        matrix, derivatives, nodes + node_offsets[:-1, None], node_offsets[-1], bins
    )
