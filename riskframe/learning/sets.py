"""Fit one model per training set, for any number of sets of any size.

Sets are packed into blocks and fitted in distributed passes. If a learner's loss has a unique optimum, sets known to be
small can instead be shuffled to a single task each, which produces the same model without the distributed passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.columns import (
    KEY_COL,
    LABEL_COL,
    PATTERN_COL,
    USED_FEATURES_COL,
    FEATURES_COL,
)
from riskframe.functions.missing import pattern_values
from riskframe.functions.text import quoted
from riskframe.learning.arrays import examples
from riskframe.learning.blocks import (
    SET_NUMBER_COL,
    Blocks,
    pack_by_set,
    pack_overlapping_sets,
)
from riskframe.operators.joins import join_lookup
from riskframe.operators.sampling import MIN_CLASS_ROWS
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.session import create_small_table
from riskframe.storage import LARGE_ROW_OPTIONS, ScratchFolder

SET_ROWS_COL = "set_rows"
ROWS_PER_TASK = 500_000
WAVE_ROWS_PER_CORE = 20_000_000
# Up to this size, copying an overlapping set costs little more than sending its partial aggregates from every task.
ALWAYS_COPIED_ROWS = 25_000
_MAX_SHARED_BLOCK_SETS = 16_384
_MODELS_PER_WRITE = 128


@dataclass(frozen=True)
class TrainingSets:
    """Training sets, each identified by its values of ``keys``.

    ``rows`` contains the keys, ``case_id``, ``target`` and ``features``, an array whose length is fixed within a set.
    ``sizes`` contains the keys and ``set_rows``, an upper bound on the set's row count. Sets with fewer than
    ``min_class_rows`` rows in either class are skipped.

    If the sets are subsets of one source table, ``cases`` is that table. The keys must then include ``pattern``, and
    each model uses only the features in its pattern. All features used by a model must be finite.
    """

    keys: tuple[str, ...]
    rows: DataFrame
    sizes: DataFrame
    min_class_rows: int = MIN_CLASS_ROWS
    cases: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> TrainingSets:
        """Build training sets from ``rows``, counting the rows for each key."""
        return cls(tuple(keys), rows, aggregate(rows, keys, {SET_ROWS_COL: "count(*)"}))

    def examples(self) -> DataFrame:
        """Select only the columns needed for fitting or scoring."""
        pattern_exprs = {} if self.cases is None else {USED_FEATURES_COL: PATTERN_COL}
        return project(
            self.rows,
            pattern_exprs,
            keep=[*self.keys, KEY_COL, LABEL_COL, FEATURES_COL],
        )

    def narrowed(self) -> TrainingSets:
        """Prune each row to the features its model uses. This is worth doing before replicating rows."""
        if self.cases is None:
            return self
        return replace(
            self,
            rows=derive_columns(
                self.rows, {FEATURES_COL: pattern_values(FEATURES_COL, PATTERN_COL)}
            ),
            cases=None,
        )


class Learner(Protocol):
    """Interface for a learning algorithm. Fitted models are table rows, so they can be joined, stored and inspected.

    ``sets_per_wave`` is the preferred number of sets to fit in one batch. It does not affect the fitted models.
    """

    sets_per_wave: int

    def fit(self, training_sets: TrainingSets) -> DataFrame:
        """Return a materialized table with one row per model: keys, ``fit_rows``, ``fit_positives`` and parameters."""

    def score(
        self, rows: DataFrame, models: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Drop ``features`` from ``rows`` and add ``fit_rows`` and ``score``, which are null where no model matches."""

    def settings(self) -> dict:
        """Return all hyperparameters that affect the fitted model."""


@dataclass(frozen=True)
class Fitter:
    """Training strategy for one model type, whose parameter columns are declared as DDL in ``parameters``.

    ``across_tasks`` yields ``(set index, model)`` pairs. Learners with no per-row state and only small partial
    aggregates can set ``shares_cases`` to share rows between overlapping sets. Sets of up to ``task_rows`` rows are
    fitted with ``in_one_task``.
    """

    parameters: str
    across_tasks: Callable[[Blocks], Iterable[tuple[int, tuple]]]
    sets_per_wave: int
    shares_cases: bool = False
    in_one_task: Callable[[np.ndarray, np.ndarray], tuple] | None = None
    task_rows: int = 0

    def fit(self, training_sets: TrainingSets) -> DataFrame:
        """Fit the sets in batches (waves), so only one wave's rows are cached and its models collected at a time.

        A wave of overlapping sets shuffles the whole table regardless of its set count, so these waves are much larger.
        """
        spark = training_sets.rows.sparkSession
        rows = training_sets.examples()
        sizes = training_sets.sizes.select(*training_sets.keys, SET_ROWS_COL)
        num_cores = spark.sparkContext.defaultParallelism
        schema = self._model_schema(training_sets)
        append_models = partial(ScratchFolder(spark).hold, **LARGE_ROW_OPTIONS)
        models = create_small_table(spark, [], schema)
        max_task_rows, sets_per_wave = self.task_rows, self.sets_per_wave
        if self._shares_blocks(training_sets):
            max_task_rows, sets_per_wave = min(max_task_rows, ALWAYS_COPIED_ROWS), max(
                sets_per_wave, _MAX_SHARED_BLOCK_SETS
            )
        if self.in_one_task:
            largest_sets = _collect_largest_sets(sizes, num_cores)
            if all(
                size_row[SET_ROWS_COL] <= max_task_rows for size_row in largest_sets
            ):
                return append_models(self._fit_small(training_sets, rows, largest_sets))
            small_sets = sizes.where(f"{SET_ROWS_COL} <= {max_task_rows}")
            if largest_sets := _collect_largest_sets(small_sets, num_cores):
                models = append_models(
                    self._fit_small(
                        training_sets,
                        join_lookup(
                            rows, small_sets.drop(SET_ROWS_COL), training_sets.keys
                        ),
                        largest_sets,
                    )
                )

        waves = _iter_waves(
            sizes.where(f"{SET_ROWS_COL} > {max_task_rows}"), sets_per_wave
        )
        for wave in (
            waves
            if self.shares_cases
            else _split_waves_by_row_budget(waves, WAVE_ROWS_PER_CORE * num_cores)
        ):
            fitted_models = self._fit_wave(training_sets, rows, wave)
            while batch := list(islice(fitted_models, _MODELS_PER_WRITE)):
                models = append_models(create_small_table(spark, batch, schema))
        return models

    def _shares_blocks(self, training_sets: TrainingSets) -> bool:
        return self.shares_cases and training_sets.cases is not None

    def _fit_small(
        self, training_sets: TrainingSets, rows: DataFrame, largest_sets: list[Row]
    ) -> DataFrame:
        """Fit each set in a single task.

        The largest sets go to separate partitions and start first. The rest are hashed across the same partitions.
        """
        keys = list(training_sets.keys)
        min_class_rows = training_sets.min_class_rows
        fit_fn = self.in_one_task
        num_partitions = max(len(largest_sets), 1)
        schema = self._model_schema(training_sets)
        arrow_schema = to_arrow_schema(schema)

        def fit_group(group: pa.Table) -> pa.Table:
            matrix, labels = examples(group)
            num_positives = int(labels.sum())
            if min(num_positives, len(labels) - num_positives) < min_class_rows:
                return arrow_schema.empty_table()
            model = (
                *(group[name][0].as_py() for name in keys),
                len(labels),
                num_positives,
                *fit_fn(matrix, labels),
            )
            return pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, model))], arrow_schema
            )

        partition_expr = f"coalesce(_task, pmod(hash({', '.join(map(quoted, keys))}), {num_partitions}))"
        assigned_df = derive_columns(
            rows.join(
                _build_set_lookup(training_sets, largest_sets, "_task"), keys, "left"
            ),
            {"_task": partition_expr},
        )
        return (
            assigned_df.repartitionById(num_partitions, "_task")
            .groupBy(*keys, "_task")
            .applyInArrow(fit_group, schema)
        )

    def _fit_wave(
        self, training_sets: TrainingSets, rows: DataFrame, wave: list[Row]
    ) -> Iterator[tuple]:
        if self._shares_blocks(training_sets):
            # Sorting by size groups sparse sets onto the same pages, which most cases can skip.
            wave = sorted(wave, key=itemgetter(SET_ROWS_COL), reverse=True)
        wave_df = rows.where(
            col(training_sets.keys[0]).isin({size_row[0] for size_row in wave})
        )
        indexed_df = wave_df.join(
            _build_set_lookup(training_sets, wave, SET_NUMBER_COL),
            list(training_sets.keys),
        ).drop(*training_sets.keys)
        if self._shares_blocks(training_sets):
            packed = pack_overlapping_sets(
                indexed_df,
                training_sets.cases,
                [size_row[PATTERN_COL] for size_row in wave],
            )
        else:
            packed = pack_by_set(
                indexed_df, [size_row[SET_ROWS_COL] for size_row in wave]
            )
        with closing(Blocks(packed, training_sets.min_class_rows)) as blocks:
            for set_index, model in self.across_tasks(blocks):
                yield *wave[set_index][:-1], blocks.sizes[set_index].rows, blocks.sizes[
                    set_index
                ].positives, *model

    def _model_schema(self, training_sets: TrainingSets) -> StructType:
        return _build_keyed_schema(
            training_sets, f"fit_rows bigint, fit_positives bigint, {self.parameters}"
        )


def _collect_largest_sets(sizes: DataFrame, count: int) -> list[Row]:
    return sizes.orderBy(desc(SET_ROWS_COL)).limit(count).collect()


def _iter_waves(sizes: DataFrame, sets_per_wave: int) -> Iterator[list[Row]]:
    num_waves = math.ceil(sizes.count() / sets_per_wave)
    wave_id_expr = f"pmod(hash({', '.join(map(quoted, sizes.columns))}), {num_waves})"
    return filter(
        None,
        (
            sizes.where(f"{wave_id_expr} = {wave_id}").collect()
            for wave_id in range(num_waves)
        ),
    )


def _split_waves_by_row_budget(
    waves: Iterable[list[Row]], rows: int
) -> Iterator[list[Row]]:
    """Split waves that exceed ``rows``, the number of rows the cluster can be expected to cache."""
    for wave in waves:
        batch: list[Row] = []
        for size_row in wave:
            if batch and sum(row[SET_ROWS_COL] for row in (*batch, size_row)) > rows:
                yield batch
                batch = []
            batch.append(size_row)
        yield batch


def _build_set_lookup(
    training_sets: TrainingSets, sizes: list[Row], index_col: str
) -> DataFrame:
    """Build a small broadcast lookup table mapping each set's keys to its index in ``sizes``."""
    lookup_rows = [
        (*size_row[:-1], set_index) for set_index, size_row in enumerate(sizes)
    ]
    return broadcast(
        create_small_table(
            training_sets.rows.sparkSession,
            lookup_rows,
            _build_keyed_schema(training_sets, f"{index_col} int"),
        )
    )


def _build_keyed_schema(training_sets: TrainingSets, columns: str) -> StructType:
    key_fields = [
        f"{quoted(name)} {training_sets.rows.schema[name].dataType.simpleString()}"
        for name in training_sets.keys
    ]
    return StructType.fromDDL(", ".join([*key_fields, columns]))
