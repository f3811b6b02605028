"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections (Datar et al., 2004; Lv et al., 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np


def build_perturbation_sets(functions: int, probes: int) -> np.ndarray:
    """Return up to ``probes`` perturbation sets as binary mask rows, those most likely to find a neighbour first.

    Each set lists the cell boundaries to cross. A query has two boundaries per hash function, indexed from nearest to
    farthest, so boundaries ``j`` and ``2 * functions - 1 - j`` are opposite and never appear in the same set. A set's
    cost is the sum of the expected squared distances to its boundaries, which is independent of the query.
    """
    ranks = np.arange(1, functions + 1)
    near_costs = ranks * (ranks + 1) / (4 * (functions + 1) * (functions + 2))
    costs = np.append(near_costs, (1 - ranks / (functions + 1) + near_costs)[::-1])
    perturbation_sets = [()]
    heap = [(costs[0], (0,))] if functions else []
    while heap and len(perturbation_sets) < probes:
        cost, boundaries = heapq.heappop(heap)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            heapq.heappush(
                heap,
                (
                    cost + costs[next_boundary] - costs[next_boundary - 1],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*boundaries, next_boundary))
            )
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbation_sets.append(boundaries)
    return np.array(
        [
            np.isin(np.arange(len(costs)), boundaries)
            for boundaries in perturbation_sets
        ],
        np.int64,
    )


@dataclass(frozen=True)
class LshTables:
    """LSH tables that assign a point to a bucket by hashing its cell, ``floor(point @ projections + offsets)``.

    The hash is the table index plus the dot product of the cell with random ``steps``, one per hash function. This
    keeps the buckets of different tables separate, and an adjacent bucket can be computed with a single addition.
    """

    projections: np.ndarray
    offsets: np.ndarray
    steps: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        functions: int,
        width: float,
        probes: int,
        seed: int,
    ) -> LshTables:
        rng = np.random.default_rng(seed)
        projections = rng.normal(size=(tables, dimensions, functions)) / width
        steps = rng.integers(-(2**63), 2**63, (tables, functions))
        return cls(
            projections,
            rng.random((tables, functions)),
            steps,
            build_perturbation_sets(functions, probes),
        )

    def with_probes(self, probes: int) -> LshTables:
        return replace(self, perturbations=self.perturbations[:probes])

    def __len__(self) -> int:
        return len(self.projections)

    def buckets(self, table_index: int, points: np.ndarray) -> np.ndarray:
        return (
            np.floor(self._positions(table_index, points)).astype(np.int64)
            @ self.steps[table_index]
            + table_index
        )

    def probes(self, table_index: int, points: np.ndarray) -> np.ndarray:
        """Return the probe sequence for each point, starting with its own bucket."""
        fractions = self._positions(table_index, points) % 1
        boundary_order = np.argsort(np.hstack([fractions, 1 - fractions]), axis=1)
        bucket_deltas = np.append(-self.steps[table_index], self.steps[table_index])[
            boundary_order
        ]
        return (
            self.buckets(table_index, points)[:, None]
            + bucket_deltas @ self.perturbations.T
        )

    def _positions(self, table_index: int, points: np.ndarray) -> np.ndarray:
        return points @ self.projections[table_index] + self.offsets[table_index]
