"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are converted to templates, and short token windows are joined on their hashes. Windows with the
same alignment to an item must fill its slots consistently: one name for each name and one unit for each unit. Numbers
may change freely, since two equal numbers in a question are often a coincidence. Windows that keep the item's original
names and units always count, so one inconsistent slot does not hide the verbatim text around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, xxhash64

from riskframe.llm.placeholders import NAME, UNIT, Templates, canonicalise
from riskframe.llm.tables import DOC_ID_COL, TEXT_COL, filter_by_ids
from riskframe.llm.texts import (
    map_text_batches,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
    full_window_starts,
    window_hashes,
)
from riskframe.operators.joins import join_lookup
from riskframe.operators.tables import aggregate
from riskframe.storage import materialize

# (width, start positions, hashes) of the selected windows of one width.
WindowSelection = tuple[int, np.ndarray, np.ndarray]
WindowSelector = Callable[[np.ndarray, np.ndarray], Iterator[WindowSelection]]

_WINDOWS_SCHEMA = """array<struct<hash: bigint, place: int, width: int, tokens: int,
    slots: array<struct<kind: tinyint, value: bigint>>>>"""
_BITS_PER_WINDOW = 4096
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that leak benchmark items.

    An item is leaked if consistent windows cover at least ``min_share`` of its tokens, or ``enough_tokens`` of them.
    Windows have ``window`` tokens, of which ``min_literals`` must be literals. A shorter item is a single window, and
    an item that is null or has too few literals matches nothing. Only ``doc_id`` and ``text`` of the documents and
    ``item_id`` and ``text`` of the benchmark are read. Rows with the same ID, including null, are evaluated together.
    """

    window: int = 8
    min_literals: int = 4
    min_share: float = 0.5
    enough_tokens: int = 13

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, item ``coverage`` and whether names or units were ``substituted``."""
        items = benchmark.select("item_id", TEXT_COL).distinct()
        item_windows_col = self._windows(
            partial(_select_benchmark_windows, self.window)
        )
        item_windows = materialize(
            items.select(
                "item_id", xxhash64(TEXT_COL).alias("version"), inline(item_windows_col)
            )
        )
        n_windows, widths = item_windows.selectExpr(
            "count(*)", "collect_set(width)"
        ).first()

        doc_windows_col = self._windows(
            partial(
                _select_candidate_windows,
                widths,
                _build_bloom_filter(item_windows, n_windows),
            )
        )
        doc_windows = docs.select(DOC_ID_COL, inline(doc_windows_col)).selectExpr(
            DOC_ID_COL, "hash", "place AS at", "slots.value AS fills"
        )
        matched = join_lookup(
            doc_windows, item_windows, ["hash"], spread_by=DOC_ID_COL, at_most=n_windows
        )

        pair_keys = [DOC_ID_COL, "item_id", "version", "tokens"]
        slot_mappings_sql = "zip_with(slots, fills, (own, fill) -> struct(own.kind AS kind, own.value AS value, fill AS fill))"
        positions_sql = "sequence(place, place + width - 1)"
        array_exprs = {
            "covered": positions_sql,
            "quoted": f"IF(slots.value = fills, {positions_sql}, NULL)",
            "fillings": slot_mappings_sql,
        }
        with_shift = matched.withColumn("shift", F.expr("at - place"))
        alignments = aggregate(
            with_shift,
            [*pair_keys, "shift"],
            {name: _array_union_agg(expr) for name, expr in array_exprs.items()},
        )

        names_sql = f"filter(fillings, filling -> filling.kind = {NAME}).fill"
        with_consistency = alignments.selectExpr(
            "*",
            f"{_all_distinct('fillings.value')} AND {_all_distinct(names_sql)} AS consistent",
        )
        covered_count_sql = (
            f"size({_array_union_agg('IF(consistent, covered, quoted)')})"
        )
        substituted_sql = "any(consistent AND exists(fillings, filling -> filling.value != filling.fill))"
        totals = aggregate(
            with_consistency,
            pair_keys,
            {"covered": covered_count_sql, "substituted": substituted_sql},
        )
        leaked = totals.filter(
            f"covered >= least({self.enough_tokens}, {self.min_share} * tokens)"
        )
        return leaked.selectExpr(
            DOC_ID_COL, "item_id", "covered / tokens AS coverage", "substituted"
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a ``contaminated`` flag, the leaked item count ``n_items`` and maximum ``coverage`` per ``doc_id``."""
        default_rows = docs.selectExpr(DOC_ID_COL, "double(NULL) AS coverage")
        agg_exprs = {
            "contaminated": "count(coverage) > 0",
            "n_items": "count(coverage)",
            "coverage": "coalesce(max(coverage), 0)",
        }
        return aggregate(
            self.leaks(docs, benchmark)
            .select(DOC_ID_COL, "coverage")
            .union(default_rows),
            [DOC_ID_COL],
            agg_exprs,
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that leak a benchmark item, leaving all other rows unchanged."""
        return filter_by_ids(
            docs,
            DOC_ID_COL,
            self.leaks(docs, benchmark).select(DOC_ID_COL).distinct(),
            keep=False,
        )

    def _windows(self, choose: WindowSelector) -> Column:
        return map_text_batches(
            partial(_extract_windows, choose, self.min_literals),
            TEXT_COL,
            _WINDOWS_SCHEMA,
        )


def _array_union_agg(arrays: str) -> str:
    """Return SQL for the union of a group's arrays, sorted so that equal sets compare equal in the next aggregation."""
    return f"sort_array(array_distinct(flatten(collect_set({arrays}))))"


def _all_distinct(values: str) -> str:
    return f"size(array_distinct({values})) = size({values})"


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped Bloom filter of window hashes, used only to prune non-matching windows before the join."""
    n_bits = min(_BITS_PER_WINDOW << count.bit_length(), _MAX_FILTER_BITS)
    bit_masks = windows.selectExpr(
        f"(hash & {n_bits - 1}) DIV 64 AS word", "shiftleft(1L, int(hash & 63)) AS bit"
    )
    nonzero_words = aggregate(bit_masks, ["word"], {"bits": "bit_or(bit)"}).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _select_benchmark_windows(
    window: int, symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[WindowSelection]:
    """Yield all full-width windows, plus a single whole-text window for each text shorter than ``window``."""
    sizes = np.diff(bounds)
    for width in range(1, window + 1):
        starts = (
            full_window_starts(bounds, width)
            if width == window
            else bounds[:-1][sizes == width]
        )
        yield width, starts, window_hashes(symbols, width)[starts]


def _select_candidate_windows(
    widths: Sequence[int],
    bit_filter: np.ndarray,
    symbols: np.ndarray,
    bounds: np.ndarray,
) -> Iterator[WindowSelection]:
    for width in widths:
        hashes = window_hashes(symbols, width)
        starts = np.flatnonzero(
            bit_filter[hashes >> 6 & len(bit_filter) - 1] >> (hashes & 63) & 1
        )
        starts = starts[starts + width <= bounds[bounds.searchsorted(starts, "right")]]
        yield width, starts, hashes[starts]


def _extract_windows(
    choose: WindowSelector, min_literals: int, texts: pa.Array
) -> pa.ListArray:
    """Return the selected windows of each text, with their name and unit slot values.

    Texts are processed twice, with names as literals and as slots. The literal pass still matches when case changes.
    """
    templates = canonicalise(texts)
    parts = [np.empty((4, 0), np.int64)]
    for max_slot_kind in (UNIT, NAME):
        literal_offsets = sizes_to_offsets(~templates.is_slot(max_slot_kind))
        for width, starts, hashes in choose(
            templates.symbols(max_slot_kind), templates.bounds
        ):
            has_min_literals = (
                literal_offsets[starts + width] - literal_offsets[starts]
                >= min_literals
            )
            parts.append(
                np.stack(np.broadcast_arrays(starts, hashes, width, max_slot_kind))[
                    :, has_min_literals
                ]
            )
    selected = np.concatenate(parts, axis=1)
    starts, hashes, widths, max_slot_kinds = selected[
        :, np.unique(selected[:2], axis=1, return_index=True)[1]
    ]
    text_ids = templates.bounds.searchsorted(starts, "right") - 1
    windows = to_struct_array(
        hash=hashes,
        place=(starts - templates.bounds[text_ids]).astype(np.int32),
        width=widths.astype(np.int32),
        tokens=np.diff(templates.bounds)[text_ids].astype(np.int32),
        slots=_extract_slots(templates, starts, widths, max_slot_kinds),
    )
    return to_list_array(starts.searchsorted(templates.bounds), windows)


def _extract_slots(
    templates: Templates,
    starts: np.ndarray,
    widths: np.ndarray,
    max_slot_kinds: np.ndarray,
) -> pa.ListArray:
    positions = concat_ranges(starts, widths)
    kinds = templates.kinds[positions].astype(np.int8)
    slot_indices = np.flatnonzero(
        (kinds >= UNIT) & (kinds <= np.repeat(max_slot_kinds, widths))
    )
    slots = to_struct_array(
        kind=kinds[slot_indices], value=templates.values[positions[slot_indices]]
    )
    return to_list_array(slot_indices.searchsorted(sizes_to_offsets(widths)), slots)
