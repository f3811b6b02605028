"""An exact similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering, two sets with a Jaccard similarity of at least t share a shingle among the first
``size - ceil(t * size) + 1`` of each. Candidates are generated in ascending frequency order, where prefix overlap is
rarest. They must also share a prefix shingle in both ascending and descending hash order, and the set intersection is
computed only for pairs that pass all three filters (Rong et al., 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from riskframe.functions.text import quoted
from riskframe.llm.components import connected_components
from riskframe.llm.shingles import shingle_set, with_document_frequencies
from riskframe.llm.tables import (
    DOC_ID_COL,
    TEXT_COL,
    TILE_COLS,
    filter_by_ids,
    materialize_compacted,
    assign_join_tiles,
    with_struct_fields,
)
from riskframe.operators.joins import BLOCK, join_lookup, salt_skewed_keys
from riskframe.operators.tables import aggregate
from riskframe.storage import ScratchFolder, materialize, scratch_scope

_BYTES_PER_WORD = 5
_PREFILTER_MARGIN = 1.6
_MAX_PAIRS_PER_POSTING = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Only ``doc_id`` and ``text`` are read. Texts that are null or have no words match nothing. Rows with a null ID are
    ignored, duplicate rows count once, and rows with the same ID but different text share their links. Shingles are
    compared by 64-bit hash. ``lane_rows`` is the number of documents per task for one join key (shingle or paired ID).
    """

    width: int = 5
    threshold: float = 0.8
    lane_rows: int = 2000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its component).

        Pairs already known to be connected are skipped, so the cost of a near-duplicate cluster is linear rather than
        quadratic in its size.
        """
        result_folder = ScratchFolder(docs.sparkSession)
        with scratch_scope():
            members, sets = self._prepare(docs)
            labels = self._label(sets).withColumnRenamed("id", "representative")
            labelled = join_lookup(
                members, labels, ["representative"], "left", spread_by="id"
            )
            columns = (
                f"id AS {DOC_ID_COL}",
                "size AS n_shingles",
                "coalesce(component, representative) AS component_id",
            )
            return result_folder.hold(labelled.selectExpr(*columns))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs as two DataFrames.

        The first maps each ``doc_id`` to its ``representative_id``, the smallest ID with an identical shingle set. The
        second has ``left_id``, ``right_id`` and ``similarity`` for linked representatives, with ``left_id < right_id``.
        """
        members, sets = self._prepare(docs)
        postings = _build_prefix_postings(sets)
        posting_lists = materialize_compacted(
            _get_unresolved_posting_lists(postings, col("private"))
        )
        links = self._verify(
            self._across(
                join_lookup(postings, posting_lists, ["shingle"], spread_by="id")
            ),
            sets,
        )
        return (
            members.selectExpr(
                f"id AS {DOC_ID_COL}", "representative AS representative_id"
            ),
            links,
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Count the other documents linked to each ``doc_id`` as ``n_links``, without pairing up exact duplicates."""
        members, links = self.pairs(docs)
        group_sizes = materialize_compacted(
            aggregate(members, ["representative_id"], {"copies": "count(*)"})
        )
        directed_edges = links.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (partner, representative_id)"
        )
        neighbour_sizes = join_lookup(
            materialize_compacted(directed_edges),
            group_sizes,
            ["representative_id"],
            spread_by="partner",
        )
        all_sizes = group_sizes.union(neighbour_sizes.select("partner", "copies"))
        totals = materialize_compacted(
            aggregate(all_sizes, ["representative_id"], {"n_links": "sum(copies) - 1"})
        )
        return join_lookup(
            members, totals, ["representative_id"], spread_by=DOC_ID_COL
        ).select(DOC_ID_COL, "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row for the smallest ID in each connected component, plus all rows with a null ID."""
        near_duplicate_ids = (
            self.components(docs)
            .filter(f"{DOC_ID_COL} != component_id")
            .select(DOC_ID_COL)
        )
        canonical_docs = filter_by_ids(docs, DOC_ID_COL, near_duplicate_ids, keep=False)
        repeated_ids = (
            docs.groupBy(DOC_ID_COL)
            .agg(F.count(DOC_ID_COL).alias("rows"))
            .filter("rows > 1")
            .select(DOC_ID_COL)
        )
        if repeated_ids.count() == 0:
            return canonical_docs
        first_row = min_by(
            struct(*map(quoted, docs.columns)), coalesce(TEXT_COL, lit(""))
        ).alias("row")
        deduplicated = (
            filter_by_ids(canonical_docs, DOC_ID_COL, repeated_ids, keep=True)
            .groupBy(DOC_ID_COL)
            .agg(first_row)
            .select("row.*")
        )
        return filter_by_ids(
            canonical_docs, DOC_ID_COL, repeated_ids, keep=False
        ).union(deduplicated)

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at the threshold are compared without rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _prefix_size(self, size: str = "size") -> str:
        numerator, denominator = self._ratio
        return f"CAST({size} * {denominator - numerator} DIV {denominator} + 1 AS INT)"

    def _is_enough(self, overlap: str, left: str, right: str) -> str:
        numerator, denominator = self._ratio
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({left}.size + {right}.size)"

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's set size and representative, and the sets and prefixes of candidate representatives.

        A set cannot match if its prefix contains only ``private`` shingles, which occur in no other set. A sample of
        the hash range rules out most documents this way, so only the rest have all their shingles counted and stored.
        """
        texts = docs.selectExpr(f"{DOC_ID_COL} AS id", TEXT_COL).filter(
            "id IS NOT NULL"
        )
        sample_fraction = min(1.0, (1 - self.threshold) * _PREFILTER_MARGIN)
        estimated_words = (
            texts.agg(F.sum(octet_length(TEXT_COL))).first()[0] or 0
        ) / _BYTES_PER_WORD
        is_candidate = f"size > 0 AND private < {self._prefix_size()}"

        sample_stats = materialize(
            self._counted(
                texts, sample_fraction, estimated_words * sample_fraction
            ).select("id", "size", "digest", "private")
        )
        candidates = materialize_compacted(
            aggregate(
                sample_stats.filter(is_candidate),
                ["digest"],
                {"first": "min(id)", "work": "max(size)"},
            )
        )
        members = join_lookup(
            sample_stats, candidates, ["digest"], "left", spread_by="id"
        )

        total_shingles = candidates.agg(F.sum("work")).first()[0] or 0
        with_frequencies = self._counted(
            filter_by_ids(texts, "id", candidates.select("first"), keep=True),
            1.0,
            total_shingles,
        )
        rarest_first_sql = "sort_array(arrays_zip(frequencies, shingles)).shingles"
        prefix_sql = f"slice({rarest_first_sql}, private + 1, {self._prefix_size()} - private) AS prefix"
        sets = materialize(
            with_frequencies.filter(is_candidate).selectExpr(
                "id", "size", "private", prefix_sql, "shingles"
            )
        )
        return (
            members.selectExpr("id", "size", "coalesce(first, id) AS representative"),
            sets,
        )

    def _counted(
        self, texts: DataFrame, sample_fraction: float, expected_shingles: float
    ) -> DataFrame:
        sets = with_struct_fields(
            texts, shingle_set(TEXT_COL, self.width, sample_fraction)
        ).drop(TEXT_COL)
        private_count = expr("size(frequencies) - size(array_remove(frequencies, 1))")
        return with_document_frequencies(sets, expected_shingles).withColumn(
            "private", private_count
        )

    def _label(self, sets: DataFrame) -> DataFrame:
        """Return the component label of every representative that is connected to a smaller ID.

        Each document is compared with one pivot per iteration while that keeps reducing the candidate pairs. All
        remaining cross-component candidates are then verified, so no connection is missed.
        """
        labels = sets.selectExpr("id", "id AS component").limit(0)
        postings = _build_prefix_postings(sets)
        prev_n_pairs = math.inf
        for iteration in count():
            pivot_rank = xxhash64("id", lit(iteration)) if iteration else col("private")
            posting_lists = materialize_compacted(
                _get_unresolved_posting_lists(postings, pivot_rank)
            )
            totals = posting_lists.selectExpr(
                "count(*)", "sum(members)", "sum(double(members) * outsiders)"
            )
            n_shingles, n_postings, n_pairs = totals.first()
            if not n_shingles:
                break
            is_last = (
                iteration
                and not _MAX_PAIRS_PER_POSTING * n_postings
                < n_pairs
                < 0.75 * prev_n_pairs
            )
            unresolved = join_lookup(
                postings, posting_lists, ["shingle"], spread_by="id", at_most=n_shingles
            )
            links = self._verify(
                self._across(unresolved) if is_last else self._with_pivots(unresolved),
                sets,
            )
            labels = connected_components(links.drop("similarity").union(labels))
            if is_last:
                break
            postings = _build_prefix_postings(sets, labels)
            prev_n_pairs = n_pairs
        return labels

    def _with_pivots(self, postings: DataFrame) -> DataFrame:
        """Pair each document with the best-ranked eligible pivot from its posting lists."""
        positional_filter = self._is_enough(
            "least(entry.rest, pivot.rest)", "entry", "pivot"
        )
        candidates = postings.filter(
            f"entry.component != pivot.component AND {positional_filter}"
        )
        return candidates.groupBy("id").agg(min_by("pivot.id", "pivot.rank"))

    def _across(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidates. One side of each is outside its posting list's largest component."""
        tile_counts = [
            ceil(col(side) / self.lane_rows) for side in ("outsiders", "members")
        ]
        minority_postings, all_postings = assign_join_tiles(
            postings.filter("entry.component != largest"), postings, tile_counts
        )
        join_keys = ["shingle", *TILE_COLS]
        pairs = minority_postings.selectExpr(*join_keys, "entry AS one").join(
            all_postings.select(*join_keys, "entry", "largest"), join_keys
        )
        dedup_filter = "(entry.component = largest OR entry.component < one.component)"
        candidates = pairs.filter(
            f"{dedup_filter} AND {self._is_enough('least(one.rest, entry.rest)', 'one', 'entry')}"
        )
        return candidates.selectExpr(
            "least(one.id, entry.id)", "greatest(one.id, entry.id)"
        ).distinct()

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidates that pass both hash-order prefix filters and meet the similarity threshold."""
        pairs = materialized_pairs = materialize_compacted(
            candidates.toDF("left_id", "right_id")
        )
        for side, id_col, other_id_col in (
            ("one", "left_id", "right_id"),
            ("other", "right_id", "left_id"),
        ):
            side_sets = sets.selectExpr(
                f"id AS {id_col}", f"struct(size, shingles) AS {side}"
            )
            pairs, side_sets = salt_skewed_keys(
                pairs,
                side_sets,
                [id_col],
                self.lane_rows,
                other_id_col,
                counted_in=materialized_pairs,
            )
            pairs = pairs.join(side_sets, [id_col, BLOCK]).drop(BLOCK)
        prefix_sizes = {
            side: self._prefix_size(f"{side}.size") for side in ("one", "other")
        }
        asc_prefixes = ", ".join(
            f"slice({side}.shingles, 1, {size})" for side, size in prefix_sizes.items()
        )
        desc_prefixes = ", ".join(
            f"slice({side}.shingles, -{size}, {size})"
            for side, size in prefix_sizes.items()
        )
        intersection_size = "size(array_intersect(one.shingles, other.shingles))"
        overlap = expr(
            f"IF(arrays_overlap({asc_prefixes}) AND arrays_overlap({desc_prefixes}), {intersection_size}, 0) AS overlap"
        )
        links = with_struct_fields(pairs, struct(overlap)).filter(
            self._is_enough("overlap", "one", "other")
        )
        return links.selectExpr(
            "left_id",
            "right_id",
            "overlap / (one.size + other.size - overlap) AS similarity",
        )


def _build_prefix_postings(
    sets: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return one posting per shared prefix shingle. ``rest`` counts the shingles from this one on, rarest first."""
    prefixes = sets.drop("shingles")
    labelled = (
        prefixes.withColumn("component", col("id"))
        if labels is None
        else prefixes.join(labels, "id", "left")
    )
    entry_sql = "struct(id, coalesce(component, id) AS component, size, size - private - place AS rest) AS entry"
    return labelled.selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr("shingle", "id", "private", entry_sql)


def _get_unresolved_posting_lists(postings: DataFrame, pivot_rank: Column) -> DataFrame:
    """Return shingles that span multiple components, each with a pivot and the member count outside the ``largest``."""
    pivot = F.min(
        struct(struct(pivot_rank.alias("merit"), "id").alias("rank"), "entry.*")
    ).alias("pivot")
    component_stats = postings.groupBy("shingle", "entry.component").agg(
        F.count("*").alias("members"), pivot
    )
    posting_lists = component_stats.groupBy("shingle").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("pivot").alias("pivot"),
    )
    return posting_lists.filter("outsiders > 0")
