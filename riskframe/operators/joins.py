"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from riskframe.columns import KEY_COL, LABEL_COL
from riskframe.functions.text import quoted
from riskframe.operators.tables import aggregate, derive_columns
from riskframe.session import create_small_table, repartition_for_sort
from riskframe.storage import materialize

BLOCK = "_block"
BROADCAST_ROWS = 200_000
MAX_SKEWED_KEYS = 50_000
_MAX_KEY_RANGES = 64
_KEY_ROWS = "_key_rows"


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the number of cases.

    Spark chooses broadcast joins by compressed size. Keys and labels compress so well that millions of rows look small.
    """
    return table.hint("merge")


def star_join(
    base_df: DataFrame, right_dfs: Iterable[DataFrame], key: str = KEY_COL
) -> DataFrame:
    """Left-join tables with one row per key onto ``base_df``. Tables already aggregated by the key are not reshuffled."""
    return reduce(
        lambda acc, right_df: acc.join(disable_broadcast(right_df), key, "left"),
        right_dfs,
        base_df,
    )


def build_key_range_filter(cases: DataFrame, key: str = KEY_COL) -> str:
    """Build a predicate of at most ``_MAX_KEY_RANGES`` ranges that cover every integer key in ``cases``.

    On a table stored in key order, it prunes all files and row groups outside those ranges. A few outlier keys get
    their own narrow ranges instead of widening the main one.
    """
    bound_aggs = {"lowest": f"min({quoted(key)})", "highest": f"max({quoted(key)})"}
    min_key, max_key = aggregate(cases, [], bound_aggs).first()
    if min_key is None:
        return "false"
    bucket_expr = f"(CAST({quoted(key)} AS DECIMAL(20)) - {min_key}) DIV {(max_key - min_key) // _MAX_KEY_RANGES + 1}"
    buckets = aggregate(
        derive_columns(cases.dropna(subset=[key]), {"_stretch": bucket_expr}),
        ["_stretch"],
        bound_aggs,
    )
    runs = groupby(
        enumerate(sorted(buckets.collect())),
        lambda entry: entry[1]["_stretch"] - entry[0],
    )
    ranges = [[row for _, row in run] for _, run in runs]
    return " OR ".join(
        f"{quoted(key)} >= {run[0].lowest} AND {quoted(key)} <= {run[-1].highest}"
        for run in ranges
    )


def with_key_range_filter(cases: DataFrame, key: str = KEY_COL) -> DataFrame:
    """Apply the predicate from ``build_key_range_filter``, which leaves the rows unchanged.

    Spark pushes the predicate down to any table joined on the key, so an incremental batch of recent cases skips the
    old files of every source.
    """
    return cases.filter(build_key_range_filter(cases, key))


def find_skewed_keys(
    table: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the most frequent keys with more than ``threshold`` rows and their counts, or None if there are none.

    The result is capped at ``MAX_SKEWED_KEYS`` so it can be broadcast. Any unlisted key is either within the threshold
    or accounts for less than ``1 / MAX_SKEWED_KEYS`` of the table.
    """
    counts = aggregate(table, keys, {_KEY_ROWS: "count(*)"}).filter(
        f"{_KEY_ROWS} > {threshold}"
    )
    top_keys = counts.orderBy(desc(_KEY_ROWS)).limit(MAX_SKEWED_KEYS).collect()
    return (
        broadcast(create_small_table(table.sparkSession, top_keys, counts.schema))
        if top_keys
        else None
    )


def join_history(
    cases: DataFrame, history: DataFrame, key: str = KEY_COL, heavy_rows: int = 1000
) -> DataFrame:
    """Left-join an unaggregated history onto a table with one row per key.

    Skewed keys use a broadcast join, so their history rows are not shuffled and even large numbers of identical rows
    stay spread across partitions. All other keys use a regular join.
    """
    skewed_keys = find_skewed_keys(history, [key], heavy_rows)
    if skewed_keys is None:
        return cases.join(history, key, "left")
    non_skewed_df = cases.join(skewed_keys, key, "left_anti").join(
        history.join(skewed_keys, key, "left_anti"), key, "left"
    )
    return non_skewed_df.unionByName(
        history.join(broadcast(cases.join(skewed_keys, key, "left_semi")), key)
    )


def attach_group_totals(
    history: DataFrame,
    aggregates: Mapping[str, str],
    key: str = KEY_COL,
    heavy_rows: int = 1000,
) -> DataFrame:
    """Compute per-key aggregates and join them back onto every row. The key must not be null."""
    key_totals = materialize(
        aggregate(history, [key], {**aggregates, _KEY_ROWS: "count(*)"})
    )
    skewed_totals = (
        key_totals.filter(f"{_KEY_ROWS} > {heavy_rows}")
        .orderBy(desc(_KEY_ROWS), key)
        .limit(MAX_SKEWED_KEYS)
    )
    (row_count,) = aggregate(
        key_totals, [], {"rows": f"coalesce(sum({_KEY_ROWS}), 0)"}
    ).first()
    non_skewed_df = repartition_for_sort(
        history.join(broadcast(skewed_totals), key, "left_anti"), [key], row_count
    ).join(key_totals, key)
    return non_skewed_df.unionByName(history.join(broadcast(skewed_totals), key)).drop(
        _KEY_ROWS
    )


def salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    block_rows: int,
    spread_by: str = KEY_COL,
    counted_in: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each skewed key into buckets of about ``block_rows`` rows and replicate its lookup rows for each bucket.

    ``spread_by`` is the column hashed to get the salt, so it must vary within a key. Both results hold the salt in
    ``BLOCK``. ``counted_in`` is an optional table for skew detection that has the same keys as ``df`` but is cheaper
    to scan.
    """
    skewed_keys = find_skewed_keys(
        df if counted_in is None else counted_in, join_keys, block_rows
    )
    if skewed_keys is None:
        return derive_columns(df, {BLOCK: "0L"}), derive_columns(lookup, {BLOCK: "0L"})
    num_buckets = f"coalesce(ceil({_KEY_ROWS} / {block_rows}), 1L)"

    def add_salt(table: DataFrame, salt_expr: str) -> DataFrame:
        return derive_columns(
            table.join(skewed_keys, list(join_keys), "left"), {BLOCK: salt_expr}
        ).drop(_KEY_ROWS)

    return (
        add_salt(df, f"pmod(xxhash64({quoted(spread_by)}), {num_buckets})"),
        add_salt(lookup, f"explode(sequence(0L, {num_buckets} - 1))"),
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str = KEY_COL,
    at_most: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    block_rows: int = 10_000,
) -> DataFrame:
    """Inner- or left-join a lookup table on keys that many rows share, such as a pattern.

    The lookup is counted unless ``at_most`` gives an upper bound on its row count. A small lookup is broadcast.
    Otherwise neither side is broadcast, regardless of compressed size, and skewed keys are salted in proportion to
    their row counts.
    """
    if (lookup.count() if at_most is None else at_most) <= broadcast_rows:
        return df.join(broadcast(lookup), list(join_keys), how)
    df, lookup = salt_skewed_keys(df, lookup, join_keys, block_rows, spread_by)
    return df.join(disable_broadcast(lookup), [*join_keys, BLOCK], how).drop(BLOCK)


def exclude_keys(
    table: DataFrame, excluded: DataFrame, key: str = KEY_COL
) -> DataFrame:
    """Anti-join to drop rows whose key is in ``excluded``. Excluded keys absent from the table are ignored."""
    return table.join(disable_broadcast(excluded.select(key)), key, "left_anti")


def align_labels(
    scores: DataFrame, labels: DataFrame, key: str = KEY_COL, label: str = LABEL_COL
) -> DataFrame:
    """Join labels to scores by key, never by position. Evaluating a missing label fails the job."""
    error_expr = (
        f"raise_error(concat('no label for {key} ', {quoted(key)}, ' in {label}'))"
    )
    joined_df = scores.join(disable_broadcast(labels.select(key, label)), key, "left")
    return derive_columns(
        joined_df, {label: f"coalesce({quoted(label)}, {error_expr})"}
    )
