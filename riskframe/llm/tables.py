"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    translate,
    xxhash64,
)

from riskframe.functions.text import quoted
from riskframe.storage import materialize, subpath

DOC_ID_COL = "doc_id"
TEXT_COL = "text"
TILE_COLS = ("left_lane", "right_lane")
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(subpath(input_dir, f"{name}.parquet"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so it is evaluated once per row regardless of downstream selects or filters.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame that is small relative to the corpus, to avoid writing a file per shuffle partition."""
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def materialize_compacted(df: DataFrame) -> DataFrame:
    return materialize(compact_partitions(df))


def filter_by_ids(
    df: DataFrame, join_key: str, ids_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose ``join_key`` is in the single-column ``ids_df``, using null-safe equality.

    The IDs are counted and broadcast if there are few enough, which avoids shuffling the texts.
    """
    lookup_df = materialize_compacted(ids_df.toDF("id"))
    hinted_df = (
        broadcast(lookup_df)
        if lookup_df.count() <= MAX_BROADCAST_IDS
        else lookup_df.hint("shuffle_hash")
    )
    return df.join(
        hinted_df,
        df[quoted(join_key)].eqNullSafe(lookup_df["id"]),
        "left_semi" if keep else "left_anti",
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by ID hash.

    Rows with a null ID or label are dropped. Duplicate IDs resolve to the highest label and the text that sorts first.
    """
    valid_labels_df = labels_df.select(
        DOC_ID_COL, col(quoted(label_col)).cast("int").alias("label")
    ).dropna()
    ordered_labels_df = (
        valid_labels_df.groupBy(DOC_ID_COL)
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(DOC_ID_COL), DOC_ID_COL)
    )
    sample_df = docs_df.select(DOC_ID_COL, TEXT_COL).join(
        broadcast(ordered_labels_df.limit(max_rows)), DOC_ID_COL
    )
    return sample_df.groupBy(DOC_ID_COL, "label").agg(
        coalesce(F.min(make_valid_utf8(TEXT_COL)), lit("")).alias(TEXT_COL)
    )


def assign_join_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    salt_counts: Sequence[Column],
    salt_by: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_COLS`` salt columns so that each left/right row pair in a group falls in exactly one tile.

    ``salt_counts`` gives the number of salt values for a group's left and right rows. Each side is replicated across
    the other side's salts, which distributes a group that is large on both sides over many tasks.
    """

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        salted_df = df.withColumn(
            TILE_COLS[side], pmod(xxhash64(salt_by), salt_counts[side])
        )
        return salted_df.withColumn(
            TILE_COLS[1 - side],
            explode(sequence(lit(0).cast("long"), salt_counts[1 - side] - 1)),
        )

    return salt_and_replicate(left_df, 0), salt_and_replicate(right_df, 1)
