"""Downsampling and fold assignment for all labelled cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import KEY_COL, LABEL_COL
from riskframe.operators.sampling import (
    NEGATIVES_PER_POSITIVE,
    assign_folds,
    in_sample,
    with_random_rank,
    thin_independently,
)
from riskframe.operators.tables import project
from riskframe.sources.csv_files import write_table
from riskframe.sources.dataset import Dataset
from riskframe.storage import materialize, resolve_output_folder, subpath


def downsample_majority(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag all defaults and exactly seven repaid loans per default (if available) as ``kept``; write them to ``sample``."""
    class_sample_size = f"IF({LABEL_COL} = 1, positives, least(negatives, {NEGATIVES_PER_POSITIVE} * positives))"
    ranked_df = with_random_rank(Dataset(spark, input_dir).labelled(), "sample")
    flagged_df = materialize(
        project(
            ranked_df,
            {"kept": in_sample(), "class_kept": class_sample_size},
            keep=[KEY_COL, LABEL_COL],
        )
    )
    write_table(
        flagged_df.filter("kept").select(KEY_COL, LABEL_COL),
        subpath(resolve_output_folder(spark, output_dir), "sample"),
    )
    return flagged_df


def approx_downsample_majority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample repaid loans to about seven per default, avoiding the shuffle needed for an exact sample size."""
    return thin_independently(Dataset(spark, input_dir).labelled())


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Randomly assign labelled cases to four stratified folds that preserve the default rate."""
    return assign_folds(Dataset(spark, input_dir).labelled())
