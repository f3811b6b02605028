"""Streaming inference for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import KEY_COL, LABEL_COL, PATTERN_COL, SCORE_COL, WEEK_COL
from riskframe.learning.logistic import Logistic
from riskframe.operators.joins import with_key_range_filter
from riskframe.plans.assembly import build_model_inputs
from riskframe.plans.scoring import open_models
from riskframe.session import create_small_table
from riskframe.sources.dataset import BASE, Dataset
from riskframe.sources.stored_tables import AppendTable
from riskframe.storage import materialize, resolve_output_folder, subpath
from riskframe.streaming.sinks import commit_batches

CASE_SCHEMA = {KEY_COL: "bigint", WEEK_COL: "bigint", LABEL_COL: "bigint"}
_SCORE_SCHEMA = (
    f"{KEY_COL} bigint, {PATTERN_COL} bigint, sample_rows bigint, {SCORE_COL} double"
)


def stream_score_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming unlabelled cases with logistic regression and append the results to ``case_scores``.

    A model is trained and saved to ``models`` when its missingness pattern first appears. Labelled cases are
    snapshotted to ``training`` on the first run, so a model does not depend on when its pattern appears.
    """
    dataset = Dataset(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir)
    train_table, scores_table = (
        AppendTable(spark, subpath(output_path, name))
        for name in ("training", "case_scores")
    )
    train_table.commit(
        "labelled", build_model_inputs(dataset, dataset.labelled(WEEK_COL))
    )
    models = open_models(spark, output_path, Logistic()).trained_on(train_table.read())

    def score_batch(batch_df: DataFrame, _: str) -> DataFrame:
        features_df = materialize(
            build_model_inputs(dataset, with_key_range_filter(batch_df))
        )
        models.train_missing(features_df)
        return models.score(features_df).select(
            KEY_COL, PATTERN_COL, "sample_rows", SCORE_COL
        )

    unlabelled_df = (
        dataset.stream(BASE, CASE_SCHEMA, files_per_batch)
        .filter(f"{LABEL_COL} IS NULL")
        .drop(LABEL_COL)
    )
    commit_batches(unlabelled_df, scores_table, "append", score_batch)
    return (
        scores_table.read()
        if scores_table.labels()
        else create_small_table(spark, [], _SCORE_SCHEMA)
    )
