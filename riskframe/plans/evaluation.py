"""Evaluate per-pattern models using ROC AUC.

Jobs that produce output write predictions to ``scores`` and the AUC to ``auc.json``.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.columns import (
    FOLD_COL,
    HOLDOUT_COL,
    KEY_COL,
    LABEL_COL,
    PATTERN_COL,
    SCORE_COL,
    WEEK_COL,
    require_columns,
)
from riskframe.functions.text import literal
from riskframe.learning.boosting import Boosted
from riskframe.learning.by_pattern import (
    FALLBACK_SCORE,
    NO_SAMPLING,
    draw_samples,
    fit_and_score,
    plan_samples,
    build_training_pools,
    score_by_pattern,
)
from riskframe.learning.logistic import Logistic
from riskframe.learning.sets import Learner
from riskframe.learning.stacking import StackedLearner
from riskframe.operators.joins import align_labels, join_lookup
from riskframe.operators.metrics import area_under_roc
from riskframe.operators.patterns import build_pools, with_patterns
from riskframe.operators.sampling import assign_folds
from riskframe.operators.tables import (
    aggregate,
    derive_columns,
    project,
    split_features_label,
    union_all,
)
from riskframe.plans.assembly import (
    build_model_table,
    build_model_inputs,
    split_model_table,
)
from riskframe.plans.features import MODEL_FEATURES, assemble_features, feature_names
from riskframe.plans.patterns import build_holdout_pools
from riskframe.session import map_concurrently, create_small_table
from riskframe.sources.csv_files import read_features, write_scores, write_table
from riskframe.sources.dataset import Dataset
from riskframe.storage import Location, materialize, resolve_output_folder, subpath

LearnerName = Literal["logistic", "boosted", "stacked"]
LEARNERS: dict[LearnerName, Learner] = {
    "logistic": Logistic(),
    "boosted": Boosted(),
    "stacked": StackedLearner(),
}

# Upper bounds of the probability bands used to compare predicted and observed default rates.
RISK_BANDS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)


def load_labelled_inputs(
    spark: SparkSession, input_dir: str, model_table: str | None = None
) -> DataFrame:
    """Load labelled model inputs with their holdout flag, from a saved model table or from the source tables.

    Fails if a case in the model table is missing from the base table, since its train/holdout split is unknown.
    """
    dataset = Dataset(spark, input_dir)
    if model_table is None:
        return materialize(
            build_model_inputs(dataset, dataset.labelled(WEEK_COL, HOLDOUT_COL))
        )
    model_df = read_features(spark, model_table)
    inputs = with_patterns(model_df, _feature_columns(model_df))
    return materialize(
        align_labels(inputs, dataset.cases(HOLDOUT_COL), label=HOLDOUT_COL)
    )


def report_auc(
    scores: DataFrame, labels: DataFrame, output_dir: str, in_sample: bool = False
) -> DataFrame:
    """Write the AUC report and return the scores with label and AUC columns. Every scored case must have a label."""
    labelled = materialize(
        align_labels(scores, labels).select(
            KEY_COL, LABEL_COL, PATTERN_COL, "sample_rows", SCORE_COL
        )
    )
    metrics = area_under_roc(labelled).first().asDict()
    Location(scores.sparkSession, subpath(output_dir, "auc.json")).write_record(
        metrics | {"in_sample": in_sample}
    )
    return labelled.withColumn("auc", lit(metrics["auc"]).cast("double"))


def report_scores(
    scores: DataFrame, labels: DataFrame, output_dir: str, in_sample: bool = False
) -> DataFrame:
    """Run ``report_auc`` and write the score file."""
    scores_with_auc = report_auc(scores, labels, output_dir, in_sample)
    write_scores(scores_with_auc, subpath(output_dir, "scores"))
    return scores_with_auc


def evaluate_holdout(
    labelled: DataFrame, learner: Learner, output_dir: str
) -> DataFrame:
    """Fit models on the training split, score the holdout cases, and write the scores and AUC."""
    holdout_features, labels = split_features_label(labelled.filter(HOLDOUT_COL))
    return report_scores(
        fit_and_score(holdout_features, build_holdout_pools(labelled), learner),
        labels,
        output_dir,
    )


def evaluate_logistic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_table: str | None = None,
) -> DataFrame:
    """Score the holdout cases with one logistic model per pattern, write the scores and report their AUC."""
    labelled = load_labelled_inputs(spark, input_dir, model_table)
    return evaluate_holdout(
        labelled, LEARNERS["logistic"], resolve_output_folder(spark, output_dir)
    )


def evaluate_boosted(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_table: str | None = None,
) -> DataFrame:
    """Score the holdout cases with one boosted model per pattern, write the scores and report their AUC."""
    labelled = load_labelled_inputs(spark, input_dir, model_table)
    return evaluate_holdout(
        labelled, LEARNERS["boosted"], resolve_output_folder(spark, output_dir)
    )


def evaluate_stacked(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and split the model table, score all its cases with one stacked model per pattern, and report the AUC.

    Only each pattern's first case is excluded from its training pool, so the AUC is flagged as in-sample.
    """
    output_path = resolve_output_folder(spark, output_dir)
    feature_cols = feature_names(MODEL_FEATURES)
    build_model_table(spark, input_dir, output_path)
    features, labels = split_model_table(
        spark, subpath(output_path, "model"), output_path
    )
    labelled = materialize(align_labels(with_patterns(features, feature_cols), labels))
    scoring_inputs = labelled.drop(LABEL_COL)
    scores = fit_and_score(
        scoring_inputs,
        build_training_pools(labelled, scoring_inputs, holdout="first"),
        LEARNERS["stacked"],
    )
    return report_scores(scores, labels, output_path, in_sample=True)


def evaluate_files(
    spark: SparkSession,
    model_table: str,
    cases: str,
    labels: str | None = None,
    output_dir: str | None = None,
    learner: LearnerName = "boosted",
    holdout: Literal["all", "first"] = "all",
) -> DataFrame:
    """Fit on ``model_table``, score ``cases``, and report the AUC if ``labels`` is given. All three are CSV paths.

    Scores are written before the labels are read, so they are saved even if the labels are invalid.
    """
    model_df = read_features(spark, model_table)
    output_path = resolve_output_folder(spark, output_dir)
    feature_cols = _feature_columns(model_df)
    cases_df = project(
        require_columns(read_features(spark, cases), feature_cols, cases),
        {},
        keep=[KEY_COL, *feature_cols],
    )
    labelled = materialize(
        with_patterns(model_df, feature_cols).filter(f"{LABEL_COL} IS NOT NULL")
    )
    scoring_inputs = materialize(with_patterns(cases_df, feature_cols))
    scores = fit_and_score(
        scoring_inputs,
        build_training_pools(labelled, scoring_inputs, holdout),
        LEARNERS[learner],
    )
    scores = materialize(scores.select(KEY_COL, PATTERN_COL, "sample_rows", SCORE_COL))
    write_scores(scores, subpath(output_path, "scores"))
    return (
        report_auc(
            scores, read_features(spark, labels), output_path, holdout == "first"
        )
        if labels
        else scores
    )


def score_test_delivery(
    spark: SparkSession,
    input_dir: str,
    test_dir: str,
    output_dir: str | None = None,
    labels: str | None = None,
    learner: LearnerName = "boosted",
) -> DataFrame:
    """Write the training and test feature tables, then use them to fit models and score the test cases.

    The tables go to ``model`` and ``test_features``. Test labels are optional. Returns the test features and scores.
    """
    train_dataset = Dataset(spark, input_dir)
    test_dataset = Dataset(spark, test_dir)
    output_path = resolve_output_folder(spark, output_dir)
    tables = {
        subpath(output_path, "model"): assemble_features(
            train_dataset, train_dataset.labelled(WEEK_COL), MODEL_FEATURES
        ),
        subpath(output_path, "test_features"): assemble_features(
            test_dataset, test_dataset.unlabelled(WEEK_COL), MODEL_FEATURES
        ),
    }
    _, test_features = map_concurrently(
        spark, lambda path: write_table(tables[path], path, order_by=[KEY_COL]), tables
    )
    scores = evaluate_files(spark, *tables, labels, output_path, learner)
    return test_features.join(
        scores.select(KEY_COL, PATTERN_COL, "sample_rows", SCORE_COL), KEY_COL
    )


def evaluate_out_of_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    learner: LearnerName = "logistic",
    weeks: int = 16,
) -> DataFrame:
    """Score the latest labelled weeks with models fitted on earlier weeks, as in production, and report the AUC.

    Unlike a random holdout, this shows the impact of drift as source coverage changes and new patterns appear.
    """
    dataset = Dataset(spark, input_dir)
    cases = dataset.labelled(WEEK_COL)
    (last_week,) = aggregate(
        cases, [], {"last_week": f"coalesce(max({WEEK_COL}), 0)"}
    ).first()
    labelled = materialize(
        build_model_inputs(
            dataset,
            derive_columns(cases, {HOLDOUT_COL: f"{WEEK_COL} > {last_week - weeks}"}),
        )
    )
    return evaluate_holdout(
        labelled, LEARNERS[learner], resolve_output_folder(spark, output_dir)
    )


def score_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate logistic holdout scores to default probabilities and compare them with observed rates per risk band.

    Calibration corrects for negative downsampling, which inflates the odds by a known factor. Cases without a model
    have no probability and are grouped under a null ``band_up_to``.
    """
    labelled = load_labelled_inputs(spark, input_dir)
    pools = build_holdout_pools(labelled)
    sampling_rate_exprs = {
        "kept_share": "IF(trainable, sample_negatives / pool_negatives, NULL)"
    }
    cases = join_lookup(
        labelled.filter(HOLDOUT_COL),
        project(plan_samples(pools), sampling_rate_exprs, [PATTERN_COL]),
        [PATTERN_COL],
    )
    probability_expr = (
        f"{SCORE_COL} * kept_share / ({SCORE_COL} * kept_share + (1 - {SCORE_COL}))"
    )
    band_expr = f"CASE {' '.join(f'WHEN probability <= {upper_bound}D THEN {upper_bound}D' for upper_bound in RISK_BANDS)} END"
    scored = derive_columns(
        fit_and_score(cases, pools, LEARNERS["logistic"]),
        {"probability": probability_expr},
    )
    agg_exprs = {
        "cases": "count(*)",
        "mean_score": f"avg({SCORE_COL})",
        "mean_probability": "avg(probability)",
        "default_rate": f"avg({LABEL_COL})",
    }
    return aggregate(
        derive_columns(scored, {"band_up_to": band_expr}), ["band_up_to"], agg_exprs
    )


def score_on_full_pools(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score holdout cases with logistic models fitted without downsampling, so scores are default probabilities."""
    labelled = load_labelled_inputs(spark, input_dir)
    pools = build_holdout_pools(labelled)
    pool_sizes = project(
        pools.sizes,
        {"pool_rows": "pool_positives + pool_negatives"},
        keep=[PATTERN_COL, "pool_positives"],
    )
    cases = join_lookup(
        labelled.filter(HOLDOUT_COL), pool_sizes, [PATTERN_COL], at_most=pools.count
    )
    scored = fit_and_score(cases, pools, LEARNERS["logistic"], NO_SAMPLING)
    return scored.select(
        KEY_COL, LABEL_COL, PATTERN_COL, "pool_rows", "pool_positives", SCORE_COL
    )


def auc_by_pattern(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the logistic holdout AUC per pattern to identify weak models and patterns without a model."""
    labelled = load_labelled_inputs(spark, input_dir)
    scored = materialize(
        fit_and_score(
            labelled.filter(HOLDOUT_COL),
            build_holdout_pools(labelled),
            LEARNERS["logistic"],
        )
    )
    pattern_stats = aggregate(
        scored,
        [PATTERN_COL],
        {"sample_rows": "max(sample_rows)", "mean_score": f"avg({SCORE_COL})"},
    )
    return (
        area_under_roc(scored, [PATTERN_COL])
        .join(pattern_stats, PATTERN_COL)
        .select(
            PATTERN_COL, "positives", "negatives", "sample_rows", "mean_score", "auc"
        )
    )


def cross_validate_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run four-fold cross-validation of the logistic models and return the out-of-fold scores with their AUC."""
    dataset = Dataset(spark, input_dir)
    labelled = materialize(
        build_model_inputs(
            dataset, assign_folds(dataset.labelled(WEEK_COL)).drop("class_rows")
        )
    )
    pools = build_pools(
        labelled.withColumnRenamed(FOLD_COL, "own_fold"),
        labelled.select(PATTERN_COL, FOLD_COL),
    )
    scored = fit_and_score(
        labelled, pools.without(f"own_fold = {FOLD_COL}"), LEARNERS["logistic"]
    )
    scored = materialize(
        scored.select(KEY_COL, LABEL_COL, PATTERN_COL, FOLD_COL, SCORE_COL)
    )
    return scored.withColumn(
        "auc", lit(area_under_roc(scored).first().auc).cast("double")
    )


def compare_learners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic, boosted and stacked models on the same samples and holdout cases, writing ``scores_<learner>``.

    The boosted model is also the stacked model's base learner, so it is fitted only once per sample.
    """
    labelled = load_labelled_inputs(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir)
    samples = draw_samples(build_holdout_pools(labelled))

    def score_with_learner(learner: Learner) -> DataFrame:
        return materialize(
            score_by_pattern(
                labelled.filter(HOLDOUT_COL), learner.fit(samples), learner
            )
        )

    logistic_scores, stacked_scores = map_concurrently(
        spark, score_with_learner, [LEARNERS["logistic"], LEARNERS["stacked"]]
    )
    boosted_scores = derive_columns(
        stacked_scores, {SCORE_COL: f"coalesce(base_score, {FALLBACK_SCORE}D)"}
    )
    runs = {
        "logistic": logistic_scores,
        "boosted": boosted_scores,
        "stacked": stacked_scores,
    }
    map_concurrently(
        spark,
        lambda name: write_scores(runs[name], subpath(output_path, f"scores_{name}")),
        runs,
    )
    return _summarise_runs(spark, runs, "learner").drop("sample_rows")


def holdout_leakage_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much leakage inflates the boosted AUC when only each pattern's first scored case is held out."""
    labelled = load_labelled_inputs(spark, input_dir)
    holdout = labelled.filter(HOLDOUT_COL)
    rules = ["all", "first"]

    def score_with_rule(rule: str) -> DataFrame:
        pools = (
            build_holdout_pools(labelled)
            if rule == "all"
            else build_training_pools(labelled, holdout, "first")
        )
        return materialize(fit_and_score(holdout, pools, LEARNERS["boosted"]))

    runs = dict(zip(rules, map_concurrently(spark, score_with_rule, rules)))
    return _summarise_runs(spark, runs, "holdout_rule").drop("fallback_cases")


def _feature_columns(model_table: DataFrame) -> list[str]:
    require_columns(model_table, [LABEL_COL], "the model table")
    return [name for name in model_table.columns if name not in (KEY_COL, LABEL_COL)]


def _summarise_runs(
    spark: SparkSession, runs: dict[str, DataFrame], run_col: str
) -> DataFrame:
    columns = [LABEL_COL, PATTERN_COL, "sample_rows", SCORE_COL]
    scored = union_all(
        project(scores, {run_col: literal(name)}, keep=columns)
        for name, scores in runs.items()
    )
    return summarise_scores(
        create_small_table(spark, [(name,) for name in runs], f"{run_col} string"),
        scored,
        run_col,
    )


def summarise_scores(runs: DataFrame, scored: DataFrame, run_col: str) -> DataFrame:
    """Left-join counts and AUC to ``runs`` on ``run_col``. Runs without scores get zero counts and a null AUC."""
    pattern_stats = aggregate(
        scored,
        [run_col, PATTERN_COL],
        {"cases": "count(*)", "sample": "max(sample_rows)"},
    )
    count_exprs = {
        "scored_cases": "sum(cases)",
        "models": "count_if(sample > 0)",
        "fallback_cases": "sum(IF(sample = 0, cases, 0))",
        "sample_rows": "sum(sample)",
    }
    return (
        runs.join(aggregate(pattern_stats, [run_col], count_exprs), run_col, "left")
        .join(area_under_roc(scored, [run_col]).select(run_col, "auc"), run_col, "left")
        .fillna(0, list(count_exprs))
    )
