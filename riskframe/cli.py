"""Command-line interface: ``python -m riskframe JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskframe.plans import (
    ablation,
    assembly,
    audits,
    cleaning,
    evaluation,
    feature_lists,
    histories,
    incremental,
    patterns,
    sampling,
    scoring,
    screening,
    separation,
    single_models,
    workflow,
)
from riskframe.session import build_session
from riskframe.sources.csv_files import write_table
from riskframe.storage import subpath
from riskframe.streaming import ingest, totals
from riskframe.streaming.scoring import stream_score_cases

JOBS: tuple[Callable[..., DataFrame], ...] = (
    workflow.run_credit_workflow,
    workflow.select_features_and_evaluate,
    assembly.build_train_table,
    assembly.build_test_table,
    assembly.build_model_table,
    assembly.split_features_and_labels,
    assembly.case_credit_summary,
    assembly.compare_train_and_test_tables,
    incremental.refresh_model_table_by_month,
    incremental.upsert_late_shards,
    histories.count_approved_applications,
    histories.debitcard_totals,
    histories.attach_payment_totals,
    histories.first_payment_per_case,
    histories.join_unreduced_history,
    cleaning.type_bureau_summary,
    cleaning.infer_loose_types,
    cleaning.quarantine_malformed_values,
    cleaning.audit_category_codes,
    cleaning.apply_custom_recodes,
    audits.audit_source_keys,
    audits.audit_record_dates,
    audits.null_profile,
    audits.source_coverage,
    audits.class_counts_by_week,
    audits.monthly_feature_gaps,
    screening.screen_all_sources,
    screening.screen_applprev,
    screening.screen_bureau_a,
    screening.screen_bureau_b,
    screening.screen_bureau_payments,
    screening.screen_debitcard,
    screening.screen_deposit,
    screening.screen_other,
    screening.screen_person,
    screening.screen_static_cb,
    screening.screen_static_joined,
    screening.screen_static_segments,
    screening.screen_tax_registries,
    screening.screen_model_table,
    screening.static_complete_cases,
    patterns.case_null_patterns,
    patterns.distinct_patterns,
    patterns.wide_null_patterns,
    patterns.approx_pattern_growth,
    patterns.pattern_pools,
    patterns.plan_pattern_training,
    patterns.pattern_training_samples,
    sampling.downsample_majority,
    sampling.approx_downsample_majority,
    sampling.stratified_folds,
    single_models.fit_logistic,
    single_models.predict_logistic,
    single_models.fit_boosted,
    single_models.fit_stacked,
    single_models.out_of_fold_scores,
    evaluation.evaluate_logistic,
    evaluation.evaluate_boosted,
    evaluation.evaluate_stacked,
    evaluation.evaluate_files,
    evaluation.evaluate_out_of_time,
    evaluation.compare_learners,
    evaluation.cross_validate_patterns,
    evaluation.holdout_leakage_gap,
    evaluation.auc_by_pattern,
    evaluation.score_calibration,
    evaluation.score_on_full_pools,
    ablation.measure_source_value,
    ablation.compare_with_single_model,
    evaluation.score_test_delivery,
    feature_lists.score_with_feature_list,
    scoring.score_new_cases,
    scoring.train_pattern_models,
    scoring.score_from_store,
    scoring.score_with_saved_models,
    scoring.explain_scores,
    scoring.resume_pattern_training,
    scoring.pattern_logistic_coefficients,
    separation.roc_auc,
    separation.roc_curve,
    separation.weekly_auc,
    separation.feature_auc,
    separation.approx_feature_auc,
    separation.feature_drift,
    ingest.stream_typed_ingest,
    totals.stream_payment_totals,
    totals.stream_approved_applications,
    totals.stream_pattern_counts,
    stream_score_cases,
)

_OPTIONS = {
    "input_dir": ("--input", {"help": "folder with the input tables"}),
    "test_dir": (
        "--test-input",
        {"help": "folder with the tables of the unlabelled cases"},
    ),
    "features": (
        "--features",
        {
            "nargs": "+",
            "help": "feature names in order, or @FILE with one on each line",
        },
    ),
    "model_table": ("--model-table", {"help": "a written model table to train on"}),
    "cases": (
        "--cases",
        {"help": "CSV of the cases to score, with the model table's features"},
    ),
    "labels": ("--labels", {"help": "CSV of case_id and target"}),
    "learner": ("--learner", {"choices": list(evaluation.LEARNERS)}),
    "holdout": (
        "--holdout",
        {
            "choices": ["all", "first"],
            "help": "which scored cases are kept out of training",
        },
    ),
    "months": (
        "--months",
        {"type": int, "nargs": "+", "help": "decision months to rebuild, as yyyyMM"},
    ),
    "weeks": (
        "--weeks",
        {"type": int, "help": "how many of the last labelled weeks to hold out"},
    ),
    "score": ("--score", {"help": "the application column to use as the risk score"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on a value that does not fit"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "most files to take into one batch"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one option per job parameter."""
    summary = "Credit-risk features and models on Spark."
    parser = argparse.ArgumentParser(
        prog="riskframe", description=summary, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the outputs"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                flag, option_kwargs = _OPTIONS[name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    dest=name,
                    required=required,
                    default=argparse.SUPPRESS,
                    **option_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. If the job writes no output itself, save the result under the job's name."""
    args = vars(build_parser().parse_args(argv))
    job, spark = args.pop("job"), build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, **args)
    else:
        output_path = subpath(args.pop("output_dir"), job.__name__)
        result_df = write_table(job(spark, **args), output_path)
    result_df.show(50, truncate=40)
