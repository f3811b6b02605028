"""Check that task size stays bounded as input grows. These tests lower the target sizes instead of using larger tables."""

import uuid

from riskframe import session
from riskframe.plans import audits, histories, patterns
from tests.comparing import assert_same_table


def get_max_stage_tasks(spark, build_df) -> int:
    """Return the maximum task count across the stages needed to build and evaluate a DataFrame."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def assert_same_rows_from_more_tasks(
    spark, monkeypatch, job, tables, setting_name, task_size
):
    expected = job(spark, tables)
    default_parallelism = session.parallelism(spark)
    original_conf = spark.conf.getAll
    monkeypatch.setattr(session, setting_name, task_size)
    assert (
        get_max_stage_tasks(spark, lambda: job(spark, tables)) > 2 * default_parallelism
    )
    assert_same_table(job(spark, tables), expected)
    assert spark.conf.getAll == original_conf


def test_narrow_row_session_inherits_config_and_scales_partitions_with_input_size(
    spark, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    narrow_session = session.session_for_narrow_rows(
        spark, 5000 * session.NARROW_TASK_BYTES
    )
    assert narrow_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (
        narrow_session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        == "5000"
    )


def test_date_audit_scales_tasks_with_input_size(spark, monkeypatch, sample_tables):
    job = audits.audit_record_dates
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "NARROW_TASK_BYTES", 1024
    )


def test_pattern_growth_scales_tasks_with_input_size(spark, monkeypatch, sample_tables):
    job = patterns.approx_pattern_growth
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "NARROW_TASK_BYTES", 1024
    )


def test_key_audit_scales_tasks_with_input_size(spark, monkeypatch, sample_tables):
    job = audits.audit_source_keys
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "NARROW_TASK_BYTES", 1024
    )


def test_wide_null_patterns_scales_tasks_with_input_size(
    spark, monkeypatch, sample_tables
):
    job = patterns.wide_null_patterns
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "NARROW_TASK_BYTES", 1024
    )


def test_pool_row_numbering_limits_rows_per_task(spark, monkeypatch, sample_tables):
    job = patterns.pattern_training_samples
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "SORTED_TASK_ROWS", 30
    )


def test_attach_payment_totals_limits_rows_per_task(spark, monkeypatch, sample_tables):
    job = histories.attach_payment_totals
    assert_same_rows_from_more_tasks(
        spark, monkeypatch, job, sample_tables, "SORTED_TASK_ROWS", 100
    )
