import inspect

import pytest

from riskframe.cli import JOBS, build_parser, main
from tests.comparing import read_csv_lines


def test_job_writes_to_output_directory(spark, sample_tables, tmp_path):
    main(
        [
            "refresh_model_table_by_month",
            "--input",
            sample_tables,
            "--output",
            str(tmp_path),
            "--months",
            "202103",
        ]
    )
    assert [path.name for path in (tmp_path / "model_by_month").glob("MONTH=*")] == [
        "MONTH=202103"
    ]


def test_report_is_saved_under_job_name_and_printed(
    spark, sample_tables, tmp_path, capsys
):
    main(
        [
            "roc_auc",
            "--input",
            sample_tables,
            "--output",
            str(tmp_path),
            "--score",
            "annuity_780A",
        ]
    )
    assert (
        read_csv_lines(tmp_path / "roc_auc")[0]
        == "positives,negatives,auc,unscored_cases,unlabelled_scores"
    )
    assert "unscored_cases" in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS)
def test_every_job_parameter_has_cli_option(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job.__name__, "--help"])
    options = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("  --")
    ]
    assert len(options) == len(
        {*inspect.signature(job).parameters, "output_dir"} - {"spark"}
    )
