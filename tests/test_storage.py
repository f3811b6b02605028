from types import SimpleNamespace

import pytest

from riskframe.session import map_concurrently
from riskframe.storage import (
    Location,
    SettingsMismatchError,
    save_or_validate_settings,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.comparing import rows_of


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert rows_of(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_cluster_without_shared_folder_raises_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_read_record_returns_none_for_truncated_json(spark, tmp_path):
    (tmp_path / "stage.json").write_text('{"finished": "mo')
    assert Location(spark, tmp_path / "stage.json").read_record() is None


def test_changing_saved_settings_raises_mismatch_error(spark, tmp_path):
    for _ in range(2):
        save_or_validate_settings(
            spark, tmp_path / "settings.json", {"trees": 3, "rate": 0.05}
        )
    with pytest.raises(SettingsMismatchError, match="other trees$"):
        save_or_validate_settings(
            spark, tmp_path / "settings.json", {"trees": 4, "rate": 0.05}
        )
