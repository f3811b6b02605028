"""Cases that are identical after binning are deduplicated into one weighted row, which should add no training cost."""

import numpy as np
import pyarrow as pa
import pytest

from riskframe.learning import forest


@pytest.mark.parametrize("rows", [5, 6, 7, 60_000])
def test_deserialized_block_does_not_resample_duplicate_rows(rows, monkeypatch):
    counts = np.resize([1, 2, 1, 150, 1], rows)
    labels = np.arange(rows) % 3 == 0
    bins = [index.to_bytes(2, "big") for index in range(rows)]
    serialized = forest._serialize_block(
        10,
        3,
        pa.table(
            {"bins": bins, "positive": labels, "copies": counts, "block": [4] * rows}
        ),
    )
    monkeypatch.delattr(forest._BinnedBlock, "draw_repeated")
    [block] = forest._deserialize_blocks(serialized.to_batches())
    for tree in range(3):
        rng = np.random.default_rng([10, tree, 4])
        weights = forest._POISSON_THRESHOLDS.searchsorted(
            rng.integers(2**16, size=rows, dtype=np.uint16)
        )
        weights[counts > 1] = rng.poisson(counts[counts > 1])
        assert np.array_equal(block.marks(10, tree), 2 * weights + labels)


def test_duplicate_rows_do_not_require_extra_passes(spark, monkeypatch):
    cases_df = spark.range(16_000).selectExpr(
        "id AS case_id", "int(id % 101 < id % 16 * 5 + 5) AS target", "id % 16 AS a"
    )
    original_per_group = forest._per_group
    group_cols = []

    def spy_per_group(df, group_col, *args):
        group_cols.append(group_col)
        return original_per_group(df, group_col, *args)

    monkeypatch.setattr(forest, "_per_group", spy_per_group)
    assert forest.Forest(trees=1, branch_rows=100).importance(
        cases_df, ["a"], 16_000
    ) == [1]
    assert group_cols.count("fit") <= 3
