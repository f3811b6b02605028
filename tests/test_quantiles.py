import numpy as np

from riskframe.learning.blocks import Blocks
from riskframe.learning.quantiles import compute_distinct_cuts
from tests.made_up import make_training_table


def test_computes_exact_quantiles_without_storing_blocks(spark, monkeypatch):
    """Within each of the last two features, values differ only in their low 16 bits."""
    matrix = np.float32(
        np.random.default_rng(0).normal(size=(3001, 5)) * [1, 1e37, 1e-40, 1, 1]
        + [0, 0, 0, 5e4, -5e4]
    )
    df = spark.createDataFrame(
        make_training_table({0: (matrix, np.arange(3001) % 2)})
    ).repartition(3)
    monkeypatch.delattr(Blocks, "_store")
    expected = np.quantile(matrix, np.arange(1, 16) / 16, axis=0, method="inverted_cdf")
    np.testing.assert_array_equal(compute_distinct_cuts(df, 3001, bins=16), expected.T)
