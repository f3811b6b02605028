"""Stacking replicates each sample row for the fold models, so rows must contain only the features their model uses."""

import numpy as np
import pyarrow as pa

from riskframe.learning import sets
from riskframe.learning.boosting import Boosted
from riskframe.learning.by_pattern import draw_samples
from riskframe.learning.stacking import StackedLearner
from riskframe.learning.trees import TreeParams
from riskframe.operators.patterns import build_pools, with_patterns
from riskframe.storage import materialize
from tests.other_cluster import make_continuous_dataset


def test_fold_models_receive_only_their_pattern_features(spark, monkeypatch):
    features, labels = make_continuous_dataset(400, 1)
    table = pa.table(
        {
            "case_id": range(400),
            "target": labels.astype(np.int64),
            **dict(zip("abcd", features.T)),
        }
    )
    cases = materialize(with_patterns(spark.createDataFrame(table), list("abcd")))
    samples = draw_samples(
        build_pools(cases, spark.range(0b1010, 0b1011).toDF("pattern"))
    )
    base_learner = Boosted(trees=1, shape=TreeParams(depth=2))
    original_pack = sets.pack_by_set
    feature_counts = []
    expected = base_learner.fit(samples).first().trees

    def record_feature_count(df, set_rows):
        feature_counts.append(df.selectExpr("max(size(features))").first()[0])
        return original_pack(df, set_rows)

    monkeypatch.setattr(sets, "pack_by_set", record_feature_count)
    assert StackedLearner(base_learner).fit(samples).first().trees == expected
    assert feature_counts == [2]
