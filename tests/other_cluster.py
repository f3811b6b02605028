"""Model fits that tests rerun in a subprocess with a different core count to check reproducibility."""

from __future__ import annotations

import json
import subprocess
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskframe.learning.boosting import Boosted
from riskframe.learning.forest import Forest
from riskframe.learning.sets import TrainingSets
from riskframe.session import build_session
from tests.made_up import make_training_table


def make_continuous_dataset(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate four tie-free features and labels. The first feature is the most predictive; the last two are noise."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(num_rows, 4))
    return (
        matrix * [1, 1e4, 1e-3, 7],
        rng.logistic(size=num_rows) < 3 * matrix[:, 0] + 1.5 * matrix[:, 1] - 2,
    )


def boosted_scores(spark: SparkSession) -> list[float]:
    train_df = spark.createDataFrame(
        make_training_table({0: make_continuous_dataset(9000, 0)})
    )
    learner = Boosted(trees=5, rate=0.3)
    scored_df = learner.score(
        train_df, learner.fit(TrainingSets.of(train_df, ["model"])), ["model"]
    )
    return [row.score for row in scored_df.orderBy("case_id").collect()]


def forest_importances(spark: SparkSession) -> list[float]:
    matrix, labels = make_continuous_dataset(12_000, 1)
    table = pa.table(
        {
            "case_id": range(len(labels)),
            "target": labels.astype(np.int64),
            **dict(zip("abcd", matrix.T)),
        }
    )
    return Forest(trees=12, depth=6, trees_per_fit=8).importance(
        spark.createDataFrame(table), "abcd", len(labels)
    )


@cache
def on_two_cores() -> dict[str, list[float]]:
    command = [sys.executable, "-m", "tests.other_cluster"]
    output = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=600,
    ).stdout
    return json.loads(output.splitlines()[-1])


if __name__ == "__main__":
    session = build_session("local[2]", {"spark.sql.shuffle.partitions": "3"})
    print(
        json.dumps(
            {fit.__name__: fit(session) for fit in (boosted_scores, forest_importances)}
        )
    )
