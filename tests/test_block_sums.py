from contextlib import closing

import numpy as np
from pyspark import RDD

from riskframe.learning import blocks
from tests.test_block_memory import make_packed_blocks


def test_sets_with_many_blocks_in_few_partitions_are_summed_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 25)
    monkeypatch.setattr(blocks, "FAN_IN", spark.sparkContext.defaultParallelism + 5)
    with closing(
        blocks.Blocks(make_packed_blocks(spark, [500] * 5), min_class_rows=1)
    ) as block_store:
        monkeypatch.delattr(RDD, "partitionBy")
        totals = block_store.total(
            range(5), lambda _, matrix, labels: np.array([len(labels)])
        )
    assert totals == dict.fromkeys(range(5), 500)
