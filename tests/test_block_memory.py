"""Memory usage tests. Float blocks are large records, so executors must not accumulate them on the heap."""

from contextlib import closing

from riskframe.learning import blocks
from tests.made_up import make_training_table
from tests.other_cluster import make_continuous_dataset


def make_packed_blocks(spark, sizes):
    train_df = spark.createDataFrame(
        make_training_table(
            {
                set_id: make_continuous_dataset(size, set_id)
                for set_id, size in enumerate(sizes)
            }
        )
    )
    return blocks.pack_by_set(
        train_df.withColumnRenamed("model", blocks.SET_NUMBER_COL), sizes
    )


def test_blocks_are_sorted_by_descending_size_within_partitions(spark):
    sizes = [10, 20, 600] * spark.sparkContext.defaultParallelism
    sizes_by_partition = (
        make_packed_blocks(spark, sizes)
        .rdd.map(lambda block: block.contents[0].rows)
        .glom()
        .collect()
    )
    assert sorted(sum(sizes_by_partition, [])) == sorted(sizes)
    assert sizes_by_partition == [
        sorted(block_sizes, reverse=True) for block_sizes in sizes_by_partition
    ]


def test_blocks_are_not_cached_in_memory_until_rewritten(spark):
    with closing(
        blocks.Blocks(make_packed_blocks(spark, [200]), min_class_rows=1)
    ) as block_store:
        assert not block_store._blocks.getStorageLevel().useMemory
        block_store.rewrite([0], lambda _, matrix, labels: [labels])
        assert block_store._blocks.getStorageLevel().useMemory
