"""SparkSession setup and helpers for partitioning, concurrent jobs and small DataFrames."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.text import quoted

Item = TypeVar("Item")
Result = TypeVar("Result")

SORTED_TASK_ROWS = 2_000_000
NARROW_TASK_BYTES = 8 * 2**20
_MAX_CONCURRENT_JOBS = 8
_DEFAULTS = {
    "spark.ui.enabled": "false",
    # One feature assembly roughly fills Spark's default codegen cache, so each job would recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
}
# TCP adds about 40 ms per Python task. Local mode only: on clusters the temporary path may be too long for a Unix socket.
_LOCAL_DEFAULTS = (
    {"spark.python.unix.domain.socket.enabled": "true"}
    if sys.platform == "linux"
    else {}
)
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Per-case streaming state is stored on disk in RocksDB unless configured otherwise."""
    local_conf = _LOCAL_DEFAULTS if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("riskframe").config(
        map={**_DEFAULTS, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not spark.sparkContext.getConf().contains(_STATE_STORE_CONF):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the target partition count: the session's shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_sort(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition for a join or window over ``rows`` rows, so that each task sorts about ``SORTED_TASK_ROWS`` rows."""
    num_partitions = math.ceil(rows / SORTED_TASK_ROWS)
    return (
        df.repartition(
            max(num_partitions, parallelism(df.sparkSession)), *map(quoted, keys)
        )
        if num_partitions > 1
        else df
    )


def session_for_narrow_rows(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone a session with smaller partitions, scaling their count with input size. The original is not modified.

    Spark sizes partitions by compressed bytes. Keys, dates and flags expand about 25-fold in a hash table or sort.
    """
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = max(
        int(spark.conf.get(initial_partitions_key, "1")),
        parallelism(spark),
        math.ceil(input_bytes / NARROW_TASK_BYTES),
    )
    new_session.conf.set(initial_partitions_key, num_partitions)
    new_session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", NARROW_TASK_BYTES
    )
    new_session.conf.set("spark.sql.files.maxPartitionBytes", NARROW_TASK_BYTES)
    return new_session


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
