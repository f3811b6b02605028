"""Column recoding with user-defined Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskframe.functions.missing import without_nan

Step = Callable[[DataFrame], DataFrame]


def map_values(
    column: str, func: Callable[[Any], Any], return_type: str, into: str | None = None
) -> Step:
    """Build a transform that applies ``func`` to each value of a column, in place or ``into`` a new column.

    Null and NaN map to null without calling ``func``. It must depend only on its input, because it is called once per
    distinct value in each Arrow batch.
    """

    def transform(df: DataFrame) -> DataFrame:
        spark_type = DataType.fromDDL(return_type)
        arrow_type = to_arrow_type(spark_type)

        @arrow_udf(spark_type)
        def recode_batch(values: pa.Array) -> pa.Array:
            encoded = values.dictionary_encode()
            results = pa.array(
                [func(value) for value in encoded.dictionary.to_pylist()], arrow_type
            )
            return results.take(encoded.indices)

        return df.withColumn(
            into or column, recode_batch(expr(without_nan(df.schema[column])))
        )

    return transform


def pipe(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply DataFrame transforms in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
