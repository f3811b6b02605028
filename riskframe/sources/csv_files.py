"""Read and write CSV with headers, preserving quotes, line breaks and surrounding whitespace. Empty fields are null.

A *shard* is one file, or one directory of part files that were written together.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskframe.columns import (
    KEY_COL,
    SCORE_COL,
    SHARD_COL,
    STRUCTURAL_COLUMN_TYPES,
    WEEK_COL,
    SchemaError,
    require_columns,
)
from riskframe.functions.text import quoted
from riskframe.operators.tables import require_unique, union_all
from riskframe.session import map_concurrently
from riskframe.sources.schema import (
    cast_by_suffix,
    cast_columns,
    infer_types,
    nan_to_null,
    resolve_loose_types,
)
from riskframe.storage import Location, subpath

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging-)")
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Header(NamedTuple):
    """A shard's column names and line separator."""

    names: tuple[str, ...]
    line_end: str

    @classmethod
    def of(cls, spark: SparkSession, shard: str) -> Header:
        part_files = Location(spark, shard).names()
        line = Location(spark, subpath(shard, *part_files[:1])).first_line()
        names = tuple(
            next(
                csv.reader(
                    [line.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")]
                )
            )
        )
        if not names or len(set(names)) < len(names):
            raise SchemaError(
                f"{shard} does not start with a header of distinct column names"
            )
        return cls(names, "\r\n" if line.endswith("\r") else "\n")

    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.names])

    def reader_options(self, line_breaks: bool = True) -> dict[str, str]:
        """Return CSV reader options that fail on a header mismatch instead of matching columns by position."""
        return _READ_OPTIONS | (
            {"multiLine": "true", "lineSep": self.line_end} if line_breaks else {}
        )


def has_line_breaks(spark: SparkSession, shards: Sequence[str]) -> bool:
    """Return whether any quoted field spans lines. File splits are scanned in parallel, stopping at the first match."""
    has_unbalanced_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return not spark.read.text(list(shards)).filter(has_unbalanced_quotes).isEmpty()


def parse_shard_number(shard: str) -> int | None:
    """Return the numeric suffix of a shard's name, or None if it has none."""
    suffix_match = re.search(r"[0-9]+\Z", shard.rpartition("/")[2].partition(".")[0])
    return suffix_match and int(suffix_match[0])


def with_shard_numbers(scan: DataFrame) -> DataFrame:
    """Add a ``shard`` column to a file scan if missing, using the numeric suffix of each row's shard name."""
    shard_path = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/part-', 1)"
    )
    stem = f"substring_index(substring_index({shard_path}, '/', -1), '.', 1)"
    shard_number = f"nullif(regexp_extract({stem}, '[0-9]+$', 0), '')"
    return (
        scan
        if SHARD_COL in scan.columns
        else scan.selectExpr("*", f"try_cast({shard_number} AS BIGINT) AS {SHARD_COL}")
    )


def read_shards(
    spark: SparkSession,
    shards: Sequence[str],
    typed: bool = True,
    declared: Mapping[str, str] | None = None,
    numbered: bool = False,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read shards and union them by column name. Raise ``SchemaError`` if their column names differ.

    If ``typed``, cast columns to their ``declared`` type or the type implied by their name suffix, inferring ambiguous
    types from the data. If ``numbered``, add each row's source ``shard`` number. Spark can split a large file across
    tasks only if it has no multiline values. If ``line_breaks`` is None, an initial scan checks for them.
    """
    paths_by_header = defaultdict(list)
    for shard, header in zip(
        shards, map_concurrently(spark, lambda shard: Header.of(spark, shard), shards)
    ):
        paths_by_header[header].append(str(shard))
        if mismatched_cols := set(header.names) ^ set(
            next(iter(paths_by_header)).names
        ):
            raise SchemaError(
                f"{shard} differs from the first shard in the columns {', '.join(sorted(mismatched_cols))}"
            )
    if not paths_by_header:
        raise ValueError("there are no shards to read")
    scans = []
    for header, paths in paths_by_header.items():
        options = header.reader_options(
            has_line_breaks(spark, paths) if line_breaks is None else line_breaks
        )
        scans.append(spark.read.options(**options).csv(paths, header.text_schema()))
    df = union_all(map(with_shard_numbers, scans) if numbered else scans)
    if not typed:
        return df
    declared = dict(declared or {})
    return cast_by_suffix(
        df, declared=resolve_loose_types(df.drop(*declared)) | declared
    )


def read_table(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, str] | None = None,
    if_empty: Mapping[str, str] | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read one table, inferring each type that is not ``declared`` from the whole column.

    All-null columns take their type from ``if_empty``, defaulting to string.
    """
    declared = dict(declared or {})
    raw_df = read_shards(spark, [path], typed=False, line_breaks=line_breaks)
    inferred_types = infer_types(
        raw_df, [name for name in raw_df.columns if name not in declared]
    )
    return cast_columns(raw_df, {**(if_empty or {}), **inferred_types, **declared})


def read_features(spark: SparkSession, path: str, key: str = KEY_COL) -> DataFrame:
    """Read a wide numeric table with one row per key. Duplicate keys and non-numeric values raise an error."""
    header = Header.of(spark, path)
    column_types = STRUCTURAL_COLUMN_TYPES | {key: "bigint", WEEK_COL: "double"}
    schema = ", ".join(
        f"{quoted(name)} {column_types.get(name, 'double')}" for name in header.names
    )
    df = spark.read.options(**header.reader_options(line_breaks=False)).csv(
        str(path), schema
    )
    return require_unique(require_columns(df, [key], str(path)), key, str(path))


def overwrite_output(
    df: DataFrame, path: str, file_format: str, **options: str
) -> None:
    """Overwrite previous Spark output. Raise ``FileExistsError`` without writing if the path contains anything else."""
    location = Location(df.sparkSession, path)
    if location.exists() and not (
        location.is_folder()
        and all(map(_SPARK_OUTPUT_PATTERN.match, location.names(hidden=True)))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    df.write.format(file_format).options(**options).mode("overwrite").save(str(path))


def write_table(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV, overwriting any previous output, and return a DataFrame that reads the written files.

    With ``order_by``, rows are globally sorted when the part files are read in filename order.
    """
    output_df = nan_to_null(df)
    overwrite_output(
        output_df.orderBy(*order_by) if order_by else output_df,
        path,
        "csv",
        **_WRITE_OPTIONS,
    )
    has_string_cols = any(isinstance(field.dataType, StringType) for field in df.schema)
    options = Header(tuple(df.columns), "\n").reader_options(
        line_breaks=has_string_cols
    )
    return df.sparkSession.read.options(**options).csv(str(path), df.schema)


def write_scores(scores_df: DataFrame, path: str) -> DataFrame:
    """Write ``case_id`` and ``score`` to CSV, ordered by ``case_id``."""
    return write_table(scores_df.select(KEY_COL, SCORE_COL), path, order_by=[KEY_COL])
