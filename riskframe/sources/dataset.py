"""Discover and read the lender's tables by name from one input folder.

A table ``name`` may be stored as ``name.parquet`` or ``name.csv``, as numbered shards such as ``name_0.csv``, or as a
folder ``name`` of files in either format. A ``train_`` or ``test_`` prefix is accepted, and both may be present.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    HOLDOUT_COL,
    KEY_COL,
    LABEL_COL,
    REGISTRY_COL,
    SHARD_COL,
    STRUCTURAL_COLUMN_TYPES,
    require_columns,
)
from riskframe.functions.text import literal, quoted
from riskframe.operators.sampling import in_holdout
from riskframe.operators.tables import derive_columns, project, union_all
from riskframe.session import map_concurrently, session_for_narrow_rows
from riskframe.sources.csv_files import (
    Header,
    read_shards,
    parse_shard_number,
    with_shard_numbers,
)
from riskframe.sources.schema import (
    cast_by_suffix,
    cast_columns,
    cast_expr,
    infer_types,
    resolve_loose_types,
    text_columns,
    union_relaxed,
)
from riskframe.storage import Location, ScratchFolder, subpath

BASE = "case_base"
TAX_TABLE = "tax_registry_1"
TAX_REGISTRIES = {
    "tax_registry_a_1": "a",
    "tax_registry_b_1": "b",
    "tax_registry_c_1": "c",
}

# All tables except the base table. The name suffix is the table's depth: 0 has one row per case, 1 has multiple
# records per case, and 2 has multiple rows per depth-1 record.
SOURCE_TABLES = (
    "static_0",
    "static_cb_0",
    "person_1",
    "applprev_1",
    "other_1",
    "deposit_1",
    "debitcard_1",
    "credit_bureau_a_1",
    "credit_bureau_b_1",
    "credit_bureau_b_2",
    TAX_TABLE,
)

LINE_BREAKS_CONF = "spark.riskframe.csv.lineBreaks"

_CSV_SUFFIX_PATTERN = r"\.csv(?:\.(?:gz|bz2|zst|lz4|snappy|deflate))?"


def depth(source: str) -> int:
    """Return the nesting depth of a source's records below the case level."""
    return int(source.rpartition("_")[2])


class _Shard(NamedTuple):
    path: str
    is_csv: bool
    is_numbered: bool


class Dataset:
    """Reader that opens each table in an input folder once and casts its key, index and label columns.

    The tax registries may be stored as one combined table or as separate tables, and can be requested in either form.
    If the base table has no ``holdout`` column, one is added that holds out 20% of labelled cases by seeded key hash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._entries = Location(spark, self.folder).names()
        self._found: dict[str, list[_Shard]] = {}
        self._delivered: dict[str, DataFrame] = {}
        self._inferred: dict[str, DataFrame] = {}

    def open(self, sources: Iterable[str]) -> Dataset:
        """Open several tables concurrently. Raise ``FileNotFoundError`` if any is missing."""
        tables = {table for source in sources for table in self._stored_in(source)}
        map_concurrently(
            self.spark, self.delivered, sorted(tables - set(self._delivered))
        )
        return self

    def has(self, source: str) -> bool:
        try:
            return bool(self._stored_in(source))
        except FileNotFoundError:
            return False

    def delivered(self, source: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Return a raw table, optionally projected to ``columns``. Non-structural CSV columns remain strings."""
        if source not in self._delivered:
            self._delivered[source] = self._read(source)
        if columns is None:
            return self._delivered[source]
        names = list(dict.fromkeys(columns))
        return project(
            require_columns(self._delivered[source], names, source), {}, keep=names
        )

    def table(self, source: str) -> DataFrame:
        """Return a table with its stored types. CSV types are inferred from all rows, which requires a full scan."""
        if source not in self._inferred:
            df = self.delivered(source)
            types = infer_types(df, text_columns(df)) if self._is_text(source) else {}
            self._inferred[source] = cast_columns(df, types) if types else df
        return self._inferred[source]

    def typed(self, source: str) -> DataFrame:
        """Return a table cast by column suffix. CSV stores no types, so loosely typed columns use type inference."""
        df = self.delivered(source)
        return cast_by_suffix(
            df, declared=resolve_loose_types(df) if self._is_text(source) else None
        )

    def cases(self, *columns: str) -> DataFrame:
        """Return the key and the given base table columns for all loan applications."""
        return self.delivered(BASE, [KEY_COL, *columns])

    def labelled(self, *columns: str) -> DataFrame:
        """Return applications with a non-null label, including the label column."""
        return self.cases(*columns, LABEL_COL).filter(f"{LABEL_COL} IS NOT NULL")

    def unlabelled(self, *columns: str) -> DataFrame:
        """Return applications with a null label, or all applications if the base table has no label column."""
        if LABEL_COL not in self.delivered(BASE).columns:
            return self.cases(*columns)
        return (
            self.cases(LABEL_COL, *columns)
            .filter(f"{LABEL_COL} IS NULL")
            .drop(LABEL_COL)
        )

    def shard_numbers(self, source: str) -> set[int]:
        """Return a table's shard numbers from its shard column if the files have one, otherwise from their names."""
        shards = self._shards(source)
        if SHARD_COL not in self._own_columns(shards[0]):
            return {parse_shard_number(shard.path) for shard in shards}
        return {
            number
            for (number,) in self.delivered(source, [SHARD_COL]).distinct().collect()
        }

    def as_parquet(self, sources: Sequence[str]) -> str:
        """Return a Parquet folder for cheap repeated reads: the input folder, or a typed copy if any source is CSV."""
        if not any(map(self._is_text, sources)):
            return self.folder
        folder = ScratchFolder(self.spark).path
        map_concurrently(
            self.spark,
            lambda name: self.table(name).write.parquet(f"{folder}/{name}.parquet"),
            sources,
        )
        return folder

    def summarise(
        self, sources: Sequence[str], build_report: Callable[[Dataset], DataFrame]
    ) -> DataFrame:
        """Materialize a report on key, date or flag columns, in a session tuned for narrow scans of the input size."""
        tables = {table for source in sources for table in self._stored_in(source)}
        total_bytes = sum(
            Location(self.spark, shard.path).size()
            for table in tables
            for shard in self._shards(table)
        )
        report_df = build_report(
            Dataset(session_for_narrow_rows(self.spark, total_bytes), self.folder).open(
                sources
            )
        )
        folder = ScratchFolder(self.spark)
        return self.spark.read.schema(folder.hold(report_df).schema).parquet(
            folder.path
        )

    def stream(
        self, source: str, schema: Mapping[str, str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns of a table as a file stream, converting NaN to null.

        Files must appear atomically. The format is Parquet unless CSV files exist, which must all share one header.
        Future files cannot be checked for multiline values, so CSV is split only if ``LINE_BREAKS_CONF`` is false.
        """
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path_glob = subpath(
            self.folder,
            f"{{,train_,test_}}{{{','.join(_source_aliases(source))}}}{{,_[0-9]*}}",
        )
        if csv_shard := next(
            (shard for shard in self._shards(source) if shard.is_csv), None
        ):
            header = Header.of(self.spark, csv_shard.path)
            options = header.reader_options(
                line_breaks=self._line_breaks() is not False
            )
            df = reader.options(**options).csv(
                path_glob + "{,.csv,.csv.*}", header.text_schema()
            )
        else:
            schema_ddl = ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in schema.items()
            )
            df = reader.schema(schema_ddl).parquet(path_glob + "{,.parquet}")
            if self._shards(source):
                require_columns(
                    self.spark.read.parquet(self._shards(source)[0].path),
                    schema,
                    source,
                )
        return cast_columns(
            _cast_structural_columns(
                project(require_columns(df, schema, source), {}, schema)
            ),
            schema,
        )

    def _stored_in(self, source: str) -> list[str]:
        """Resolve a source to the names of the physical tables that contain its rows."""
        fallbacks = (
            [TAX_TABLE]
            if source in TAX_REGISTRIES
            else list(TAX_REGISTRIES) if source == TAX_TABLE else []
        )
        for tables in ([source], fallbacks):
            if tables and all(map(self._shards, tables)):
                return tables
        raise FileNotFoundError(f"{self.folder} holds no table {source}")

    def _is_text(self, source: str) -> bool:
        return any(
            shard.is_csv
            for table in self._stored_in(source)
            for shard in self._shards(table)
        )

    def _line_breaks(self) -> bool | None:
        """Return whether CSV values may contain line breaks, or None if the session config does not specify it."""
        return {"true": True, "false": False}.get(
            self.spark.conf.get(LINE_BREAKS_CONF, "").lower()
        )

    def _own_columns(self, shard: _Shard) -> Sequence[str]:
        return (
            Header.of(self.spark, shard.path).names
            if shard.is_csv
            else self.spark.read.parquet(shard.path).columns
        )

    def _read_base(self) -> DataFrame:
        """Union the train and test base tables. The test split may lack the label and holdout columns."""
        shards_by_split = defaultdict(list)
        for shard in self._shards(BASE):
            shards_by_split[
                shard.path.startswith(subpath(self.folder, "test_"))
            ].append(shard)
        dfs = [
            _cast_structural_columns(df)
            for shards in shards_by_split.values()
            for df in self._scans(shards)
        ]
        if any(LABEL_COL in df.columns for df in dfs):
            for name, default_expr in (
                (LABEL_COL, "bigint(NULL)"),
                (HOLDOUT_COL, in_holdout()),
            ):
                dfs = [
                    (
                        df
                        if name in df.columns
                        else derive_columns(df, {name: default_expr})
                    )
                    for df in dfs
                ]
        return union_relaxed(dfs)

    def _read(self, source: str) -> DataFrame:
        if self._stored_in(source) == [BASE]:
            return self._read_base()
        if self._stored_in(source) == [source]:
            return union_relaxed(
                [
                    _cast_structural_columns(df)
                    for df in self._scans(self._shards(source))
                ]
            )
        if source in TAX_REGISTRIES:
            combined_df = require_columns(
                self.delivered(TAX_TABLE), [REGISTRY_COL], TAX_TABLE
            )
            return combined_df.filter(
                f"{REGISTRY_COL} = {literal(TAX_REGISTRIES[source])}"
            )
        dfs = [
            derive_columns(self.delivered(name), {REGISTRY_COL: literal(tag)})
            for name, tag in TAX_REGISTRIES.items()
        ]
        return union_all(dfs, fill_missing=True)

    def _scans(self, shards: list[_Shard]) -> Iterable[DataFrame]:
        """Yield one scan per group of compatible shards, so the query plan does not grow with the shard count."""
        parquet_paths = [shard.path for shard in shards if not shard.is_csv]
        dfs = dict(
            zip(
                parquet_paths,
                map_concurrently(
                    self.spark,
                    lambda path: self.spark.read.parquet(path),
                    parquet_paths,
                ),
            )
        )
        path_groups = defaultdict(list)
        for shard in shards:
            path_groups[
                None if shard.is_csv else dfs[shard.path].schema, shard.is_numbered
            ].append(shard.path)
        for (schema, numbered), paths in path_groups.items():
            if schema is None:
                yield read_shards(
                    self.spark,
                    paths,
                    typed=False,
                    numbered=numbered,
                    line_breaks=self._line_breaks(),
                )
            else:
                df = (
                    dfs[paths[0]]
                    if len(paths) == 1
                    else self.spark.read.schema(schema).parquet(*paths)
                )
                yield with_shard_numbers(df) if numbered else df

    def _shards(self, source: str) -> list[_Shard]:
        if source not in self._found:
            pattern = re.compile(
                rf"(?:train_|test_)?(?:{'|'.join(_source_aliases(source))})(_\d+)?(?:\.parquet|{_CSV_SUFFIX_PATTERN})?"
            )
            self._found[source] = [
                shard
                for match in filter(None, map(pattern.fullmatch, self._entries))
                for shard in self._shards_at(
                    subpath(self.folder, match[0]), is_numbered=bool(match[1])
                )
            ]
        return self._found[source]

    def _shards_at(self, path: str, is_numbered: bool) -> list[_Shard]:
        """List shards recursively. A file, a Parquet folder or a folder of CSV part files counts as one shard."""
        children = (
            [] if path.endswith(".parquet") else Location(self.spark, path).names()
        )
        if not children:
            return [
                _Shard(
                    path,
                    bool(re.search(rf"{_CSV_SUFFIX_PATTERN}\Z", path)),
                    is_numbered,
                )
            ]
        is_csv = self._shards_at(subpath(path, children[0]), is_numbered)[0].is_csv
        if not is_csv or all(name.startswith("part-") for name in children):
            return [_Shard(path, is_csv, is_numbered)]
        return [
            shard
            for name in children
            for shard in self._shards_at(subpath(path, name), is_numbered=True)
        ]


def _source_aliases(source: str) -> tuple[str, ...]:
    return (BASE, "base") if source == BASE else (source,)


def _cast_structural_columns(df: DataFrame) -> DataFrame:
    """Cast key, index and label columns. A malformed value fails the job, as its row cannot be identified or used."""
    cast_exprs = {
        field.name: cast_expr(field, STRUCTURAL_COLUMN_TYPES[field.name], strict=True)
        for field in df.schema
        if field.name in STRUCTURAL_COLUMN_TYPES
        and field.dataType.simpleString() != STRUCTURAL_COLUMN_TYPES[field.name]
    }
    return derive_columns(df, cast_exprs) if cast_exprs else df
