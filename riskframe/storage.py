"""Utilities for Hadoop file system paths and for materializing intermediate tables in shared storage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Spark decodes thousands of rows per row group at once, so large rows (whole models or blocks) need small row groups.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(2 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_scope")


def subpath(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class Location:
    """A file or folder on any Hadoop file system. Intended for directory listings, marker files and settings."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """Return the folder's sorted entry names. Entries that Spark ignores are included only if ``hidden`` is set."""
        if not self.is_folder():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        names = (paths[index].getName() for index in range(len(paths)))
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def first_line(self) -> str:
        """Read up to the first line feed, decompressing according to the file extension."""
        stream = self._fs.open(self._path)
        try:
            codec = self._hadoop.io.compress.CompressionCodecFactory(
                self._conf
            ).getCodec(self._path)
            if codec:
                stream = codec.createInputStream(stream)
            line = self._hadoop.io.Text()
            self._hadoop.util.LineReader(stream, b"\n").readLine(line)
            return line.toString()
        finally:
            stream.close()

    def write_record(self, record: dict) -> None:
        """Write one line of JSON. A new file is created atomically, so its existence can serve as a marker."""
        self.write_lines([json.dumps(record)])

    def write_lines(self, lines: Iterable[str]) -> None:
        is_new = not self.exists()
        write_path = (
            self._hadoop.fs.Path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
            if is_new
            else self._path
        )
        stream = self._fs.create(write_path, True)
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()
        if is_new and not self._fs.rename(write_path, self._path):
            raise OSError(f"could not write {self._path.toString()}")

    def read_record(self) -> dict | None:
        """Read the JSON record, or return None if the file is missing or partially written."""
        try:
            return json.loads(self.first_line()) if self.exists() else None
        except json.JSONDecodeError:
            return None


class ScratchFolder(Location):
    """A temporary folder in shared storage, deleted on application exit or when ``remove`` is called."""

    def __init__(self, spark: SparkSession):
        self.path = new_folder_path(spark, "scratch")
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        _scoped_scratch_folders.get([]).append(self)

    def hold(self, table: DataFrame, **options: str) -> DataFrame:
        """Append ``table`` to this folder as Parquet and return a DataFrame over the whole folder."""
        table.write.options(**options).parquet(self.path, mode="append")
        return table.sparkSession.read.schema(table.schema).parquet(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. DataFrames that read them must not be used afterwards."""
    created_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return subpath(
        get_shared_folder(spark), "riskframe", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared folder."""
    return str(output_dir) if output_dir else new_folder_path(spark, "output")


def materialize(table: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Downstream steps benefit from column pruning, and executor loss never triggers recomputation of the table.
    """
    return ScratchFolder(table.sparkSession).hold(table, **options)


class SettingsMismatchError(ValueError):
    """Raised when stored output was produced with different features or settings than those requested."""


def save_or_validate_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Save the settings if none are stored, or raise ``SettingsMismatchError`` if the stored ones differ."""
    location = Location(spark, path)
    stored = location.read_record()
    if stored is None:
        location.write_record(settings)
    elif stored != settings:
        mismatched_keys = sorted(
            key for key in stored | settings if stored.get(key) != settings.get(key)
        )
        raise SettingsMismatchError(
            f"{path} was written with other {', '.join(mismatched_keys)}"
        )
