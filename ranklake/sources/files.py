"""Distributed file listing and reading.

Spark's file sources skip empty files and names such as ``_draft.csv`` or ``x._COPYING_``.
Loaders must load those files and audits must report them, so this listing includes every file.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import batched

import pyarrow as pa
from pyarrow.fs import (
    FileSelector,
    FileSystem,
    FileType,
    HadoopFileSystem,
    LocalFileSystem,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.functions.naming import has_extension
from ranklake.jvm import get_hadoop_overrides, qualify_path, resolve_path
from ranklake.operators.distribution import task_count
from ranklake.operators.per_row import map_rows
from ranklake.workspace import materialize

_URI_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
_ENTRY_SCHEMA = "file_path string, file_size bigint, is_folder boolean"
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024


class Folder:
    """A Hadoop folder that can be accessed from executor tasks. Paths within it start with a slash.

    The URI is first resolved by the session's Hadoop file system, so mount tables apply. ``file:`` URIs are accessed
    directly. Other schemes use the matching Hadoop client through libhdfs, with the session's configuration.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._scheme, self._host, self._base = _URI_PATTERN.fullmatch(
            resolve_path(spark, path)
        ).groups(default="")
        self._settings = {} if self._scheme == "file" else get_hadoop_overrides(spark)
        self._filesystem = None

    def locate(self, path: str) -> tuple[FileSystem, str]:
        """Return the Arrow file system (connected once per task) and the absolute path for ``path``."""
        if self._filesystem is None and self._scheme == "file":
            self._filesystem = LocalFileSystem()
        elif self._filesystem is None:
            self._filesystem = HadoopFileSystem(
                f"{self._scheme}://{self._host}",
                0,
                replication=0,
                extra_conf=self._settings,
            )
        return self._filesystem, self._base.rstrip("/") + path or "/"

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream that creates or overwrites only the file at ``path``.

        Data is written to a hidden temporary file and then renamed, so readers never see a partial file
        and task retries are safe.
        """
        if not path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} is not a path inside the output folder")
        filesystem, target_path = self.locate(path)
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, target_path)

    def open(self, path: str | None) -> AbstractContextManager[pa.NativeFile | None]:
        """Open a file for reading. The context yields None if the path is null or missing, or permission is denied."""
        if path is None:
            return nullcontext()
        filesystem, full_path = self.locate(path)
        try:
            return filesystem.open_input_file(full_path)
        except (FileNotFoundError, PermissionError):
            return nullcontext()


def list_files(
    spark: SparkSession, root: str, levels: int = 1, recursive: bool = False
) -> DataFrame:
    """List ``file_path`` and ``file_size`` for files up to ``levels`` deep in ``root`` (any depth if ``recursive``).

    The folders at each level are distributed across tasks to list the next level. The result is
    materialized so that downstream steps see the same files and Spark knows the row count.
    """
    folder = Folder(spark, root)
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "0L AS file_size", "true AS is_folder"
    )
    for _ in range(levels - 1):
        entries = _expand_folders(entries, folder, False).repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return materialize(
        _expand_folders(entries, folder, recursive)
        .where(~F.col("is_folder"))
        .drop("is_folder")
    )


def repartition_by_file_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on the read cost estimated from ``file_size``, and drop that column."""
    total_cost_bytes = (
        files_df.agg(F.sum(F.col("file_size") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    return files_df.drop("file_size").repartition(
        task_count(files_df.sparkSession, total_cost_bytes)
    )


def with_content(files_df: DataFrame, root: str, path: str = "file_path") -> DataFrame:
    """Add each file's bytes as ``content``, or null if the path is null or missing, or permission is denied."""
    folder = Folder(files_df.sparkSession, root)

    def read_file(file_path: str | None) -> dict:
        with folder.open(file_path) as source:
            return {} if source is None else {"content": source.read()}

    return map_rows(files_df, read_file, [path], "content binary")


def list_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the files in a folder that match ``*.<extension>``, adding the ``folder`` name and ``file_name``."""
    folder_name = posixpath.basename(qualify_path(spark, folder))
    name_columns = {
        "folder": F.lit(folder_name),
        "file_name": F.substr("file_path", F.lit(2)),
    }
    return (
        list_files(spark, folder)
        .withColumns(name_columns)
        .where(has_extension("file_name", extension))
    )


def read_listed_files(
    files_df: DataFrame, root: str, path: str = "file_path"
) -> DataFrame:
    """Read the files in a listing, replacing ``file_size`` with ``content``."""
    return with_content(repartition_by_file_size(files_df), root, path)


def read_html_folder(spark: SparkSession, folder: str, levels: int = 1) -> DataFrame:
    """Read each non-empty ``<page_id>.html`` file into one row of ``page_id`` and ``html``. Other files are ignored.

    Increase ``levels`` for files sharded into subfolders, which are then listed in parallel.
    """
    page_id = F.regexp_extract("file_path", r"/(-?[0-9]+)\.html\z", 1).try_cast("long")
    files_df = list_files(spark, folder, levels).withColumn("page_id", page_id)
    pages_df = read_listed_files(
        files_df.where("page_id is not null and file_size > 0"), folder
    )
    return pages_df.select(
        "page_id", F.make_valid_utf8(F.col("content").cast("string")).alias("html")
    )


def _expand_folders(entries: DataFrame, root: Folder, recursive: bool) -> DataFrame:
    def expand_entry(entry: dict) -> list[dict]:
        if not entry["is_folder"]:
            return [entry]
        filesystem, full_path = root.locate(entry["file_path"])
        prefix_length = len(full_path.rstrip("/"))
        return [
            {
                "file_path": entry["file_path"] + info.path[prefix_length:],
                "file_size": info.size or 0,
                "is_folder": info.type == FileType.Directory,
            }
            for info in filesystem.get_file_info(
                FileSelector(full_path, recursive=recursive)
            )
        ]

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = (
            child
            for batch in batches
            for entry in batch.to_pylist()
            for child in expand_entry(entry)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(children, 10_000)
        )

    return entries.mapInArrow(expand_partition, _ENTRY_SCHEMA)
