"""Unpack file archive tables, such as ``export_files`` and ``lake_files``, to the filesystem.

This lets folder-based jobs run against an archived copy of their input. The archive also serves as the
inventory: it records the original names of files that had to be renamed for storage, as well as the
files that couldn't be fetched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.naming import storable
from ranklake.operators.distribution import broadcast_if_small, spread
from ranklake.operators.ranking import last_per_group
from ranklake.sinks.files import write_files
from ranklake.sources.files import list_files, read_listed_files
from ranklake.workspace import materialize

_PAGES_PER_SHARD = 10_000


def get_latest_files(file_writes: DataFrame) -> DataFrame:
    """Return each file's latest write. ``content`` is only shuffled if there are too many IDs to broadcast."""
    latest_writes = last_per_group(
        file_writes.drop("content"), ["folder", "file_name"], ["written_at", "file_id"]
    )
    return file_writes.join(
        broadcast_if_small(materialize(latest_writes.select("file_id"))),
        "file_id",
        "left_semi",
    )


def unpack_pages(pages: DataFrame, folder: str) -> None:
    """Write each page's ``html`` to ``<page_id>.html`` as UTF-8, sharded into subfolders by ID range."""
    path = F.format_string(
        "/%d/%d.html", F.floor(F.col("page_id") / _PAGES_PER_SHARD), "page_id"
    )
    write_files(
        pages.select(
            path.alias("file_path"), F.col("html").cast("binary").alias("content")
        ),
        folder,
    )


def unpack_exports(file_writes: DataFrame, root: str) -> DataFrame:
    """Restore the latest version of each export file under ``root`` and return the inventory."""
    segments = F.array_prepend(F.split("file_name", "/"), F.col("folder"))
    return _unpack_files(
        get_latest_files(file_writes).withColumn("segments", segments), root
    )


def unpack_lake(files: DataFrame, root: str) -> DataFrame:
    """Restore a lake's files under ``root`` and return the inventory."""
    path = F.col("file_path")
    relative_path = F.when(path.startswith("/"), F.substr(path, F.lit(2))).otherwise(
        F.concat(F.lit("./"), path)
    )
    return _unpack_files(
        files.withColumn("segments", F.split(relative_path, "/")), root
    )


def locate_unpacked_files(
    inventory: DataFrame, root: str, levels: int, recursive: bool = False
) -> DataFrame:
    """Left join the inventory to the file listing of ``root``, adding a ``found_at`` path (null if missing)."""
    file_listing = list_files(
        inventory.sparkSession, root, levels, recursive
    ).withColumnRenamed("file_path", "found_at")
    return inventory.join(file_listing, F.col("stored_at") == F.col("found_at"), "left")


def read_unpacked_files(
    inventory: DataFrame, root: str, levels: int, recursive: bool = False
) -> DataFrame:
    """Read each inventory row's file under ``root`` into a ``content`` column (null if missing)."""
    located_files = locate_unpacked_files(inventory, root, levels, recursive)
    return read_listed_files(located_files, root, "found_at").drop(
        "stored_at", "found_at"
    )


def _unpack_files(files: DataFrame, root: str) -> DataFrame:
    storage_path = F.concat(
        F.lit("/"), F.array_join(F.transform("segments", storable), "/")
    )
    files_with_paths = files.withColumn("stored_at", storage_path).drop("segments")
    write_files(
        spread(
            files_with_paths.select(F.col("stored_at").alias("file_path"), "content")
        ),
        root,
    )
    return files_with_paths.drop("content")
