"""Full load: write every CSV file in a folder to the snapshot for the run's minute."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.functions.naming import copy_path, file_stem, snapshot_path, storable
from ranklake.loading.conversion import (
    convert_csv_to_parquet,
    is_readable,
    original_names,
    unreadable,
)
from ranklake.loading.large_files import load_large_files
from ranklake.session import MAX_CSV_BYTES
from ranklake.sinks.files import write_files
from ranklake.sinks.tables import write_and_count
from ranklake.sources.files import read_listed_files, with_content
from ranklake.sources.parquet_files import TEXT_ROW_FORMAT, parse_parquet, typed_values
from ranklake.workspace import materialize

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    folder string, file_name string, dataset string, paths array<string>,
    status string, column_count int, record_count bigint, missing_cells bigint
"""


def load_files(
    files: DataFrame,
    lake: str,
    run_time: datetime,
    root: ColumnOrName,
    quarantine: str,
    text_columns: Sequence[str] = (),
    with_copies: bool = False,
) -> DataFrame:
    """Load CSV files (``file_name``, ``content``) into the lake under their ``root`` and the minute of ``run_time``.

    Unreadable files go to the ``quarantine`` table. ``text_columns`` are always stored as strings,
    and ``with_copies`` also writes a verification copy of each snapshot. Returns the loaded
    files, each with its ``file_path`` in the lake.
    """
    files_with_paths = files.withColumn(
        "paths", _target_paths(root, run_time, with_copies)
    )
    return _write_converted_files(
        convert_csv_to_parquet(files_with_paths, text_columns, root), lake, quarantine
    )


def load_listed_files(
    listing: DataFrame,
    folder: str,
    lake: str,
    run_time: datetime,
    root: ColumnOrName,
    quarantine: str,
    text_columns: Sequence[str] = (),
    with_copies: bool = False,
) -> DataFrame:
    """Like :func:`load_files`, but for a listing of files of any ``file_size``, at ``file_path`` under ``folder``.

    Large files are parsed in chunks, but each still produces the same single Parquet file.
    A very large file is quarantined as multiple rows, each with the ``offset`` of its ``content``.
    """
    logger.info("Loading %s as of %s", folder, run_time)
    files_with_paths = listing.withColumnRenamed("file_path", "source").withColumn(
        "paths", _target_paths(root, run_time, with_copies)
    )
    is_large = F.zeroifnull("file_size") > MAX_CSV_BYTES.of(listing.sparkSession)
    small_files = read_listed_files(files_with_paths.where(~is_large), folder, "source")
    converted = convert_csv_to_parquet(small_files, text_columns, root).withColumn(
        "offset", F.lit(0).cast("long")
    )
    large_files = files_with_paths.where(is_large).select(
        "*", file_stem("file_name").alias("dataset"), original_names(root)
    )
    if not large_files.isEmpty():
        converted = converted.unionByName(
            load_large_files(large_files, folder, lake, text_columns).drop("names")
        )
    return _write_converted_files(converted.drop("source"), lake, quarantine)


def _target_paths(root: ColumnOrName, run_time: datetime, with_copies: bool) -> Column:
    """Return a file's output paths in the lake: its snapshot path, followed by its copy path if requested."""
    path_parts = (
        storable(root),
        timestamp_ntz_literal(run_time),
        storable(file_stem("file_name")),
    )
    return (
        F.array(snapshot_path(*path_parts), copy_path(*path_parts))
        if with_copies
        else F.array(snapshot_path(*path_parts))
    )


def _write_converted_files(
    converted: DataFrame, lake: str, quarantine: str
) -> DataFrame:
    converted = materialize(converted)
    rejected_count = write_and_count(unreadable(converted), quarantine)
    if rejected_count:
        logger.warning(
            "%d CSV files are unreadable; see %s", rejected_count, quarantine
        )
    valid_files = converted.where(is_readable())
    write_files(valid_files.withColumn("file_path", F.explode("paths")), lake)
    return valid_files.withColumn("file_path", F.col("paths")[0]).drop(
        "paths", "content", "offset"
    )


def read_snapshot_cells(
    loaded_files: DataFrame, lake: str, keys: Sequence[str]
) -> DataFrame:
    """Read the snapshot at each ``file_path`` as one row per cell, with each value in the column for its data type."""
    snapshots = parse_parquet(
        with_content(loaded_files.select(*keys, "file_path"), lake), TEXT_ROW_FORMAT
    )
    column = F.get("columns", "column_no")
    return (
        snapshots.select(
            *keys, "columns", F.posexplode("rows").alias("record_no", "cells")
        )
        .select(
            *keys,
            "columns",
            "record_no",
            F.posexplode("cells").alias("column_no", "cell"),
        )
        .select(
            *keys,
            "record_no",
            "column_no",
            column["name"].alias("column_name"),
            column["data_type"].alias("data_type"),
            *typed_values(column["data_type"], F.col("cell")),
        )
    )
