"""CSV-to-Parquet conversion with a separate schema per file, shared by all loaders."""

import json
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.naming import file_stem, has_extension, snapshot_path, storable
from ranklake.operators.distribution import compute_once
from ranklake.sinks.files import to_parquet_bytes, write_files
from ranklake.sources.csv_files import parse_csv, typed_columns
from ranklake.sources.parquet_files import ARROW_TYPES, NAMES_METADATA_KEY

QUARANTINE_SCHEMA = (
    "file_id bigint, folder string, file_name string, status string, content binary"
)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files eligible for loading: those matching ``*.csv`` in their folder."""
    return files.where(has_extension("file_name", "csv"))


def is_readable() -> Column:
    """Return a predicate that is true for successfully parsed or converted files."""
    return F.col("status") == "ok"


def original_names(root: ColumnOrName) -> Column:
    """Build the ``names`` column stored with a snapshot: the file's original ``root`` and dataset names."""
    return F.array(root, file_stem("file_name")).alias("names")


def convert_csv_to_parquet(
    files: DataFrame, text_columns: Sequence[str] = (), root: ColumnOrName = "folder"
) -> DataFrame:
    """Convert the ``content`` of each readable CSV file to Snappy Parquet. Unreadable files keep their content.

    Adds ``dataset`` (the file stem), ``status``, ``record_count``, ``column_count`` and ``missing_cells``.
    """
    return compute_once(parse_csv(files), columns=typed_columns(text_columns)).select(
        *files.drop("content").columns,
        file_stem("file_name").alias("dataset"),
        "status",
        "record_count",
        "column_count",
        "missing_cells",
        F.coalesce(to_parquet("columns", original_names(root)), "content").alias(
            "content"
        ),
    )


def to_parquet(columns: ColumnOrName, names: ColumnOrName) -> Column:
    """Serialize a file's ``typed_columns`` as a Snappy Parquet file, with its :func:`original_names` in the footer."""

    @F.arrow_udf("binary")
    def encode(columns_per_file: pa.Array, names_per_file: pa.Array) -> pa.Array:
        return pa.array(
            map(_encode_parquet, columns_per_file, names_per_file.to_pylist()),
            pa.binary(),
        )

    return encode(columns, names)


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their source columns, failure ``status`` and raw bytes."""
    source_cols = [
        column
        for column in ("file_id", "folder", "file_name", "offset")
        if column in parsed.columns
    ]
    return parsed.where(~is_readable()).select(*source_cols, "status", "content")


def store_snapshots(
    converted: DataFrame, lake: str, root: ColumnOrName, time: ColumnOrName
) -> None:
    """Write converted files to their snapshot paths, overwriting only snapshots of the same dataset and minute."""
    write_files(
        converted.withColumn("file_path", build_snapshot_path(root, time)), lake
    )


def build_snapshot_path(root: ColumnOrName, time: ColumnOrName) -> Column:
    """Build the snapshot path of a converted file, shortening names to fit file system limits."""
    return snapshot_path(storable(root), time, storable("dataset"))


def _encode_parquet(columns: pa.ListScalar, names: list[str]) -> bytes | None:
    if not columns.is_valid:
        return None
    arrays = []
    for column in columns:
        cells = column["cells"].values
        data_type = column["data_type"].as_py()
        normalized = pc.ascii_ltrim(cells, "+") if data_type == "bigint" else cells
        arrays.append(normalized.cast(ARROW_TYPES[data_type]))
    header = [column["name"].as_py() for column in columns]
    return to_parquet_bytes(
        pa.Table.from_arrays(
            arrays, header, metadata={NAMES_METADATA_KEY: json.dumps(names)}
        )
    )
