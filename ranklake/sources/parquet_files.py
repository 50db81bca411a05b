"""Readers for Parquet files that have different schemas and may be corrupt.

Spark's Parquet source requires one schema for all files and doesn't expose footers. This module opens each file
with Arrow inside a task and returns its rows as string arrays, so files of any schema fit in one DataFrame.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.jvm import get_max_partition_bytes
from ranklake.operators.per_row import map_rows
from ranklake.sources.cell_text import cells_to_text
from ranklake.sources.files import Folder, repartition_by_file_size

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}

# Footer metadata key for a snapshot's full root and dataset names, which may be shortened in its path.
NAMES_METADATA_KEY = b"ranklake.names"

_TYPE_NAMES = {
    "int64": "bigint",
    "bool": "boolean",
    "large_string": "string",
    "string_view": "string",
}
_FILE_INFO_SCHEMA = """
    status string, row_count bigint, column_count int, row_group_count int, codec string,
    columns array<struct<name: string, data_type: string>>, names array<string>, rows_read bigint, null_cells bigint
"""


class RowFormat(NamedTuple):
    """Output format for a file's rows: ``converted`` maps an Arrow table to values of the Spark ``data_type``."""

    data_type: str
    converted: Callable[[pa.Table], pa.Array]


def _to_text_rows(table: pa.Table) -> pa.Array:
    num_rows, num_cols = table.shape
    cells = pa.chunked_array(
        [chunk for column in table.columns for chunk in cells_to_text(column).chunks],
        pa.string(),
    )
    row_major = cells.combine_chunks().take(
        np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, row_major)


TEXT_ROW_FORMAT = RowFormat("array<string>", _to_text_rows)


def parse_parquet(
    files_df: DataFrame, row_format: RowFormat | None = None
) -> DataFrame:
    """Fully read and validate each file, replacing its ``content`` with metadata and statistics.

    ``status`` is ``missing``, ``empty``, ``corrupt`` (including a row count that doesn't match the footer)
    or ``ok``. Valid files have ``row_count``, ``column_count`` (leaf columns), ``row_group_count``,
    ``codec``, top-level ``columns``, any stored ``names``, ``rows_read`` and ``null_cells``. Passing
    ``row_format`` adds ``rows`` and the ``arrow_schema`` needed to restore rows in ``TEXT_ROW_FORMAT``.
    """

    def parse_file(content: bytes | None) -> dict:
        if content is None:
            return {"status": "missing"}
        file_info = _read_part(pa.BufferReader(content), slice(None), row_format)
        return (
            file_info
            if file_info.get("rows_read") == file_info.get("row_count")
            else {"status": "corrupt"}
        )

    schema = _FILE_INFO_SCHEMA + (
        f", rows array<{row_format.data_type}>, arrow_schema binary"
        if row_format
        else ""
    )
    return map_rows(files_df, parse_file, ["content"], schema, drop=["content"])


def read_footers(files_df: DataFrame) -> DataFrame:
    """Like :func:`parse_parquet`, but decode only the footer. Corruption elsewhere in a file is not detected."""

    def read_footer(content: bytes | None) -> dict:
        return (
            {"status": "missing"}
            if content is None
            else _read_part(pa.BufferReader(content), slice(0))
        )

    return map_rows(
        files_df, read_footer, ["content"], _FILE_INFO_SCHEMA, drop=["content"]
    ).drop("rows_read", "null_cells")


def typed_values(data_type: Column, cell: Column) -> list[Column]:
    """Cast a string cell to one ``<type>_value`` column per type in ``ARROW_TYPES``.

    Columns that don't match ``data_type`` are null. Unsupported types fall back to string.
    """
    target_type = F.when(data_type.isin(*ARROW_TYPES), data_type).otherwise("string")
    return [
        F.when(target_type == name, cell.cast(name)).alias(f"{name}_value")
        for name in ARROW_TYPES
    ]


def typed_fields(columns: str, cells: str) -> Column:
    """Represent a record of any schema as one struct per column: ``name``, ``data_type`` and :func:`typed_values`."""

    def build_field(column: Column, cell: Column) -> Column:
        metadata = (column[key].alias(key) for key in ("name", "data_type"))
        return F.struct(*metadata, *typed_values(column["data_type"], cell))

    return F.zip_with(columns, cells, build_field)


def parse_parquet_in_parts(
    files_df: DataFrame, root: str, path_column: str = "file_path"
) -> DataFrame:
    """Like :func:`parse_parquet`, but take a listing of files of any size and return one row per file part.

    Each file has ``file_size`` / maximum partition size parts, and its row groups are distributed across
    them. ``status``, ``rows_read`` and ``null_cells`` are per part, so the caller must aggregate them.
    """
    folder = Folder(files_df.sparkSession, root)

    def parse_part(file_path: str | None, part: int, num_parts: int) -> dict:
        with folder.open(file_path) as source:
            if source is None:
                return {"status": "missing"}
            return _read_part(
                source if num_parts > 1 else pa.BufferReader(source.read()),
                slice(part, None, num_parts),
            )

    num_parts = F.greatest(
        F.ceil(F.col("file_size") / get_max_partition_bytes(files_df.sparkSession)),
        F.lit(1),
    )
    parts_df = (
        files_df.withColumn("parts", num_parts)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("file_size", F.ceil(F.col("file_size") / F.col("parts")))
    )
    return map_rows(
        repartition_by_file_size(parts_df),
        parse_part,
        [path_column, "part", "parts"],
        _FILE_INFO_SCHEMA,
        drop=["part", "parts"],
    )


def _read_part(
    source: pa.NativeFile, groups: slice, row_format: RowFormat | None = None
) -> dict:
    """Read the footer, then the row groups selected by ``groups``, one at a time."""
    rows_read, null_cells, row_arrays = 0, 0, []
    try:
        file = pq.ParquetFile(source, page_checksum_verification=True)
        footer, schema = file.metadata, file.schema_arrow
        names = json.loads((schema.metadata or {}).get(NAMES_METADATA_KEY, "[]"))
        for group in range(footer.num_row_groups)[groups]:
            table = file.read_row_group(group, use_threads=False)
            table.validate(full=True)
            rows_read += table.num_rows
            null_cells += sum(column.null_count for column in table.columns)
            row_arrays += [row_format.converted(table)] if row_format else []
    except (pa.ArrowException, OSError, ValueError) as error:
        # Memory and file system errors don't mean the file is corrupt, so re-raise and let Spark retry the task.
        if isinstance(error, MemoryError) or getattr(error, "errno", None):
            raise
        return {"status": "corrupt" if source.size() else "empty"}
    has_cells = footer.num_rows and footer.num_row_groups and footer.num_columns
    return {
        "status": "ok",
        "row_count": footer.num_rows,
        "column_count": footer.num_columns,
        "row_group_count": footer.num_row_groups,
        "codec": footer.row_group(0).column(0).compression if has_cells else None,
        "columns": [(field.name, _type_name(field.type)) for field in schema],
        "names": names,
        "rows_read": rows_read,
        "null_cells": null_cells,
        "rows": pa.concat_arrays(row_arrays) if row_arrays else pa.nulls(0),
        "arrow_schema": schema.remove_metadata().serialize().to_pybytes(),
    }


def _type_name(data_type: pa.DataType) -> str:
    name = str(data_type.value_type if pa.types.is_dictionary(data_type) else data_type)
    return _TYPE_NAMES.get(name, name)
