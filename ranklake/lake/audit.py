"""Checks that a lake's files are readable and match their verification copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.naming import snapshot_path_for_copy
from ranklake.operators.compare import (
    build_comparison_report,
    get_differing_rows,
    count_row_diffs,
)
from ranklake.sinks.tables import write_table
from ranklake.sources.parquet_files import (
    TEXT_ROW_FORMAT,
    parse_parquet,
    parse_parquet_in_parts,
)
from ranklake.workspace import materialize


def validate_files(
    file_listing: DataFrame, root: str, path_col: str = "file_path"
) -> DataFrame:
    """Check that each file is fully readable and matches its footer's row count, and return its status and metadata.

    Each file is read from its ``path_col`` value under ``root``. Large files are split across tasks.
    """
    parts = parse_parquet_in_parts(
        file_listing.withColumn("size_bytes", F.col("file_size")), root, path_col
    )
    error_status = F.min(F.when(F.col("status") != "ok", F.col("status")))
    is_complete = F.sum("rows_read") == F.max("row_count")
    metadata_aggs = {
        **{
            field: F.max(field)
            for field in ("row_count", "column_count", "row_group_count", "codec")
        },
        "column_names": F.max("columns.name"),
        "null_cells": F.sum("null_cells"),
    }
    return parts.groupBy("file_path").agg(
        F.coalesce(error_status, F.when(is_complete, "ok").otherwise("corrupt")).alias(
            "status"
        ),
        F.max("size_bytes").alias("size_bytes"),
        *(
            F.when(error_status.isNull() & is_complete, value).alias(name)
            for name, value in metadata_aggs.items()
        ),
    )


def compare_with_copies(files: DataFrame, differences_folder: str) -> DataFrame:
    """Compare each verification copy with its snapshot, row by row, and write the rows that differ.

    Columns are matched by name. Snapshots without a copy aren't parsed.
    """
    join_key = "snapshot_path"
    copies = _parse_with_sorted_columns(
        files.select(
            snapshot_path_for_copy("file_path").alias(join_key), "content"
        ).dropna(subset=[join_key])
    )
    originals = _parse_with_sorted_columns(
        files.select(F.col("file_path").alias(join_key), "content").join(
            copies, join_key, "left_semi"
        )
    )

    skip_reason = (
        F.when(F.isnull("original"), "no_snapshot")
        .when(
            (F.col("status") != "ok") | (F.col("original.status") != "ok"), "unreadable"
        )
        .when(F.col("columns") != F.col("original.columns"), "schema_differs")
    )
    pairs = copies.join(
        originals.select(join_key, F.struct("status", "columns").alias("original")),
        join_key,
        "left",
    ).select(
        join_key,
        F.col("columns.name").alias("column_names"),
        skip_reason.alias("obstacle"),
    )
    comparable_pairs = pairs.where(F.isnull("obstacle")).drop("obstacle")
    exploded_rows = F.explode("rows").alias("cells")
    diff_counts = materialize(
        count_row_diffs(
            originals.select(join_key, exploded_rows),
            copies.select(join_key, exploded_rows),
        )
    )
    write_table(
        comparable_pairs.join(
            get_differing_rows(diff_counts, "snapshot", "copy"), join_key
        ),
        differences_folder,
    )
    report = build_comparison_report(pairs, diff_counts, [join_key])
    return report.withColumnsRenamed(
        {"only_left": "only_in_snapshot", "only_right": "only_in_copy"}
    )


def _parse_with_sorted_columns(files: DataFrame) -> DataFrame:
    """Parse files, sort their columns by name and reorder each row's cells to match."""
    indexed_columns = F.transform(
        "columns",
        lambda column, index: F.struct(column.alias("column"), index.alias("place")),
    )
    reordered_cells = F.transform(
        "rows", lambda row: F.transform("order.place", lambda index: F.get(row, index))
    )
    return materialize(
        parse_parquet(files, TEXT_ROW_FORMAT)
        .withColumn("order", F.sort_array(indexed_columns))
        .withColumns({"columns": F.col("order.column"), "rows": reordered_cells})
        .select(*files.drop("content").columns, "status", "columns", "rows")
    )
