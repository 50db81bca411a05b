"""Migrate listing snapshots with schema drift from plain timestamp folders to a single partitioned table."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.listing import INDEX_COLUMN, LISTING_FIELDS
from ranklake.lake.snapshots import (
    SNAPSHOT_KEY,
    parse_readable_snapshots,
    with_snapshot_fields,
    restore_full_names,
)
from ranklake.operators.compare import check_row_counts
from ranklake.sinks.tables import write_table
from ranklake.sources.cell_text import cells_to_text
from ranklake.sources.parquet_files import RowFormat, parse_parquet
from ranklake.workspace import materialize, scratch_scope

_SOURCE_COLUMN_NAMES = {"row_index": INDEX_COLUMN} | {
    field: field for field in LISTING_FIELDS
}


def _cast_to_string(column: pa.ChunkedArray) -> pa.Array:
    """Cast a column to string. Floats use fixed-point notation (``1.5e+10`` is ``15000000000``) and NaN is null."""
    text = cells_to_text(column).combine_chunks()
    if not pa.types.is_floating(column.type):
        return text
    needs_reformat = pc.match_substring_regex(text, "e|nan|^-0$").fill_null(False)
    reformatted = [
        None if number == "nan" else f"{Decimal(number):zf}"
        for number in text.filter(needs_reformat).to_pylist()
    ]
    return pc.replace_with_mask(
        text, needs_reformat, pa.array(reformatted, pa.string())
    )


def _to_listing_rows(table: pa.Table) -> pa.Array:
    columns = dict(zip(table.column_names[::-1], table.columns[::-1]))
    null_column = pa.nulls(len(table), pa.string())
    fields = [
        _cast_to_string(columns[name]) if name in columns else null_column
        for name in _SOURCE_COLUMN_NAMES.values()
    ]
    return pa.StructArray.from_arrays(fields, list(_SOURCE_COLUMN_NAMES))


# Reads the index and four listing fields as strings, regardless of source order and type. Missing columns are null.
LISTING_ROW_FORMAT = RowFormat(
    f"struct<{', '.join(f'{name}: string' for name in _SOURCE_COLUMN_NAMES)}>",
    _to_listing_rows,
)


def explode_listing_records(
    parsed_files: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``LISTING_ROW_FORMAT`` rows into records of ``record_no``, ``row_index`` and the four listing fields."""
    records = parsed_files.select(
        *keep_cols, F.posexplode("rows").alias("record_no", "record")
    )
    return records.select(*keep_cols, "record_no", "record.*").withColumn(
        "row_index", F.col("row_index").try_cast("long")
    )


@scratch_scope()
def migrate_listings(files: DataFrame, out_folder: str) -> DataFrame:
    """Write the rows of all readable listing snapshots to ``listings``, and return that table.

    The table is partitioned by ``day`` and its files are sorted by ``dataset``. This allows data skipping
    on both without the small files that partitioning by both would create. All other input files are
    listed in ``skipped`` with a reason. The job fails if any of a snapshot's rows are missing from the table.

    Files are read twice, to validate and then to copy, which is cheaper than materializing their rows in between.
    """
    is_snapshot = F.isnotnull("snapshot_at")
    is_listing = (
        F.size(F.array_except(F.lit(list(LISTING_FIELDS)), "columns.name")) == 0
    )
    annotated_files = with_snapshot_fields(files).withColumn(
        "content", F.when(is_snapshot, F.col("content"))
    )
    skip_reason = (
        F.when(~is_snapshot, "not_a_snapshot")
        .when(F.col("status") != "ok", F.col("status"))
        .when(~is_listing, "other_schema")
    )
    validation_results = materialize(
        restore_full_names(parse_parquet(annotated_files)).withColumn(
            "reason", skip_reason
        )
    )
    write_table(
        validation_results.select("file_path", "reason").dropna(subset=["reason"]),
        f"{out_folder}/skipped",
    )

    snapshots = parse_readable_snapshots(files, LISTING_ROW_FORMAT).where(is_listing)
    records = explode_listing_records(
        snapshots, ["root", "snapshot_at", "dataset", "day"]
    )
    table = write_table(
        records,
        f"{out_folder}/listings",
        ["day"],
        ["dataset", "root", "snapshot_at", "record_no"],
    )
    check_row_counts(table, validation_results.where(F.isnull("reason")), SNAPSHOT_KEY)
    return table
