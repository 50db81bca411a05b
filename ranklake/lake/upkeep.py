"""Compaction and retention. Both write a new lake and leave the source lake unchanged."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.functions.clock import DAY
from ranklake.jvm import exists
from ranklake.lake.snapshots import (
    SERIES_KEY,
    SNAPSHOT_KEY,
    parse_readable_snapshots,
    with_snapshot_fields,
)
from ranklake.operators.compare import check_row_counts
from ranklake.operators.per_row import map_rows, small_arrow_batches
from ranklake.operators.ranking import last_per_group
from ranklake.operators.series import with_run_numbers
from ranklake.sinks.files import to_parquet_bytes
from ranklake.sinks.tables import write_table
from ranklake.sources.archives import unpack_lake
from ranklake.sources.cell_text import cells_from_text
from ranklake.sources.parquet_files import TEXT_ROW_FORMAT, parse_parquet
from ranklake.workspace import materialize, scratch_scope

_COMPACTED_SCHEMA = "root string, dataset string, snapshot_at timestamp_ntz, day date, record_no int, cells array<string>"


@scratch_scope()
def compact(files: DataFrame, out_folder: str) -> DataFrame:
    """Compact readable snapshots into the day-partitioned ``rows`` table, dropping consecutive duplicate snapshots.

    Each row's ``cells`` are stored as strings, so snapshots of any schema share the table. ``manifest`` records
    every snapshot's schema and, as ``kept_at``, the timestamp of the retained snapshot with its content. The job
    fails if a retained row wasn't written. Returns snapshot and row counts per dataset and day, before and after.
    """
    with small_arrow_batches(files.sparkSession):
        snapshots = materialize(
            parse_readable_snapshots(files, TEXT_ROW_FORMAT).withColumn(
                "fingerprint", _content_fingerprint()
            )
        )
    metadata = snapshots.select(
        "file_path",
        *SNAPSHOT_KEY,
        "day",
        "row_count",
        "columns",
        "arrow_schema",
        "fingerprint",
    )

    is_duplicate = F.col("previous.fingerprint") == F.col("fingerprint")
    runs = materialize(
        with_run_numbers(
            metadata, SERIES_KEY, "snapshot_at", ["fingerprint"], is_duplicate, DAY
        )
    )
    retained_snapshots = runs.where("starts_run")
    run_starts = retained_snapshots.select(
        *SERIES_KEY, "run_no", F.col("snapshot_at").alias("kept_at")
    )
    manifest_entries = runs.join(run_starts, [*SERIES_KEY, "run_no"]).withColumnRenamed(
        "starts_run", "kept"
    )
    manifest = write_table(
        manifest_entries.select(*metadata.columns, "kept", "kept_at"),
        f"{out_folder}/manifest",
    )

    retained_rows = snapshots.join(retained_snapshots, "file_path", "left_semi").select(
        *SNAPSHOT_KEY, "day", F.posexplode("rows").alias("record_no", "cells")
    )
    check_row_counts(
        write_table(retained_rows, f"{out_folder}/rows", ["day"]),
        retained_snapshots,
        SNAPSHOT_KEY,
    )
    return manifest.groupBy(*SERIES_KEY, "day").agg(
        F.count("*").alias("snapshot_count"),
        F.sum("row_count").alias("row_count"),
        F.count_if("kept").alias("kept_snapshots"),
        F.sum(F.when(F.col("kept"), F.col("row_count")).otherwise(0)).alias(
            "kept_rows"
        ),
    )


def restore_snapshots(spark: SparkSession, compacted_folder: str) -> DataFrame:
    """Rebuild the ``file_path`` and ``content`` of every snapshot read by :func:`compact`, with its original types."""

    def rebuild_parquet_file(
        arrow_schema: bytes, rows: list[list[str | None]] | None
    ) -> dict:
        schema = pa.ipc.read_schema(pa.py_buffer(arrow_schema))
        columns = [
            cells_from_text([row[index] for row in rows or []], field.type)
            for index, field in enumerate(schema)
        ]
        return {
            "content": to_parquet_bytes(pa.Table.from_arrays(columns, schema=schema))
        }

    rows_per_file = (
        spark.read.schema(_COMPACTED_SCHEMA)
        .parquet(f"{compacted_folder}/rows")
        .groupBy(*SERIES_KEY, F.col("snapshot_at").alias("kept_at"))
        .agg(
            F.sort_array(F.collect_list(F.struct("record_no", "cells")))["cells"].alias(
                "rows"
            )
        )
    )
    snapshots = spark.read.parquet(f"{compacted_folder}/manifest").join(
        rows_per_file, [*SERIES_KEY, "kept_at"], "left"
    )
    input_cols = ["arrow_schema", "rows"]
    return map_rows(
        snapshots.select("file_path", *input_cols),
        rebuild_parquet_file,
        input_cols,
        "content binary",
        drop=input_cols,
    )


def check_restorable(files: DataFrame, compacted_folder: str) -> DataFrame:
    """Return each readable snapshot's ``row_count`` and whether :func:`restore_snapshots` reproduces its content."""
    restored = parse_parquet(
        restore_snapshots(files.sparkSession, compacted_folder), TEXT_ROW_FORMAT
    )
    results = (
        parse_readable_snapshots(files, TEXT_ROW_FORMAT)
        .select("file_path", "row_count", _content_fingerprint().alias("original"))
        .join(
            restored.select("file_path", _content_fingerprint().alias("restored")),
            "file_path",
            "left",
        )
        .select(
            "file_path",
            "row_count",
            F.col("original").eqNullSafe(F.col("restored")).alias("is_restorable"),
        )
    )
    with small_arrow_batches(files.sparkSession):
        return materialize(results)


def _content_fingerprint() -> Column:
    """Return an order-sensitive hash of a parsed file's column names, types and rows."""
    return F.sha2(F.to_json(F.struct("columns", "rows")), 256)


def build_retention_plan(
    files: DataFrame, keep_all_for: timedelta = 7 * DAY
) -> DataFrame:
    """Assign each file a retention ``action`` and the resulting ``freed_bytes``.

    Snapshots within ``keep_all_for`` of the lake's latest are marked ``keep_recent``. Of the older ones, a
    dataset's last readable snapshot of each day is ``keep_daily`` and the rest ``expire``. Other files are ``ignore``.
    """
    annotated_files = with_snapshot_fields(files)
    cutoff = annotated_files.agg(F.max("snapshot_at") - F.lit(keep_all_for)).scalar()
    expiry_candidates = annotated_files.where(
        F.col("day") <= cutoff.cast("date")
    ).select("file_path", "content")
    daily_latest = last_per_group(
        parse_readable_snapshots(expiry_candidates),
        [*SERIES_KEY, "day"],
        ["snapshot_at"],
    )
    action = (
        F.when(F.isnull("snapshot_at"), "ignore")
        .when(F.col("snapshot_at") >= cutoff, "keep_recent")
        .when(F.col("last_of_day"), "keep_daily")
        .otherwise("expire")
    )
    return (
        annotated_files.select(
            "file_path",
            "snapshot_at",
            F.zeroifnull(F.octet_length("content")).cast("long").alias("size"),
        )
        .join(
            daily_latest.select("file_path", F.lit(True).alias("last_of_day")),
            "file_path",
            "left",
        )
        .withColumn("action", action)
        .withColumn(
            "freed_bytes",
            F.when(F.col("action") == "expire", F.col("size")).otherwise(0),
        )
        .select("file_path", "action", "freed_bytes")
    )


@scratch_scope()
def thin_out(
    files: DataFrame, out_folder: str, keep_all_for: timedelta = 7 * DAY
) -> DataFrame:
    """Write the plan from :func:`build_retention_plan` to ``actions`` and copy the unexpired files to ``lake``.

    Nothing is ever deleted, so the job fails if the folder holds files from an earlier run that have since expired.
    """
    spark = files.sparkSession
    actions_folder = f"{out_folder}/actions"
    plan = build_retention_plan(files, keep_all_for)
    is_expired = F.col("action") == "expire"
    if exists(spark, f"{actions_folder}/_SUCCESS"):
        plan = materialize(plan)
        previously_retained = spark.read.parquet(actions_folder).where(~is_expired)
        if (
            not plan.where(is_expired)
            .join(previously_retained, "file_path", "left_semi")
            .isEmpty()
        ):
            raise FileExistsError(
                f"{out_folder}/lake holds files that have expired since; choose a new folder."
            )
    actions = write_table(plan, actions_folder)
    unpack_lake(
        files.join(actions.where(is_expired), "file_path", "left_anti"),
        f"{out_folder}/lake",
    )
    return actions
