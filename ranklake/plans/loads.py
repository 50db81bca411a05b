"""Jobs that validate, label and load the files in export folders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.functions.text import FOOD_KEYWORDS
from ranklake.loading import full, incremental, listing_files, runs
from ranklake.loading.conversion import filter_csv_files, is_readable, unreadable
from ranklake.operators.batching import compute_time_boundaries
from ranklake.operators.distribution import spread
from ranklake.sinks.tables import write_table
from ranklake.sources.archives import (
    get_latest_files,
    locate_unpacked_files,
    read_unpacked_files,
    unpack_exports,
)
from ranklake.sources.csv_files import parse_csv
from ranklake.sources.tables import read_table
from ranklake.workspace import materialize, resolve_output_folder, create_scratch_folder


def csv_folder_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load each export folder's CSV files as Parquet snapshots with per-file schemas, and return the stored cells."""
    output_dir = resolve_output_folder(spark, out_dir, "folder-load")
    exports_dir = create_scratch_folder(spark)
    inventory = unpack_exports(
        filter_csv_files(read_table(spark, data_dir, "export_files")), exports_dir
    )
    listed_files = materialize(
        locate_unpacked_files(inventory, exports_dir, levels=2).withColumnRenamed(
            "found_at", "file_path"
        )
    )
    run_time = run_time or datetime.now()
    loaded_files = full.load_listed_files(
        listed_files,
        exports_dir,
        f"{output_dir}/lake",
        run_time,
        "folder",
        f"{output_dir}/quarantine",
        with_copies=True,
    )
    return full.read_snapshot_cells(
        loaded_files, f"{output_dir}/lake", ["folder", "dataset"]
    )


def food_label_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keywords: Sequence[str] = FOOD_KEYWORDS,
) -> DataFrame:
    """Label the products in each JSON export as food or non-food, and write a labelled copy of the file."""
    output_dir = resolve_output_folder(spark, out_dir, "food-labels")
    exports_dir = create_scratch_folder(spark)
    inventory = unpack_exports(
        listing_files.filter_json_files(read_table(spark, data_dir, "export_files")),
        exports_dir,
    )
    files = read_unpacked_files(inventory, exports_dir, levels=2)
    return listing_files.label_json_listings(files, output_dir, keywords)


def snapshot_load_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the lake by replaying each logged run as a full load at its original run time."""
    output_dir = resolve_output_folder(spark, out_dir, "load-replay")
    return runs.replay_full_loads(
        *_read_runs_and_writes(spark, data_dir),
        f"{output_dir}/lake",
        f"{output_dir}/quarantine",
    )


def resumable_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load only new or changed files for each run, stopping and resuming from the ledger after each batch of runs."""
    output_dir = resolve_output_folder(spark, out_dir, "incremental-load")
    load_runs, export_files = _read_runs_and_writes(spark, data_dir)
    for batch_end in compute_time_boundaries(load_runs.select("started_at"), batches):
        incremental.load_changes(load_runs, export_files, output_dir, until=batch_end)
    return incremental.load_changes(load_runs, export_files, output_dir)


def csv_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files each load run discovers and their target paths, without parsing the files."""
    return runs.plan_loads(*_read_runs_and_writes(spark, data_dir))


def export_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between each CSV export and its load run, and which exports were overwritten before loading."""
    return runs.compute_load_lags(*_read_runs_and_writes(spark, data_dir))


def snapshot_path_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that would overwrite each other when different folders are loaded in the same minute."""
    return runs.find_path_conflicts(*_read_runs_and_writes(spark, data_dir))


def csv_file_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every CSV export before loading, and quarantine unreadable files."""
    parsed = parse_csv(
        spread(filter_csv_files(read_table(spark, data_dir, "export_files")))
    )
    validation_results = materialize(
        parsed.drop("records").withColumn(
            "content", F.when(~is_readable(), F.col("content"))
        )
    )
    write_table(
        unreadable(validation_results),
        f"{resolve_output_folder(spark, out_dir, 'csv-validation')}/quarantine",
    )
    return validation_results.select(
        "file_id",
        "status",
        "has_bom",
        "header",
        "record_count",
        "short_records",
        "missing_cells",
    )


def csv_listing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all listing CSV files, including re-saved or reordered ones, into one table with a fixed schema."""
    output_dir = resolve_output_folder(spark, out_dir, "csv-ingest")
    return listing_files.ingest_csv_listings(
        read_table(spark, data_dir, "export_files"), output_dir
    )


def export_twin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export's JSON and CSV files to detect manual edits and missing writes."""
    return listing_files.reconcile_json_with_csv(
        get_latest_files(read_table(spark, data_dir, "export_files"))
    )


def _read_runs_and_writes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_runs"), read_table(
        spark, data_dir, "export_files"
    )
