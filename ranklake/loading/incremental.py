"""Incremental load: each run loads only the CSV files that are new or changed since its folder's previous run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.clock import HOUR, timestamp_ntz_literal, truncate_to_minute
from ranklake.functions.naming import (
    file_stem,
    snapshot_path,
    storable,
    superseded_path,
)
from ranklake.loading.conversion import (
    QUARANTINE_SCHEMA,
    convert_csv_to_parquet,
    filter_csv_files,
    is_readable,
)
from ranklake.loading.runs import FILE_KEY, RunVisibility, compute_visibility
from ranklake.operators.distribution import broadcast_if_small, spread
from ranklake.operators.ranking import last_per_group
from ranklake.operators.series import with_neighbours, with_running_total
from ranklake.sinks.files import write_files
from ranklake.sinks.tables import BatchLog
from ranklake.workspace import materialize, scratch_scope

_RECEIPT_SCHEMA = """
    file_id bigint, folder string, file_name string, digest string,
    run_id bigint, started_at timestamp_ntz, action string, record_count bigint
"""
_LEDGER_SCHEMA = """
    run_id bigint, folder string,
    loaded_files bigint, unchanged_files bigint, rejected_files bigint, loaded_records bigint
"""


@scratch_scope()
def load_changes(
    runs: DataFrame, writes: DataFrame, out_folder: str, until: datetime | None = None
) -> DataFrame:
    """Process the runs not yet in the ``ledger``, up to ``until``, and return the ledger with per-run counts.

    Each export folder has its own root in ``lake``. If several versions of a file are loaded in the same minute,
    the latest is the snapshot and the rest go under ``lake/superseded``. ``receipts`` records the digest and
    ``action`` of every processed file version: ``loaded``, ``unchanged``, or ``rejected`` (sent to
    ``quarantine``), so no version is processed twice. The ledger is committed last: retrying the same call
    after an interruption repeats only the unfinished runs and rewrites the same files.
    """
    spark = runs.sparkSession
    ledger = BatchLog(spark, f"{out_folder}/ledger", _LEDGER_SCHEMA)
    receipts = BatchLog(spark, f"{out_folder}/receipts", _RECEIPT_SCHEMA)
    quarantine = BatchLog(spark, f"{out_folder}/quarantine", QUARANTINE_SCHEMA)

    eligible_runs = (
        runs
        if until is None
        else runs.where(F.col("started_at") <= timestamp_ntz_literal(until))
    )
    visibility = compute_visibility(
        eligible_runs.join(ledger.read(), "run_id", "left_anti"), writes
    )
    if visibility.runs.isEmpty():
        return ledger.read()
    batch_id = len(ledger.batch_ids())
    prior_receipts = receipts.read(before=batch_id)

    unprocessed = visibility.first_runs().join(prior_receipts, "file_id", "left_anti")
    pending_files = spread(
        filter_csv_files(writes).join(
            broadcast_if_small(materialize(unprocessed)), "file_id"
        )
    )
    converted = materialize(
        convert_csv_to_parquet(
            pending_files.withColumn("digest", F.sha2("content", 256))
        )
    )
    new_receipts = receipts.replace(_with_actions(converted, prior_receipts), batch_id)

    _write_versions(
        converted,
        new_receipts,
        prior_receipts if batch_id else None,
        writes,
        f"{out_folder}/lake",
    )
    rejected = new_receipts.where(F.col("action") == "rejected")
    quarantine.replace(
        converted.where(~is_readable()).join(rejected, "file_id", "left_semi"), batch_id
    )
    ledger.append(_count_files_per_run(visibility, new_receipts), batch_id)
    return ledger.read()


def _write_versions(
    converted: DataFrame,
    new_receipts: DataFrame,
    prior_receipts: DataFrame | None,
    writes: DataFrame,
    lake: str,
) -> None:
    """Write every loaded version. A version from an earlier batch is archived before its path is overwritten."""
    receipts = new_receipts.withColumn("is_new", F.lit(True))
    if prior_receipts is not None:
        receipts = receipts.union(prior_receipts.withColumn("is_new", F.lit(False)))
    loaded = receipts.where(F.col("action") == "loaded").withColumn(
        "minute", truncate_to_minute("started_at")
    )
    snapshot_key = [*FILE_KEY, "minute"]
    latest = last_per_group(
        loaded.join(loaded.where("is_new"), snapshot_key, "left_semi"),
        snapshot_key,
        ["started_at", "run_id"],
    )
    path_parts = storable("folder"), "minute", storable(file_stem("file_name"))
    is_latest = F.col("file_id") == F.col("latest_id")
    path = F.when(is_latest, snapshot_path(*path_parts)).otherwise(
        superseded_path(*path_parts, "file_id")
    )
    target_paths = materialize(
        loaded.join(
            latest.select(*snapshot_key, F.col("file_id").alias("latest_id")),
            snapshot_key,
        )
        .where(F.col("is_new") | ~is_latest)
        .select("file_id", "is_new", path.alias("file_path"))
    )
    superseded = target_paths.where("not is_new")
    if prior_receipts is not None and not superseded.isEmpty():
        write_files(
            convert_csv_to_parquet(
                writes.join(broadcast_if_small(superseded), "file_id")
            ),
            lake,
        )
    write_files(converted.join(broadcast_if_small(target_paths), "file_id"), lake)


def _with_actions(converted: DataFrame, prior_receipts: DataFrame) -> DataFrame:
    """Build receipts for new file versions. A version with the same digest as the previous one is ``unchanged``."""
    new_receipts = converted.withColumn(
        "action", F.when(is_readable(), "loaded").otherwise("rejected")
    ).select(prior_receipts.columns)
    versions = new_receipts.withColumn("is_new", F.lit(True)).union(
        prior_receipts.withColumn("is_new", F.lit(False))
    )
    is_unchanged = F.isnotnull("previous") & F.col("previous.digest").eqNullSafe(
        F.col("digest")
    )
    return (
        with_neighbours(versions, FILE_KEY, "started_at", ["run_id", "digest"], HOUR)
        .where("is_new")
        .withColumn(
            "action", F.when(is_unchanged, "unchanged").otherwise(F.col("action"))
        )
    )


def _count_files_per_run(
    visibility: RunVisibility, new_receipts: DataFrame
) -> DataFrame:
    """Count files per run. The number visible to a run is the running total of versions added minus those removed."""
    deltas = visibility.versions.selectExpr(
        "folder", "stack(2, first_run, 1, last_run + 1, -1) AS (run_no, step)"
    )
    net_deltas = deltas.groupBy("folder", "run_no").agg(F.sum("step").alias("step"))
    events = visibility.runs.withColumn("step", F.lit(0)).unionByName(
        net_deltas, allowMissingColumns=True
    )
    deltas_first_order = ["run_no", F.asc_nulls_first("run_id")]
    visible_counts = with_running_total(
        events, ["folder"], deltas_first_order, "step", block=F.floor(F.sqrt("run_no"))
    )

    is_loaded = F.col("action") == "loaded"
    totals = new_receipts.groupBy("run_id").agg(
        F.count_if(is_loaded).alias("loaded_files"),
        F.count_if(F.col("action") == "rejected").alias("rejected_files"),
        F.sum(F.when(is_loaded, F.col("record_count"))).alias("loaded_records"),
    )
    return (
        visible_counts.where(F.isnotnull("run_id"))
        .join(totals, "run_id", "left")
        .fillna(0)
        .withColumn(
            "unchanged_files",
            F.col("running_total") - F.col("loaded_files") - F.col("rejected_files"),
        )
    )
