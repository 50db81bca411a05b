"""Resolve which file versions are visible to each loader run, and plan and replay the resulting full loads.

For each file in a run's folder, the visible version is the latest write at or before the run's start.
Joining runs and writes on folder would pair every run with every write. Instead, runs are numbered
per folder, and each write is assigned the range of run numbers it is visible to.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.clock import HOUR, run_stamp, seconds_between, time_bucket
from ranklake.functions.naming import DEFAULT_SHOP, file_stem, snapshot_path
from ranklake.loading.conversion import (
    convert_csv_to_parquet,
    filter_csv_files,
    is_readable,
    build_snapshot_path,
    unreadable,
)
from ranklake.operators.distribution import (
    broadcast_if_small,
    explode_range,
    prefilter_by_keys,
    shuffled,
    spread,
)
from ranklake.operators.ranking import last_per_group
from ranklake.operators.series import with_neighbours, with_running_total
from ranklake.sinks.files import with_file_writes
from ranklake.sinks.tables import write_table
from ranklake.workspace import materialize

FILE_KEY = ["folder", "file_name"]


class RunVisibility(NamedTuple):
    """``runs`` with their per-folder ``run_no``, and CSV ``versions`` visible from ``first_run`` to ``last_run``."""

    runs: DataFrame
    versions: DataFrame

    def first_runs(self) -> DataFrame:
        """Return each version's ``file_id`` with the ``run_id`` and ``started_at`` of the first run that sees it."""
        joined = self.versions.withColumnRenamed("first_run", "run_no").join(
            self.runs, ["folder", "run_no"]
        )
        return joined.select("file_id", "run_id", "started_at")


def compute_visibility(runs: DataFrame, writes: DataFrame) -> RunVisibility:
    """Number the runs and compute the range of runs each write is visible to, dropping writes visible to none."""
    file_metadata = filter_csv_files(writes).drop("content")
    events = runs.select(
        "folder", "run_id", F.col("started_at").alias("at"), F.lit(1).alias("is_run")
    ).unionByName(
        file_metadata.withColumns({"at": F.col("written_at"), "is_run": F.lit(0)}),
        allowMissingColumns=True,
    )
    timeline = materialize(
        with_running_total(
            events,
            ["folder"],
            ["at", "is_run", "run_id"],
            "is_run",
            block=time_bucket("at", HOUR),
        )
    ).withColumnRenamed("running_total", "runs_so_far")

    numbered_runs = timeline.where(F.col("is_run") == 1).select(
        "run_id",
        "folder",
        F.col("at").alias("started_at"),
        F.col("runs_so_far").alias("run_no"),
    )
    versions = (
        with_neighbours(
            timeline.where(F.col("is_run") == 0),
            FILE_KEY,
            "at",
            ["file_id", "runs_so_far"],
            HOUR,
        )
        .select(
            *file_metadata.columns,
            (F.col("runs_so_far") + 1).alias("first_run"),
            F.coalesce("following.runs_so_far", "grand_total").alias("last_run"),
        )
        .where(F.col("first_run") <= F.col("last_run"))
    )
    return RunVisibility(numbered_runs, versions)


def visible_files_per_run(visibility: RunVisibility) -> DataFrame:
    """Return one row per run and visible file version."""
    versions_per_run = explode_range(
        visibility.versions, "first_run", "last_run", "run_no"
    )
    return versions_per_run.join(shuffled(visibility.runs), ["folder", "run_no"])


def plan_loads(
    runs: DataFrame, writes: DataFrame, root: str = DEFAULT_SHOP.prefix
) -> DataFrame:
    """Return the size, stem and target snapshot path of every CSV file visible to each run."""
    writes_with_size = writes.withColumn(
        "size_bytes", F.octet_length("content").cast("long")
    )
    return visible_files_per_run(compute_visibility(runs, writes_with_size)).select(
        "run_id",
        "file_name",
        "file_id",
        "size_bytes",
        file_stem("file_name").alias("stem"),
        snapshot_path(F.lit(root), "started_at", file_stem("file_name")).alias(
            "snapshot_path"
        ),
        run_stamp("started_at").alias("run_stamp"),
    )


def compute_load_lags(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each CSV write's ``status``, with the ``run_id`` and ``lag_seconds`` of the first run to see it, if any.

    The status is ``seen``, ``waiting`` (for the next run) or ``overwritten`` (lost before any run saw it).
    """
    file_metadata = filter_csv_files(writes).drop("content")
    latest_writes = last_per_group(
        file_metadata, FILE_KEY, ["written_at", "file_id"]
    ).withColumn("is_current", F.lit(True))
    status = (
        F.when(F.isnotnull("run_id"), "seen")
        .when(F.col("is_current"), "waiting")
        .otherwise("overwritten")
    )
    return (
        file_metadata.join(
            compute_visibility(runs, writes).first_runs(), "file_id", "left"
        )
        .join(latest_writes.select("file_id", "is_current"), "file_id", "left")
        .withColumns(
            {
                "status": status,
                "lag_seconds": seconds_between("written_at", "started_at"),
            }
        )
        .select("file_id", *FILE_KEY, "status", "run_id", "lag_seconds")
    )


def find_path_conflicts(
    runs: DataFrame, writes: DataFrame, root: str = DEFAULT_SHOP.prefix
) -> DataFrame:
    """Find snapshot paths targeted by runs from multiple folders. ``last_run_id`` is the run that would write last."""
    path = snapshot_path(F.lit(root), "started_at", file_stem("file_name"))
    return (
        visible_files_per_run(compute_visibility(runs, writes))
        .groupBy(path.alias("snapshot_path"), "folder")
        .agg(
            F.count("*").alias("runs"),
            F.max(F.struct("started_at", "run_id")).alias("last"),
        )
        .groupBy("snapshot_path")
        .agg(
            F.count("*").alias("folder_count"),
            F.sum("runs").alias("run_count"),
            F.max("last")["run_id"].alias("last_run_id"),
        )
        .where(F.col("folder_count") > 1)
    )


def replay_full_loads(
    runs: DataFrame,
    writes: DataFrame,
    lake_path: str,
    quarantine_path: str,
    root: str = DEFAULT_SHOP.prefix,
) -> DataFrame:
    """Replay every run as a full load to build the lake's final state, and return one row per snapshot.

    Each version is converted once, however many runs load it, and its content is shuffled at most once.
    Only the last write to each path is performed.
    """
    visibility = compute_visibility(runs, writes)
    versions = materialize(
        visibility.versions.select("file_id", "first_run", "last_run")
    )
    converted = materialize(
        convert_csv_to_parquet(
            spread(
                prefilter_by_keys(filter_csv_files(writes), versions.select("file_id"))
            ),
            root=F.lit(root),
        )
    )
    version_metadata = converted.drop("content").join(versions, "file_id")

    write_info = F.struct(
        "started_at", "run_id", "file_id", "record_count", "column_count"
    )
    snapshots = materialize(
        visible_files_per_run(
            RunVisibility(visibility.runs, version_metadata.where(is_readable()))
        )
        .groupBy(
            snapshot_path(F.lit(root), "started_at", "dataset").alias("snapshot_path")
        )
        .agg(F.max(write_info).alias("winner"), F.count("*").alias("times_written"))
        .select("snapshot_path", "winner.*", "times_written")
    )
    write_plan = snapshots.select("file_id", "started_at").unionByName(
        version_metadata.where(~is_readable()).select("file_id"), True
    )
    path = F.when(is_readable(), build_snapshot_path(F.lit(root), "started_at"))
    output_files = converted.join(broadcast_if_small(write_plan), "file_id").withColumn(
        "file_path", path
    )
    write_table(unreadable(with_file_writes(output_files, lake_path)), quarantine_path)
    return snapshots.drop("started_at")
