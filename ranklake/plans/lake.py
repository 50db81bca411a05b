"""Audit, migration, compaction and retention jobs for the snapshot lake."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.lake import audit, migration, snapshots, upkeep
from ranklake.operators.distribution import spread
from ranklake.sources.archives import (
    locate_unpacked_files,
    read_unpacked_files,
    unpack_lake,
)
from ranklake.sources.tables import read_table
from ranklake.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
)


def parquet_lake_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every lake file in full and report its footer, to detect corruption before it affects readers."""
    lake_dir, inventory = _unpack_lake_files(spark, data_dir)
    located_files = locate_unpacked_files(
        inventory, lake_dir, snapshots.LISTING_DEPTH, recursive=True
    )
    return audit.validate_files(located_files, lake_dir, "found_at")


def verification_copy_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows that differ between snapshots and their verification copies, and save them for inspection."""
    output_dir = resolve_output_folder(spark, out_dir, "copy-diff")
    return audit.compare_with_copies(
        _read_lake_files(spark, data_dir), f"{output_dir}/differences"
    )


@scratch_scope()
def lake_listing_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate all listing snapshots into one fixed-schema table that can be queried by day and dataset."""
    output_dir = resolve_output_folder(spark, out_dir, "lake-migration")
    lake_dir, inventory = _unpack_lake_files(spark, data_dir)
    files = read_unpacked_files(
        inventory, lake_dir, snapshots.LISTING_DEPTH, recursive=True
    )
    return migration.migrate_listings(files, output_dir).drop("day")


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, removed columns and type changes between snapshots, which break cross-snapshot reads."""
    return snapshots.detect_schema_changes(_read_lake_files(spark, data_dir))


def lake_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's latest snapshot as of each day, along with its age."""
    return snapshots.latest_snapshots_by_day(_read_lake_files(spark, data_dir))


def lake_daily_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the small per-minute files by day, deduplicating unchanged data from repeated full loads."""
    return upkeep.compact(
        _read_lake_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "lake-compaction"),
    )


def lake_restore_check(
    spark: SparkSession, data_dir: str, compacted_dir: str | None = None
) -> DataFrame:
    """Verify before deletion that each snapshot can be restored from ``compacted_dir``, compacting first if unset."""
    if compacted_dir is None:
        compacted_dir = create_scratch_folder(spark)
        lake_daily_compaction(spark, data_dir, compacted_dir)
    return upkeep.check_restorable(_read_lake_files(spark, data_dir), compacted_dir)


def lake_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the lake, retaining all snapshots from the last week and one snapshot per day before that."""
    return upkeep.thin_out(
        _read_lake_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "lake-retention"),
    )


def _read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "lake_files"))


def _unpack_lake_files(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    lake_dir = create_scratch_folder(spark)
    return lake_dir, unpack_lake(read_table(spark, data_dir, "lake_files"), lake_dir)
