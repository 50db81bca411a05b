"""Discover a lake's snapshots and track each dataset over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklake.functions.clock import DAY
from ranklake.functions.naming import parse_snapshot_path, storable
from ranklake.operators.ranking import last_per_group
from ranklake.operators.series import with_neighbours
from ranklake.sources.files import list_files, read_listed_files
from ranklake.sources.parquet_files import ARROW_TYPES, RowFormat, parse_parquet
from ranklake.workspace import materialize

SERIES_KEY = ["root", "dataset"]
SNAPSHOT_KEY = [*SERIES_KEY, "snapshot_at"]

# Root, year, month and day are listed level by level, so that each day's subtree is one unit of work.
LISTING_DEPTH = 5


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Recursively read the ``file_path`` and ``content`` of every file in a lake."""
    return read_listed_files(
        list_files(spark, lake_path, LISTING_DEPTH, recursive=True), lake_path
    )


def with_snapshot_fields(files: DataFrame) -> DataFrame:
    """Add ``root``, ``snapshot_at`` (null for non-snapshot files), ``dataset`` and ``day``, parsed from the path."""
    return files.withColumns(parse_snapshot_path("file_path")).withColumn(
        "day", F.col("snapshot_at").cast("date")
    )


def parse_readable_snapshots(
    files: DataFrame, row_format: RowFormat | None = None
) -> DataFrame:
    """Parse the snapshots that are valid Parquet files and restore their full names. Non-snapshots aren't parsed."""
    snapshots = with_snapshot_fields(files).dropna(subset=["snapshot_at"])
    return restore_full_names(
        parse_parquet(snapshots, row_format).where(F.col("status") == "ok")
    )


def restore_full_names(parsed_files: DataFrame) -> DataFrame:
    """Replace a ``root`` or ``dataset`` that was shortened in the path with the full name stored in the file."""

    def resolve_full_name(segment: str) -> Column:
        return F.coalesce(
            F.get(F.filter("names", lambda name: storable(name) == F.col(segment)), 0),
            segment,
        )

    return parsed_files.withColumns(
        {segment: resolve_full_name(segment) for segment in SERIES_KEY}
    )


def detect_schema_changes(files: DataFrame) -> DataFrame:
    """Return a row per column ``added``, ``removed`` or ``retyped`` since the dataset's previous readable snapshot."""

    def get_column_type(schema_col: str) -> Column:
        data_type = F.get(
            F.filter(schema_col, lambda column: column["name"] == F.col("column_name")),
            0,
        )["data_type"]
        return F.when(~data_type.isin(*ARROW_TYPES), "other").otherwise(data_type)

    schemas = materialize(
        parse_readable_snapshots(files).select(*SNAPSHOT_KEY, "columns")
    )
    change_type = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .otherwise("retyped")
    )
    return (
        with_neighbours(schemas, SERIES_KEY, "snapshot_at", ["columns"], DAY)
        .where(F.col("previous.columns") != F.col("columns"))
        .withColumn(
            "column_name",
            F.explode(F.array_union("previous.columns.name", "columns.name")),
        )
        .withColumns(
            {
                "old_type": get_column_type("previous.columns"),
                "new_type": get_column_type("columns"),
            }
        )
        .where(~F.col("old_type").eqNullSafe(F.col("new_type")))
        .select(
            *SNAPSHOT_KEY,
            "column_name",
            F.col("previous.snapshot_at").alias("previous_at"),
            change_type.alias("change"),
            "old_type",
            "new_type",
        )
    )


def latest_snapshots_by_day(files: DataFrame) -> DataFrame:
    """Return the latest readable, non-empty snapshot per dataset and day, with its age.

    Days without one are forward-filled, up to the last day that has one anywhere in the lake.
    """
    non_empty_snapshots = (
        parse_readable_snapshots(files)
        .where(F.col("row_count") > 0)
        .select(*SNAPSHOT_KEY, "day", "file_path", "row_count")
    )
    daily_latest = materialize(
        last_per_group(non_empty_snapshots, [*SERIES_KEY, "day"], ["snapshot_at"])
    )
    next_day = F.lead("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    last_day = F.coalesce(
        F.date_sub(next_day, 1), daily_latest.agg(F.max("day")).scalar()
    )
    return (
        daily_latest.withColumn("last_day", last_day)
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "day")))
        )
        .withColumn("day", F.date_add("day", "age_days"))
        .select(*SERIES_KEY, "day", "file_path", "snapshot_at", "row_count", "age_days")
    )
