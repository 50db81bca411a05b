"""Wrappers for load jobs that timestamp their output, with the run time fixed just after the sample data ends.

This makes results reproducible for demos and benchmarks. Production loads should use the current time.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranklake.plans import categories, file_steps, loads

RUN_TIME = datetime(2025, 1, 13, 3, 4, 59)


def category_crawl_to_snapshot(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run the main crawl-to-snapshot pipeline as of ``RUN_TIME``."""
    return categories.category_crawl_to_snapshot(
        spark, data_dir, **{"run_time": RUN_TIME, **options}
    )


def csv_folder_to_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load each export folder's CSV files as of ``RUN_TIME`` and return the stored cells."""
    return loads.csv_folder_to_snapshot(
        spark, data_dir, **{"run_time": RUN_TIME, **options}
    )


def sink_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Snapshot each folder's current CSV files as of ``RUN_TIME``, then look up the snapshots in the lake."""
    return file_steps.sink_snapshot(
        spark, data_dir, **{"run_time": RUN_TIME, **options}
    )
