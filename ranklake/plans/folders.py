"""Jobs that read files directly from a folder instead of the input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.crawl.exporting import export_saved_pages
from ranklake.functions.naming import DEFAULT_SHOP
from ranklake.functions.text import FOOD_KEYWORDS
from ranklake.lake.audit import validate_files
from ranklake.lake.snapshots import LISTING_DEPTH
from ranklake.loading.full import load_listed_files
from ranklake.loading.listing_files import label_json_listings
from ranklake.sources.files import list_files, list_folder, read_listed_files
from ranklake.workspace import resolve_output_folder


def export_html_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Export the top products of each saved HTML page as JSON, CSV and Parquet files with the same base name."""
    files = read_listed_files(list_folder(spark, folder, "html"), folder)
    return export_saved_pages(files, resolve_output_folder(spark, out_dir, "exports"))


def label_json_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    keywords: Sequence[str] = FOOD_KEYWORDS,
) -> DataFrame:
    """Write a copy of each JSON export in a folder, adding a keyword label to every product."""
    files = read_listed_files(list_folder(spark, folder, "json"), folder)
    return label_json_listings(
        files, resolve_output_folder(spark, out_dir, "labels"), keywords
    )


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    lake: str | None = None,
    root: str = DEFAULT_SHOP.prefix,
    run_time: datetime | None = None,
    with_copies: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Load each CSV file in a folder into the lake as a Snappy-compressed Parquet snapshot for the run minute."""
    output_dir = resolve_output_folder(spark, out_dir, "load")
    lake = resolve_output_folder(spark, lake or f"{output_dir}/lake", "lake")
    listed_files = list_folder(spark, folder, "csv")
    run_time = run_time or datetime.now()
    return load_listed_files(
        listed_files,
        folder,
        lake,
        run_time,
        F.lit(root),
        f"{output_dir}/quarantine",
        with_copies=with_copies,
    )


def inspect_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder recursively and report each file's Parquet footer and whether all its rows are readable."""
    return validate_files(
        list_files(spark, folder, LISTING_DEPTH, recursive=True), folder
    )
