"""Individual export and load steps, each run on a full table, for testing a reader or writer in isolation."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.crawl.extraction import export_records, extract_items
from ranklake.crawl.taxonomy import flatten
from ranklake.functions import clock, naming
from ranklake.functions.listing import LISTING_FIELDS
from ranklake.history.handover import exportable_by_dataset, exportable_rows
from ranklake.history.views import CAPTURE_KEY, deduplicate_rows
from ranklake.lake.snapshots import read_lake, parse_readable_snapshots
from ranklake.loading.conversion import (
    convert_csv_to_parquet,
    filter_csv_files,
    is_readable,
)
from ranklake.loading.full import load_files
from ranklake.loading.listing_files import filter_json_files
from ranklake.operators.compare import diff_by_checksum
from ranklake.operators.distribution import one_file_per_task, spread
from ranklake.operators.per_row import small_arrow_batches
from ranklake.sinks.bulk import write_copy
from ranklake.sinks.exports import DOCUMENT_FORMATS, export_lists
from ranklake.sinks.files import write_files
from ranklake.sources.archives import (
    get_latest_files,
    locate_unpacked_files,
    unpack_exports,
    unpack_pages,
)
from ranklake.sources.csv_files import null_if_missing, parse_csv, typed_columns
from ranklake.sources.exports import read_exports
from ranklake.sources.files import list_files, read_html_folder, read_listed_files
from ranklake.sources.json_records import read_json_records
from ranklake.sources.parquet_files import (
    TEXT_ROW_FORMAT,
    parse_parquet,
    read_footers,
    typed_fields,
)
from ranklake.sources.tables import read_table
from ranklake.sources.taxonomy_yaml import read_taxonomy_yaml, write_taxonomy_yaml
from ranklake.workspace import materialize, resolve_output_folder, create_scratch_folder


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as HTML files, read each non-empty file back in full, and return its length and checksum."""
    folder = create_scratch_folder(spark)
    unpack_pages(read_table(spark, data_dir, "listing_pages"), folder)
    pages = read_html_folder(spark, folder, levels=2)
    return pages.select(
        "page_id", F.length("html").alias("chars"), F.md5("html").alias("md5")
    )


def scan_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the taxonomy as editable YAML, and read it back as a flat dimension table."""
    folder = f"{resolve_output_folder(spark, out_dir, 'taxonomy')}/tree"
    write_taxonomy_yaml(read_table(spark, data_dir, "category_groups"), folder)
    return flatten(read_taxonomy_yaml(spark, folder))


def list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the export folders and list the CSV files at the top level of each."""
    root = create_scratch_folder(spark)
    inventory = unpack_exports(read_table(spark, data_dir, "export_files"), root)
    return (
        locate_unpacked_files(filter_csv_files(inventory), root, levels=2)
        .dropna(subset=["found_at"])
        .select("folder", "file_name")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every readable CSV file, with each field's column name and inferred type."""
    parsed = parse_csv(
        spread(filter_csv_files(read_table(spark, data_dir, "export_files")))
    )
    columns = F.transform(typed_columns(), lambda column: column.dropFields("cells"))
    return _typed_records(
        parsed.select(
            "file_id", columns.alias("columns"), F.col("records").alias("rows")
        ),
        "file_id",
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing records of every readable JSON file."""
    files = filter_json_files(read_table(spark, data_dir, "export_files")).select(
        "file_id", "content"
    )
    return read_json_records(spread(files), LISTING_FIELDS)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every valid Parquet file in the lake, with each field's column name and type."""
    return _typed_records(
        parse_parquet(
            spread(read_table(spark, data_dir, "lake_files")), TEXT_ROW_FORMAT
        ),
        "file_path",
    )


def parquet_footer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and row group counts and the codec from each readable Parquet footer in the lake."""
    readable_footers = read_footers(read_table(spark, data_dir, "lake_files")).where(
        is_readable()
    )
    return readable_footers.select(
        "file_path", "row_count", "column_count", "row_group_count", "codec"
    )


def sink_json_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as JSON records with Hangul unescaped, and read it back."""
    return write_copy(
        _read_history(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir, 'history')}/json",
        "json",
    )


def sink_csv_bom(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as CSV files with a byte order mark, a header and a leading unnamed index, and read it back."""
    folder = f"{resolve_output_folder(spark, out_dir, 'history')}/csv"
    return write_copy(_read_history(spark, data_dir), folder, "csv", index="row_index")


def sink_parquet_snappy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as Snappy-compressed Parquet, and read it back."""
    return write_copy(
        _read_history(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir, 'history')}/parquet",
        "parquet",
    )


def verify_readback(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Return the symmetric difference of the history and its Parquet copy. Write a new copy if ``copy_dir`` is unset."""
    listings = read_table(spark, data_dir, "listing_rows")
    if copy_dir:
        source_df = exportable_rows(listings)
        copy_df = spark.read.schema(source_df.schema).parquet(
            copy_dir, recursiveFileLookup=True
        )
    else:
        source_df = materialize(exportable_by_dataset(listings))
        with one_file_per_task(spark):
            copy_df = write_copy(source_df, create_scratch_folder(spark), "parquet")
    return diff_by_checksum(source_df, copy_df, CAPTURE_KEY)


def export_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every page with records as JSON, CSV and Parquet, and count the records read back from each file."""
    folder = resolve_output_folder(spark, out_dir, "page-exports")
    parsed = extract_items(
        read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    )
    page_records = parsed.select(
        F.col("page_id").alias("stem"), export_records().alias("records")
    )
    export_lists(page_records.where(F.size("records") > 0), folder)
    readback_dfs = (
        read_exports(spark, folder, fmt).withColumn("format", F.lit(fmt))
        for fmt in DOCUMENT_FORMATS
    )
    by_file = reduce(DataFrame.union, readback_dfs).groupBy(
        F.col("stem").cast("long").alias("page_id"), "format"
    )
    return by_file.agg(
        F.count("*").alias("record_count"), F.sum(F.length("name")).alias("name_chars")
    )


def csv_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert readable CSV files to Parquet, one folder per file ID, and return each file's row count and schema."""
    output_dir = resolve_output_folder(spark, out_dir, "converted")
    path = F.format_string(
        f"/%d/%s{naming.SNAPSHOT_SUFFIX}", "file_id", naming.storable("dataset")
    )
    converted = convert_csv_to_parquet(
        spread(filter_csv_files(read_table(spark, data_dir, "export_files")))
    ).where(is_readable())
    write_files(converted.withColumn("file_path", path), output_dir)
    listed_files = list_files(spark, output_dir, levels=2).where(
        F.col("file_path").endswith(naming.SNAPSHOT_SUFFIX)
    )
    written_files = read_listed_files(listed_files, output_dir).withColumn(
        "file_id", F.split("file_path", "/")[1].cast("long")
    )
    file_metadata = parse_parquet(written_files).select(
        "file_id",
        "row_count",
        F.col("columns.name").alias("column_names"),
        F.col("columns.data_type").alias("data_types"),
    )
    with small_arrow_batches(spark):
        return materialize(file_metadata)


def sink_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load each folder's latest CSV files as snapshots for the run minute, and read them back from the lake."""
    output_dir = resolve_output_folder(spark, out_dir, "snapshots")
    files = spread(
        get_latest_files(filter_csv_files(read_table(spark, data_dir, "export_files")))
    )
    load_files(
        files,
        f"{output_dir}/lake",
        run_time or datetime.now(),
        "folder",
        f"{output_dir}/quarantine",
    )
    snapshots = parse_readable_snapshots(read_lake(spark, f"{output_dir}/lake"))
    return snapshots.select(
        F.col("root").alias("folder"), "dataset", "snapshot_at", "row_count"
    )


def file_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the folder and the last extension from each export file name."""
    return read_table(spark, data_dir, "export_files").select(
        "file_id", naming.file_stem("file_name").alias("stem")
    )


def snapshot_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the zero-padded time partition path and the log timestamp from each load run's start time."""
    folder = naming.minute_folder(F.lit(naming.DEFAULT_SHOP.prefix), "started_at")
    return read_table(spark, data_dir, "load_runs").select(
        "run_id",
        folder.alias("minute_folder"),
        clock.run_stamp("started_at").alias("run_stamp"),
    )


def snapshot_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot path for each capture in the history, using its capture time as the load time."""
    captures = (
        read_table(spark, data_dir, "listing_rows")
        .select("dataset", "captured_at")
        .distinct()
    )
    path = naming.snapshot_path(
        F.lit(naming.DEFAULT_SHOP.prefix), "captured_at", "dataset"
    )
    return captures.withColumn("snapshot_path", path)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the history with null, as a load would."""
    fields = (null_if_missing(F.col(field)).alias(field) for field in LISTING_FIELDS)
    return deduplicate_rows(read_table(spark, data_dir, "listing_rows"), *fields)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return exportable_by_dataset(read_table(spark, data_dir, "listing_rows"))


def _typed_records(parsed: DataFrame, key_col: str) -> DataFrame:
    records = parsed.select(
        key_col, "columns", F.posexplode("rows").alias("record_no", "cells")
    )
    return records.select(
        key_col, "record_no", typed_fields("columns", "cells").alias("fields")
    )
