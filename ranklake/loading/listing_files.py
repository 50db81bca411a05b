"""Ingest and label exported listing files, and reconcile their JSON and CSV versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.listing import LISTING_FIELDS
from ranklake.functions.naming import file_stem, has_extension, storable
from ranklake.functions.text import FOOD_KEYWORDS, keyword_label
from ranklake.loading.conversion import filter_csv_files, is_readable, unreadable
from ranklake.operators.compare import build_comparison_report, count_row_diffs
from ranklake.operators.distribution import spread
from ranklake.sinks.exports import export_lists
from ranklake.sinks.tables import write_table
from ranklake.sources.csv_files import (
    explode_records,
    null_if_missing,
    parse_csv,
    transcode_to_utf8,
)
from ranklake.sources.json_files import parse_json
from ranklake.workspace import materialize, scratch_scope


def filter_json_files(files: DataFrame) -> DataFrame:
    """Return the files whose names match ``*.json``."""
    return files.where(has_extension("file_name", "json"))


@scratch_scope()
def ingest_csv_listings(
    writes: DataFrame, out_folder: str, fallback_encoding: str = "cp949"
) -> DataFrame:
    """Load all CSV files that have the four listing columns, in any order, into the ``listings`` table.

    Files re-saved by a spreadsheet in ``fallback_encoding`` are also supported. Unreadable files go to
    ``quarantine``, and files missing a listing column are recorded in ``other_schemas``. Returns the loaded records.
    """
    parsed = materialize(
        parse_csv(
            transcode_to_utf8(spread(filter_csv_files(writes)), fallback_encoding)
        ).withColumns(
            {
                "content": F.when(~is_readable(), F.col("content")),
                "dataset": file_stem("file_name"),
            }
        )
    )
    is_listing = F.size(F.array_except(F.lit(list(LISTING_FIELDS)), "header")) == 0
    write_table(unreadable(parsed), f"{out_folder}/quarantine")
    other_schemas = parsed.where(is_readable() & ~is_listing).select(
        "file_id", "folder", "file_name", "header"
    )
    write_table(other_schemas, f"{out_folder}/other_schemas")
    records = explode_records(
        parsed.where(is_listing), ["file_id", "dataset", "encoding"], LISTING_FIELDS
    )
    return write_table(
        records.select("file_id", "record_no", "dataset", "encoding", *LISTING_FIELDS),
        f"{out_folder}/listings",
    )


def label_json_listings(
    files: DataFrame, out_folder: str, keywords: Sequence[str] = FOOD_KEYWORDS
) -> DataFrame:
    """Add a keyword ``label`` to every record and write each JSON file to ``labelled/<folder>/<file_name>``.

    Unreadable files go to ``quarantine``. Returns the labelled records.
    """

    def with_label(record: Column) -> Column:
        return record.withField("label", keyword_label(record["name"], keywords))

    parsed = materialize(parse_json(files, LISTING_FIELDS))
    write_table(unreadable(parsed), f"{out_folder}/quarantine")
    labelled = parsed.where(is_readable()).withColumn(
        "records", F.transform("records", with_label)
    )
    stem = F.concat_ws("/", storable("folder"), storable(file_stem("file_name")))
    export_lists(
        labelled.withColumn("stem", stem), f"{out_folder}/labelled", formats=("json",)
    )
    records = labelled.select(
        "folder", "file_name", F.posexplode("records").alias("record_no", "record")
    )
    return records.select("folder", "file_name", "record_no", "record.*")


def reconcile_json_with_csv(files: DataFrame) -> DataFrame:
    """Compare each JSON file's records with those of the CSV file that has the same folder and stem.

    Absent fields, nulls and missing-value markers are all treated as null, since CSV can't distinguish them.
    """
    keys = ["folder", "dataset"]
    dataset_files = files.withColumn("dataset", file_stem("file_name"))
    parsed_json = materialize(
        parse_json(spread(filter_json_files(dataset_files)), LISTING_FIELDS).select(
            *keys, "status", "records"
        )
    )
    matching_csv_files = filter_csv_files(dataset_files).join(
        parsed_json, keys, "left_semi"
    )
    parsed_csv = materialize(
        parse_csv(spread(matching_csv_files)).select(
            *keys, "status", "header", "records"
        )
    )

    skip_reason = F.when(F.isnull("csv_readable"), "no_csv").when(
        ~(is_readable() & F.col("csv_readable")), "unreadable"
    )
    file_pairs = parsed_json.join(
        parsed_csv.select(*keys, is_readable().alias("csv_readable")), keys, "left"
    )
    json_records = parsed_json.select(*keys, F.inline("records")).withColumns(
        {field: null_if_missing(F.col(field)) for field in LISTING_FIELDS}
    )
    diff_counts = count_row_diffs(
        json_records,
        explode_records(parsed_csv, keys, LISTING_FIELDS).drop("record_no"),
    )
    report = build_comparison_report(
        file_pairs.select(*keys, skip_reason.alias("obstacle")), diff_counts, keys
    )
    return report.withColumnsRenamed(
        {"only_left": "only_in_json", "only_right": "only_in_csv"}
    )
