"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "category_groups": (
        "group_name string, group_code bigint, display_name string, "
        "sub_groups array<struct<name: string, sub_group_code: bigint, display_name: string>>"
    ),
    "crawl_requests": "request_id bigint, requested_at timestamp_ntz, group_name string, sub_group_name string",
    "listing_pages": "page_id bigint, url string, captured_at timestamp_ntz, received_at timestamp_ntz, html string",
    "export_files": "file_id bigint, folder string, file_name string, written_at timestamp_ntz, content binary",
    "load_runs": "run_id bigint, folder string, started_at timestamp_ntz",
    "lake_files": "file_path string, content binary",
    "listing_rows": (
        "dataset string, captured_at timestamp_ntz, row_index int, rank string, name string, "
        "original_price string, sale_price string, loaded_at timestamp_ntz"
    ),
    "label_keywords": "keyword_set string, keyword string",
    "name_labels": "label_id bigint, name string, is_food int, labelled_at timestamp_ntz",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
