"""Individual crawl steps, each run on a full table, for tracing how records and requests are transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.crawl import extraction
from ranklake.crawl.resolution import resolve_requests
from ranklake.crawl.taxonomy import classify_pages
from ranklake.functions import naming, text
from ranklake.functions.listing import LISTING_FIELDS, PRICE_FIELDS, fill_missing_price
from ranklake.history.views import deduplicate_rows
from ranklake.sources.tables import read_table


def lookup_group(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Look up each request's group code. Unknown groups yield null, or fail the job in strict mode."""
    return _resolve_requests(spark, data_dir, strict).select(
        "request_id", "group_name", "group_code"
    )


def lookup_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code of the first subgroup matching the requested name within each request's group."""
    return _resolve_requests(spark, data_dir).select(
        "request_id", "group_name", "sub_group_name", "sub_group_code"
    )


def category_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL to crawl for each request."""
    return _resolve_requests(spark, data_dir).select("request_id", "url")


def dataset_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export dataset name for each request."""
    return _resolve_requests(spark, data_dir).select("request_id", "dataset")


def sanitize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each request's group and subgroup names for use in file names."""
    sanitized_cols = (
        naming.sanitize_file_name(name).alias(name)
        for name in ("group_name", "sub_group_name")
    )
    return (
        read_table(spark, data_dir, "crawl_requests")
        .select("request_id", *sanitized_cols)
        .distinct()
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into one row per slot that contains an item."""
    return _items(spark, data_dir).select("page_id", "slot")


def extract_rank_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's required rank and name fields, returning null for missing elements."""
    return _items(spark, data_dir, "rank", "name")


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's two optional prices, returning null for missing elements."""
    return _items(spark, data_dir, *PRICE_FIELDS)


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's prices and fill missing values with the placeholder used in exports."""
    return extract_prices(spark, data_dir).withColumns(
        {field: fill_missing_price(field) for field in PRICE_FIELDS}
    )


def first_n_slots(
    spark: SparkSession, data_dir: str, slots: int = extraction.DEFAULT_MAX_SLOTS
) -> DataFrame:
    """Extract the items in each page's top slots, including incomplete items."""
    return _items(spark, data_dir, *LISTING_FIELDS, slots=slots)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the top slots that have both a rank and a name."""
    return _extract_listings(spark, data_dir).select("page_id", "slot", "rank", "name")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, zero-based index to each page's valid slots."""
    return _extract_listings(spark, data_dir).select("page_id", "slot", "row_index")


def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's records with the four export columns, in export order."""
    return _extract_listings(spark, data_dir).select(
        "page_id", "row_index", *LISTING_FIELDS
    )


def nonempty_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets whose captured pages contain exportable records, with page and record counts."""
    classified_pages = classify_pages(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "category_groups"),
    )
    dataset = F.when(
        F.col("list_kind") == "overall", naming.DEFAULT_SHOP.overall_dataset
    ).otherwise(naming.dataset_name("group_name", "sub_group_name"))
    page_datasets = classified_pages.where(F.col("list_kind") != "unknown").select(
        "page_id", dataset.alias("dataset")
    )
    counts_by_page = (
        _extract_listings(spark, data_dir)
        .groupBy("page_id")
        .count()
        .join(page_datasets, "page_id")
    )
    return counts_by_page.groupBy("dataset").agg(
        F.count("*").alias("page_count"), F.sum("count").alias("record_count")
    )


def contains_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct name contains a food keyword."""
    names = read_table(spark, data_dir, "listing_rows").select("name").distinct()
    return names.withColumn(
        "has_keyword", text.contains_any("name", text.FOOD_KEYWORDS)
    )


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing history row as food (1) or non-food (0) using the keyword rule."""
    return deduplicate_rows(
        read_table(spark, data_dir, "listing_rows"),
        "name",
        text.keyword_label("name").alias("label"),
    )


def _resolve_requests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    requests = read_table(spark, data_dir, "crawl_requests").distinct()
    return resolve_requests(
        requests, read_table(spark, data_dir, "category_groups"), strict=strict
    )


def _items(
    spark: SparkSession, data_dir: str, *fields: str, slots: int | None = None
) -> DataFrame:
    layout = extraction.BEST_SELLER_LAYOUT
    projected_layout = layout._replace(
        fields={field: layout.fields[field] for field in fields}
    )
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return extraction.extract_items(pages, projected_layout, slots).select(
        "page_id", F.inline("items")
    )


def _extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return extraction.listings(extraction.extract_items(pages))
