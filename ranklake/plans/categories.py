"""Jobs that process the category taxonomy and crawl requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranklake.crawl import exporting, resolution, serving, taxonomy
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.sources.tables import read_table
from ranklake.sources.taxonomy_yaml import read_taxonomy_yaml
from ranklake.workspace import resolve_output_folder


def category_crawl_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lake: str | None = None,
    run_time: datetime | None = None,
    tree_file: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Run the main pipeline: resolve requests, export their pages, and load the exports as the run minute's snapshot."""
    output_dir = resolve_output_folder(spark, out_dir, "crawl")
    run_time = run_time or datetime.now()
    requests, groups, pages = _read_crawl_tables(spark, data_dir, tree_file)
    return exporting.crawl_to_snapshot(
        requests,
        groups,
        pages,
        f"{output_dir}/exports",
        lake or f"{output_dir}/lake",
        run_time,
        shop,
    )


def category_list_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_file: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Export the latest usable page of each requested category, and report the outcome of every request."""
    output_dir = resolve_output_folder(spark, out_dir, "category-export")
    requests, groups, pages = _read_crawl_tables(spark, data_dir, tree_file)
    return exporting.export_requested_lists(requests, groups, pages, output_dir, shop)


def crawl_retry_worklist(
    spark: SparkSession, data_dir: str, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """List the URLs that still need to be fetched, so that an interrupted or blocked crawl can resume."""
    return serving.find_urls_to_retry(
        _resolve_requests(spark, data_dir, shop),
        read_table(spark, data_dir, "listing_pages"),
    )


def request_resolution(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Resolve each request's category codes, list URL and dataset name. In strict mode, unknown groups fail the job."""
    columns = ["request_id", "status", "group_code", "sub_group_code", "url", "dataset"]
    return _resolve_requests(spark, data_dir, shop, strict).select(columns)


def display_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requests with Korean display names or inconsistent case or whitespace to canonical taxonomy keys."""
    requests = read_table(spark, data_dir, "crawl_requests").distinct()
    return resolution.resolve_requests_normalized(
        requests, _read_taxonomy(spark, data_dir)
    )


def group_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unresolved group names in requests and suggest the most likely match for each."""
    requests = read_table(spark, data_dir, "crawl_requests").distinct()
    return resolution.suggest_groups(requests, _read_taxonomy(spark, data_dir))


def dataset_name_collisions(
    spark: SparkSession, data_dir: str, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Find differently spelled requests whose exports would overwrite each other."""
    return resolution.find_dataset_name_collisions(
        _resolve_requests(spark, data_dir, shop)
    )


def page_category_lookup(
    spark: SparkSession, data_dir: str, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Identify the list type and category of each captured page using only its URL."""
    return taxonomy.classify_pages(
        read_table(spark, data_dir, "listing_pages"),
        _read_taxonomy(spark, data_dir),
        shop,
    )


def taxonomy_flatten(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    """Flatten the taxonomy, read from its table or a YAML file, into a dimension table."""
    return taxonomy.flatten(_read_taxonomy(spark, data_dir, tree_file))


def taxonomy_validation(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    """Find taxonomy entries with missing, duplicate or conflicting names and codes that could misdirect a crawl."""
    return taxonomy.validate_taxonomy(_read_taxonomy(spark, data_dir, tree_file))


def _read_taxonomy(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    return (
        read_taxonomy_yaml(spark, tree_file)
        if tree_file
        else read_table(spark, data_dir, "category_groups")
    )


def _read_crawl_tables(
    spark: SparkSession, data_dir: str, tree_file: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "crawl_requests")
    pages = read_table(spark, data_dir, "listing_pages")
    return requests, _read_taxonomy(spark, data_dir, tree_file), pages


def _resolve_requests(
    spark: SparkSession, data_dir: str, shop: ShopConfig, strict: bool = False
) -> DataFrame:
    requests = read_table(spark, data_dir, "crawl_requests").distinct()
    return resolution.resolve_requests(
        requests, _read_taxonomy(spark, data_dir), shop, strict
    )
