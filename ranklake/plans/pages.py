"""Extraction, export and monitoring jobs for captured pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.crawl import exporting, monitoring, repair
from ranklake.crawl.extraction import (
    DEFAULT_MAX_SLOTS,
    FieldSelector,
    PageLayout,
    extract_items,
)
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.functions.text import FOOD_KEYWORDS
from ranklake.sources.archives import unpack_pages
from ranklake.sources.files import read_html_folder
from ranklake.sources.markup import SelectorStep
from ranklake.sources.tables import read_table
from ranklake.workspace import resolve_output_folder, create_scratch_folder

MENU_LAYOUT = PageLayout(
    lists=(SelectorStep("nav"), SelectorStep("ul")),
    fields={
        "link_text": FieldSelector((SelectorStep("a"),)),
        "href": FieldSelector((SelectorStep("a"),), attribute="href"),
    },
)


def pages_to_labelled_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slots: int = DEFAULT_MAX_SLOTS,
    keywords: Sequence[str] = FOOD_KEYWORDS,
) -> DataFrame:
    """Extract the top products from all captured pages into one table with prices and a food label."""
    output_dir = resolve_output_folder(spark, out_dir, "labelled-listings")
    return exporting.label_pages(
        read_table(spark, data_dir, "listing_pages"), output_dir, slots, keywords
    )


def overall_list_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Export every capture of the overall list as JSON, CSV and Parquet, for tools outside Spark."""
    output_dir = resolve_output_folder(spark, out_dir, "overall-export")
    return exporting.export_overall_pages(
        read_table(spark, data_dir, "listing_pages"), output_dir, shop
    )


def html_folder_item_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as HTML files and extract their raw items, with no slot limit, default values or filtering."""
    folder = create_scratch_folder(spark)
    unpack_pages(read_table(spark, data_dir, "listing_pages"), folder)
    return extract_items(read_html_folder(spark, folder, levels=2), slots=None).select(
        "page_id", F.inline("items")
    )


def custom_selector_extraction(
    spark: SparkSession, data_dir: str, layout: PageLayout = MENU_LAYOUT
) -> DataFrame:
    """Extract list items from any site's pages using the given layout. The default layout extracts menu links."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return extract_items(pages, layout, slots=None).select("page_id", F.inline("items"))


def extraction_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every slot rejected during extraction to a queryable table, along with the rejection reason."""
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return exporting.write_rejects(
        extract_items(pages), resolve_output_folder(spark, out_dir, "rejects")
    )


def page_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted and rejected items per page, to distinguish blocked or broken captures from exportable ones."""
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return monitoring.compute_page_health(extract_items(pages))


def layout_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a field's fill rate drops well below the previous week's, which suggests a markup change."""
    pages = read_table(spark, data_dir, "listing_pages").select("captured_at", "html")
    return monitoring.detect_field_drift(extract_items(pages))


def selector_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Use earlier valid pages to infer new list or field selectors after a redesign, and recover missing values."""
    output_dir = resolve_output_folder(spark, out_dir, "selector-repair")
    return repair.recover_fields(
        read_table(spark, data_dir, "listing_pages"), output_dir
    )
