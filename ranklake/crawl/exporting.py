"""Crawl pipelines that label listings, export pages to files and load requested lists into a snapshot.

Every pipeline parses each page once and logs skipped slots to a ``rejects`` table.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.crawl import extraction
from ranklake.crawl.extraction import BEST_SELLER_LAYOUT, DEFAULT_MAX_SLOTS, PageLayout
from ranklake.crawl.resolution import resolve_requests, unknown_groups
from ranklake.crawl.serving import compute_request_outcomes, with_first_capture
from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.functions.listing import LISTING_FIELDS
from ranklake.functions.naming import (
    DEFAULT_SHOP,
    ShopConfig,
    file_stem,
    snapshot_path,
    storable,
)
from ranklake.functions.text import FOOD_KEYWORDS, keyword_label
from ranklake.lake.migration import LISTING_ROW_FORMAT, explode_listing_records
from ranklake.loading.full import load_listed_files
from ranklake.operators.distribution import prefilter_by_keys, spread
from ranklake.sinks.exports import export_lists
from ranklake.sinks.tables import write_and_count, write_table
from ranklake.sources.files import list_folder, with_content
from ranklake.sources.parquet_files import parse_parquet
from ranklake.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)


def write_rejects(
    parsed_df: DataFrame, log_folder: str, slots: int = DEFAULT_MAX_SLOTS
) -> DataFrame:
    """Write skipped slots to ``rejects`` and their counts by reason to ``reject_totals``, and return the rejects."""
    rejects_df = write_table(
        extraction.rejects(parsed_df, slots), f"{log_folder}/rejects"
    )
    totals_df = write_table(
        rejects_df.groupBy("reason").count(), f"{log_folder}/reject_totals"
    )
    logger.info("Skipped slots by reason: %s", dict(totals_df.collect()))
    return rejects_df


@scratch_scope()
def label_pages(
    pages: DataFrame,
    out_folder: str,
    slots: int = DEFAULT_MAX_SLOTS,
    keywords: Sequence[str] = FOOD_KEYWORDS,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Label the products in each page's first ``slots`` slots by keyword, then write and return ``listings``."""
    parsed_df = materialize(
        extraction.extract_items(
            pages.select("page_id", "url", "captured_at", "html"), layout, slots
        )
    )
    write_rejects(parsed_df, out_folder, slots)
    labelled_df = extraction.listings(parsed_df, "url", "captured_at").select(
        "page_id",
        "slot",
        "url",
        "captured_at",
        *LISTING_FIELDS,
        keyword_label("name", keywords).alias("label"),
    )
    return write_table(labelled_df, f"{out_folder}/listings")


def export_overall_pages(
    pages: DataFrame,
    export_folder: str,
    shop: ShopConfig = DEFAULT_SHOP,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Export each capture of the overall list as ``<day>/<dataset>_<page_id>.*`` and return its listings.

    A page without records produces empty files, so a rerun fully overwrites its previous export.
    """
    overall_df = pages.where(F.col("url") == shop.base_url).select(
        "page_id", "captured_at", "html"
    )
    parsed_df = materialize(extraction.extract_items(overall_df, layout))
    write_rejects(parsed_df, f"{export_folder}/log")
    stem = F.concat(
        F.col("captured_at").cast("date"), F.lit(f"/{shop.overall_dataset}_"), "page_id"
    )
    export_lists(
        parsed_df.select(
            stem.alias("stem"), extraction.export_records().alias("records")
        ),
        export_folder,
    )
    return extraction.listings(parsed_df).select(
        "page_id", "slot", "row_index", *LISTING_FIELDS
    )


def export_saved_pages(
    files_df: DataFrame, export_folder: str, layout: PageLayout = BEST_SELLER_LAYOUT
) -> DataFrame:
    """Export each HTML file (``file_name``, ``content``) that has records as ``<stem>.*``, and return its listings.

    The stem also serves as the ``page_id``.
    """
    html = F.make_valid_utf8(F.col("content").cast("string"))
    pages_df = files_df.select(
        file_stem("file_name").alias("page_id"), html.alias("html")
    )
    parsed_df = materialize(extraction.extract_items(pages_df, layout))
    write_rejects(parsed_df, f"{export_folder}/log")
    lists_df = parsed_df.select(
        storable("page_id").alias("stem"), extraction.export_records().alias("records")
    )
    export_lists(lists_df.where(F.size("records") > 0), export_folder)
    return extraction.listings(parsed_df)


@scratch_scope()
def export_requested_lists(
    requests: DataFrame,
    groups: DataFrame,
    pages: DataFrame,
    export_folder: str,
    shop: ShopConfig = DEFAULT_SHOP,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Export each dataset's last requested page with records as ``<dataset>.*``, and return every request's outcome.

    Pages are parsed before the join to avoid shuffling their HTML. Requests for unknown groups are
    written to ``log/unknown_groups``.
    """
    matched_df = materialize(
        with_first_capture(resolve_requests(requests.distinct(), groups, shop), pages)
    )
    unknown_count = write_and_count(
        unknown_groups(matched_df), f"{export_folder}/log/unknown_groups"
    )
    if unknown_count:
        logger.error(
            "%d requests name an unknown group; see %s/log/unknown_groups",
            unknown_count,
            export_folder,
        )

    # URL cardinality is bounded by the category tree, so prefilter by URL if there are too many page IDs to broadcast.
    served_df = matched_df.where(F.isnotnull("page_id"))
    page_ids_df = served_df.select("page_id").distinct()
    candidates_df = prefilter_by_keys(
        pages, page_ids_df, served_df.select("url").distinct()
    ).select("page_id", "html")
    parsed_df = materialize(
        extraction.extract_items(candidates_df, layout).join(
            page_ids_df, "page_id", "left_semi"
        )
    )
    write_rejects(parsed_df, f"{export_folder}/log")

    outcomes_df = write_table(
        compute_request_outcomes(matched_df, parsed_df), f"{export_folder}/log/outcomes"
    )
    current_df = outcomes_df.where("is_current").join(parsed_df, "page_id")
    export_lists(
        current_df.select(
            storable("dataset").alias("stem"),
            extraction.export_records().alias("records"),
        ),
        export_folder,
    )
    return outcomes_df


@scratch_scope()
def crawl_to_snapshot(
    requests: DataFrame,
    groups: DataFrame,
    pages: DataFrame,
    export_folder: str,
    lake: str,
    run_time: datetime,
    shop: ShopConfig = DEFAULT_SHOP,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Export the requested lists, then load every CSV file in the export folder into the snapshot for ``run_time``.

    Returns the stored records of the datasets that these requests exported.
    """
    outcomes_df = export_requested_lists(
        requests, groups, pages, export_folder, shop, layout
    )
    prefix = F.lit(shop.prefix)
    run_ts = timestamp_ntz_literal(run_time)
    datasets_df = outcomes_df.where("is_current").select("dataset")
    # Load exports with truncated file names under their full dataset names.
    file_names_df = datasets_df.withColumn(
        "file_name", F.concat(storable("dataset"), F.lit(".csv"))
    )
    files_df = list_folder(pages.sparkSession, export_folder, "csv").join(
        file_names_df, "file_name", "left"
    )
    files_df = files_df.withColumn(
        "file_name", F.coalesce(F.concat("dataset", F.lit(".csv")), "file_name")
    ).drop("dataset")
    load_listed_files(
        files_df,
        export_folder,
        lake,
        run_time,
        prefix,
        f"{export_folder}/log/quarantine",
        LISTING_FIELDS,
    )

    exported_df = datasets_df.withColumn(
        "file_path", snapshot_path(prefix, run_ts, storable("dataset"))
    )
    stored_df = parse_parquet(
        with_content(spread(exported_df), lake), LISTING_ROW_FORMAT
    )
    return explode_listing_records(stored_df, ["dataset"]).select(
        "dataset",
        F.col("row_index").cast("int"),
        *LISTING_FIELDS,
        snapshot_path(prefix, run_ts, "dataset").alias("snapshot_path"),
    )
