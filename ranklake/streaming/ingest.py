"""Stateless streaming ingestion of pages, CSV files and listing rows. Late-arriving data is retained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.crawl.extraction import (
    BEST_SELLER_LAYOUT,
    PageLayout,
    listings,
    extract_items,
    rejects,
)
from ranklake.functions.clock import truncate_to_minute
from ranklake.functions.listing import LISTING_FIELDS
from ranklake.functions.text import FOOD_KEYWORDS, keyword_label
from ranklake.history.seen import SeenRowLog
from ranklake.history.views import CAPTURE_KEY, ROW_KEY
from ranklake.loading.conversion import (
    QUARANTINE_SCHEMA,
    convert_csv_to_parquet,
    filter_csv_files,
    is_readable,
    store_snapshots,
    unreadable,
)
from ranklake.operators.batching import filter_to_batch_days
from ranklake.operators.copies import drop_duplicate_rows
from ranklake.operators.ranking import last_per_group
from ranklake.sinks.tables import BatchLog
from ranklake.sources.tables import SCHEMAS
from ranklake.streaming.feeds import Feed, is_late
from ranklake.streaming.running import for_each_batch

_LISTING_SCHEMA = (
    "page_id bigint, row_index int, url string, captured_minute timestamp_ntz, rank string, name string, "
    "original_price string, sale_price string, label bigint, day date"
)
_STORED_FILE_SCHEMA = (
    "folder string, dataset string, snapshot_minute timestamp_ntz, file_id bigint, record_count bigint, "
    "column_count int, null_cells bigint, written_at timestamp_ntz, day date"
)


def extract_pages(
    pages: Feed,
    out_folder: str,
    keywords: Sequence[str] = FOOD_KEYWORDS,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Append new pages' labelled records to ``listings``, partitioned by day, and rejected slots to ``rejects``."""
    listings_log = BatchLog(
        pages.spark, f"{out_folder}/listings", _LISTING_SCHEMA, ["day"]
    )
    rejects_log = BatchLog(
        pages.spark, f"{out_folder}/rejects", "page_id bigint, slot int, reason string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute = truncate_to_minute("captured_at").alias("captured_minute")
        day = F.col("captured_at").cast("date").alias("day")
        listings_log.append(
            listings(batch_df, "url", minute, day).withColumn(
                "label", keyword_label("name", keywords)
            ),
            batch_id,
        )
        rejects_log.append(rejects(batch_df), batch_id)

    for_each_batch(
        extract_items(pages.rows(), layout), write_batch, f"{out_folder}/checkpoint"
    )
    return listings_log.read().drop("day")


def load_csv_writes(writes: Feed, out_folder: str) -> DataFrame:
    """Load each new CSV file version into ``lake`` by folder and minute, and return one row per snapshot.

    A file overwrites a snapshot only if it was written later than the version in the ``stored`` log,
    so the result is independent of arrival order. Unreadable files go to ``quarantine``.
    """
    stored_log = BatchLog(
        writes.spark, f"{out_folder}/stored", _STORED_FILE_SCHEMA, ["day"]
    )
    quarantine_log = BatchLog(
        writes.spark, f"{out_folder}/quarantine", QUARANTINE_SCHEMA
    )

    def get_latest_files(files_df: DataFrame) -> DataFrame:
        return last_per_group(
            files_df,
            ["folder", "dataset", "snapshot_minute"],
            ["written_at", "file_id"],
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(unreadable(batch_df), batch_id)
        files_df = (
            batch_df.where(is_readable())
            .withColumns(
                {
                    "snapshot_minute": truncate_to_minute("written_at"),
                    "day": F.col("written_at").cast("date"),
                }
            )
            .withColumnRenamed("missing_cells", "null_cells")
        )
        logged_df = stored_log.append(files_df, batch_id)
        latest_df = files_df.join(
            get_latest_files(filter_to_batch_days(stored_log.read(), logged_df)),
            "file_id",
            "left_semi",
        )
        store_snapshots(latest_df, f"{out_folder}/lake", "folder", "snapshot_minute")

    for_each_batch(
        convert_csv_to_parquet(filter_csv_files(writes.rows())),
        write_batch,
        f"{out_folder}/checkpoint",
    )
    return get_latest_files(stored_log.read()).drop("written_at", "day")


def ingest_rows(rows: Feed, out_folder: str) -> DataFrame:
    """Deduplicate rows and append them to ``history`` if on time, or else ``late``. Return both, tagged by ``lane``.

    Duplicates are detected with the persisted ``seen`` log. Streaming deduplication would drop very
    late rows with a watermark, and accumulate unbounded state without one.
    """
    schema = f"{SCHEMAS['listing_rows']}, day date"
    history_log = BatchLog(rows.spark, f"{out_folder}/history", schema, ["day"])
    late_log = BatchLog(rows.spark, f"{out_folder}/late", schema)
    seen_log = SeenRowLog(rows.spark, f"{out_folder}/seen")
    is_late_arrival = is_late("captured_at", "loaded_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = drop_duplicate_rows(batch_df, CAPTURE_KEY, "row_index")
        new_df = seen_log.admit(deduplicated_df, batch_id).withColumn(
            "day", F.col("captured_at").cast("date")
        )
        history_log.append(new_df.where(~is_late_arrival), batch_id)
        late_log.append(new_df.where(is_late_arrival), batch_id)

    for_each_batch(rows.rows(), write_batch, f"{out_folder}/checkpoint")
    arrival_status = F.when(is_late_arrival, "late").otherwise("on_time")
    return (
        history_log.read()
        .union(late_log.read())
        .select(*ROW_KEY, arrival_status.alias("lane"), *LISTING_FIELDS)
    )
