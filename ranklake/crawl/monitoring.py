"""Data quality checks that detect malformed pages and changes to the site's markup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.crawl.extraction import DEFAULT_MAX_SLOTS, is_complete
from ranklake.functions.listing import LISTING_FIELDS


def compute_page_health(
    parsed_df: DataFrame, slots: int = DEFAULT_MAX_SLOTS
) -> DataFrame:
    """Return each page's item and missing-price counts, first failed check as ``status``, and ``exportable`` flag."""
    valid_count = F.size("kept")
    status = (
        F.when(~F.col("has_html"), "no_html")
        .when(~F.col("has_container"), "no_container")
        .when(F.col("item_count") == 0, "no_items")
        .when(valid_count == 0, "all_rejected")
        .when(F.col("item_count") > slots, "over_cap")
        .otherwise("ok")
    )
    return parsed_df.withColumn("kept", F.filter("items", is_complete)).select(
        "page_id",
        status.alias("status"),
        "item_count",
        valid_count.alias("kept_count"),
        F.size(F.filter("kept.original_price", F.isnull)).alias("no_original_count"),
        F.size(F.filter("kept.sale_price", F.isnull)).alias("no_sale_count"),
        (valid_count > 0).alias("exportable"),
    )


def detect_field_drift(
    parsed_df: DataFrame, baseline_days: int = 7, alert_percent: int = 80
) -> DataFrame:
    """Compare each field's daily non-null rate with its rate over the preceding ``baseline_days`` calendar days.

    ``alert`` is set when the daily rate is below ``alert_percent`` percent of that baseline.
    """
    daily_df = (
        parsed_df.groupBy(F.col("captured_at").cast("date").alias("day"))
        .agg(
            F.sum(F.size("items")).alias("item_count"),
            *(
                F.sum(F.size(F.array_compact(f"items.{field}"))).alias(field)
                for field in LISTING_FIELDS
            ),
        )
        .where(F.col("item_count") > 0)
        .unpivot(["day", "item_count"], list(LISTING_FIELDS), "field", "found_count")
    )
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    found_count = F.col("found_count")
    item_count = F.col("item_count")
    baseline_found = F.sum(found_count).over(baseline_window)
    baseline_items = F.sum(item_count).over(baseline_window)
    # Cross-multiply as decimals so that a rate exactly at the threshold is never rounded below it.
    is_below_threshold = (
        found_count.cast("decimal(19)") * baseline_items * 100
        < baseline_found.cast("decimal(19)") * item_count * alert_percent
    )
    return daily_df.select(
        "day",
        "field",
        "item_count",
        "found_count",
        (found_count / item_count).alias("found_rate"),
        (baseline_found / baseline_items).alias("baseline_rate"),
        F.coalesce(is_below_threshold, F.lit(False)).alias("alert"),
    )
