"""Data quality and completeness checks for the listing history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.crawl.taxonomy import list_taxonomy_datasets
from ranklake.functions.clock import HOUR, seconds_between
from ranklake.functions.listing import (
    MISSING_PRICE_MARKER,
    LISTING_FIELDS,
    discount_rate,
)
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.history.seen import BLOCK_KEY, count_distinct_rows, with_bitmap_position
from ranklake.history.views import (
    CAPTURE_KEY,
    ROW_KEY,
    build_capture_timeline,
    has_name,
    with_derived_columns,
)
from ranklake.operators.copies import drop_duplicate_rows
from ranklake.operators.medians import histogram, compute_medians
from ranklake.sinks.tables import write_table
from ranklake.workspace import materialize

_TYPED_COLUMNS = [
    *ROW_KEY,
    "name",
    "rank_no",
    "original_amount",
    "sale_amount",
    "discount_rate",
]
_CAPTURE_COUNT_COLUMNS = [
    "row_count",
    "repeated_rows",
    "invalid_ranks",
    "missing_ranks",
    "shared_ranks",
    "repeated_names",
    "unpriced_rows",
]


def parse_and_validate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, parse numeric fields, and add ``discount_rate`` and the first failed check as ``problem``."""

    def is_price_missing(price_col: str) -> Column:
        return F.isnull(price_col) | F.col(price_col).isin("", MISSING_PRICE_MARKER)

    problem = (
        F.when(F.isnull("name") | ~has_name(), "no_name")
        .when(F.isnull("rank_no"), "bad_rank")
        .when(is_price_missing("sale_price"), "no_sale_price")
        .when(F.isnull("sale_amount"), "bad_sale_price")
        .when(
            F.isnull("original_amount") & ~is_price_missing("original_price"),
            "bad_original_price",
        )
        .when(F.col("sale_amount") > F.col("original_amount"), "sale_above_original")
    )
    return with_derived_columns(
        drop_duplicate_rows(
            df.select(*ROW_KEY, *LISTING_FIELDS), CAPTURE_KEY, "row_index"
        )
    ).withColumns(
        {
            "discount_rate": discount_rate("original_amount", "sale_amount"),
            "problem": problem,
        }
    )


def write_typed_rows(df: DataFrame, out_folder: str) -> DataFrame:
    """Write valid rows to ``typed`` by day and invalid rows with their raw values to ``quarantine``. Return both."""
    typed_df = materialize(parse_and_validate_rows(df).drop("week_start"))
    valid_df = write_table(
        typed_df.where(F.isnull("problem")).select(*_TYPED_COLUMNS, "day"),
        f"{out_folder}/typed",
        ["day"],
    )
    quarantined_df = write_table(
        typed_df.where(F.isnotnull("problem")), f"{out_folder}/quarantine"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        *_TYPED_COLUMNS, "problem"
    )


def compute_capture_quality(df: DataFrame) -> DataFrame:
    """Count each capture's duplicate, missing and invalid records; flag it if under half its dataset's median size."""
    df = with_bitmap_position(with_derived_columns(df))
    has_multiple_rows = (F.min("row_index") < F.max("row_index")).cast("int")
    block_stats = df.groupBy(BLOCK_KEY).agg(
        count_distinct_rows().alias("row_count"),
        (F.count("*") - count_distinct_rows()).alias("repeated_rows"),
        count_distinct_rows(F.isnull("rank_no")).alias("invalid_ranks"),
        count_distinct_rows(F.isnull("sale_amount")).alias("unpriced_rows"),
    )
    rank_stats = (
        df.where(F.isnotnull("rank_no"))
        .groupBy(*CAPTURE_KEY, "rank_no")
        .agg(has_multiple_rows.alias("is_shared"))
        .groupBy(CAPTURE_KEY)
        .agg(
            (F.max("rank_no") - F.count("*")).alias("missing_ranks"),
            F.sum("is_shared").alias("shared_ranks"),
        )
    )
    name_stats = (
        df.where(has_name())
        .groupBy(*CAPTURE_KEY, "name")
        .agg(has_multiple_rows.alias("repeated_names"))
    )
    capture_stats = materialize(
        block_stats.unionByName(rank_stats, allowMissingColumns=True)
        .unionByName(name_stats, allowMissingColumns=True)
        .groupBy(CAPTURE_KEY)
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in _CAPTURE_COUNT_COLUMNS
            )
        )
    )
    median_sizes = compute_medians(
        histogram(capture_stats, ["dataset"], "row_count"), ["dataset"], "row_count"
    )
    return capture_stats.join(median_sizes, "dataset").select(
        *capture_stats.columns,
        (2 * F.col("row_count") < F.col("median")).alias("is_short"),
    )


def find_capture_gaps(df: DataFrame, factor: int = 2) -> DataFrame:
    """Return the intervals between captures that exceed ``factor`` times their dataset's median interval.

    The open interval from a dataset's last capture to the table's latest is also checked; its ``gap_end`` is null.
    """
    timeline = build_capture_timeline(df)
    max_captured_at = timeline.agg(F.max("captured_at")).scalar()
    intervals = timeline.select(
        "dataset",
        F.col("captured_at").alias("gap_start"),
        F.col("next_at").alias("gap_end"),
        seconds_between("captured_at", F.coalesce("next_at", max_captured_at)).alias(
            "gap_seconds"
        ),
    )
    closed_intervals = intervals.dropna(subset=["gap_end"])
    median_intervals = compute_medians(
        histogram(closed_intervals, ["dataset"], "gap_seconds"),
        ["dataset"],
        "gap_seconds",
    )
    return intervals.join(
        median_intervals.select(
            "dataset", F.col("lower_median").alias("usual_seconds")
        ),
        "dataset",
    ).where(F.col("gap_seconds") > factor * F.col("usual_seconds"))


def coverage(
    df: DataFrame,
    groups: DataFrame,
    stale_after: timedelta = 48 * HOUR,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Report ``in_tree`` and crawl status (fresh, stale or never) for each dataset in the taxonomy or the history."""
    crawl_stats = materialize(
        df.groupBy("dataset").agg(
            F.count_distinct("captured_at").alias("capture_count"),
            F.max("captured_at").alias("last_captured_at"),
        )
    )
    age = crawl_stats.agg(F.max("last_captured_at")).scalar() - F.col(
        "last_captured_at"
    )
    status = (
        F.when(age > F.lit(stale_after), "stale")
        .when(age.isNotNull(), "fresh")
        .otherwise("never")
    )
    return (
        list_taxonomy_datasets(groups, shop)
        .withColumn("in_tree", F.lit(True))
        .join(crawl_stats, "dataset", "full")
        .fillna({"in_tree": False, "capture_count": 0})
        .withColumn("status", status)
    )
