"""Match resolved crawl requests to their captured pages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.crawl.extraction import (
    BEST_SELLER_LAYOUT,
    PageLayout,
    is_complete,
    extract_items,
)
from ranklake.operators.asof import as_of_join
from ranklake.operators.distribution import prefilter_by_keys
from ranklake.operators.ranking import last_per_group, top_n_per_group
from ranklake.workspace import materialize

MAX_CAPTURE_WAIT = timedelta(minutes=10)

# Time bucket size for the as-of join, used to split up the requests and pages of skewed URLs.
_TIME_BUCKET_SIZE = timedelta(minutes=5)


def with_first_capture(
    requests: DataFrame, pages: DataFrame, max_wait: timedelta = MAX_CAPTURE_WAIT
) -> DataFrame:
    """Add ``page_id`` and ``captured_at`` of the URL's first capture within ``max_wait`` after each request."""
    captures = pages.select("url", "page_id", "captured_at")
    matched = as_of_join(
        requests,
        captures,
        ["url"],
        "requested_at",
        "captured_at",
        max_wait,
        _TIME_BUCKET_SIZE,
        forward=True,
    )
    return matched.select(*requests.columns, "match.*")


def compute_request_outcomes(
    matched_requests: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Return each request's ``status``, ``record_count`` and whether its page is the dataset's current export."""
    record_counts = parsed_pages.select(
        "page_id", F.size(F.filter("items", is_complete)).alias("record_count")
    )
    # Most requests have no page. They bypass the join, where their null key would skew a single partition.
    with_page = matched_requests.join(record_counts, "page_id")
    latest_exports = last_per_group(
        with_page.where(F.col("record_count") > 0),
        ["dataset"],
        ["requested_at", "request_id"],
    )
    status = (
        F.when(F.isnull("dataset"), "unknown_group")
        .when(F.isnull("page_id"), "no_page")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("exported")
    )
    return (
        with_page.join(
            latest_exports.select("request_id", F.lit(True).alias("is_current")),
            "request_id",
            "left",
        )
        .unionByName(
            matched_requests.where(F.isnull("page_id")), allowMissingColumns=True
        )
        .fillna(False, ["is_current"])
        .select(
            "request_id",
            "dataset",
            status.alias("status"),
            "page_id",
            "record_count",
            "is_current",
        )
    )


def find_last_successes(
    pages: DataFrame,
    urls: DataFrame,
    layout: PageLayout = BEST_SELLER_LAYOUT,
    num_recent_pages: int = 3,
) -> DataFrame:
    """Return ``last_success_at`` for each URL in ``urls``: the time of its latest capture with a complete item.

    Parsing dominates the cost and most captures succeed, so each URL's most recent pages are parsed first.
    Older pages are parsed only if none of those is usable. Pages are selected without shuffling their HTML.
    """

    def get_latest_successes(
        candidate_pages: DataFrame, target_urls: DataFrame
    ) -> DataFrame:
        parsed_pages = extract_items(
            candidate_pages.select("url", "captured_at", "html"), layout
        )
        usable_pages = parsed_pages.where(F.exists("items", is_complete))
        latest = usable_pages.groupBy("url").agg(
            F.max("captured_at").alias("last_success_at")
        )
        return materialize(latest.join(target_urls, "url", "left_semi"))

    captures = pages.drop("html").join(urls, "url", "left_semi")
    recent_captures = top_n_per_group(
        captures, ["url"], [F.desc("captured_at"), "page_id"], num_recent_pages
    )
    recent_successes = get_latest_successes(
        prefilter_by_keys(pages, materialize(recent_captures.select("page_id")), urls),
        urls,
    )
    remaining_urls = urls.join(recent_successes, "url", "left_anti")
    return recent_successes.union(
        get_latest_successes(prefilter_by_keys(pages, remaining_urls), remaining_urls)
    )


def find_urls_to_retry(
    resolved_requests: DataFrame,
    pages: DataFrame,
    layout: PageLayout = BEST_SELLER_LAYOUT,
) -> DataFrame:
    """Return URLs requested after their last success, counting failed captures since the oldest open request."""
    requests = materialize(
        resolved_requests.select("url", "requested_at").dropna(subset=["url"])
    )
    last_successes = find_last_successes(
        pages, materialize(requests.select("url").distinct()), layout
    )
    pending_urls = materialize(
        requests.join(last_successes, "url", "left")
        .where(
            F.isnull("last_success_at")
            | (F.col("requested_at") > F.col("last_success_at"))
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("open_requests"),
            F.min("requested_at").alias("oldest_open_at"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )
    return (
        pending_urls.join(pages.select("url", "captured_at"), "url")
        .where(F.col("captured_at") >= F.col("oldest_open_at"))
        .unionByName(pending_urls, allowMissingColumns=True)
        .groupBy(pending_urls.columns)
        .agg(F.count("captured_at").alias("failed_pages"))
    )
