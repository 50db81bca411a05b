"""Stateful streaming queries that emit results once the watermark finalizes them.

Rows that arrive more than an hour after their capture time are dropped by that rule alone, so
results don't depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.crawl.resolution import resolve_requests, unknown_groups
from ranklake.crawl.serving import MAX_CAPTURE_WAIT, with_first_capture
from ranklake.functions import ColumnOrName
from ranklake.functions.clock import DAY, from_instant, seconds_between, time_bucket
from ranklake.functions.listing import amount, rank_number
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.history.seen import with_bitmap_position
from ranklake.history.series import apply_with_skew_split, deduplicate_within_capture
from ranklake.history.views import CAPTURE_KEY, LIST_PRODUCT_KEY, has_name
from ranklake.operators.batching import filter_to_batch_days
from ranklake.operators.series import with_neighbours
from ranklake.sinks.tables import BatchLog, UpsertTable
from ranklake.sources.tables import SCHEMAS
from ranklake.streaming.feeds import Feed
from ranklake.streaming.running import append_to_table, for_each_batch

_PRICE_SCHEMA = (
    "dataset string, name string, captured_at timestamp_ntz, sale_amount bigint"
)
_CHANGE_SCHEMA = """
    dataset string, name string, captured_at timestamp_ntz, previous_at timestamp_ntz,
    old_amount bigint, new_amount bigint, change_rate double
"""
_CAPTURE_SCHEMA = "url string, page_id bigint, captured_at timestamp_ntz, day date"
_OUTCOME_SCHEMA = (
    "request_id bigint, url string, status string, page_id bigint, wait_seconds bigint"
)


def deduplicate_on_time_rows(
    rows: Feed, *columns: ColumnOrName, where: Column | None = None
) -> DataFrame:
    """Return a deduplicated stream of on-time rows, each emitted once the watermark passes it.

    Each row has its key, its ``event_time`` and the given columns. State is kept per block of at most
    64 rows, and partial aggregation removes duplicates before the shuffle. ``dropDuplicates`` would
    keep a state entry per row and send every duplicate of a row to the same task.
    """
    return (
        with_bitmap_position(rows.timed_rows("captured_at", "loaded_at", where=where))
        .groupBy("dataset", "event_time", "block")
        .agg(F.collect_set(F.struct("row_index", *columns)).alias("rows"))
        .withColumn("captured_at", from_instant("event_time"))
        .select(*CAPTURE_KEY, "event_time", F.inline("rows"))
    )


def window_figures(
    rows: Feed, out_folder: str, length: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Append each list's row counts and price statistics to ``windows`` as each sliding window is finalized."""
    window_stats = (
        deduplicate_on_time_rows(rows, amount("sale_price").alias("price"))
        .groupBy("dataset", F.window("event_time", length, slide))
        .agg(
            F.count("*").alias("row_count"),
            F.count("price").alias("priced_rows"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("window", from_instant("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return append_to_table(
        window_stats, f"{out_folder}/windows", f"{out_folder}/checkpoint"
    )


def chart_sessions(rows: Feed, out_folder: str, gap: str = "36 hours") -> DataFrame:
    """Sessionize each product across all lists, appending to ``sessions`` after inactivity longer than ``gap``."""
    sessions = (
        deduplicate_on_time_rows(
            rows, "name", rank_number("rank").alias("rank_no"), where=has_name()
        )
        .groupBy("name", F.session_window("event_time", gap))
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count("*").alias("row_count"),
            F.min("rank_no").alias("best_rank"),
        )
        .drop("session_window")
    )
    return append_to_table(
        sessions, f"{out_folder}/sessions", f"{out_folder}/checkpoint"
    )


def price_changes(rows: Feed, out_folder: str) -> DataFrame:
    """Append an event to ``changes`` whenever a product's sale amount on a list differs from its previous value.

    Rows are finalized in capture order, so each batch continues from the ``last_prices`` upserted by earlier batches.
    """
    changes = BatchLog(rows.spark, f"{out_folder}/changes", _CHANGE_SCHEMA)
    last_prices = UpsertTable(
        rows.spark, f"{out_folder}/last_prices", _PRICE_SCHEMA, LIST_PRODUCT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        series = last_prices.read(
            before=batch_id, among=batch_df.select(LIST_PRODUCT_KEY)
        ).unionByName(batch_df)
        events = apply_with_skew_split(
            batch_df,
            lambda split: _detect_price_changes(
                series.where(split.condition), split.span
            ),
        )
        changes.append(events, batch_id)
        last_prices.merge(_get_latest_prices(series), batch_id)

    finalized_rows = deduplicate_on_time_rows(
        rows, "name", amount("sale_price").alias("sale_amount"), where=has_name()
    )
    for_each_batch(
        finalized_rows,
        process_batch,
        f"{out_folder}/checkpoint",
        prepare=_price_run_endpoints,
    )
    return changes.read()


def _price_run_endpoints(settled: DataFrame, span: timedelta = 28 * DAY) -> DataFrame:
    """Return the first and last row of each constant-price run per ``span`` bucket. Change detection needs only these."""
    bucketed = settled.withColumn("_slice", time_bucket("captured_at", span))
    bucket_window = Window.partitionBy(*LIST_PRODUCT_KEY, "_slice").orderBy(
        "captured_at"
    )
    same_as_previous, same_as_next = (
        F.col("sale_amount").eqNullSafe(offset_fn("sale_amount").over(bucket_window))
        for offset_fn in (F.lag, F.lead)
    )
    return (
        deduplicate_within_capture(bucketed, "_slice")
        .where(F.isnotnull("sale_amount"))
        .withColumn("_is_inside_run", same_as_previous & same_as_next)
        .where(~F.col("_is_inside_run"))
        .select(*CAPTURE_KEY, "name", "sale_amount")
    )


def _detect_price_changes(series: DataFrame, span: timedelta | None) -> DataFrame:
    old_amount = F.col("previous.sale_amount")
    new_amount = F.col("sale_amount")
    return (
        with_neighbours(series, LIST_PRODUCT_KEY, "captured_at", ["sale_amount"], span)
        .where(old_amount != new_amount)
        .select(
            *LIST_PRODUCT_KEY,
            "captured_at",
            F.col("previous.captured_at").alias("previous_at"),
            old_amount.alias("old_amount"),
            new_amount.alias("new_amount"),
            ((new_amount - old_amount) / old_amount).alias("change_rate"),
        )
    )


def _get_latest_prices(series: DataFrame) -> DataFrame:
    return series.groupBy(LIST_PRODUCT_KEY).agg(
        F.max("captured_at").alias("captured_at"),
        F.max_by("sale_amount", "captured_at").alias("sale_amount"),
    )


def request_fulfilment(
    requests: Feed,
    pages: Feed,
    groups: DataFrame,
    out_folder: str,
    wait: timedelta = MAX_CAPTURE_WAIT,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Append each request's status to ``outcomes``: ``served`` by a page within ``wait``, or ``timed_out``.

    A request is kept in state until both feeds are past its deadline, and is then matched by an
    as-of join. A stream-stream join would pair it with every page of a hot URL instead. Requests
    for groups missing from the category tree are written to ``unknown_groups``.
    """
    spark = requests.spark
    captures = BatchLog(spark, f"{out_folder}/captures", _CAPTURE_SCHEMA, ["day"])
    outcomes = BatchLog(spark, f"{out_folder}/outcomes", _OUTCOME_SCHEMA)
    errors = BatchLog(spark, f"{out_folder}/unknown_groups", SCHEMAS["crawl_requests"])
    deadline = F.col("requested_at") + F.lit(wait)
    wait_dates = F.explode(
        F.sequence(F.col("requested_at").cast("date"), deadline.cast("date"))
    ).alias("day")
    outcome_columns = {
        "status": F.when(F.isnull("page_id"), "timed_out").otherwise("served"),
        "wait_seconds": seconds_between("requested_at", "captured_at"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_captures = batch_df.where(F.isnotnull("page_id")).withColumn(
            "day", F.col("captured_at").cast("date")
        )
        captures.append(new_captures, batch_id)
        resolved = resolve_requests(
            batch_df.where(F.isnotnull("request_id")).select(errors.columns),
            groups,
            shop,
        )
        errors.append(unknown_groups(resolved), batch_id)
        candidates = filter_to_batch_days(captures.read(), batch_df.select(wait_dates))
        matched = with_first_capture(
            resolved.where(F.isnotnull("url")), candidates, wait
        )
        outcomes.append(matched.withColumns(outcome_columns), batch_id)

    events = requests.timed_rows(deadline, deadline, timedelta(0)).unionByName(
        pages.timed_rows("captured_at", "received_at").select(
            "url", "page_id", "captured_at", "event_time"
        ),
        allowMissingColumns=True,
    )
    # The aggregation deduplicates requests and pages, and buffers each in state until the watermark passes it.
    for_each_batch(
        events.groupBy(events.columns).count(),
        process_batch,
        f"{out_folder}/checkpoint",
    )
    return outcomes.read()
