"""Test streaming jobs on open feeds: when they emit output and how they recover from a mid-batch failure."""

from datetime import datetime, timedelta

import pytest

from ranklake.session import MAX_BATCH_BYTES, overridden
from ranklake.sinks.tables import BatchLog, UpsertTable
from ranklake.sources.tables import SCHEMAS
from ranklake.streaming import ingest, monitors
from ranklake.streaming.feeds import Feed
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    make_df,
    make_item_html,
    make_page_html,
    stopped_at,
    read_parquet_rows,
)


def hour(offset):
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def row(capture_hour, price="100", name="a", delay=0):
    return (
        "list",
        hour(capture_hour),
        0,
        "1",
        name,
        None,
        price,
        hour(capture_hour + delay),
    )


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda table: Feed(spark, str(tmp_path / table), SCHEMAS[table])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def deliver(feed, name, *rows):
    feed.deliver(make_df(feed.spark, rows, feed.schema), name)


def test_session_is_emitted_only_after_it_closes(feed_of, out):
    feed = feed_of("listing_rows")
    deliver(feed, "first", row(0), row(0), row(36), row(80), row(81, name="b"))
    assert_same_rows(
        monitors.chart_sessions(feed, out), [("a", hour(0), hour(36), 2, 1)]
    )
    feed.heartbeat(hour(117.5))
    assert_same_rows(
        monitors.chart_sessions(feed, out).select("name", "first_seen"),
        [("a", hour(0)), ("a", hour(80))],
    )


def test_price_changes_follow_event_time_order_across_restart(feed_of, out):
    feed = feed_of("listing_rows")
    deliver(feed, "first", row(0, "100"), row(1, "90"), row(5, "70"))
    with stopped_at(UpsertTable, "merge"):
        monitors.price_changes(feed, out)
    deliver(feed, "second", row(4.5, "80", delay=1), row(2, "5", delay=4))
    feed.close()
    changes_df = monitors.price_changes(feed, out)
    assert_same_rows(
        changes_df.select("old_amount", "new_amount"), [(100, 90), (90, 80), (80, 70)]
    )


def test_rows_are_stored_exactly_once_despite_failure_between_table_writes(
    feed_of, out
):
    feed = feed_of("listing_rows")
    deliver(feed, "first", row(0), row(1, delay=500))
    with stopped_at(BatchLog, "append", call=2):
        ingest.ingest_rows(feed, out)
    deliver(feed, "second", row(0), row(1, delay=500), row(2))
    ingest.ingest_rows(feed, out)
    assert read_parquet_rows(f"{out}/history", "captured_at") == [
        (hour(0),),
        (hour(2),),
    ]
    assert read_parquet_rows(f"{out}/late", "captured_at") == [(hour(1),)]


def test_page_is_extracted_exactly_once_despite_failure_before_writing_rejects(
    feed_of, out
):
    feed = feed_of("listing_pages")
    deliver(
        feed,
        "first",
        (1, None, hour(0), hour(0), make_page_html(make_item_html())),
        (2, None, hour(0), hour(0), None),
    )
    with stopped_at(BatchLog, "append", call=2):
        ingest.extract_pages(feed, out)
    assert ingest.extract_pages(feed, out).count() == 1
    assert len(read_parquet_rows(f"{out}/rejects", "slot")) == 399


def test_keeps_latest_write_per_minute_when_writes_arrive_out_of_order(feed_of, out):
    feed = feed_of("export_files")
    deliver(feed, "first", (2, "f", "a.csv", hour(0.01), b"v,w\nlater,N/A"))
    with stopped_at(ingest, "store_snapshots"):
        ingest.load_csv_writes(feed, out)
    deliver(
        feed,
        "second",
        (1, "f", "a.csv", hour(0), b"v,w\nearlier,1"),
        (3, "f", "a.csv", hour(0.015), None),
    )
    ingest.load_csv_writes(feed, out)
    assert read_parquet_rows(
        f"{out}/lake/f/2025/01/01/00/00/a.snappy.parquet", "v", "w"
    ) == [("later", None)]
    assert read_parquet_rows(f"{out}/quarantine", "file_id") == [(3,)]


def test_request_outcome_is_emitted_once_both_feeds_advance_past_it(
    spark, feed_of, out
):
    request_feed = feed_of("crawl_requests")
    page_feed = feed_of("listing_pages")
    groups_df = make_df(spark, [("g", 1, None, None)], "category_groups")
    url = "https://shop.example/best?groupCode=1"

    def run_fulfilment():
        return monitors.request_fulfilment(
            request_feed, page_feed, groups_df, out
        ).select("request_id", "status", "page_id")

    deliver(
        request_feed,
        "all",
        (0, hour(0), "?", None),
        *((offset, hour(offset), "g", None) for offset in (1, 10, 30)),
    )
    deliver(page_feed, "first", (7, url, hour(5), hour(5), None))
    assert_same_rows(run_fulfilment(), [(1, "timed_out", None)])
    deliver(
        page_feed,
        "second",
        (8, url, hour(10.1), hour(11), None),
        (9, None, hour(20), hour(20), None),
    )
    request_feed.heartbeat(hour(31))
    assert_same_rows(run_fulfilment(), [(1, "timed_out", None), (10, "served", 8)])
    assert read_parquet_rows(f"{out}/unknown_groups", "request_id") == [(0,)]


def test_source_is_scanned_once_and_backlog_is_processed_in_bounded_batches(
    spark, awkward, tmp_path, out
):
    with executed_plans(spark) as plans, overridden(spark, {MAX_BATCH_BYTES.key: "1"}):
        awkward.run(spark, "stream_csv_loader", out_dir=out, batches=1)
    assert (
        sum(
            "export_files.parquet" in plan and "content:binary" in plan
            for plan in plans
        )
        == 1
    )
    assert len(list(tmp_path.glob("out/stored/batch=*"))) > 1
