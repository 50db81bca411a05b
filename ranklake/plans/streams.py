"""Jobs that replay tables through streaming queries in arrival order, restarting after each batch.

Rerunning with the same ``out_dir`` incrementally processes new rows. Jobs that buffer results until they are final
keep that state across runs, unless ``close`` is set to end their feeds permanently. Without an ``out_dir`` a run
cannot be resumed, so these jobs always close their feeds.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ranklake.operators.distribution import spread
from ranklake.sources.tables import read_table
from ranklake.streaming import ingest, monitors
from ranklake.streaming.feeds import replay
from ranklake.workspace import resolve_output_folder


def stream_page_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Extract and label listings as captured pages arrive, instead of crawling once per run."""
    pages = spread(read_table(spark, data_dir, "listing_pages"))
    return _replay_ingest(
        ingest.extract_pages, out_dir, batches, (pages, "received_at")
    )


def stream_csv_loader(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load each CSV file into the lake when it is written, including overwrites of an existing file."""
    file_writes = spread(read_table(spark, data_dir, "export_files"))
    return _replay_ingest(
        ingest.load_csv_writes, out_dir, batches, (file_writes, "written_at")
    )


def stream_listing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Append incoming rows to the history exactly once, and route late-arriving rows to a side table."""
    return _replay_ingest(
        ingest.ingest_rows, out_dir, batches, _listing_source(spark, data_dir)
    )


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    close: bool = False,
) -> DataFrame:
    """Compute volume and price statistics per list over a 24-hour window that slides every six hours."""
    return _replay_monitor(
        monitors.window_figures,
        out_dir,
        batches,
        close,
        _listing_source(spark, data_dir),
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    close: bool = False,
) -> DataFrame:
    """Emit an event for each sale price change in capture order, even when rows arrive out of order."""
    return _replay_monitor(
        monitors.price_changes,
        out_dir,
        batches,
        close,
        _listing_source(spark, data_dir),
    )


def stream_chart_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    close: bool = False,
) -> DataFrame:
    """Sessionize each product's appearances on the best-seller lists with a 36-hour inactivity gap."""
    return _replay_monitor(
        monitors.chart_sessions,
        out_dir,
        batches,
        close,
        _listing_source(spark, data_dir),
    )


def stream_request_fulfilment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 3,
    close: bool = False,
) -> DataFrame:
    """Match incoming crawl requests to incoming pages, and report requests not fulfilled within ten minutes."""
    requests = read_table(spark, data_dir, "crawl_requests")
    pages = read_table(spark, data_dir, "listing_pages").drop("html")
    job = partial(
        monitors.request_fulfilment,
        groups=read_table(spark, data_dir, "category_groups"),
    )
    return _replay_monitor(
        job, out_dir, batches, close, (requests, "requested_at"), (pages, "received_at")
    )


def _listing_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, "listing_rows"), "loaded_at"


def _replay_ingest(
    job: Callable[..., DataFrame],
    out_dir: str | None,
    batches: int,
    source: tuple[DataFrame, str],
) -> DataFrame:
    folder = resolve_output_folder(source[0].sparkSession, out_dir, "stream")
    return replay(
        partial(job, out_folder=folder),
        [source],
        f"{folder}/inbox",
        batches,
        holds_state=False,
        close=False,
    )


def _replay_monitor(
    job: Callable[..., DataFrame],
    out_dir: str | None,
    batches: int,
    close: bool,
    *sources: tuple[DataFrame, str],
) -> DataFrame:
    folder = resolve_output_folder(sources[0][0].sparkSession, out_dir, "stream")
    close = close or not out_dir
    return replay(
        partial(job, out_folder=folder),
        sources,
        f"{folder}/inbox",
        batches,
        holds_state=True,
        close=close,
    )
