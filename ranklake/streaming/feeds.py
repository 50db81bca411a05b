"""Feeds: landing folders of Parquet files, read as streams with event-time watermarking."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName, as_column
from ranklake.functions.clock import HOUR, timestamp_ntz_literal, to_instant
from ranklake.jvm import (
    TemporaryFolder,
    exists,
    input_bytes,
    make_folder,
    list_folder_names,
    rename,
)
from ranklake.operators.batching import TICK, IngestProgress, BatchSpan, even_splitter
from ranklake.session import MAX_BATCH_BYTES, overridden
from ranklake.streaming.running import more_to_come, sized_for

ALLOWED_DELAY = HOUR

_END_OF_TIME = datetime(9000, 1, 1)
_CLOSED_MARKER = "closed"
# A delivered file often has a single row group, so it is read by a single task.
_ROWS_PER_FILE = 250_000
_MAX_OPEN_FILES = 16


class FeedError(RuntimeError):
    """Raised when a feed receives rows that its jobs can no longer process."""


class Feed:
    """A landing folder of Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def deliver(self, df: DataFrame, name: str) -> None:
        """Atomically publish ``df`` as a named delivery, unless that delivery already exists."""
        if not self.has(name):
            with self.staging() as staging_path:
                df.write.parquet(staging_path)
                self.publish(staging_path, name)

    def has(self, name: str) -> bool:
        """Return whether a delivery with this name exists."""
        return exists(self.spark, f"{self.folder}/{name}")

    def check_open(self) -> None:
        """Raise :class:`FeedError` if the feed is closed."""
        if self.has(_CLOSED_MARKER):
            raise FeedError(
                f"The feed {self.folder} was closed, so its results are final. Use a new folder."
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden staging path inside the feed folder, and remove it on exit."""
        self.check_open()
        temp_folder = TemporaryFolder(self.spark, self.folder, "_incoming")
        try:
            yield f"{temp_folder.uri}/rows"
        finally:
            temp_folder.remove()

    def publish(self, staging_path: str, name: str) -> None:
        """Publish a folder from :meth:`staging` as a delivery. A missing folder becomes an empty delivery."""
        make_folder(self.spark, staging_path)
        rename(self.spark, staging_path, f"{self.folder}/{name}")

    def heartbeat(self, timestamp: datetime, name: str | None = None) -> None:
        """Signal that all rows that arrived up to ``timestamp`` are delivered, so jobs can finalize older results.

        A multi-feed job advances only in runs where every feed has new data, so idle producers should send heartbeats.
        """
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(timestamp).alias("heartbeat")
        )
        self.deliver(heartbeat_df, name or f"heartbeat-{uuid.uuid4().hex}")

    def close(self) -> None:
        """Signal the end of the feed so jobs can finalize all results. Later deliveries raise :class:`FeedError`."""
        self.heartbeat(_END_OF_TIME, _CLOSED_MARKER)

    def rows(self) -> DataFrame:
        """Return a stream of all delivered rows, in micro-batches of bounded size."""
        return (
            self._read(maxBytesPerTrigger=MAX_BATCH_BYTES.of(self.spark))
            .where(F.isnull("heartbeat"))
            .drop("heartbeat")
        )

    def timed_rows(
        self,
        event_time_column: ColumnOrName,
        arrival_column: ColumnOrName,
        allowed_delay: timedelta = ALLOWED_DELAY,
        where: Column | None = None,
    ) -> DataFrame:
        """Return a stream of on-time rows matching ``where``, with ``event_time_column`` watermarked as ``event_time``.

        Deliveries must be in arrival order. The watermark then drops none of these rows: it is the
        minimum of an event-time and an arrival-time watermark, so producer clock skew can't advance
        it past rows that have yet to arrive. Filter only through ``where``, since a downstream filter
        could be pushed down and remove heartbeats before they reach the watermark. Each micro-batch
        reads complete deliveries, since the files within a delivery are unordered.
        """
        event_time = F.col("event_time")
        delay = f"{int(allowed_delay.total_seconds()) + 1} seconds"

        def add_watermark(df: DataFrame, time_column: ColumnOrName) -> DataFrame:
            timestamped_df = df.withColumn(
                "event_time", to_instant(F.coalesce("heartbeat", time_column))
            )
            return timestamped_df.withWatermark("event_time", delay)

        stream_df = self._read()
        row_filter = ~is_late(event_time_column, arrival_column, allowed_delay) & (
            F.lit(True) if where is None else where
        )
        # Both filters reference the event time, which prevents Spark from pushing them below the watermark.
        is_data_row = ~event_time.eqNullSafe(to_instant("heartbeat"))
        always_false = event_time > to_instant(timestamp_ntz_literal(_END_OF_TIME))
        data_df = add_watermark(
            stream_df.where(row_filter | F.isnotnull("heartbeat")), event_time_column
        ).where(is_data_row)
        arrival_watermark_df = (
            add_watermark(stream_df, arrival_column)
            .where(always_false)
            .select("event_time")
        )
        return data_df.drop("heartbeat").unionByName(
            arrival_watermark_df, allowMissingColumns=True
        )

    def _read(self, **options: int) -> DataFrame:
        reader = self.spark.readStream.schema(f"{self.schema}, heartbeat timestamp_ntz")
        return reader.options(**options).parquet(self.folder, recursiveFileLookup=True)


def is_late(
    event_time_column: ColumnOrName,
    arrival_column: ColumnOrName,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> Column:
    """Return whether a row arrived more than ``allowed_delay`` after its event time."""
    return as_column(arrival_column) - as_column(event_time_column) > F.lit(
        allowed_delay
    )


def replay(
    job: Callable[..., DataFrame],
    tables: Sequence[tuple[DataFrame, str]],
    landing_folder: str,
    num_batches: int,
    holds_state: bool,
    close: bool,
) -> DataFrame:
    """Replay the rows added to ``tables`` since the last call through a streaming job, ordered by arrival column.

    ``job`` receives one feed per table. It is restarted after each of the ``num_batches`` deliveries, and its last
    result is returned. For a stateful job (``holds_state``), this excludes results that later rows could still
    change, unless ``close`` is set. New rows raise :class:`FeedError` once the feeds are closed or, for a stateful
    job, if they are dated before the end of the previous call's time range.
    """
    spark = tables[0][0].sparkSession
    feeds = [
        Feed(spark, f"{landing_folder}/feed-{index}", df.schema.toDDL())
        for index, (df, _) in enumerate(tables)
    ]
    progress = IngestProgress(
        tables, f"{landing_folder}/intake", even_splitter(num_batches)
    )
    for feed, table in zip(feeds, tables):
        make_folder(spark, feed.folder)
        for span in progress.new_spans:
            feed.check_open()
            if (
                holds_state
                and span.revisits
                and not _get_undelivered_rows(feed, *table, span).isEmpty()
            ):
                raise FeedError(
                    f"New rows are dated before {span.end}, which {feed.folder} has passed. Use a new folder."
                )
    progress.commit()
    batch_bytes = sum(input_bytes(df) for df, _ in tables if df.inputFiles()) // max(
        num_batches, 1
    )

    with ExitStack() as stack:
        staged_folders = [
            _stage_batches(feed, *table, progress.spans, stack)
            for feed, table in zip(feeds, tables)
        ]
        pending_ids = sorted(set().union(*staged_folders))
        for batch_id in pending_ids:
            for feed, folders in zip(feeds, staged_folders):
                if batch_id in folders:
                    feed.publish(folders[batch_id], f"delivery-{batch_id}")
            if batch_id != pending_ids[-1]:
                with more_to_come(), sized_for(batch_bytes):
                    job(*feeds)

    for feed in feeds:
        if close:
            feed.close()
        elif holds_state and progress.spans and not feed.has(_CLOSED_MARKER):
            feed.heartbeat(
                progress.spans[-1].end - TICK, f"heartbeat-{len(progress.spans)}"
            )
    with sized_for(batch_bytes):
        return job(*feeds)


def _stage_batches(
    feed: Feed,
    df: DataFrame,
    arrival_column: str,
    spans: Sequence[BatchSpan],
    stack: ExitStack,
) -> dict[int, str]:
    """Stage all undelivered spans in a single pass, and return their folders keyed by batch ID."""
    delivered = set(list_folder_names(feed.spark, feed.folder, "delivery-*"))
    pending = {
        batch_id: span
        for batch_id, span in enumerate(spans)
        if f"delivery-{batch_id}" not in delivered
    }
    if not pending:
        return {}
    full_span = BatchSpan(
        min(span.start for span in pending.values()),
        max(span.end for span in pending.values()),
    )
    has_overlap = any(span.revisits for span in pending.values())
    df = (
        _get_undelivered_rows(feed, df, arrival_column, full_span)
        if has_overlap
        else df.where(full_span.holds(arrival_column))
    )
    delivery = F.coalesce(
        *(
            F.when(span.holds(arrival_column), batch_id)
            for batch_id, span in pending.items()
        )
    )
    staging_path = stack.enter_context(feed.staging())
    # Preserve row order: adjacent rows compress well, and jobs combine them before any shuffle.
    writer = df.withColumn("delivery", delivery).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    # Concurrent writers keep a file open per delivery, so tasks don't need to sort by the partition column.
    with overridden(
        feed.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        writer.partitionBy("delivery").parquet(staging_path)
    return {batch_id: f"{staging_path}/delivery={batch_id}" for batch_id in pending}


def _get_undelivered_rows(
    feed: Feed, df: DataFrame, arrival_column: str, span: BatchSpan
) -> DataFrame:
    delivered_df = feed.spark.read.schema(feed.schema).parquet(
        feed.folder, recursiveFileLookup=True
    )
    return df.where(span.holds(arrival_column)).exceptAll(
        delivered_df.where(span.holds(arrival_column))
    )
