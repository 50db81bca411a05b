"""Split tables into time-based batches for incremental jobs."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.jvm import list_folder_names, read_text, write_text
from ranklake.operators.compare import checksum

TICK = timedelta(microseconds=1)

# Returns the batch boundaries between the first and last arrival times.
TimeSplitter = Callable[[datetime, datetime], Sequence[datetime]]


class BatchSpan(NamedTuple):
    """The arrival time range ``[start, end)``. ``revisits`` marks a rerun of earlier spans whose rows have changed."""

    start: datetime
    end: datetime
    revisits: bool = False

    def holds(self, arrival_col: str) -> Column:
        return (F.col(arrival_col) >= timestamp_ntz_literal(self.start)) & (
            F.col(arrival_col) < timestamp_ntz_literal(self.end)
        )


def even_splitter(num_batches: int) -> TimeSplitter:
    """Return a splitter that divides a time range into ``num_batches`` equal intervals."""
    return lambda start, end: [
        start + (end - start) * i / num_batches for i in range(1, num_batches)
    ]


def compute_time_boundaries(
    timestamps: DataFrame, num_batches: int
) -> Sequence[datetime]:
    """Return the boundaries that evenly split a single-column table's time range, or ``[]`` if it is empty."""
    start, end = timestamps.toDF("time").agg(F.min("time"), F.max("time")).first()
    return [] if start is None else even_splitter(num_batches)(start, end)


class IngestProgress:
    """A durable checkpoint of a job's ingestion progress over growing tables, each with an arrival time column.

    ``spans`` lists the batches of all runs, and a batch's position there is its number. ``new_spans`` covers data
    that has arrived since the last run. Call :meth:`commit` before processing them, so that a restarted job
    finds the same batches under the same numbers, even if more data has arrived in the meantime.
    """

    def __init__(
        self,
        tables: Sequence[tuple[DataFrame, str]],
        folder: str,
        splitter: TimeSplitter,
    ):
        self._spark = tables[0][0].sparkSession
        self._folder = folder
        self._runs = len(list_folder_names(self._spark, folder, "run-*.json"))
        checkpoint = (
            json.loads(read_text(self._spark, self._record_of(self._runs)))
            if self._runs
            else {"spans": []}
        )
        committed_spans = [
            BatchSpan(*map(datetime.fromisoformat, bounds), revisits)
            for *bounds, revisits in checkpoint["spans"]
        ]
        high_watermark = max((span.end for span in committed_spans), default=None)

        arrival_times = reduce(
            DataFrame.union,
            (df.select(F.col(arrival_col).alias("time")) for df, arrival_col in tables),
        ).dropna()
        is_new = (
            F.col("time") >= timestamp_ntz_literal(high_watermark)
            if committed_spans
            else F.lit(True)
        )
        aggregates = (
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            checksum(["time"]).alias("checksum"),
        )
        stats = {
            row.is_new: row
            for row in arrival_times.groupBy(is_new.alias("is_new"))
            .agg(*aggregates)
            .collect()
        }
        self._checksum = sum(int(row.checksum) for row in stats.values())

        self.new_spans: list[BatchSpan] = []
        if (old_stats := stats.get(False)) and old_stats.checksum != checkpoint[
            "checksum"
        ]:
            self.new_spans.append(
                BatchSpan(old_stats.first, high_watermark, revisits=True)
            )
        if new_stats := stats.get(True):
            boundaries = sorted(
                {
                    ts
                    for ts in splitter(new_stats.first, new_stats.last)
                    if new_stats.first < ts <= new_stats.last
                }
            )
            self.new_spans += [
                BatchSpan(*bounds)
                for bounds in pairwise(
                    [new_stats.first, *boundaries, new_stats.last + TICK]
                )
            ]
        self.spans = committed_spans + self.new_spans

    def commit(self) -> None:
        """Write a checkpoint if there are new spans."""
        if self.new_spans:
            checkpoint = json.dumps(
                {"spans": self.spans, "checksum": self._checksum},
                default=datetime.isoformat,
            )
            write_text(self._spark, self._record_of(self._runs + 1), checkpoint)

    def _record_of(self, run_no: int) -> str:
        return f"{self._folder}/run-{run_no}.json"


def filter_to_batch_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored rows whose ``day`` occurs in the batch. Days are inlined as literals for partition pruning."""
    return stored.where(
        F.col("day").isin([day for (day,) in batch.select("day").distinct().collect()])
    )
