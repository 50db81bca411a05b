"""Build a time series per list and product, with as few shuffles as the list's size allows.

Most lists are not skewed: one shuffle co-locates a product's rows, which are then deduplicated and sorted.
The few skewed lists are pre-aggregated and sorted within time buckets, at the cost of extra shuffles.
If every bucket is within the skew threshold, linking their observations still takes only one shuffle.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.clock import time_bucket
from ranklake.history.views import (
    CAPTURE_KEY,
    LIST_PRODUCT_KEY,
    ROW_KEY,
    has_name,
    choose_series_bucket_span,
    with_derived_columns,
)
from ranklake.operators.distribution import sort_task_count
from ranklake.operators.series import with_neighbours
from ranklake.session import MAX_GROUP_ROWS

# A list is skewed if its total row count exceeds this multiple of MAX_GROUP_ROWS.
_SKEW_GROUP_THRESHOLD = 256
# Number of hash buckets for a non-skewed list's products. The list's timeline is replicated to each bucket.
_LANES = 16


class ListSubset(NamedTuple):
    """The lists whose rows match ``condition``, and the time bucket ``span`` for their series."""

    condition: Column
    are_busy: bool = False
    span: timedelta | None = None

    def sightings(self, product_rows: DataFrame) -> DataFrame:
        """Return this subset's observations from :func:`select_product_rows`, one per product and capture.

        For non-skewed lists, the result is partitioned by list and product.
        """
        subset_rows = product_rows.where(self.condition)
        if not self.are_busy:
            return deduplicate_within_capture(subset_rows)
        first_values = (
            F.min_by(column, "row_index").alias(column)
            for column in subset_rows.drop(*ROW_KEY, "name").columns
        )
        return subset_rows.groupBy(*CAPTURE_KEY, "name").agg(
            F.min("row_index").alias("row_index"), *first_values
        )

    def linked_sightings(
        self, product_rows: DataFrame, timeline: DataFrame, value_col: str
    ) -> DataFrame:
        """Return observations with their capture's ``previous_at`` and ``next_at`` and the product's lag/lead values."""
        time_cols = ["previous_at", "next_at"]
        captures = timeline.where(self.condition).withColumnRenamed(
            "delivered_rows", "size"
        )
        time_buckets = [time_bucket("captured_at", self.span)] if self.span else []
        if self.are_busy and not _find_skewed_lists(captures, *time_buckets).isEmpty():
            observations = self.sightings(product_rows).join(
                timeline.select(*CAPTURE_KEY, *time_cols), CAPTURE_KEY
            )
            return with_neighbours(
                observations, LIST_PRODUCT_KEY, "captured_at", [value_col], self.span
            )

        total_rows = captures.agg(F.sum(F.col("size") + _LANES)).first()[0]
        # Union the timeline in as marker rows, because a join would shuffle the product rows a second time.
        marker_rows = timeline.select(
            *CAPTURE_KEY,
            *time_cols,
            F.explode(F.lit(list(range(_LANES)))).alias("_lane")
        )
        capture_window = Window.partitionBy(
            "captured_at", "_lane", "dataset", *time_buckets
        ).orderBy("name", _row_index_order())
        fill_window = capture_window.rowsBetween(Window.unboundedPreceding, 0)
        observations = (
            product_rows.withColumn("_lane", F.pmod(F.hash("name"), F.lit(_LANES)))
            .unionByName(marker_rows, allowMissingColumns=True)
            .where(self.condition)
            .dropna(subset=CAPTURE_KEY)
            .withColumn("_lane", F.hash("dataset", "_lane"))
            .repartition(
                sort_task_count(product_rows.sparkSession, total_rows),
                "_lane",
                *time_buckets
            )
            .withColumns(
                {"_before": F.lag("name").over(capture_window)}
                | {column: F.first(column).over(fill_window) for column in time_cols}
            )
            .where(~F.col("name").eqNullSafe(F.col("_before")))
            .drop("_before")
        )
        return with_neighbours(
            observations,
            ["_lane", *LIST_PRODUCT_KEY],
            "captured_at",
            [value_col],
            self.span,
        ).drop("_lane")


def select_product_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select the row key, ``name`` and ``columns`` from rows with a product name, keeping duplicates."""
    return with_derived_columns(df.where(has_name())).select(
        *dict.fromkeys([*ROW_KEY, "name", *columns])
    )


def deduplicate_within_capture(
    product_rows: DataFrame, *time_buckets: ColumnOrName
) -> DataFrame:
    """Keep each product's first row per capture, partitioned by list, product and any ``time_buckets``."""
    series_window = Window.partitionBy(*LIST_PRODUCT_KEY, *time_buckets).orderBy(
        "captured_at", _row_index_order()
    )
    capture = F.struct("captured_at")
    is_first = ~F.lag(capture).over(series_window).eqNullSafe(capture)
    return (
        product_rows.withColumn("_is_first", is_first)
        .where("_is_first")
        .drop("_is_first")
    )


def apply_with_skew_split(
    df: DataFrame, transform: Callable[[ListSubset], DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to the non-skewed lists and any skewed lists, and union the results.

    Skew is measured on ``df``, which holds either listing rows or their capture timeline.
    """
    size = F.sum("delivered_rows") if "delivered_rows" in df.columns else F.count("*")
    captures = df.groupBy(CAPTURE_KEY).agg(size.alias("size"))
    # Safe to collect: each skewed list has more than MAX_GROUP_ROWS rows, so there are few of them.
    skewed_datasets = [row.dataset for row in _find_skewed_lists(captures).collect()]
    if not skewed_datasets:
        return transform(ListSubset(F.lit(True)))
    is_skewed = F.col("dataset").isin(skewed_datasets).eqNullSafe(True)
    subsets = ListSubset(~is_skewed), ListSubset(
        is_skewed, True, choose_series_bucket_span(captures.where(is_skewed))
    )
    return reduce(DataFrame.unionByName, map(transform, subsets))


def _find_skewed_lists(captures: DataFrame, *time_buckets: Column) -> DataFrame:
    """Return the lists, or their ``time_buckets``, that are skewed based on capture count and ``size``."""
    load = F.greatest(
        F.count("*"), F.max("size"), F.sum("size") / _SKEW_GROUP_THRESHOLD
    )
    loads = captures.groupBy("dataset", *time_buckets).agg(load.alias("load"))
    return loads.where(F.col("load") > MAX_GROUP_ROWS.of(captures.sparkSession))


def _row_index_order() -> Column:
    return F.asc_nulls_last("row_index")
