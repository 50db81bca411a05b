"""As-of joins, which match each row to the nearest row in time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.clock import MICROSECOND, epoch_micros


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
    span: timedelta | None,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row, holding the nearest right row with the same keys, or null.

    The match is at most ``tolerance`` before the left timestamp, or after it if ``forward``, with inclusive
    bounds. Ties are broken by the lowest values of the right row's columns, in column order.

    To avoid a range join, both sides are unioned and sorted, and the nearest right row is carried to each
    left row. Each key is partitioned into time slices of length ``span``, or sorted whole if that is None.
    """
    # Orient time so that a match is always at or above the left row, making the nearest one a running minimum.
    sign = 1 if forward else -1
    candidate = F.struct("_at", F.struct(*right.drop(*keys).columns).alias("row"))
    candidates = (
        right.dropna(subset=list(keys))
        .withColumn("_at", sign * epoch_micros(right_time_col))
        .groupBy(*keys, "_at")
        .agg(F.min(candidate).alias("_offer"))
    )
    events = left.withColumn("_at", sign * epoch_micros(left_time_col)).unionByName(
        candidates, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys)
    if span is not None:
        events = _assign_time_slices(events, keys, span)
        window = Window.partitionBy(*keys, "_slice")

    within_tolerance = F.col("_nearest._at") - F.col("_at") <= tolerance // MICROSECOND
    return (
        events.withColumn(
            "_nearest", F.min("_offer").over(window.orderBy(F.desc("_at")))
        )
        .where(F.isnull("_offer"))
        .select(
            *left.columns,
            F.when(within_tolerance, F.col("_nearest.row")).alias("match")
        )
    )


def _assign_time_slices(
    events: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Assign each event a ``_slice``, and seed each slice with the nearest match candidate from higher slices."""
    sliced = events.withColumn(
        "_slice", F.call_function("div", F.col("_at"), F.lit(span // MICROSECOND))
    )
    higher_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max("_at").alias("_at"), F.min("_offer").alias("_offer"))
        .withColumn("_offer", F.min("_offer").over(higher_slices_window))
        .where(F.isnotnull("_offer"))
    )
    return sliced.unionByName(seed_rows, allowMissingColumns=True)
