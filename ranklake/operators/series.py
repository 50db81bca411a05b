"""Window calculations over series that may be too large for one task.

A plain window shuffles all rows of a key to one task. These operators partition each series into time
slices of length ``span``, compute within each slice, and then combine the slices using one or two rows
from each. :func:`choose_slice_span` picks the span from the data. If every series fits in one task,
the span is None and the operators use plain windows with a single shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.clock import DAY, HOUR, SECOND, time_bucket
from ranklake.operators.distribution import shuffled
from ranklake.session import MAX_GROUP_ROWS
from ranklake.workspace import materialize


def choose_slice_span(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> timedelta | None:
    """Return None if every series fits in one task, otherwise one day, or less if a single day has too many rows."""
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    scaled_span = (F.max(time_col) - F.min(time_col)) * (max_rows / F.count("*"))
    daily_stats = df.groupBy(*keys, F.col(time_col).cast("date")).agg(
        F.count("*").alias("points"),
        F.when(F.count("*") > max_rows, scaled_span)
        .otherwise(F.lit(DAY))
        .alias("span"),
    )
    series_stats = daily_stats.groupBy(*keys).agg(
        F.sum("points").alias("points"), F.min("span").alias("span")
    )
    span = series_stats.where(F.col("points") > max_rows).agg(F.min("span")).first()[0]
    return None if span is None else max(span, SECOND)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    span: timedelta | None,
) -> DataFrame:
    """Add ``previous`` and ``following``, the lag and lead of the ``time_col`` and ``carry`` columns in each series.

    Both are structs, and are null where there is no adjacent row. Timestamp ties are ordered by ``carry``.
    """
    point = F.struct(time_col, *carry)
    series_window = Window.partitionBy(*keys).orderBy(time_col, *carry)
    if span is None:
        return df.withColumns(
            {
                "previous": F.lag(point).over(series_window),
                "following": F.lead(point).over(series_window),
            }
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, *carry)
    slice_neighbours = (
        df.withColumn("_slice", time_bucket(time_col, span))
        .withColumns(
            {
                "previous": F.lag(point).over(slice_window),
                "following": F.lead(point).over(slice_window),
            }
        )
        .drop("_slice")
    )
    is_boundary = F.isnull("previous") | F.isnull("following")
    boundary_rows = slice_neighbours.where(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(point).over(series_window)),
            "following": F.coalesce("following", F.lead(point).over(series_window)),
        }
    )
    return slice_neighbours.where(~is_boundary).unionByName(boundary_rows)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
    block: Column | None,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col``, and the series' ``grand_total``.

    ``block`` partitions each series and must be non-decreasing along ``order_by``. Neither it nor a key may be null.
    With a block, ``df`` is scanned twice, so materialize it first if it is expensive to compute. Pass None for
    series known to be short.
    """
    series_window = Window.partitionBy(*keys)
    if block is None:
        running_window = series_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {
                "running_total": F.sum(value_col).over(running_window),
                "grand_total": F.sum(value_col).over(series_window),
            }
        )

    block_rows = df.withColumn("_block", block)
    block_totals = (
        block_rows.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(series_window.orderBy("_block")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(series_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        block_rows.join(shuffled(block_totals), [*keys, "_block"])
        .withColumn(
            "running_total", F.col("_before") + F.sum(value_col).over(running_window)
        )
        .drop("_block", "_before")
    )


def with_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    continues_run: Column,
    span: timedelta | None,
) -> DataFrame:
    """Add a 1-based ``run_no`` that numbers the runs of consecutive rows in each series (gaps and islands).

    A row extends the previous row's run if ``continues_run`` is true, and is otherwise flagged with
    ``starts_run``. The condition may use the columns added by :func:`with_neighbours`, which remain in
    the output. Timestamps must be unique within a series.
    """
    flagged = with_neighbours(df, keys, time_col, carry, span).withColumn(
        "starts_run", ~continues_run.eqNullSafe(True)
    )
    start_flag = F.col("starts_run").cast("int")
    if span is None:
        numbered = with_running_total(flagged, keys, [time_col], start_flag, block=None)
    else:
        numbered = with_running_total(
            materialize(flagged),
            keys,
            [time_col],
            start_flag,
            time_bucket(time_col, span),
        )
    return numbered.withColumnRenamed("running_total", "run_no").drop("grand_total")


def with_trailing_min(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    days: int,
    span: timedelta | None,
) -> DataFrame:
    """Compute ``trailing_low`` and ``trailing_count`` over the preceding ``days`` * 24 hours, excluding the row itself.

    A sliding frame would be rescanned for every row. Instead, each lookback range is split into the end of
    its first slice, any full slices in between, and the start of the current slice. Each point also emits
    an expiry event at the time it leaves the range, so both partial slices become running aggregates within
    one slice. Timestamps must be unique within a series, and values must not be null.
    """
    lookback = days * DAY
    points = df.select(*keys, time_col, value_col)
    # The slice span must divide the lookback evenly.
    span = lookback if span is None else DAY if span >= DAY else HOUR
    if span < lookback:
        points = materialize(points)

    point_event = F.struct(
        time_col, value_col, F.lit(None).alias("_low"), F.lit(0).alias("_count")
    )
    expiry_event = F.struct(
        (F.col(time_col) + F.lit(lookback)).alias(time_col),
        F.lit(None).alias(value_col),
        F.col(value_col).alias("_low"),
        F.lit(1).alias("_count"),
    )
    events = points.select(
        *keys, F.inline(F.array(point_event, expiry_event))
    ).withColumn("_slice", time_bucket(time_col, span))
    if span < lookback:
        full_slices_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rangeBetween(1 - lookback // span, -1)
        )
        full_slice_stats = (
            points.groupBy(*keys, time_bucket(time_col, span).alias("_slice"))
            .agg(
                F.min(value_col).alias("_low"),
                F.count("*").alias("_count"),
                F.max(time_col).alias(time_col),
            )
            .withColumns(
                {
                    "_low": F.min("_low").over(full_slices_window),
                    "_count": F.sum("_count").over(full_slices_window),
                }
            )
        )
        events = events.unionByName(full_slice_stats, allowMissingColumns=True)

    slice_window = Window.partitionBy(*keys, "_slice")
    preceding_window = slice_window.orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    unexpired_window = slice_window.orderBy(F.desc(time_col))
    trailing_min = F.least(
        F.min(value_col).over(preceding_window), F.min("_low").over(unexpired_window)
    )
    trailing_count = F.count(value_col).over(preceding_window) + F.sum("_count").over(
        unexpired_window
    )
    trailing_stats = events.select(
        *keys,
        time_col,
        value_col,
        trailing_min.alias("trailing_low"),
        trailing_count.alias("trailing_count"),
    )
    return trailing_stats.where(F.isnotnull(value_col))
