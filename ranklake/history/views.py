"""Shared views and terminology for the listing history.

* A *capture* is the set of rows with the same ``dataset`` and ``captured_at``. Rows that also share
  ``row_index`` are duplicates caused by redelivery.
* A dataset's *closing capture* is its last capture of a calendar day.
* The shop exposes no product id, so a *product* is identified by its exact, non-empty ``name``.
* A *sighting* is a product's first row in a capture.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.clock import HOUR, truncate_to_week
from ranklake.functions.listing import amount, rank_number
from ranklake.operators.copies import drop_duplicate_rows
from ranklake.operators.series import choose_slice_span, with_neighbours
from ranklake.workspace import materialize

CAPTURE_KEY = ["dataset", "captured_at"]
ROW_KEY = [*CAPTURE_KEY, "row_index"]
LIST_PRODUCT_KEY = ["dataset", "name"]


def has_name() -> Column:
    """Return a predicate for rows whose product name is neither null nor empty."""
    return F.col("name") != ""


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add ``rank_no``, ``original_amount``, ``sale_amount``, ``day`` and ``week_start``. Spark prunes unused ones."""
    return df.withColumns(
        {
            "rank_no": rank_number("rank"),
            "original_amount": amount("original_price"),
            "sale_amount": amount("sale_price"),
            "day": F.col("captured_at").cast("date"),
            "week_start": truncate_to_week("captured_at"),
        }
    )


def deduplicate_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate by row key, selecting the key and ``columns``, which may come from :func:`with_derived_columns`."""
    return drop_duplicate_rows(
        with_derived_columns(df).select(*ROW_KEY, *columns), CAPTURE_KEY, "row_index"
    )


def priced_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows from :func:`deduplicate_rows` that have a ``name`` and a ``sale_amount``."""
    return deduplicate_rows(
        df.where(has_name()), "name", "sale_amount", *columns
    ).where(F.isnotnull("sale_amount"))


def sightings(df: DataFrame, *columns: str) -> DataFrame:
    """Return the first row per capture and product, with its ``row_index`` and the given columns."""
    first_row_aggs = (
        F.min_by(column, "row_index").alias(column)
        for column in columns
        if column != "row_index"
    )
    named_rows = with_derived_columns(df.where(has_name()))
    return named_rows.groupBy(*CAPTURE_KEY, "name").agg(
        F.min("row_index").alias("row_index"), *first_row_aggs
    )


def choose_series_bucket_span(df: DataFrame) -> timedelta | None:
    """Choose the time bucket span for a product's sightings on one list, given at most one sighting per capture."""
    return choose_slice_span(
        df.select(CAPTURE_KEY).distinct(), ["dataset"], "captured_at"
    )


def build_capture_timeline(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per capture, with its dataset's adjacent capture times as ``previous_at`` and ``next_at``.

    ``delivered_rows`` is the row count including duplicates. ``aggregates`` are additional per-capture aggregations.
    """
    captures = (
        with_derived_columns(df)
        .groupBy(CAPTURE_KEY)
        .agg(F.count("*").alias("delivered_rows"), *aggregates)
    )
    return materialize(
        with_neighbours(
            captures, ["dataset"], "captured_at", carry=[], span=HOUR
        ).select(
            *captures.columns,
            F.col("previous.captured_at").alias("previous_at"),
            F.col("following.captured_at").alias("next_at"),
        )
    )


def get_latest_captures(df: DataFrame) -> DataFrame:
    """Return the rows of each dataset's most recent capture."""
    latest = materialize(
        df.groupBy("dataset").agg(F.max("captured_at").alias("captured_at"))
    )
    return df.join(latest, CAPTURE_KEY, "left_semi")


def get_closing_captures(df: DataFrame) -> DataFrame:
    """Return the latest ``captured_at`` per dataset and ``day``."""
    day = F.col("captured_at").cast("date").alias("day")
    return materialize(
        df.groupBy("dataset", day).agg(F.max("captured_at").alias("captured_at"))
    )


def get_closing_observations(
    df: DataFrame, closing_captures: DataFrame, *columns: str
) -> DataFrame:
    """Return the :func:`sightings` in the closing captures, with their ``day``.

    A product has at most one per list and day, so window partitions grow only with the number of days.
    """
    return sightings(
        df.join(closing_captures, CAPTURE_KEY, "left_semi"), "day", *columns
    )


def timestamped_price(time_col: str) -> Column:
    """Return a struct of ``captured_at`` and the ``negated`` sale amount, or null if the amount is null.

    Its maximum is the latest price, with ties going to the lowest. Partial aggregates can be merged with ``max``.
    """
    price_struct = F.struct(
        F.col(time_col).alias("captured_at"), (-F.col("sale_amount")).alias("negated")
    )
    return F.when(F.isnotnull("sale_amount"), price_struct)


def get_latest_prices(df: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Return each product's latest non-null sale amount as ``price``, omitting products without one."""
    # max over a struct forces a sort-based aggregation, so pre-aggregate to one row per amount.
    return (
        with_derived_columns(df.where(has_name()))
        .groupBy(*keys, "sale_amount")
        .agg(F.max("captured_at").alias("last_asked_at"))
        .groupBy(*keys)
        .agg((-F.max(timestamped_price("last_asked_at"))["negated"]).alias("price"))
        .where(F.isnotnull("price"))
    )
