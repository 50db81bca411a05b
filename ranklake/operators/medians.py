"""Exact order statistics for integers, without collecting or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.operators.series import with_running_total
from ranklake.workspace import materialize


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each non-null value in each group."""
    return (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def with_positions(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's 1-based ``first_position`` and ``last_position`` to a histogram of non-negative values.

    ``value_count`` is the group size. Values are sorted within blocks that share an integer square root, so
    even with 12-digit values no task sorts more than two million of a group's histogram rows.
    """
    return (
        with_running_total(
            frequencies,
            keys,
            [value_col],
            "frequency",
            block=F.floor(F.sqrt(value_col)),
        )
        .withColumnsRenamed(
            {"running_total": "last_position", "grand_total": "value_count"}
        )
        .withColumn("first_position", F.col("last_position") - F.col("frequency") + 1)
    )


def compute_medians(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``value_count``, ``lower_median`` and ``median`` from a histogram.

    For an even count, ``lower_median`` is the lower of the two middle values and ``median`` is their mean.
    The result is materialized so that Spark can split skewed partitions when it is joined back to the rows.
    """
    twice_position = 2 * F.col("last_position")
    lower_median = F.min(
        F.when(twice_position >= F.col("value_count"), F.col(value_col))
    )
    upper_median = F.min(
        F.when(twice_position > F.col("value_count"), F.col(value_col))
    )
    return materialize(
        with_positions(frequencies, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            lower_median.alias("lower_median"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )
