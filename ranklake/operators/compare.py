"""Compare two tables as multisets: row order is ignored, duplicates count, and equality is null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.operators.distribution import broadcast_if_small
from ranklake.workspace import materialize

DIFF_COUNT_COLUMNS = ("matched", "only_left", "only_right")


def count_row_diffs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's ``matched`` pairs and its unmatched occurrences (``only_left``, ``only_right``)."""
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    matched = F.least(left_count, right_count)
    return combined.groupBy(*left.columns).agg(
        matched.alias("matched"),
        (left_count - matched).alias("only_left"),
        (right_count - matched).alias("only_right"),
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of the rows, with a collision probability of 2 ** -64.

    Row hashes are partially aggregated before the shuffle, so equality can be checked without shuffling the rows.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.sum(row_hash.cast("decimal(28)"))


def sum_diff_counts(diff_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the three counts from :func:`count_row_diffs` per group."""
    return diff_counts.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in DIFF_COUNT_COLUMNS)
    )


def surplus() -> Column:
    """Return the number of unmatched rows across both sides."""
    return F.col("only_left") + F.col("only_right")


def get_differing_rows(
    diff_counts: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return the rows that occur more often on one ``side``, with the count difference as ``surplus``."""
    side = F.when(F.col("only_left") > 0, left_name).otherwise(right_name)
    return (
        diff_counts.where(surplus() > 0)
        .withColumns({"side": side, "surplus": surplus()})
        .drop(*DIFF_COUNT_COLUMNS)
    )


def diff_by_checksum(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two tables with :func:`get_differing_rows`, shuffling only the groups whose checksums differ."""
    group_key = F.struct(*keys).alias("_group")
    checksums = (
        df.groupBy(group_key).agg(checksum(source.columns).alias("_sum"))
        for df in (source, target)
    )
    mismatched_groups = materialize(
        count_row_diffs(*checksums).where(surplus() > 0).select("_group").distinct()
    )
    if mismatched_groups.isEmpty():
        source, target = source.limit(0), target.limit(0)
    mismatched_groups = broadcast_if_small(mismatched_groups)
    filtered_dfs = (
        df.join(mismatched_groups, F.struct(*keys) == F.col("_group"), "left_semi")
        for df in (source, target)
    )
    return get_differing_rows(count_row_diffs(*filtered_dfs), "source", "copy")


def build_comparison_report(
    pairs: DataFrame, diff_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report a ``status`` and the three diff counts for each pair of tables.

    ``pairs`` has the ``keys`` and an ``obstacle`` column with the reason, if any, that a pair can't be compared.
    Such pairs get that reason as their status, and null counts. All others are ``equal`` or ``different``.
    """
    is_comparable = F.isnull("obstacle")
    status = F.coalesce(
        "obstacle", F.when(surplus() == 0, "equal").otherwise("different")
    )
    return (
        pairs.join(sum_diff_counts(diff_counts, keys), list(keys), "left")
        .fillna(0, list(DIFF_COUNT_COLUMNS))
        .select(
            *keys,
            status.alias("status"),
            *(
                F.when(is_comparable, F.col(column)).alias(column)
                for column in DIFF_COUNT_COLUMNS
            ),
        )
    )


def check_row_counts(
    written: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``RuntimeError`` if any group's row count in ``written`` differs from its ``row_count`` in ``expected``."""
    count_deltas = written.select(*keys, F.lit(-1).alias("row_count")).unionByName(
        expected.select(*keys, "row_count")
    )
    mismatches = (
        count_deltas.groupBy(*keys)
        .agg(F.sum("row_count").alias("rows_short"))
        .where(F.col("rows_short") != 0)
        .take(5)
    )
    if mismatches:
        raise RuntimeError(
            f"Written row counts differ from the source, for example: {mismatches}"
        )
