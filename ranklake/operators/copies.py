"""Deduplicate a wide table, shuffling only the rows that may be duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.operators.distribution import is_small
from ranklake.workspace import materialize


def drop_duplicate_rows(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the same rows as ``df.distinct()``, given an integer ``sequence_col`` that numbers each group's rows.

    A first pass reads only ``keys`` and ``sequence_col`` and uses a bitmap to find groups with a repeated number.
    Only those groups are shuffled and deduplicated, unless there are too many to broadcast, in which case all rows
    are. Groups are identified by hash, so a collision only adds rows to compare. ``df`` is scanned three times,
    so materialize it first if it is expensive to compute.
    """
    group_hash = F.xxhash64(*keys)
    bitmask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col(sequence_col).bitwiseAND(63).cast("int"),
    )
    candidate_groups = materialize(
        df.groupBy(group_hash.alias("_group"), F.shiftright(sequence_col, 6))
        .agg(
            (F.count("*") > F.zeroifnull(F.bit_count(F.bit_or(bitmask)))).alias(
                "_repeats"
            )
        )
        .where("_repeats")
        .select("_group")
        .distinct()
    )
    if not is_small(candidate_groups):
        return df.distinct()
    unique_rows, candidate_rows = (
        df.join(F.broadcast(candidate_groups), group_hash == F.col("_group"), how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(candidate_rows.distinct())
