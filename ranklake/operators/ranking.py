"""Select the top-ranked rows of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column after the keys.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select(*keys, position.alias("position"), *df.drop(*keys).columns).where(
        F.col("position") <= n
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by the ``order_by`` columns."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "position"
    )
