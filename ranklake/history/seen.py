"""Sets of listing rows stored as bitmaps, with one bit per row.

A row is identified by its capture and ``row_index``, so 64 consecutive rows fit in one long. Duplicates
set the same bit, and bits are combined before any shuffle. Counting or tracking distinct rows
this way shuffles about 1/50 as many records as ``distinct``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.history.views import CAPTURE_KEY
from ranklake.operators.batching import filter_to_batch_days
from ranklake.operators.distribution import broadcast_if_small
from ranklake.sinks.tables import BatchLog
from ranklake.workspace import materialize

BLOCK_KEY = [*CAPTURE_KEY, "block"]


def with_bitmap_position(df: DataFrame) -> DataFrame:
    """Add the index of each row's 64-row ``block`` and its ``bit`` mask within that block."""
    return df.withColumns(
        {
            "block": F.shiftright("row_index", 6),
            "bit": F.expr("shiftleft(1L, row_index & 63)"),
        }
    )


def count_distinct_rows(condition: Column | None = None) -> Column:
    """Return an aggregate that counts the distinct rows in one block, optionally filtered by ``condition``."""
    bit = (
        F.col("bit")
        if condition is None
        else F.when(condition, F.col("bit")).otherwise(0)
    )
    return F.bit_count(F.bit_or(bit))


class SeenRowLog:
    """A persistent log of the rows in each batch, used to detect duplicates however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "dataset string, captured_at timestamp_ntz, block int, day date, bits bigint"
        self._log = BatchLog(spark, folder, schema, ["day"])

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch and return the rows not seen in earlier batches. Duplicates within the batch are kept."""
        day = F.col("captured_at").cast("date").alias("day")
        batch_bitmaps = self._log.replace(
            with_bitmap_position(batch_df)
            .groupBy(*BLOCK_KEY, day)
            .agg(F.bit_or("bit").alias("bits")),
            batch_id,
        )
        if not self._log.batch_ids(before=batch_id):
            return batch_df
        # Few blocks recur. Materializing only those gives Spark their size, so the join rarely shuffles the batch.
        seen_bitmaps = materialize(
            filter_to_batch_days(self._log.read(before=batch_id), batch_bitmaps)
            .join(batch_bitmaps, BLOCK_KEY, "left_semi")
            .groupBy(BLOCK_KEY)
            .agg(F.bit_or("bits").alias("bits"))
        )
        is_new = F.isnull("bits") | (F.col("bits").bitwiseAND(F.col("bit")) == 0)
        return (
            with_bitmap_position(batch_df)
            .join(broadcast_if_small(seen_bitmaps), BLOCK_KEY, "left")
            .where(is_new)
            .select(batch_df.columns)
        )
