"""Choose join strategies and parallelism based on measured data sizes."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.jvm import input_bytes, get_max_partition_bytes
from ranklake.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, overridden


def is_small(df: DataFrame) -> bool:
    """Measure whether ``df``, serialized as JSON, fits within the session's broadcast threshold."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast threshold, otherwise a sort-merge join (:func:`shuffled`)."""
    return F.broadcast(df) if is_small(df) else shuffled(df)


def prefilter_by_keys(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Apply a best-effort broadcast semi join to filter rows that are too large to shuffle.

    Each of ``key_dfs`` must contain the keys of all required rows. The first one small enough to broadcast is used
    as the filter. If none is, ``df`` is returned unchanged, and the caller must filter once the rows are smaller.
    """
    key_df = next(filter(is_small, key_dfs), None)
    return (
        df
        if key_df is None
        else df.join(F.broadcast(key_df), key_df.columns, "left_semi").select(
            df.columns
        )
    )


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates an explode's output size from its input, and would broadcast based on that underestimate.
    """
    return df.hint("merge")


def task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a task count that uses every core and limits each task to roughly one input split."""
    return max(
        spark.sparkContext.defaultParallelism,
        total_bytes // get_max_partition_bytes(spark),
    )


def sort_task_count(spark: SparkSession, row_count: int | None) -> int:
    """Return a task count that uses every core and lets each task sort its partition in memory.

    Spark would size partitions by compressed bytes, which are a poor estimate of the memory a sort needs.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        ceil((row_count or 0) / MAX_TASK_ROWS.of(spark)),
    )


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that stops Spark from packing multiple files into one read partition.

    Spark would otherwise combine many highly compressed files, whose rows take gigabytes once a task sorts them.
    """
    return overridden(
        spark, {"spark.sql.files.openCostInBytes": str(get_max_partition_bytes(spark))}
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, by ``keys`` if given, before expensive per-row processing.

    Highly compressed pages or files can fit in one input split yet take hours to process. Streaming inputs and
    inputs with at least one split per core are returned unchanged, so this never shuffles a large table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or input_bytes(df) >= parallelism * get_max_partition_bytes(
        df.sparkSession
    ):
        return df
    return df.repartition(parallelism, *keys)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that downstream filters reuse their values.

    Catalyst would otherwise inline the whole expression into each filter during predicate pushdown.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(row))
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str, chunk_size: int = 4096
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col`` inclusive, as ``output_col``.

    Ranges are split into chunks and repartitioned first, so a long range is distributed across tasks.
    """
    return (
        df.withColumn(
            start_col, F.explode(F.sequence(start_col, end_col, F.lit(chunk_size)))
        )
        .repartition(_uncoalesced_partition_count(df.sparkSession))
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    start_col, F.least(F.col(start_col) + chunk_size - 1, end_col)
                )
            ),
        )
        .drop(start_col, end_col)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_bucket: int = 500
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys, where a small input produces a large output.

    Each key's left rows are salted into buckets of about ``rows_per_bucket``, and its right rows are replicated
    to every bucket, so the buckets can be joined independently.
    """
    bucket_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_tiles")
    )
    salted_left = left.join(bucket_counts, keys).select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), "_tiles").alias("_tile")
    )
    replicated_right = right.join(bucket_counts, keys).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_tile")
    )
    partitioned_left = salted_left.repartition(
        _uncoalesced_partition_count(left.sparkSession), *keys, "_tile"
    )
    return partitioned_left.join(shuffled(replicated_right), [*keys, "_tile"]).drop(
        "_tile"
    )


def _uncoalesced_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, at least one per core, for small but costly inputs AQE must not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
