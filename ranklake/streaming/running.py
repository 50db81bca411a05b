"""Helpers for running checkpointed streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ranklake.jvm import qualify_path
from ranklake.session import overridden
from ranklake.workspace import materialize, scratch_scope

# Applied unless set on the Spark session: state is stored off-heap with changelog checkpointing,
# and session windows are merged before the shuffle so that hot keys are pre-aggregated.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Rows take about ten times their Parquet size in memory, so a task can sort this much input without spilling.
_TASK_BYTES = 32 * 1024 * 1024

_emits_at_end = ContextVar("emits_at_end", default=True)
_batch_bytes = ContextVar("batch_bytes", default=0)
_query_start_lock = Lock()


def append_to_table(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append the stream's new rows to a Parquet table exactly once, and return the table."""
    spark = stream.sparkSession
    _run_query(
        spark,
        stream.writeStream.format("parquet").options(path=table, compression="snappy"),
        checkpoint,
    )
    return spark.read.schema(stream.schema).parquet(table)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``handler(df, batch_id)`` for each new non-empty micro-batch. A batch may be replayed after a restart.

    Each batch is transformed by ``prepare``, if given, and then materialized, so ``handler`` can read
    it repeatedly without recomputing the stream's operators. The materialized batch and any scratch
    tables that ``handler`` creates are removed when it returns.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(
            prepare(batch_df) if prepare else batch_df, reader=spark
        )
        if not materialized_df.isEmpty():
            handler(materialized_df, batch_id)

    _run_query(spark, stream.writeStream.foreachBatch(process_batch), checkpoint)


@contextmanager
def more_to_come() -> Iterator[None]:
    """Skip the final no-data micro-batch of the queries run in a ``with`` block.

    The output of that batch is deferred to each query's next run.
    """
    token = _emits_at_end.set(False)
    try:
        yield
    finally:
        _emits_at_end.reset(token)


@contextmanager
def sized_for(batch_bytes: int) -> Iterator[None]:
    """Size shuffle partitions for micro-batches of ``batch_bytes``, for queries first started in a ``with`` block.

    An explicit ``spark.sql.shuffle.partitions`` on the session takes precedence.
    """
    token = _batch_bytes.set(batch_bytes)
    try:
        yield
    finally:
        _batch_bytes.reset(token)


def _run_query(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, _batch_bytes.get() // _TASK_BYTES
    )
    defaults = {**STREAM_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    if qualify_path(spark, checkpoint).startswith("file:"):
        defaults |= _MOUNTED_FOLDER_DEFAULTS
    with ExitStack() as stack:
        # A query copies the session config at startup, so most overrides are needed only while it starts.
        # The file split size is read from the session on every micro-batch, so it stays set for the whole run.
        with _query_start_lock:
            split_settings = _filter_unset_defaults(
                spark, {"spark.sql.files.maxPartitionBytes": str(_TASK_BYTES)}
            )
            stack.enter_context(overridden(spark, split_settings))
            settings = _filter_unset_defaults(spark, defaults)
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
                _emits_at_end.get()
            )
            with overridden(spark, settings):
                query = (
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True)
                    .start()
                )
        stack.callback(query.stop)
        query.awaitTermination()


def _filter_unset_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
