"""Parquet table sinks for full overwrites, batch appends and batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ranklake.jvm import exists, input_bytes, make_folder, list_folder_names
from ranklake.operators.distribution import broadcast_if_small

_WRITER_OPTIONS = {
    "compression": "snappy",
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_OPEN_COST_BYTES = 4 * 1024 * 1024


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Snappy Parquet table to ``folder``, overwriting any existing table, and return the stored rows.

    A partitioned table is rebalanced first: small partitions become one file and large ones are split.
    ``sort_by`` sorts each file, enabling row group skipping on columns whose cardinality is too high for partitioning.
    """
    check_safe_to_overwrite(df.sparkSession, folder)
    return _write_and_read_back(df, folder, partition_by, sort_by)


def write_and_count(df: DataFrame, folder: str) -> int:
    """Like :func:`write_table`, but return the row count observed during the write."""
    observation = Observation()
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), folder)
    return observation.get["rows"]


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is neither empty nor Spark job output, to prevent data loss from a mistyped path."""
    if not list_folder_names(
        spark, folder, "{_SUCCESS,_temporary}"
    ) and list_folder_names(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} is neither empty nor the output of an earlier job; choose another folder."
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


class BatchLog:
    """A table of numbered batches, each stored in a ``batch=<n>`` folder.

    A batch is committed only once Spark's ``_SUCCESS`` marker exists, so interrupted writes are never
    visible and appends are idempotent. Each committed batch is then recorded in ``_manifest``, so that
    a single directory listing finds the committed batches regardless of their number.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = partition_by

    def batch_folder(self, batch_id: int) -> str:
        """Return the path of the batch's folder."""
        return f"{self.folder}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self.spark, f"{self.batch_folder(batch_id)}/_SUCCESS")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those less than ``before``."""
        started_ids = sorted(_list_partition_numbers(self.spark, self.folder, "batch"))
        # The latest batch may be mid-overwrite, so trust only its _SUCCESS marker and not the manifest.
        manifest_ids = set(
            _list_partition_numbers(self.spark, f"{self.folder}/_manifest", "batch")
        ) - set(started_ids[-1:])
        candidate_ids = [
            batch_id for batch_id in started_ids if before is None or batch_id < before
        ]
        return [
            batch_id
            for batch_id in candidate_ids
            if batch_id in manifest_ids or self.has(batch_id)
        ]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        return (
            self.read_batches([batch_id]).drop("batch")
            if self.has(batch_id)
            else self.replace(df, batch_id)
        )

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return its stored rows."""
        stored = _write_and_read_back(
            df.select(self.columns), self.batch_folder(batch_id), self.partition_by
        )
        make_folder(self.spark, f"{self.folder}/_manifest/batch={batch_id}")
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with an ID less than ``before``."""
        batch_ids = self.batch_ids(before)
        if self.partition_by or not batch_ids:
            return self.read_batches(batch_ids).drop("batch")
        # Partition discovery isn't needed, so use recursive lookup to also read batches written with subfolders.
        return self.spark.read.schema(self.schema).parquet(
            *map(self.batch_folder, batch_ids), recursiveFileLookup=True
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, with each row's batch ID in a ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self.batch_folder, batch_ids)).select(
            *self.columns, "batch"
        )


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by ``keys``, which must be non-null.

    Each batch appends only its changes to ``deltas``, and readers take each key's rows from the latest batch that
    contains it. Once there are at least ``min_deltas`` deltas and their total size reaches that of the latest snapshot
    in ``bases``, they are compacted into a new snapshot. This keeps write volume proportional to the changes. Committed
    data is never overwritten, so an interrupted write leaves the previous state intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        min_deltas: int = 8,
    ):
        self._deltas = BatchLog(
            spark, f"{folder}/deltas", f"{schema}, is_removal boolean"
        )
        self._bases = BatchLog(spark, f"{folder}/bases", schema)
        self._keys = list(keys)
        self._min_deltas = min_deltas

    def is_due(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be merged. New batches must have increasing IDs."""
        if self._deltas.has(batch_id):
            return False
        if batch_id < (latest_id := max(self._deltas.batch_ids(), default=batch_id)):
            raise ValueError(
                f"Batch {batch_id} comes after batch {latest_id}; give it a higher number."
            )
        return True

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` a given batch.

        ``among`` holds a subset of the key columns. If given, only matching rows are returned, and the rest are
        filtered out before the deduplication shuffle.
        """
        base_ids, delta_ids = self._live_batches(before)
        df = self._deltas.read_batches(delta_ids).unionByName(
            self._bases.read_batches(base_ids), True
        )
        if among is not None and (base_ids or delta_ids):
            df = df.join(
                broadcast_if_small(among.distinct()), among.columns, "left_semi"
            )
        if len(base_ids + delta_ids) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(self._keys).orderBy(F.desc("batch"))
            )
            df = df.withColumn("batch", recency_rank).where(F.col("batch") == 1)
        return df.where(F.isnull("is_removal")).select(self._bases.columns)

    def merge(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Replace all rows whose keys appear in ``df`` or ``removed`` with the rows of ``df``. Idempotent per batch."""
        if not self.is_due(batch_id):
            return
        tombstones = (df.limit(0) if removed is None else removed).select(
            *self._keys, F.lit(True).alias("is_removal")
        )
        self._deltas.append(
            df.select(self._bases.columns).unionByName(tombstones, True), batch_id
        )
        base_ids, delta_ids = self._live_batches()
        if len(delta_ids) >= self._min_deltas:
            # Add a fixed open cost per delta, since even a small one is another folder for readers to open.
            delta_bytes = (
                input_bytes(self._deltas.read_batches(delta_ids))
                + len(delta_ids) * _OPEN_COST_BYTES
            )
            if delta_bytes >= (
                input_bytes(self._bases.read_batches(base_ids)) if base_ids else 0
            ):
                self._bases.append(self.read(), batch_id)

    def _live_batches(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest base snapshot, if any, and of the deltas after it."""
        base_ids = self._bases.batch_ids(before)[-1:]
        return base_ids, [
            batch_id
            for batch_id in self._deltas.batch_ids(before)
            if [batch_id] > base_ids
        ]


def _write_and_read_back(
    df: DataFrame, folder: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    output_df.write.options(**_WRITER_OPTIONS).parquet(
        folder, mode="overwrite", partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def _list_partition_numbers(spark: SparkSession, parent: str, key: str) -> list[int]:
    return [
        int(name.removeprefix(f"{key}="))
        for name in list_folder_names(spark, parent, f"{key}=*")
    ]
