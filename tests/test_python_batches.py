"""Test that file contents reach Python in Arrow batches of a few megabytes, regardless of the file count per task."""

import pyarrow as pa
from pyspark.sql import functions as F

from ranklake.lake.upkeep import check_restorable, compact
from ranklake.sinks.files import write_files
from tests import helpers


def fail_on_large_batches(files_df):
    @F.arrow_udf("binary")
    def check_batch_size(contents: pa.Array) -> pa.Array:
        if contents.nbytes > 4 * 1024 * 1024:
            raise ValueError(f"A batch of {contents.nbytes} bytes")
        return contents

    return files_df.withColumn("content", check_batch_size("content"))


def snapshots(spark, num_files=100):
    """Return a single-partition DataFrame of snapshot files, about 100 kB each."""
    content = helpers.make_parquet_bytes({"text": ["x" * 100_000]}, compression="none")
    path = F.format_string("/shop/2025/01/01/00/00/%d.snappy.parquet", "id")
    return spark.range(num_files, numPartitions=1).select(
        path.alias("file_path"), F.lit(content).alias("content")
    )


def test_files_are_written_in_small_batches(spark, tmp_path):
    write_files(fail_on_large_batches(snapshots(spark)), str(tmp_path))
    assert len(helpers.read_file_tree(tmp_path)) == 100


def test_compaction_and_restore_check_use_small_batches(spark, tmp_path):
    files_df = fail_on_large_batches(snapshots(spark))
    compact(files_df, str(tmp_path))
    assert (
        check_restorable(files_df, str(tmp_path)).where("is_restorable").count() == 100
    )
