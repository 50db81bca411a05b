"""Test that streaming jobs scale task count, rather than task size, with their input."""

from pathlib import Path

from ranklake.session import overridden
from ranklake.streaming import running


def test_state_partition_count_scales_with_batch_size(
    spark, awkward, tmp_path, monkeypatch
):
    table_bytes = Path(awkward.folder, "listing_rows.parquet").stat().st_size
    monkeypatch.setattr(running, "_TASK_BYTES", table_bytes // 6, raising=False)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        awkward.run(spark, "stream_chart_sessions", out_dir=str(tmp_path), batches=1)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 6


def test_micro_batch_is_read_in_bounded_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "_TASK_BYTES", 4096, raising=False)
    spark.range(120, numPartitions=12).write.parquet(f"{tmp_path}/feed")
    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/feed")
    file_counts = []
    running.for_each_batch(
        stream_df,
        lambda batch_df, _: file_counts.append(len(batch_df.inputFiles())),
        f"{tmp_path}/checkpoint",
    )
    assert file_counts == [12]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
