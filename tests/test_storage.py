"""Test storage locations for intermediate results and the writers' overwrite behaviour."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from ranklake.sinks.files import write_files
from ranklake.sinks.tables import BatchLog, UpsertTable, write_table
from ranklake.workspace import (
    materialize,
    materialized,
    resolve_output_folder,
    scratch_scope,
    shared_root,
)
from tests.helpers import (
    assert_same_rows,
    read_file_tree,
    make_df,
    read_parquet_rows,
    write_file_tree,
)


def test_intermediate_tables_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in resolve_output_folder(spark, None, "job")


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_write_table_does_not_overwrite_unmanaged_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), write_file_tree(tmp_path, {"notes.txt": b"keep"}))
    assert read_file_tree(tmp_path) == {"notes.txt": b"keep"}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path inside the output folder"):
        write_files(
            make_df(spark, [("/../escaped", b"x")], "lake_files"), str(tmp_path / "out")
        )
    assert read_file_tree(tmp_path) == {}


def test_batch_log_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    log = BatchLog(
        spark,
        write_file_tree(tmp_path, {"batch=1/part-0.parquet": b"half a file"}),
        "id bigint",
    )
    assert log.read().isEmpty()
    log.append(spark.range(1), 0)
    log.append(spark.range(5), 0)
    assert_same_rows(log.read(), [(0,)])
    log.append(spark.range(7, 8), 1)
    assert_same_rows(log.read(), [(0,), (7,)])


def test_batch_log_lists_batch_ids_without_checking_each_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        log.append(spark.range(1), batch_id)
    with mock.patch.object(log, "has", wraps=log.has) as mock_has:
        assert log.batch_ids() == [0, 1, 2, 3] and mock_has.call_count == 1


def test_merge_upserts_and_deletes_keys_across_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, v string", ["id"], min_deltas=2
    )
    table.merge(
        make_df(spark, [(0, "a"), (1, "a"), (1, "b"), (2, "a")], "id bigint, v string"),
        0,
    )
    table.merge(
        make_df(spark, [(1, "c")], "id bigint, v string"), 5, removed=spark.range(2)
    )
    table.merge(
        make_df(spark, [(3, "d")], "id bigint, v string"), 6, removed=spark.range(2, 3)
    )
    assert_same_rows(table.read(), [(1, "c"), (3, "d")])
    assert_same_rows(
        table.read(before=5, among=spark.range(1, 2)), [(1, "a"), (1, "b")]
    )
    assert read_parquet_rows(tmp_path / "bases/batch=5", "id", "v") == [
        (1, "c"),
        (2, "a"),
    ]
    with pytest.raises(ValueError, match="higher number"):
        table.is_due(3)


def test_intermediate_tables_are_deleted_on_return_and_result_on_scope_exit(spark):
    def get_first_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    @materialized
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_paths.append(get_first_file_path(intermediate_df))
        return intermediate_df.union(intermediate_df)

    intermediate_paths = []
    with scratch_scope():
        result_df = duplicate_rows(spark.range(3))
        assert result_df.count() == 6 and not intermediate_paths[0].exists()
    assert not get_first_file_path(result_df).exists()
