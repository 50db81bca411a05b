"""Test the output of lake maintenance jobs."""

import io
from datetime import date, datetime, time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranklake.lake.audit import compare_with_copies
from ranklake.lake.snapshots import read_lake
from ranklake.lake.upkeep import (
    check_restorable,
    compact,
    restore_snapshots,
    build_retention_plan,
    thin_out,
)
from ranklake.sources.cell_text import cells_from_text, cells_to_text
from tests.brute_force import lake
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    read_file_tree,
    make_df,
    make_parquet_bytes,
    read_parquet_rows,
)


@pytest.mark.parametrize(
    "cells",
    [
        pa.array([0.1, -1e300, float("inf"), None]),
        pa.array([Decimal("1.10"), None]),
        pa.array([datetime(2025, 3, 9, 2, 30, 0, 1), None]),
        pa.array([time(1, 2, 3), None]),
        pa.array([b"\xff", b"", None]),
        pa.array([[{"day": date(2025, 1, 2), "raw": b"\0"}, None], [], None]),
        pa.array([[("key", 1)], None], pa.map_(pa.string(), pa.int8())),
        pa.array(["a", "", None]).dictionary_encode(),
    ],
    ids=lambda cells: str(cells.type),
)
def test_cells_of_any_type_round_trip_through_text(cells):
    serialized = cells_to_text(pa.chunked_array([cells])).to_pylist()
    assert cells_from_text(serialized, cells.type).equals(cells)


def test_every_readable_snapshot_can_be_restored_after_compaction(
    spark, tables, tmp_path
):
    tables.run(spark, "lake_daily_compaction", out_dir=str(tmp_path))
    restored = {
        path: pq.read_table(io.BytesIO(content))
        for path, content in as_tuples(restore_snapshots(spark, str(tmp_path)))
    }
    assert restored == {
        snapshot.file_path: snapshot.table
        for snapshot in lake.get_readable_snapshots(tables)
    }


def test_snapshot_modified_or_added_after_compaction_is_not_restorable(spark, tmp_path):
    def make_lake_df(**values):
        files = [
            (
                f"/r/2025/01/01/00/00/{name}.snappy.parquet",
                make_parquet_bytes({"v": values[name]}),
            )
            for name in values
        ]
        return make_df(spark, files, "lake_files")

    compact(make_lake_df(same=[1], retyped=[1, 2]), str(tmp_path))
    result_df = check_restorable(
        make_lake_df(same=[1], retyped=[1.0, 2.0], new=[1, 2, 3]), str(tmp_path)
    )
    assert_same_rows(result_df.drop("file_path"), [(1, True), (2, False), (3, False)])


def test_migration_accounts_for_every_file(spark, awkward, tmp_path):
    awkward.run(spark, "lake_listing_migration", out_dir=str(tmp_path))
    skip_reasons = dict(read_parquet_rows(tmp_path / "skipped", "file_path", "reason"))
    listing_paths = {
        file.file_path
        for file in lake.get_readable_snapshots(awkward)
        if "rank" in file.table.column_names
    }
    assert (
        skip_reasons.keys()
        == {file.file_path for file in lake.files(awkward)} - listing_paths
    )
    assert set(skip_reasons.values()) == {
        "not_a_snapshot",
        "missing",
        "empty",
        "corrupt",
        "other_schema",
    }
    output_files = tmp_path.glob("listings/day=2025-03-*/*.snappy.parquet")
    dataset_columns = [
        pq.ParquetFile(file).read()["dataset"].to_pylist() for file in output_files
    ]
    assert len(dataset_columns) > 1 and all(
        column == sorted(column) for column in dataset_columns
    )


def test_retention_is_idempotent_and_never_leaves_expired_files_in_output(
    spark, tmp_path
):
    def make_lake_df(*minutes):
        files = [
            (f"/shop/2025/01/{minute}/a.snappy.parquet", make_parquet_bytes({"v": [1]}))
            for minute in minutes
        ]
        return make_df(spark, files, "lake_files")

    minutes = ["01/08/00", "01/09/00", "09/08/00", "09/09/00"]
    thin_out(make_lake_df(*minutes), str(tmp_path))
    assert {path[:8] for path in read_file_tree(tmp_path / "lake/shop/2025/01")} == set(
        minutes[1:]
    )
    assert (
        build_retention_plan(read_lake(spark, str(tmp_path / "lake")))
        .where("action = 'expire'")
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        thin_out(make_lake_df(*minutes, "20/08/00"), str(tmp_path))


def test_copy_comparison_writes_mismatched_rows_with_side_and_count(spark, tmp_path):
    files = [
        (
            "/shop/2025/01/01/00/00/a.snappy.parquet",
            make_parquet_bytes({"n": [1, 1, 1, 2], "s": ["x", "x", "x", None]}),
        ),
        (
            "/verify/shop/2025/01/01/00/00/a_1.snappy.parquet",
            make_parquet_bytes({"s": ["", "x"], "n": [2, 1]}),
        ),
    ]
    compare_with_copies(make_df(spark, files, "lake_files"), str(tmp_path))
    assert read_parquet_rows(tmp_path, "cells", "side", "surplus") == [
        (["1", "x"], "snapshot", 2),
        (["2", ""], "copy", 1),
        (["2", None], "snapshot", 1),
    ]
