"""What the loaders store, also after a stop. The damaged files are made up for the tests."""

import io
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ranklake.loading.incremental import load_changes
from ranklake.loading.runs import replay_full_loads
from ranklake.sinks.tables import BatchLog
from tests.helpers import (
    assert_same_rows,
    read_file_tree,
    make_df,
    stopped_at,
    read_parquet_rows,
)


def second(offset_seconds):
    return datetime(2025, 1, 2, 3) + timedelta(seconds=offset_seconds)


@pytest.fixture
def runs_and_writes(spark):
    runs = [
        (1, "f", second(10)),
        (2, "f", second(30)),
        (3, "f", second(70)),
        (4, "f", second(130)),
    ]
    writes = [
        (1, "f", "a.csv", second(0), b"v\n1"),
        (2, "f", "b.csv", second(0), b"v\n2"),
        (3, "f", "a.csv", second(20), b"v\n3"),
        (4, "f", "b.csv", second(20), b'v\n"cut'),
        (5, "f", "a.csv", second(60), b"v\n3"),
        (6, "f", "b.csv", second(120), b"v\n6"),
    ]
    return make_df(spark, runs, "load_runs"), make_df(spark, writes, "export_files")


def read_values_by_minute(hour_dir):
    return {
        path.removesuffix(".snappy.parquet"): pq.read_table(io.BytesIO(content))[
            "v"
        ].to_pylist()
        for path, content in read_file_tree(hour_dir).items()
    }


def test_full_load_replay_is_idempotent_and_keeps_latest_valid_files_per_minute(
    runs_and_writes, tmp_path
):
    for _ in range(2):
        replay_full_loads(
            *runs_and_writes, str(tmp_path / "lake"), str(tmp_path / "quarantine")
        )
        actual = read_values_by_minute(tmp_path / "lake/shop/2025/01/02/03")
        assert actual == {
            "00/a": [3],
            "00/b": [2],
            "01/a": [3],
            "02/a": [3],
            "02/b": [6],
        }
        assert read_parquet_rows(tmp_path / "quarantine", "file_id", "status") == [
            (4, "bad_quoting")
        ]


def test_incremental_load_resumes_without_reprocessing_committed_runs(
    runs_and_writes, tmp_path
):
    hour_dir = tmp_path / "lake/f/2025/01/02/03"
    load_changes(*runs_and_writes, str(tmp_path), until=second(10))
    initial_mtime = (hour_dir / "00/b.snappy.parquet").stat().st_mtime_ns
    with stopped_at(BatchLog, "append"):
        load_changes(*runs_and_writes, str(tmp_path))

    ledger_df = load_changes(*runs_and_writes, str(tmp_path))

    assert_same_rows(
        ledger_df,
        [
            (1, "f", 2, 0, 0, 2),
            (2, "f", 1, 0, 1, 1),
            (3, "f", 0, 2, 0, 0),
            (4, "f", 1, 1, 0, 1),
        ],
    )
    assert read_values_by_minute(hour_dir) == {"00/a": [3], "00/b": [2], "02/b": [6]}
    assert read_values_by_minute(tmp_path / "lake/superseded/f/2025/01/02/03") == {
        "00/1/a": [1]
    }
    assert (hour_dir / "00/b.snappy.parquet").stat().st_mtime_ns == initial_mtime
    expected_actions = ["loaded", "loaded", "loaded", "rejected", "unchanged", "loaded"]
    assert read_parquet_rows(tmp_path / "receipts", "file_id", "action") == list(
        enumerate(expected_actions, 1)
    )
    assert read_parquet_rows(tmp_path / "quarantine", "file_id", "content") == [
        (4, b'v\n"cut')
    ]


@pytest.mark.parametrize("batches", [1, 3])
def test_lake_file_and_row_counts_match_ledger(spark, awkward, tmp_path, batches):
    ledger = awkward.run(
        spark, "resumable_incremental_load", out_dir=str(tmp_path), batches=batches
    ).collect()
    row_counts = [
        pq.read_metadata(io.BytesIO(content)).num_rows
        for content in read_file_tree(tmp_path / "lake").values()
    ]
    assert len(row_counts) == sum(run.loaded_files for run in ledger)
    assert sum(row_counts) == sum(run.loaded_records for run in ledger)


def test_every_csv_file_is_ingested_quarantined_or_logged_as_other_schema(
    spark, awkward, tmp_path
):
    ingested_ids = {
        row.file_id
        for row in awkward.run(
            spark, "csv_listing_ingest", out_dir=f"{tmp_path}/in"
        ).collect()
    }
    validation_results = awkward.run(
        spark, "csv_file_validation", out_dir=f"{tmp_path}/checked"
    ).collect()
    failures = {
        (file.file_id, file.status)
        for file in validation_results
        if file.status != "ok"
    }
    other_schema_ids = {
        (file.file_id,)
        for file in validation_results
        if file.header and "sale_price" not in file.header
    }

    assert (
        set(read_parquet_rows(tmp_path / "checked/quarantine", "file_id", "status"))
        == failures
    )
    assert set(read_parquet_rows(tmp_path / "in/quarantine", "file_id", "status")) == {
        f for f in failures if f[0] not in ingested_ids
    }
    assert (
        set(read_parquet_rows(tmp_path / "in/other_schemas", "file_id"))
        == other_schema_ids
    )
