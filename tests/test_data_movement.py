"""Test the shuffle volume of listing history jobs, and that plans which shuffle less return the same rows."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ranklake.session import MAX_TASK_ROWS, overridden
from tests import helpers
from tests.test_job_results import get_expected_rows

NAME_BYTES = 600


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write a synthetic listing history with long random names, one list captured twice as often and some duplicate rows."""
    rows = []
    start = datetime(2025, 1, 1)
    rng = random.Random(1)
    names = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(800)]
    for capture_index in range(96):
        captured_at = start + timedelta(hours=6 * capture_index)
        for list_index in range(1 if capture_index % 2 else 8):
            for row_index in range(80):
                name = names[100 * list_index + (row_index % 79) + capture_index // 16]
                price = str(1000 - 100 * ((capture_index + row_index) // 60))
                row = (
                    f"list {list_index}",
                    captured_at,
                    row_index,
                    str(row_index + 1),
                    name,
                    "1,000",
                    price,
                    captured_at,
                )
                rows += [row] * (
                    2 if capture_index == 10 * list_index and row_index < 8 else 1
                )
    data_dir = tmp_path_factory.mktemp("history")
    for table in helpers.SCHEMAS:
        pq.write_table(
            helpers.make_arrow_table(rows if table == "listing_rows" else [], table),
            data_dir / f"{table}.parquet",
        )
    return helpers.InputTables(str(data_dir), start + timedelta(18))


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize(
    "job",
    [
        "stream_price_changes",
        "new_low_price_alerts",
        "list_stability",
        "rank_movement",
    ],
)
def test_skewed_list_does_not_change_results(spark, history, job):
    expected = get_expected_rows(history, job)
    assert expected
    with overridden(spark, {"spark.ranklake.maxGroupRows": "90"}):
        helpers.assert_same_rows(history.run(spark, job), expected)


@pytest.mark.parametrize(
    "job", ["sink_json_records", "sink_csv_bom", "sink_parquet_snappy"]
)
def test_export_shuffles_fraction_of_written_text(spark, history, job):
    bytes_before = get_shuffle_write_bytes(spark)
    history.run(spark, job).write.format("noop").mode("append").save()
    assert get_shuffle_write_bytes(spark) - bytes_before < 0.4 * NAME_BYTES * len(
        history.rows("listing_rows")
    )


def test_capture_comparison_partition_count_scales_with_row_count(spark, history):
    with overridden(spark, {MAX_TASK_ROWS.key: "2000"}), helpers.executed_plans(
        spark
    ) as plans:
        helpers.assert_same_rows(
            history.run(spark, "list_stability"),
            get_expected_rows(history, "list_stability"),
        )
    min_partitions = len(history.rows("listing_rows")) / 2000
    for key_pattern in (r"_lane#\d+", r"dataset#\d+, captured_at#\d+"):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        rf"hashpartitioning\({key_pattern}, (\d+)\)", "".join(plans)
                    ),
                )
            )
            >= min_partitions
        )


def test_skewed_list_is_shuffled_once_and_only_slice_boundaries_are_reshuffled(
    spark, history
):
    settings = {
        "spark.ranklake.maxGroupRows": "90",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings), helpers.executed_plans(spark) as plans:
        history.run(spark, "rank_movement").write.format("noop").mode("append").save()
    # Strip the initial AQE plan that follows the final plan, since it lists a reused shuffle twice.
    final_plans = [plan.partition(") ResultQueryStage")[0] for plan in plans]
    # One shuffle for the non-skewed lists, one for the skewed list and one for its slice boundaries.
    assert helpers.count_shuffles_with_column("name", final_plans) == 3


@pytest.mark.parametrize("job", ["verify_readback"])
def test_rows_per_write_task_are_bounded(spark, history, tmp_path, monkeypatch, job):
    monkeypatch.setattr("ranklake.workspace.shared_root", lambda session: str(tmp_path))
    with overridden(spark, {MAX_TASK_ROWS.key: "1000"}):
        history.run(spark, job)
    rows_by_task = Counter()
    for file in tmp_path.rglob("list=*/part-*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_by_task.total() == (48 + 48 * 8) * 80
    assert max(rows_by_task.values()) < 5000
