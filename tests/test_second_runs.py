"""Test that jobs with state in their output folder incrementally process rows added since the last run."""

from pathlib import Path

import pytest

from ranklake.history.maintained import ProductCatalog
from ranklake.streaming.feeds import FeedError
from tests.helpers import as_tuples, assert_same_rows, executed_plans, read_parquet_rows
from tests.test_job_results import get_expected_rows

ARRIVAL_TIME_COLUMNS = {
    "listing_rows": "loaded_at",
    "listing_pages": "received_at",
    "export_files": "written_at",
    "crawl_requests": "requested_at",
}


def filter_early_arrivals(tables, folder, table="listing_rows", quantile=0.5):
    [(cutoff,)] = as_tuples(
        tables.sql(
            f"SELECT quantile_disc({ARRIVAL_TIME_COLUMNS[table]}, {quantile}) FROM {table}"
        )
    )
    return tables.where(
        folder,
        **{
            name: f"{arrival_col} <= '{cutoff}'"
            for name, arrival_col in ARRIVAL_TIME_COLUMNS.items()
        },
    )


@pytest.mark.parametrize("job", ["stream_page_extraction"])
def test_backfilled_rows_are_ingested_exactly_once(spark, awkward, tmp_path, job):
    partial_tables = awkward.where(
        tmp_path / "some",
        listing_rows="row_index % 2 = 0",
        listing_pages="page_id % 2 = 0",
    )
    partial_tables.run(spark, job, out_dir=str(tmp_path / "out"), batches=1)
    assert_same_rows(
        awkward.run(spark, job, out_dir=str(tmp_path / "out"), batches=1),
        get_expected_rows(awkward, job),
    )


def test_new_rows_raise_when_too_late_or_feed_is_closed(spark, awkward, tmp_path):
    job = "stream_window_stats"
    options = {"out_dir": str(tmp_path / "out"), "batches": 1}
    partial_tables = awkward.where(tmp_path / "some", listing_rows="row_index % 2 = 0")
    partial_tables.run(spark, job, **options)
    with pytest.raises(FeedError, match="dated before"):
        awkward.run(spark, job, **options)
    final_rows = as_tuples(partial_tables.run(spark, job, close=True, **options))
    with pytest.raises(FeedError, match="was closed"):
        awkward.run(spark, job, **options)
    assert_same_rows(partial_tables.run(spark, job, **options), final_rows)


def test_small_batch_writes_only_delta_prunes_partitions_and_cleans_up_scratch(
    spark, tmp_path
):
    def make_listings_df(num_rows, day):
        return spark.range(num_rows).selectExpr(
            "'list' AS dataset",
            f"timestamp_ntz'2025-01-0{day}' AS captured_at",
            "int(id) AS row_index",
            *(
                f"string(id) AS {field}"
                for field in ("rank", "name", "original_price", "sale_price")
            ),
        )

    def get_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))

    catalog = ProductCatalog(spark, str(tmp_path))
    initial_scratch_dirs = get_scratch_dirs()
    catalog.apply(make_listings_df(20_000, day=1), 0)
    with executed_plans(spark) as plans:
        catalog.apply(make_listings_df(200, day=2), 1)
    assert len(read_parquet_rows(tmp_path / "entries/deltas/batch=1", "name")) == 200
    assert (
        catalog.read().count() == 20_000 and get_scratch_dirs() == initial_scratch_dirs
    )
    assert any(
        "/seen/batch=0" in plan and "PartitionFilters: [isnotnull(day" in plan
        for plan in plans
    )
