"""Test properties that only matter on a cluster: column pruning, skew handling and recovery from task failures."""

import re

import pyarrow as pa
import pytest

from ranklake.crawl.exporting import export_overall_pages
from ranklake.functions.clock import DAY, HOUR, time_bucket
from ranklake.operators.asof import as_of_join
from ranklake.operators.distribution import broadcast_if_small, spread
from ranklake.operators.medians import histogram, with_positions
from ranklake.operators.series import (
    with_neighbours,
    with_running_total,
    with_trailing_min,
)
from ranklake.operators.similarity import minhash_keys
from ranklake.session import MAX_BROADCAST_BYTES, overridden
from ranklake.sinks.files import write_files
from ranklake.sources.tables import read_table
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    executed_plans,
    fail_first_task_attempt,
    read_file_tree,
    count_shuffles_with_column,
)

OPERATORS = {
    "neighbours": lambda df: with_neighbours(df, ["key"], "at", [], HOUR),
    "running total": lambda df: with_running_total(
        df, ["key"], ["at"], "value", time_bucket("at", HOUR)
    ),
    "trailing low": lambda df: with_trailing_min(df, ["key"], "at", "value", 7, HOUR),
    "as-of join": lambda df: as_of_join(df, df, ["key"], "at", "at", DAY, HOUR),
    "positions": lambda df: with_positions(
        histogram(df, ["key"], "value"), ["key"], "value"
    ),
}


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, operator):
    skewed_df = spark.range(50_000).selectExpr(
        "string(id div 50000) AS key",
        "timestamp_ntz'2025-01-01' + id * INTERVAL 10 SECONDS AS at",
        "id AS value",
    )
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def count_rows(batches):
        yield pa.record_batch({"rows": [sum(batch.num_rows for batch in batches)]})

    with overridden(spark, settings):
        rows_per_task = [
            row_count
            for (row_count,) in OPERATORS[operator](skewed_df)
            .mapInArrow(count_rows, "rows bigint")
            .collect()
        ]
    assert sum(rows_per_task) == 50_000
    assert max(rows_per_task) < 10_000


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("page_category_lookup", ["html"]),
        ("weekly_chart", ["sale_price", "original_price", "loaded_at"]),
        ("approx_price_quantiles", ["name", "rank", "original_price"]),
        ("unit_prices", ["dataset", "rank", "original_price"]),
    ],
)
def test_jobs_prune_unused_columns_and_avoid_python_udfs(
    spark, awkward, capsys, job, unread
):
    plan = get_plan(awkward.run(spark, job), capsys)
    scanned_columns = {
        column
        for schema in re.findall("ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns and not scanned_columns & set(unread)
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "column", "most_shuffles"),
    [
        ("category_crawl_to_snapshot", "html", 0),
        ("crawl_retry_worklist", "html", 0),
        ("selector_repair", "html", 0),
        ("html_folder_item_scan", "html", 0),
        ("csv_folder_to_snapshot", "content", 1),
        ("snapshot_load_replay", "content", 1),
        ("lake_listing_migration", "content", 0),
        ("parquet_footer_stats", "content", 0),
        ("approx_distinct_products", "name", 0),
    ],
)
def test_large_column_shuffles_are_bounded_without_broadcast(
    spark, awkward, nothing_fits, monkeypatch, job, column, most_shuffles
):
    monkeypatch.setattr("ranklake.operators.distribution.input_bytes", lambda df: 2**50)
    with executed_plans(spark) as plans:
        awkward.run(spark, job).write.format("noop").mode("append").save()
    assert any(f"{column}#" in plan for plan in plans) and not any(
        "binaryFile" in plan for plan in plans
    )
    assert count_shuffles_with_column(column, plans) == most_shuffles


def test_minhash_key_count_is_bounded_regardless_of_name_length(spark):
    term_sets_df = spark.range(1, 60).selectExpr(
        "id", "transform(sequence(1, id), n -> string(n)) AS terms"
    )
    assert (
        max(
            count
            for _, count in minhash_keys(term_sets_df).groupBy("id").count().collect()
        )
        <= 144
    )


def test_join_side_above_size_threshold_is_not_broadcast(spark, capsys):
    assert "Broadcast" in get_plan(
        spark.range(100).join(broadcast_if_small(spark.range(100)), "id"), capsys
    )
    with overridden(spark, {MAX_BROADCAST_BYTES.key: "500"}):
        assert "Broadcast" not in get_plan(
            spark.range(100).join(broadcast_if_small(spark.range(100)), "id"), capsys
        )


def test_input_is_repartitioned_only_with_fewer_splits_than_cores(
    spark, awkward, capsys
):
    pages_df = read_table(spark, awkward.folder, "listing_pages")
    assert "Exchange" in get_plan(spread(pages_df), capsys)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in get_plan(spread(pages_df), capsys)


def test_file_writes_are_idempotent_across_task_retries(spark, tmp_path):
    files_df = spark.range(20).selectExpr(
        "concat('/', id) AS file_path", "binary(string(id)) AS content"
    )
    write_files(fail_first_task_attempt(files_df), str(tmp_path))
    assert read_file_tree(tmp_path) == {
        str(file_id): str(file_id).encode() for file_id in range(20)
    }


def test_export_recovers_from_task_failures(spark, awkward, tmp_path):
    pages_df = read_table(spark, awkward.folder, "listing_pages")
    expected = as_tuples(export_overall_pages(pages_df, str(tmp_path / "undisturbed")))
    assert_same_rows(
        export_overall_pages(
            fail_first_task_attempt(pages_df), str(tmp_path / "disturbed")
        ),
        expected,
    )
