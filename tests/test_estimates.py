"""Test that approximate jobs stay within their error bounds relative to exact results."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

from ranklake.analytics.sketches import (
    QUANTILES,
    find_frequent_terms,
    estimate_products_between,
)
from tests.brute_force import products
from tests.helpers import as_tuples, make_df, group_by


def group_by_dataset_with_total(rows):
    return {**group_by(rows, lambda row: row.dataset), None: rows}


def is_count_within_tolerance(estimate, rows, start_date, end_date):
    exact_count = len(
        {row.name for row in rows if start_date <= row.captured_at.date() <= end_date}
    )
    return abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_distinct_product_counts_are_within_five_percent_for_any_date_range(
    spark, tables, tmp_path
):
    rows_by_dataset = group_by_dataset_with_total(
        [row for row in products.rows(tables) if row.name]
    )
    estimates = as_tuples(
        tables.run(spark, "approx_distinct_products", out_dir=str(tmp_path))
    )
    expected_keys = {
        (dataset, row.captured_at.date())
        for dataset, rows in rows_by_dataset.items()
        for row in rows
    }
    assert Counter(estimate[:2] for estimate in estimates) == Counter(expected_keys)
    for dataset, day, daily_count, weekly_count in estimates:
        assert is_count_within_tolerance(
            daily_count, rows_by_dataset[dataset], day, day
        )
        assert is_count_within_tolerance(
            weekly_count, rows_by_dataset[dataset], day - timedelta(6), day
        )

    date_range = date(2025, 1, 1), date(2025, 3, 9)
    for dataset, count in as_tuples(
        estimate_products_between(
            spark.read.parquet(f"{tmp_path}/sketches"), *date_range
        )
    ):
        assert is_count_within_tolerance(count, rows_by_dataset[dataset], *date_range)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    prices_by_group = {
        (dataset, week): sorted(row.price for row in week_rows)
        for dataset, rows in group_by_dataset_with_total(
            [row for row in products.rows(tables) if row.price]
        ).items()
        for week, week_rows in group_by(rows, lambda row: row.week).items()
    }
    estimates = as_tuples(tables.run(spark, "approx_price_quantiles"))
    assert Counter(estimate[:2] for estimate in estimates) == Counter(
        prices_by_group.keys()
    )
    for dataset, week, count, *values in estimates:
        prices = prices_by_group[dataset, week]
        assert count == len(prices) and values == sorted(values)
        for quantile, value in zip(QUANTILES.values(), values):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in prices[max(min_rank - 1, 0) : max_rank]


def test_reports_all_frequent_terms_and_excludes_rare_terms(spark, tables):
    exact_counts = Counter(
        term for row in products.rows(tables) for term in products.terms(row.name)
    )
    total = exact_counts.total()
    estimates = dict(as_tuples(tables.run(spark, "approx_frequent_terms")))
    assert {
        term for term in exact_counts if exact_counts[term] >= 0.003 * total
    } <= estimates.keys()
    for term, count in estimates.items():
        assert (
            exact_counts[term] >= 0.002 * total
            and abs(count - exact_counts[term]) <= 0.0005 * total
        )


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    names = [f"rare{i} {'often' if i % 5 else 'sometimes'}" for i in range(3000)]
    rows = [
        ("list", datetime(2025, 1, 1), index, None, name, None, None, None)
        for index, name in enumerate(names)
    ]
    estimates = dict(
        as_tuples(
            find_frequent_terms(
                make_df(spark, rows, "listing_rows"), min_share=0.1, error=0.02
            )
        )
    )
    assert estimates.keys() == {"often", "sometimes"}
    assert 2400 - 120 <= estimates["often"] <= 2400
