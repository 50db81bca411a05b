"""Test the generic operators against brute-force results, with and without time slicing where supported."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from ranklake.functions.clock import DAY, HOUR, time_bucket
from ranklake.operators.asof import as_of_join
from ranklake.operators.compare import check_row_counts
from ranklake.operators.components import connected_components
from ranklake.operators.distribution import explode_range, tiled_join
from ranklake.operators.medians import histogram, compute_medians
from ranklake.operators.series import (
    choose_slice_span,
    with_run_numbers,
    with_running_total,
    with_trailing_min,
)
from tests.helpers import as_tuples, assert_same_rows, make_df, group_by

POINTS_SCHEMA = "key string, at timestamp_ntz, value bigint"
# The series cross the Unix epoch to cover both negative and positive epoch offsets.
BASE_TIMESTAMP = datetime(1969, 12, 28)
parametrize_span = pytest.mark.parametrize("span", [None, DAY, 5 * HOUR], ids=str)


def generate_points(seed):
    """Generate a dense, a sparse and a single-point time series, each sorted by timestamp."""
    rng = random.Random(seed)
    timestamps = [
        BASE_TIMESTAMP + timedelta(hours=3 * step, microseconds=offset)
        for step in range(80)
        for offset in (0, 1)
    ]
    sizes = {"dense": 100, "sparse": 6, "single": 1}
    return [
        (key, ts, rng.randrange(3))
        for key, size in sizes.items()
        for ts in sorted(rng.sample(timestamps, size))
    ]


def group_points_by_key(points):
    return group_by(points, lambda point: point[0]).values()


@parametrize_span
def test_adds_run_numbers_and_adjacent_rows(spark, span):
    points, expected = generate_points(1), []
    for series in group_points_by_key(points):
        padded = [(None, None, None), *series, (None, None, None)]
        run_numbers = accumulate(
            previous[2] != point[2] for previous, point in pairwise(padded)
        )
        expected += [
            (*row, previous[1], following[1], run_no)
            for previous, row, following, run_no in zip(
                padded, series, padded[2:], run_numbers
            )
        ]
    is_same_run = F.col("previous.value") == F.col("value")
    runs_df = with_run_numbers(
        make_df(spark, points, POINTS_SCHEMA),
        ["key"],
        "at",
        ["value"],
        is_same_run,
        span,
    )
    assert_same_rows(
        runs_df.selectExpr(
            "key", "at", "value", "previous.at a", "following.at b", "run_no"
        ),
        expected,
    )


@parametrize_span
def test_running_totals(spark, span):
    points, expected = generate_points(2), []
    for series in group_points_by_key(points):
        totals = list(accumulate(value for _, _, value in series))
        expected += [
            (*point, total, totals[-1]) for point, total in zip(series, totals)
        ]
    bucket = None if span is None else time_bucket("at", span)
    totals_df = with_running_total(
        make_df(spark, points, POINTS_SCHEMA), ["key"], ["at"], "value", bucket
    )
    assert_same_rows(
        totals_df.select("key", "at", "value", "running_total", "grand_total"), expected
    )


@parametrize_span
@pytest.mark.parametrize("days", [1, 3])
def test_trailing_min(spark, span, days):
    rng = random.Random(3)
    points = [(key, ts, rng.randrange(1000)) for key, ts, _ in generate_points(3)]
    expected = []
    for key, ts, value in points:
        window_values = [
            v for k, t, v in points if k == key and ts - days * DAY <= t < ts
        ]
        expected.append(
            (key, ts, value, min(window_values, default=None), len(window_values))
        )
    assert_same_rows(
        with_trailing_min(
            make_df(spark, points, POINTS_SCHEMA), ["key"], "at", "value", days, span
        ),
        expected,
    )


@parametrize_span
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_and_breaks_ties_by_lowest_value(
    spark, span, forward
):
    left = [
        *generate_points(4),
        (None, BASE_TIMESTAMP, 0),
        ("dense", BASE_TIMESTAMP, 0),
        ("dense", BASE_TIMESTAMP, 0),
    ]
    right = [
        *generate_points(5)[::3],
        *generate_points(6)[::3],
        (None, BASE_TIMESTAMP, 0),
    ]
    expected = []
    for key, ts, value in left:
        candidates = [
            (t - ts if forward else ts - t, t, v)
            for k, t, v in right
            if key and k == key
        ]
        nearest = min(
            (
                candidate
                for candidate in candidates
                if timedelta(0) <= candidate[0] <= 12 * HOUR
            ),
            default=None,
        )
        expected.append(
            (key, ts, value, nearest and {"at": nearest[1], "value": nearest[2]})
        )
    input_dfs = make_df(spark, left, POINTS_SCHEMA), make_df(
        spark, right, POINTS_SCHEMA
    )
    assert_same_rows(
        as_of_join(*input_dfs, ["key"], "at", "at", 12 * HOUR, span, forward), expected
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize(
    ("count", "step", "span"),
    [
        (4, HOUR, None),
        (5, DAY, DAY),
        (40, timedelta(minutes=1), timedelta(minutes=3.9)),
    ],
)
def test_slice_span_depends_on_series_length_and_density(spark, count, step, span):
    points = [("long", BASE_TIMESTAMP + i * step, 0) for i in range(count)] + [
        ("short", BASE_TIMESTAMP, 0)
    ]
    assert (
        choose_slice_span(make_df(spark, points, POINTS_SCHEMA), ["key"], "at") == span
    )


def test_medians_are_exact(spark):
    rng = random.Random(7)
    groups = {
        size: [rng.choice([0, 1, 5, 5, 99, 10**12 - 1]) for _ in range(size)]
        for size in range(1, 12)
    }
    df = make_df(
        spark,
        [(key, value) for key in groups for value in [*groups[key], None]],
        "key int, value bigint",
    )
    expected = [
        (key, key, statistics.median_low(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_medians(histogram(df, ["key"], "value"), ["key"], "value"), expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2001, 2000),
        (3000, 3000),
    ]
    labels = as_tuples(
        connected_components(make_df(spark, edges, "node bigint, other bigint"))
    )
    components = [
        sorted(node for node, _ in members)
        for members in group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(components) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_tiled_join_matches_inner_join(spark):
    left = [(n % 3 % 2, n) for n in range(30)]
    right = [(n % 3, n) for n in range(9)]
    joined_df = tiled_join(
        make_df(spark, left, "key int, a int"),
        make_df(spark, right, "key int, b int"),
        ["key"],
        4,
    )
    assert_same_rows(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


def test_explode_range_spans_multiple_strides(spark):
    ranges_df = make_df(
        spark, [("a", 3, 12), ("b", 5, 5)], "key string, low bigint, high bigint"
    )
    assert_same_rows(
        explode_range(ranges_df, "low", "high", "n", 4),
        [*(("a", n) for n in range(3, 13)), ("b", 5)],
    )


def test_row_count_check_fails_on_missing_rows(spark):
    written_df = make_df(spark, [("a",), ("a",)], "key string")
    check_row_counts(
        written_df,
        make_df(spark, [("a", 2), ("b", 0)], "key string, row_count bigint"),
        ["key"],
    )
    with pytest.raises(RuntimeError, match="key='b'"):
        check_row_counts(
            written_df,
            make_df(spark, [("a", 2), ("b", 1)], "key string, row_count bigint"),
            ["key"],
        )
