"""Test the ML jobs for quality on held-out data and for temporal data leakage."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.learning import names, outlook
from ranklake.learning.bayes import classify_naive_bayes
from ranklake.learning.themes import discover_themes
from ranklake.sinks.tables import write_and_count
from ranklake.sources.tables import read_table
from tests.brute_force import products
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    make_df,
    group_by,
    read_parquet_rows,
)


def get_closing_ranks(tables):
    """Return each product's rank (or None) in the last capture of the day, keyed by (dataset, day)."""
    closing_ranks = {}
    for key, rows in group_by(
        products.rows(tables), lambda row: (row.dataset, row.captured_at.date())
    ).items():
        last_captured_at = max(row.captured_at for row in rows)
        descending_rows = sorted(rows, key=lambda row: -row.row_index)
        closing_ranks[key] = {
            row.name: row.rank_no
            for row in descending_rows
            if row.captured_at == last_captured_at and row.name
        }
    return closing_ranks


def test_food_classifier_is_accurate_on_held_out_names(spark, sample, tmp_path):
    predictions = as_tuples(sample.run(spark, "food_classifier", out_dir=str(tmp_path)))
    votes = sample.rows("name_labels")
    assert Counter(row[0] for row in predictions) == Counter(
        {row.name for row in votes + products.rows(sample) if row.name}
    )
    assert all(
        0 <= probability <= 1 and label == (probability >= 0.5)
        for _, probability, label in predictions
    )

    train_names = {vote.name for vote in votes if vote.labelled_at < sample.cutoff}
    test_labels = {
        name: label
        for name, label in products.get_majority_labels(sample).items()
        if name not in train_names
    }
    accuracy = fmean(
        label == test_labels[name]
        for name, _, label in predictions
        if name in test_labels
    )
    assert accuracy >= 0.9
    assert read_parquet_rows(tmp_path / "report", "test_names", "accuracy") == [
        (len(test_labels), pytest.approx(accuracy))
    ]


def test_category_classifier_is_accurate_on_held_out_names(spark, sample, tmp_path):
    predictions = as_tuples(
        sample.run(spark, "category_classifier", out_dir=str(tmp_path))
    )
    groups_longest_first = sorted(
        (group.group_name for group in sample.rows("category_groups")),
        key=len,
        reverse=True,
    )
    group_by_dataset = {
        dataset: next(
            (
                group
                for group in groups_longest_first
                if f"{dataset}_".startswith(f"shop_{group}_")
            ),
            None,
        )
        for dataset in {row.dataset for row in products.rows(sample)}
    }
    names_to_predict, test_labels = set(), {}
    for name, rows in group_by(
        (row for row in products.rows(sample) if row.name), lambda row: row.name
    ).items():
        train_rows = [row for row in rows if row.captured_at < sample.cutoff]
        if len({group_by_dataset[row.dataset] for row in train_rows} - {None}) != 1:
            names_to_predict.add(name)
        if (
            not train_rows
            and len(
                observed_groups := {group_by_dataset[row.dataset] for row in rows}
                - {None}
            )
            == 1
        ):
            test_labels[name] = observed_groups.pop()

    assert Counter(row[0] for row in predictions) == Counter(names_to_predict)
    accuracy = fmean(
        group == test_labels[name]
        for name, group, _ in predictions
        if name in test_labels
    )
    assert accuracy >= 0.8
    assert read_parquet_rows(tmp_path / "report", "test_names", "accuracy") == [
        (len(test_labels), pytest.approx(accuracy))
    ]


def test_price_predictions_beat_median_baseline(spark, sample, tmp_path):
    predictions = as_tuples(
        sample.run(spark, "expected_price_of_entrants", out_dir=str(tmp_path))
    )
    train_prices, entrant_prices = [], []
    priced_rows = (row for row in products.rows(sample) if row.name and row.price)
    for name, rows in group_by(priced_rows, lambda row: row.name).items():
        if prices_before_cutoff := [
            row.price for row in rows if row.captured_at < sample.cutoff
        ]:
            train_prices.append(median_low(prices_before_cutoff))
        else:
            entrant_prices.append((name, median_low(row.price for row in rows)))

    assert sorted(row[:2] for row in predictions) == sorted(entrant_prices)
    median_price = median_low(train_prices)
    model_error = median_low(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    baseline_error = median_low(
        abs(math.log(median_price / actual)) for _, actual in entrant_prices
    )
    assert model_error <= 0.7 * baseline_error
    [reported_errors] = read_parquet_rows(
        tmp_path / "report", "median_error", "baseline_median_error"
    )
    assert reported_errors == pytest.approx((model_error, baseline_error), abs=1e-6)


def test_rank_forecast_beats_persistence_baseline(spark, sample, tmp_path):
    predictions = as_tuples(
        sample.run(spark, "next_day_rank_forecast", out_dir=str(tmp_path))
    )
    closing_ranks = get_closing_ranks(sample)
    test_rows = [
        (*key, *name_and_rank)
        for key in closing_ranks
        if key[1] >= sample.cutoff.date()
        for name_and_rank in closing_ranks[key].items()
    ]
    assert sorted(row[:4] for row in predictions) == sorted(
        row for row in test_rows if row[3]
    )
    assert all(1 <= row[4] < math.inf for row in predictions)

    squared_errors = [
        ((predicted - actual) ** 2, (current - actual) ** 2)
        for dataset, day, name, current, predicted in predictions
        if (actual := closing_ranks.get((dataset, day + timedelta(1)), {}).get(name))
    ]
    model_rmse, baseline_rmse = (
        math.sqrt(fmean(squares)) for squares in zip(*squared_errors)
    )
    assert model_rmse < baseline_rmse
    assert read_parquet_rows(tmp_path / "report", "error", "baseline_error") == [
        pytest.approx((model_rmse, baseline_rmse))
    ]


def test_dropout_prediction_meets_auc_threshold(spark, sample, tmp_path):
    predictions = as_tuples(
        sample.run(spark, "dropout_prediction", out_dir=str(tmp_path))
    )
    closing_ranks = get_closing_ranks(sample)
    expected_keys = [
        (*key, name)
        for key in closing_ranks
        if key[1] >= sample.cutoff.date()
        for name in closing_ranks[key]
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected_keys)

    retained_scores, dropout_scores = [], []
    for dataset, day, name, _, score in sorted(predictions, key=lambda row: row[-1]):
        if (
            next_day_ranks := closing_ranks.get((dataset, day + timedelta(1)))
        ) is not None:
            (retained_scores if name in next_day_ranks else dropout_scores).append(
                score
            )
    auc = (
        fmean(
            bisect_left(retained_scores, score) + bisect_right(retained_scores, score)
            for score in dropout_scores
        )
        / 2
        / len(retained_scores)
    )
    assert auc >= 0.7
    assert read_parquet_rows(tmp_path / "report", "area_under_curve") == [
        (pytest.approx(auc, abs=0.005),)
    ]


def test_dropout_prediction_runs_after_observation_in_same_session(
    spark, awkward, tmp_path
):
    assert write_and_count(spark.range(3), str(tmp_path)) == 3
    scores = [
        score for *_, score in as_tuples(awkward.run(spark, "dropout_prediction"))
    ]
    assert len(set(scores)) > 1 and all(0 <= score <= 1 for score in scores)


def test_votes_after_cutoff_do_not_leak_into_food_predictions(spark, awkward, tmp_path):
    votes_df = read_table(spark, awkward.folder, "name_labels")
    listings_df = read_table(spark, awkward.folder, "listing_rows")
    is_held_out = F.col("labelled_at") >= timestamp_ntz_literal(awkward.cutoff)
    flipped_df = votes_df.withColumn(
        "is_food", F.when(is_held_out, 1 - F.col("is_food")).otherwise(F.col("is_food"))
    )
    original_result_df, flipped_result_df = (
        names.classify_food(labels_df, listings_df, awkward.cutoff, str(tmp_path))
        for labels_df in (votes_df, flipped_df)
    )
    assert_same_rows(original_result_df, as_tuples(flipped_result_df))


@pytest.mark.parametrize("job", [outlook.forecast_ranks, outlook.predict_dropouts])
def test_future_captures_do_not_leak_into_forecasts(spark, awkward, tmp_path, job):
    listings_df = read_table(spark, awkward.folder, "listing_rows")
    next_day = awkward.cutoff + timedelta(1)
    point_in_time_rows = as_tuples(
        job(
            listings_df.where(F.col("captured_at") < timestamp_ntz_literal(next_day)),
            awkward.cutoff,
            str(tmp_path),
        )
    )
    full_history_result_df = job(listings_df, awkward.cutoff, str(tmp_path)).where(
        F.col("day") < next_day.date()
    )
    assert point_in_time_rows
    assert_same_rows(full_history_result_df, point_in_time_rows)


@pytest.mark.parametrize("job", ["category_classifier", "expected_price_of_entrants"])
def test_empty_training_set_yields_no_predictions(spark, awkward, job):
    assert awkward.run(spark, job, cutoff=datetime(2000, 1, 1)).isEmpty()


def test_predicts_group_from_single_training_example(spark, tmp_path):
    listings = [
        ("shop_g", datetime(2025, 1, 1), "a"),
        ("shop_all", datetime(2025, 1, 9), " "),
    ]
    listings_df = make_df(
        spark,
        [
            (dataset, timestamp, 0, None, name, None, None, timestamp)
            for dataset, timestamp, name in listings
        ],
        "listing_rows",
    )
    groups_df = make_df(spark, [("g", 1, None, None)], "category_groups")
    assert_same_rows(
        names.classify_groups(
            listings_df, groups_df, datetime(2025, 1, 6), str(tmp_path)
        ),
        [(" ", "g", 1.0)],
    )


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        ("food_classifier", "food_probability BETWEEN 0 AND 1"),
        (
            "category_classifier",
            "confidence BETWEEN 0 AND 1 AND predicted_group IS NOT NULL",
        ),
        (
            "expected_price_of_entrants",
            "expected_price > 0 AND expected_price < double('inf')",
        ),
        (
            "next_day_rank_forecast",
            "predicted_rank >= 1 AND predicted_rank < double('inf')",
        ),
        ("dropout_prediction", "dropout_probability BETWEEN 0 AND 1"),
        (
            "product_theme_discovery",
            "coverage BETWEEN 0 AND 1 AND nearest_list_share BETWEEN 0 AND 1",
        ),
        ("selector_repair", "value != ''"),
    ],
)
def test_model_outputs_are_in_valid_range(spark, tables, job, answer):
    assert tables.run(spark, job).where(f"({answer}) IS NOT TRUE").isEmpty()


def test_themes_separate_synthetic_vocabularies_with_shared_brands_and_adjectives(
    spark, tmp_path
):
    rng = random.Random(1)
    vocabularies = [
        words.split()
        for words in (
            "사과 배 감 귤 포도",
            "연필 공책 자 풀 가위",
            "냄비 국자 도마 접시 컵",
        )
    ]
    vocabulary_id_by_name = {
        " ".join(
            [
                rng.choice(["한빛", "Acme"]),
                rng.choice(["고급", "알뜰"]),
                *rng.sample(vocabulary, 3),
                f"{size}g",
            ]
        ): vocabulary_id
        for vocabulary_id, vocabulary in enumerate(vocabularies)
        for size in range(100)
    }
    indexed_names = enumerate([*vocabulary_id_by_name, None, "", "[특가] 3kg"])
    rows = [
        ("shop_mixed", datetime(2025, 1, 1), index, None, name, None, None, None)
        for index, name in indexed_names
    ]

    themes_df = discover_themes(
        make_df(spark, rows, "listing_rows"),
        str(tmp_path),
        themes=3,
        keywords=5,
        iterations=8,
    )

    keyword_groups = group_by(themes_df.collect(), lambda row: row.theme).values()
    assert sorted(
        sorted(row.keyword for row in theme_rows) for theme_rows in keyword_groups
    ) == sorted(map(sorted, vocabularies))
    assert (
        len(
            {
                (vocabulary_id_by_name[name], theme)
                for name, theme in read_parquet_rows(
                    tmp_path / "assignments", "name", "theme"
                )
            }
        )
        == 3
    )


def test_naive_bayes_uses_terms_seen_only_once(spark):
    train_df = make_df(
        spark,
        [(["rice"], "a"), (["rice"], "a"), (["rice", "rare"], "b")],
        "terms array<string>, label string",
    )
    test_df = make_df(
        spark, [(1, ["rare", "unseen"]), (2, [])], "id int, terms array<string>"
    )
    score_a, score_b = 2 * 0.05 / 2.1, 1.05 / 2.1
    assert_same_rows(
        classify_naive_bayes(train_df, test_df),
        [(1, "b", score_b / (score_a + score_b)), (2, "a", 2 / 3)],
    )
