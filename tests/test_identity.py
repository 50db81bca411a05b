"""Test name matching on hard inputs: a small vocabulary and names above and below the subset-matching length limit."""

import random
from datetime import datetime

import pytest

from ranklake.analytics.identity import cluster_names
from ranklake.analytics.renames import find_renames
from tests import awkward_tables
from tests.brute_force import products
from tests.helpers import InputTables, as_tuples, assert_same_rows

TWELVE_WORDS = "a b c d e f g h i j k l"


@pytest.fixture(scope="module")
def edited(spark, tmp_path_factory):
    """Generate five captures of one dataset, randomly adding and removing words in product names between captures."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(70)]
    names, rows = [rng.sample(vocabulary, rng.randint(7, 20)) for _ in range(150)], []
    for day in range(1, 6):
        captured_at = datetime(2025, 1, day)
        for index, words in enumerate(names):
            rows.append(
                (
                    "list",
                    captured_at,
                    index,
                    "1",
                    " ".join(words),
                    None,
                    str(rng.randint(1, 50)),
                    captured_at,
                )
            )
        names = [
            words[rng.randrange(3) :] + rng.sample(vocabulary, rng.randrange(3))
            for words in names
        ]
    input_dir = tmp_path_factory.mktemp("edited")
    awkward_tables.write(input_dir, {"listing_rows": rows})
    return InputTables(str(input_dir), cutoff=None)


def test_renames_match_brute_force(spark, edited):
    assert_same_rows(
        edited.run(spark, "rename_detection"), products.rename_detection(edited)
    )


def test_clusters_match_brute_force(spark, edited):
    assert_same_rows(
        edited.run(spark, "product_identity_clusters"),
        products.product_identity_clusters(edited),
    )


def make_templated_listings(spark, template):
    """Build 20,000 listings split evenly across two captures, replacing each # in the name template with the row ID."""
    return spark.range(20_000).selectExpr(
        "'list' AS dataset",
        "timestamp_ntz'2025-01-01' + id % 2 * INTERVAL 1 DAY AS captured_at",
        "int(id) AS row_index",
        "'1' AS rank",
        f"replace('{template}', '#', string(id)) AS name",
        "'900' AS original_price",
        "'900' AS sale_price",
    )


@pytest.mark.parametrize(
    ("template", "clusters"),
    [
        ("a b c d e f g h i #", 1),
        (f"{TWELVE_WORDS} #", 1),
        (f"{TWELVE_WORDS} # x#", 20_000),
    ],
)
def test_clustering_scales_to_many_similar_names(spark, template, clusters):
    assert (
        cluster_names(make_templated_listings(spark, template))
        .select("product_name")
        .distinct()
        .count()
        == clusters
    )


@pytest.mark.parametrize("common", ["a b c d e f", TWELVE_WORDS])
def test_mutual_best_match_breaks_ties_by_lowest_name(spark, common):
    renames_df = find_renames(make_templated_listings(spark, f"{common} #"))
    assert_same_rows(
        renames_df.select("old_name", "new_name"), [(f"{common} 0", f"{common} 1")]
    )


def check_alternatives(spark, tables):
    prices = products.get_latest_prices(products.rows(tables))
    best_scores = {}
    for name, candidates in products.find_similar_names(prices, 0.5).items():
        if scores := [
            products.similarity(name, other)
            for other in candidates
            if prices[other] < prices[name]
        ]:
            best_scores[name] = max(scores)

    alternatives = as_tuples(tables.run(spark, "cheaper_alternatives"))
    assert len({name for name, *_ in alternatives}) == len(alternatives)
    for name, price, alternative_name, alternative_price, similarity in alternatives:
        assert prices[name] == price > alternative_price == prices[alternative_name]
        assert similarity == products.similarity(name, alternative_name) >= 0.5
    assert sum(
        row[-1] >= best_scores[row[0]] - 0.1 for row in alternatives
    ) >= 0.95 * len(best_scores)


def test_cheaper_alternatives_are_valid_and_near_optimal(spark, tables):
    check_alternatives(spark, tables)


def test_finds_cheaper_alternatives_for_long_names(spark, edited):
    check_alternatives(spark, edited)
