"""Model training and inference jobs. Supervised jobs write their holdout metrics to ``report`` in ``out_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranklake.learning import names, outlook, themes
from ranklake.plans import CUTOFF
from ranklake.sources.tables import read_table
from ranklake.workspace import resolve_output_folder


def food_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a food classifier on annotator votes and use it instead of the keyword rule to label every product."""
    votes = read_table(spark, data_dir, "name_labels")
    listings = read_table(spark, data_dir, "listing_rows")
    return names.classify_food(
        votes,
        listings,
        cutoff,
        resolve_output_folder(spark, out_dir, "food-classifier"),
    )


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the category group from the product name, for new products and those seen only in the overall list."""
    listings = read_table(spark, data_dir, "listing_rows")
    groups = read_table(spark, data_dir, "category_groups")
    return names.classify_groups(
        listings,
        groups,
        cutoff,
        resolve_output_folder(spark, out_dir, "category-classifier"),
    )


def expected_price_of_entrants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Estimate each new product's price from its name, to identify underpriced and overpriced products."""
    output_dir = resolve_output_folder(spark, out_dir, "expected-prices")
    return names.estimate_prices(
        read_table(spark, data_dir, "listing_rows"), cutoff, output_dir
    )


def next_day_rank_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Forecast each listed product's rank at the end of the next day."""
    output_dir = resolve_output_folder(spark, out_dir, "rank-forecast")
    return outlook.forecast_ranks(
        read_table(spark, data_dir, "listing_rows"), cutoff, output_dir
    )


def dropout_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Score each listed product's risk of being absent from its list at the end of the next day."""
    output_dir = resolve_output_folder(spark, out_dir, "dropout-prediction")
    return outlook.predict_dropouts(
        read_table(spark, data_dir, "listing_rows"), cutoff, output_dir
    )


def product_theme_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discover themes and their keywords in product names, to suggest keyword sets and subgroups."""
    output_dir = resolve_output_folder(spark, out_dir, "themes")
    return themes.discover_themes(
        read_table(spark, data_dir, "listing_rows"), output_dir
    )
