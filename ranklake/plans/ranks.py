"""Analytics jobs for product rank movements within and across lists."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.analytics import lists, ranks
from ranklake.sources.tables import read_table


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product rank changes between consecutive captures of a list, including entries, re-entries and exits."""
    return ranks.compute_rank_movements(read_table(spark, data_dir, "listing_rows"))


def list_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure changes in list membership and rank order between captures to help tune crawl frequency."""
    return ranks.compute_rank_stability(read_table(spark, data_dir, "listing_rows"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains and drops per list and day."""
    return ranks.find_top_movers(read_table(spark, data_dir, "listing_rows"))


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's streaks in a list's top ten to distinguish sustained popularity from brief spikes."""
    return ranks.find_top_rank_streaks(read_table(spark, data_dir, "listing_rows"))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each list's captures into a weekly top 200 by points, with the previous week's positions."""
    return ranks.build_weekly_charts(read_table(spark, data_dir, "listing_rows"))


def entrant_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for the number of days new entrants remain on each list."""
    return ranks.compute_survival_curves(read_table(spark, data_dir, "listing_rows"))


def overall_list_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each product on the overall list with its category list, rank and price from the preceding 24 hours."""
    return lists.attribute_overall_observations(
        read_table(spark, data_dir, "listing_rows")
    )


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products shared by each pair of lists to identify cross-posting and largely redundant crawls."""
    return lists.compute_list_overlaps(read_table(spark, data_dir, "listing_rows"))


def cross_list_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's rank on the overall list using the products shared between lists."""
    return lists.estimate_overall_ranks(read_table(spark, data_dir, "listing_rows"))
