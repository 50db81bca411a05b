"""Price and discount analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.analytics import prices, sketches, tiers
from ranklake.sources.tables import read_table


def price_cut_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per list, whether product ranks improve after a price cut and worsen after a price increase."""
    return prices.compute_price_change_effects(
        read_table(spark, data_dir, "listing_rows")
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each product's irregular price observations into gap-filled daily OHLC bars."""
    return prices.compute_daily_ohlc(read_table(spark, data_dir, "listing_rows"))


def new_low_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices at least 5% below the product's minimum over the trailing week."""
    return prices.find_new_lows(read_table(spark, data_dir, "listing_rows"))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect discounts that increased only because the seller raised the original price."""
    return prices.find_inflated_discounts(read_table(spark, data_dir, "listing_rows"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely pricing errors, using thresholds of three times and one third of the product's median price."""
    return prices.find_price_outliers(read_table(spark, data_dir, "listing_rows"))


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and discounts per list, per category group and for the whole shop."""
    category_groups = read_table(spark, data_dir, "category_groups")
    return prices.category_rollup(
        read_table(spark, data_dir, "listing_rows"), category_groups
    )


def list_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per list to track inflation independently of product mix changes."""
    return prices.compute_chained_price_index(
        read_table(spark, data_dir, "listing_rows")
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse size and pack count from product names to compute prices per 100 g or 100 ml."""
    return prices.unit_prices(read_table(spark, data_dir, "listing_rows"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment products into budget, middle and premium tiers based on each list's price distribution."""
    return tiers.find_price_tiers(read_table(spark, data_dir, "listing_rows"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly price quantiles per list and for the whole shop without sorting the rows."""
    return sketches.weekly_price_quantiles(read_table(spark, data_dir, "listing_rows"))
