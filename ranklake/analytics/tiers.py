"""Cluster each list's prices into budget, mid-range and premium tiers using k-medians on price ratios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.listing import multiply_exact
from ranklake.history.views import LIST_PRODUCT_KEY, get_latest_prices
from ranklake.operators.medians import histogram, with_positions
from ranklake.workspace import materialize

TIERS = (1, 2, 3)


def find_price_tiers(history_df: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Return the ``centre``, product count and price range for each list and non-empty tier.

    All lists are fitted together on a price histogram that is sorted once. A tier is always a contiguous
    range of the sorted prices, so its median is the price halfway between its first and last position.
    """
    histogram_df = materialize(
        histogram(get_latest_prices(history_df, LIST_PRODUCT_KEY), ["dataset"], "price")
    )
    prices_df = materialize(with_positions(histogram_df, ["dataset"], "price"))

    nearest_tier = _nearest_tier()
    median_positions = F.array(*map(_median_position, TIERS))
    prices_at_targets = F.array(*map(_price_at_target, TIERS))
    # An empty tier has no median, so it keeps its previous centre.
    new_centres = F.zip_with(
        prices_at_targets, "old_centres", lambda new, old: F.coalesce(new, old)
    )

    initial_df = prices_df.withColumn(
        "targets", F.array(*map(_initial_position, TIERS))
    )
    centres_df = materialize(
        initial_df.groupBy("dataset").agg(prices_at_targets.alias("centres"))
    )
    for _ in range(max_iterations):
        targets_df = (
            prices_df.join(centres_df, "dataset")
            .withColumn("tier", nearest_tier)
            .groupBy("dataset", F.col("centres").alias("old_centres"))
            .agg(median_positions.alias("targets"))
        )
        updated_df = (
            prices_df.join(targets_df, "dataset")
            .groupBy("dataset", "old_centres")
            .agg(new_centres.alias("centres"))
        )
        centres_df = materialize(updated_df)
        if centres_df.where(F.col("centres") != F.col("old_centres")).isEmpty():
            break

    return (
        prices_df.join(centres_df, "dataset")
        .withColumn("tier", nearest_tier)
        .groupBy(
            "dataset", "tier", F.element_at("centres", F.col("tier")).alias("centre")
        )
        .agg(
            F.sum("frequency").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _initial_position(tier: int) -> Column:
    """Return the position of the tier's initial centre: the midpoint of its equal-frequency price bin."""
    return F.ceil((2 * tier - 1) * F.col("value_count") / (2 * len(TIERS)))


def _median_position(tier: int) -> Column:
    """Return an aggregate expression for the position of the tier's lower median."""
    is_member = F.col("tier") == tier
    first = F.min(F.when(is_member, F.col("first_position")))
    last = F.max(F.when(is_member, F.col("last_position")))
    return F.floor((first + last) / 2)


def _price_at_target(tier: int) -> Column:
    """Return an aggregate expression for the price at the tier's position in ``targets``."""
    contains_target = F.col("targets")[tier - 1].between(
        F.col("first_position"), F.col("last_position")
    )
    return F.max(F.when(contains_target, F.col("price")))


def _nearest_tier() -> Column:
    """Return the tier whose centre is nearest to the price by ratio. Ties go to the lowest tier."""

    def is_no_farther(tier: int, other_tier: int) -> Column:
        pair, other_pair = (
            (F.col("price"), F.col("centres")[index - 1])
            for index in (tier, other_tier)
        )
        return multiply_exact(
            F.greatest(*pair), F.least(*other_pair)
        ) <= multiply_exact(F.greatest(*other_pair), F.least(*pair))

    return (
        F.when(is_no_farther(1, 2) & is_no_farther(1, 3), 1)
        .when(is_no_farther(2, 3), 2)
        .otherwise(3)
    )
