"""Price series, price alerts and price summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.analytics.ranks import join_previous_day
from ranklake.crawl.taxonomy import map_datasets_to_groups
from ranklake.functions.clock import DAY
from ranklake.functions.listing import discount_rate, multiply_exact
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.functions.text import words
from ranklake.history.series import (
    ListSubset,
    apply_with_skew_split,
    select_product_rows,
)
from ranklake.history.views import (
    CAPTURE_KEY,
    LIST_PRODUCT_KEY,
    ROW_KEY,
    get_closing_captures,
    deduplicate_rows,
    has_name,
    get_latest_prices,
    priced_rows,
    sightings,
    with_derived_columns,
)
from ranklake.operators.distribution import broadcast_if_small, compute_once
from ranklake.operators.medians import histogram, compute_medians
from ranklake.operators.series import with_neighbours, with_trailing_min
from ranklake.workspace import materialize

# A size such as "1.5kg", and a pack count such as "x6" or "6개" (pieces, packs, boxes, sets).
_SIZE_PATTERN = r"\A([0-9]{1,6}(?:\.[0-9]{1,3})?)(g|kg|ml|l)\z"
_PACK_COUNT_PATTERN = r"\A(?:x[0-9]{1,3}|[0-9]{1,3}(?:개|팩|박스|세트))\z"


def compute_price_change_effects(
    rows: DataFrame, deep_cut_percent: int = 80
) -> DataFrame:
    """Aggregate rank changes between consecutive daily closes by list and type of price change."""
    previous_price = F.col("yesterday.sale_amount")
    current_price = F.col("sale_amount")
    price_move = (
        F.when(100 * current_price <= deep_cut_percent * previous_price, "deep_cut")
        .when(current_price < previous_price, "cut")
        .when(current_price == previous_price, "same")
        .otherwise("raised")
    )
    rank_gain = F.col("yesterday.rank_no") - F.col("rank_no")
    return (
        join_previous_day(rows, "rank_no", "sale_amount")
        .groupBy("dataset", price_move.alias("price_move"))
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(rank_gain).alias("mean_rank_gain"),
            F.avg((rank_gain > 0).cast("int")).alias("climbed_share"),
        )
    )


def compute_daily_ohlc(rows: DataFrame) -> DataFrame:
    """Compute each product's daily open, high, low and close across all lists, forward-filling gaps with the last close."""
    price_stats = (
        priced_rows(rows, "day")
        .groupBy("name", "day", "sale_amount")
        .agg(
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
            F.count("*").alias("rows"),
        )
    )
    daily_bars = price_stats.groupBy("name", "day").agg(
        F.min(F.struct("first_at", "sale_amount"))["sale_amount"].alias("open_price"),
        F.max("sale_amount").alias("high_price"),
        F.min("sale_amount").alias("low_price"),
        F.max(F.struct("last_at", "sale_amount"))["sale_amount"].alias("close_price"),
        F.sum("rows").alias("observations"),
    )
    gap_days = (
        F.datediff(F.lead("day").over(Window.partitionBy("name").orderBy("day")), "day")
        - 1
    )
    is_gap = F.col("offset") > 0
    price_cols = ("open_price", "high_price", "low_price")
    return (
        daily_bars.withColumn("idle_days", F.zeroifnull(gap_days))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            "name",
            F.date_add("day", "offset").alias("day"),
            *(
                F.when(is_gap, F.col("close_price"))
                .otherwise(F.col(column))
                .alias(column)
                for column in price_cols
            ),
            "close_price",
            F.when(is_gap, 0).otherwise(F.col("observations")).alias("observations"),
        )
    )


def find_new_lows(
    rows: DataFrame, days: int = 7, min_history: int = 3, max_percent: int = 95
) -> DataFrame:
    """Find observations priced at or below ``max_percent`` of the product's low on that list over the past ``days``."""

    def with_trailing_lows(subset: ListSubset) -> DataFrame:
        prices = subset.sightings(select_product_rows(rows, "sale_amount")).where(
            F.isnotnull("sale_amount")
        )
        if not subset.are_busy:
            prices = _filter_to_price_drop_range(prices, days, max_percent)
        return with_trailing_min(
            prices, LIST_PRODUCT_KEY, "captured_at", "sale_amount", days, subset.span
        )

    return (
        apply_with_skew_split(rows, with_trailing_lows)
        .withColumnsRenamed(
            {"trailing_low": "previous_low", "trailing_count": "history_count"}
        )
        .where(F.col("history_count") >= min_history)
        .where(100 * F.col("sale_amount") <= max_percent * F.col("previous_low"))
        .withColumn("drop_rate", discount_rate("previous_low", "sale_amount"))
    )


def _filter_to_price_drop_range(
    prices: DataFrame, days: int, max_percent: int
) -> DataFrame:
    """Filter each series to the range from ``days`` before its first price drop through its last drop.

    No new low is lost, because every new low is also a drop from the previous price.
    """
    series_window = Window.partitionBy(LIST_PRODUCT_KEY)
    captured_at = F.col("captured_at")
    is_drop = 100 * F.col("sale_amount") <= max_percent * F.lag("sale_amount").over(
        series_window.orderBy(captured_at)
    )
    in_range = captured_at.between(
        F.min("_drop_at").over(series_window) - F.lit(days * DAY),
        F.max("_drop_at").over(series_window),
    )
    flagged = prices.withColumn("_drop_at", F.when(is_drop, captured_at)).withColumn(
        "_is_near", in_range
    )
    return flagged.where("_is_near").select(prices.columns)


def find_inflated_discounts(rows: DataFrame, min_percent: int = 110) -> DataFrame:
    """Find observations whose discount grew without the sale price falling.

    The original price must have risen to at least ``min_percent`` of its previous value.
    """
    amount_cols = ["original_amount", "sale_amount"]

    def with_adjacent_prices(subset: ListSubset) -> DataFrame:
        valid_prices = subset.sightings(select_product_rows(rows, *amount_cols)).where(
            F.col("sale_amount") <= F.col("original_amount")
        )
        return with_neighbours(
            valid_prices, LIST_PRODUCT_KEY, "captured_at", amount_cols, subset.span
        )

    old_original, old_sale = (F.col(f"previous.{column}") for column in amount_cols)
    new_original, new_sale = map(F.col, amount_cols)
    return (
        apply_with_skew_split(rows, with_adjacent_prices)
        .where(
            (100 * new_original >= min_percent * old_original) & (new_sale >= old_sale)
        )
        .where(
            multiply_exact(new_sale, old_original)
            < multiply_exact(old_sale, new_original)
        )
        .select(
            *LIST_PRODUCT_KEY,
            "captured_at",
            F.col("previous.captured_at").alias("previous_at"),
            old_original.alias("old_original"),
            new_original.alias("new_original"),
            old_sale.alias("old_sale"),
            new_sale.alias("new_sale"),
            discount_rate(old_original, old_sale).alias("old_discount"),
            discount_rate(new_original, new_sale).alias("new_discount"),
        )
    )


def find_price_outliers(
    rows: DataFrame, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find rows whose sale amount is at least ``factor`` times higher or lower than the product's median."""
    frequencies = materialize(histogram(priced_rows(rows), ["name"], "sale_amount"))
    medians = compute_medians(frequencies, ["name"], "sale_amount").where(
        F.col("value_count") >= min_rows
    )
    price = F.col("sale_amount")
    median = F.col("lower_median")
    direction = F.when(price >= factor * median, "high").when(
        factor * price <= median, "low"
    )
    # Detect outliers on the histogram, so that only the few outlier prices are joined back to the rows.
    outliers = materialize(
        frequencies.join(medians, "name")
        .withColumns({"ratio": price / median, "direction": direction})
        .select(
            "name", "sale_amount", median.alias("median_amount"), "ratio", "direction"
        )
        .dropna(subset=["direction"])
    )
    return (
        with_derived_columns(rows)
        .join(outliers, ["name", "sale_amount"])
        .select(*ROW_KEY, *outliers.columns)
        .distinct()
    )


def category_rollup(
    rows: DataFrame, groups: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Roll up price and discount metrics at each ``level``: dataset, category group and grand total."""
    dataset_groups = broadcast_if_small(
        materialize(map_datasets_to_groups(rows, groups, shop))
    )

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        group = F.coalesce("group_name", F.lit("(none)"))
        null_string = F.lit(None).cast("string")
        levels = {
            "dataset": (group, F.col("dataset")),
            "group": (group, null_string),
            "total": (null_string, null_string),
        }
        scopes = (
            F.struct(
                F.lit(level).alias("level"),
                group_name.alias("group_name"),
                dataset.alias("dataset"),
            )
            for level, (group_name, dataset) in levels.items()
        )
        return df.join(dataset_groups, "dataset", "left").withColumn(
            "scope", F.explode(F.array(*scopes))
        )

    price = F.col("sale_amount")
    discount = F.when(
        F.col("original_amount") > price, discount_rate("original_amount", price)
    )
    price_stats = (
        deduplicate_rows(rows, "original_amount", "sale_amount")
        .where(price.isNotNull())
        .groupBy("dataset", price)
        .agg(
            F.count("*").alias("frequency"),
            F.sum(discount).alias("discounts"),
            F.count(discount).alias("discounted"),
        )
    )
    frequencies = materialize(
        explode_rollup_levels(price_stats)
        .groupBy("scope", price)
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("frequency", "discounts", "discounted")
            )
        )
    )
    metrics = frequencies.groupBy("scope").agg(
        F.sum("frequency").alias("row_count"),
        F.min(price).alias("min_price"),
        (F.sum(price.cast("double") * F.col("frequency")) / F.sum("frequency")).alias(
            "mean_price"
        ),
        F.max(price).alias("max_price"),
        F.try_divide(F.sum("discounts"), F.sum("discounted")).alias("mean_discount"),
    )
    list_products = (
        with_derived_columns(rows)
        .where(has_name() & price.isNotNull())
        .select(LIST_PRODUCT_KEY)
        .distinct()
    )
    product_counts = (
        explode_rollup_levels(list_products)
        .groupBy("scope")
        .agg(F.count_distinct("name").alias("product_count"))
    )
    return (
        metrics.join(compute_medians(frequencies, ["scope"], "sale_amount"), "scope")
        .join(product_counts, "scope", "left")
        .select(
            "scope.*",
            "row_count",
            F.zeroifnull("product_count").alias("product_count"),
            "min_price",
            F.col("median").alias("median_price"),
            "mean_price",
            "max_price",
            "mean_discount",
        )
    )


def compute_chained_price_index(rows: DataFrame, max_factor: int = 3) -> DataFrame:
    """Compute each list's daily chained Jevons index (base 100) over products priced at two consecutive closes.

    Price changes by a factor of more than ``max_factor`` are treated as data errors and excluded.
    """
    day_window = Window.partitionBy("dataset").orderBy("day")
    closing_captures = get_closing_captures(rows).withColumn(
        "previous_at", F.lag("captured_at").over(day_window)
    )
    closing_prices = sightings(
        rows.join(closing_captures, CAPTURE_KEY), "sale_amount", "previous_at"
    ).dropna(subset=["sale_amount"])
    series_window = Window.partitionBy(LIST_PRODUCT_KEY).orderBy("captured_at")
    previous_close = F.lag(F.struct("captured_at", "sale_amount")).over(series_window)
    previous_price = F.col("before.sale_amount")
    current_price = F.col("sale_amount")
    daily_factors = (
        closing_prices.withColumn("before", previous_close)
        .where(F.col("before.captured_at") == F.col("previous_at"))
        .where(
            (current_price <= max_factor * previous_price)
            & (previous_price <= max_factor * current_price)
        )
        .groupBy(CAPTURE_KEY)
        .agg(
            F.count("*").alias("matched_count"),
            F.avg(F.log(current_price / previous_price)).alias("log_factor"),
        )
    )
    return (
        closing_captures.join(daily_factors, CAPTURE_KEY, "left")
        .fillna(0)
        .select(
            "dataset",
            "day",
            "matched_count",
            F.exp("log_factor").alias("daily_factor"),
            (100 * F.exp(F.sum("log_factor").over(day_window))).alias("price_index"),
        )
    )


def unit_prices(rows: DataFrame) -> DataFrame:
    """Compute the latest price per 100 g or 100 ml for each product whose name includes a size."""

    def find_first_match(tokens: Column, pattern: str) -> Column:
        return F.get(F.filter(tokens, lambda token: token.rlike(pattern)), 0)

    parsed = compute_once(
        get_latest_prices(rows).withColumn("words", words("name")),
        size=find_first_match(
            F.transform("words", lambda word: F.replace(word, F.lit(","))),
            _SIZE_PATTERN,
        ),
        pack=find_first_match(F.col("words"), _PACK_COUNT_PATTERN),
    )
    unit = F.regexp_extract("size", _SIZE_PATTERN, 2)
    pack_count = F.coalesce(F.regexp_extract("pack", "[0-9]+", 0).cast("int"), F.lit(1))
    size = F.regexp_extract("size", _SIZE_PATTERN, 1).cast("decimal(9,3)") * F.when(
        unit.isin("kg", "l"), 1000
    ).otherwise(1)
    return (
        parsed.select(
            "name",
            F.when(unit.endswith("g"), "g").otherwise("ml").alias("unit"),
            pack_count.alias("pack_count"),
            (size * pack_count).cast("double").alias("total_quantity"),
            F.col("price").alias("latest_price"),
        )
        .where(F.col("total_quantity") > 0)
        .withColumn(
            "price_per_100", 100 * F.col("latest_price") / F.col("total_quantity")
        )
    )
