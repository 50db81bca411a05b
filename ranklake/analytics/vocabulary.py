"""Brand and term statistics for product names. Rows are aggregated first to avoid tokenizing duplicate names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.clock import truncate_to_week
from ranklake.functions.text import brand, terms, words
from ranklake.history.views import deduplicate_rows
from ranklake.operators.ranking import top_n_per_group
from ranklake.workspace import materialize


def find_top_brands(history_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each list's top brands per week, with the Herfindahl index of all its brands as ``concentration``."""
    group_cols = ["dataset", "week_start"]
    brands_df = materialize(
        deduplicate_rows(history_df, "week_start", "name")
        .groupBy(*group_cols, "name")
        .count()
        .withColumn("brand", brand(words("name")))
        .where(F.isnotnull("brand"))
        .groupBy(*group_cols, "brand")
        .agg(F.sum("count").alias("row_count"))
    )
    totals_df = brands_df.groupBy(group_cols).agg(
        F.sum("row_count").alias("rows"), F.sum(F.pow("row_count", 2)).alias("squares")
    )
    top_brands_df = top_n_per_group(
        brands_df, group_cols, [F.desc("row_count"), "brand"], top_n
    )
    return top_brands_df.join(totals_df, group_cols).select(
        *top_brands_df.columns,
        (F.col("row_count") / F.col("rows")).alias("share"),
        (F.col("squares") / F.pow("rows", 2)).alias("concentration"),
    )


def find_trending_terms(
    history_df: DataFrame, top_n: int = 20, min_products: int = 5
) -> DataFrame:
    """Return each week's top terms by week-over-week growth in product count, with add-one smoothing."""
    weekly_names_df = materialize(
        history_df.select(
            truncate_to_week("captured_at").alias("week_start"), "name"
        ).distinct()
    )
    comparable_weeks_df = weekly_names_df.select(
        F.date_add("week_start", 7).alias("week_start")
    ).distinct()
    previous_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current_count = F.col("product_count")
    previous_count = F.col("previous_count")
    growth_df = (
        weekly_names_df.select("week_start", F.explode(terms("name")).alias("term"))
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("product_count"))
        .withColumn(
            "previous_count",
            F.zeroifnull(F.max(current_count).over(previous_week_window)),
        )
        .where((current_count >= min_products) & (current_count > previous_count))
        .withColumn("growth", (current_count + 1) / (previous_count + 1))
    )
    top_terms_df = top_n_per_group(
        growth_df,
        ["week_start"],
        [F.desc("growth"), current_count.desc(), "term"],
        top_n,
    )
    return top_terms_df.join(comparable_weeks_df, "week_start", "left_semi")
