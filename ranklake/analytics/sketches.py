"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.text import terms
from ranklake.history.views import deduplicate_rows, has_name
from ranklake.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def product_sketches(history_df: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of products per list and day. At precision 14 the standard error is 0.8%."""
    return (
        history_df.where(has_name())
        .select("dataset", F.col("captured_at").cast("date").alias("day"), "name")
        .groupBy("dataset", "day")
        .agg(F.hll_sketch_agg("name", precision).alias("sketch"))
    )


def estimate_products_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``products`` per list over an inclusive date range from :func:`product_sketches`.

    The row with a null ``dataset`` covers all lists.
    """
    in_range_df = sketches_df.where(F.col("day").between(start_date, end_date))
    return in_range_df.rollup("dataset").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products")
    )


def estimate_daily_and_weekly_products(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct products per list from :func:`product_sketches`.

    Rows with a null ``dataset`` cover all lists.
    """
    overall_df = sketches_df.groupBy("day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches_df.unionByName(overall_df, allowMissingColumns=True)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("dataset", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_products"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_products"),
        )
        .dropna(subset=["day_products"])
    )


def weekly_price_quantiles(
    history_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the weekly :data:`QUANTILES` of sale amounts per list, to within ``rank_error``.

    Rows with a null ``dataset`` cover all lists.
    """
    estimates = F.percentile_approx(
        "sale_amount", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        deduplicate_rows(history_df, "week_start", "sale_amount")
        .dropna(subset=["sale_amount"])
        .groupingSets(
            [["dataset", "week_start"], ["week_start"]], "dataset", "week_start"
        )
        .agg(
            F.count("*").alias("price_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def find_frequent_terms(
    history_df: DataFrame, min_share: float = 0.003, error: float = 0.00025
) -> DataFrame:
    """Return every term with at least ``min_share`` of all term occurrences, and none below ``min_share - error``.

    Each task keeps a Misra-Gries summary of ``1 / error`` counters, so counts are underestimated by at
    most ``error`` of the total, and only those counters are shuffled regardless of vocabulary size.
    """
    max_counters = int(1 / error)

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            total += int(batch["rows"].sum())
            summary = (
                pd.concat([summary, batch.set_index("term")["rows"]])
                .groupby(level=0)
                .sum()
            )
            if len(summary) > max_counters:
                summary -= summary.nlargest(max_counters + 1).iloc[-1]
                summary = summary[summary > 0]
        # Emit the exact total alongside the counters, using a null term as a sentinel key.
        yield pd.DataFrame({"term": [*summary.index, None], "rows": [*summary, total]})

    name_counts_df = (
        deduplicate_rows(history_df.where(has_name()), "name")
        .groupBy("name")
        .agg(F.count("*").alias("rows"))
    )
    terms_df = name_counts_df.select(F.explode(terms("name")).alias("term"), "rows")
    summaries_df = terms_df.mapInPandas(summarize_partition, "term string, rows bigint")
    merged_df = materialize(
        summaries_df.groupBy("term").agg(F.sum("rows").alias("estimated_rows"))
    )
    total = merged_df.where(F.isnull("term")).select("estimated_rows").scalar()
    return merged_df.where(
        F.isnotnull("term") & (F.col("estimated_rows") >= (min_share - error) * total)
    )
