"""Keyword-based labelling: tag products, evaluate keywords against human votes, and propose new keywords."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.text import FOOD_KEYWORDS, contains_any, terms
from ranklake.history.seen import BLOCK_KEY, count_distinct_rows, with_bitmap_position
from ranklake.history.views import has_name, with_derived_columns
from ranklake.operators.distribution import broadcast_if_small
from ranklake.workspace import materialize

OVERALL_RULE_LABEL = "(any)"

_PROPOSAL_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "term": pa.string(),
        "gained_names": pa.int64(),
        "still_missed": pa.int64(),
    }
)


def majority_vote_labels(votes: DataFrame) -> DataFrame:
    """Return each product's majority-vote label as ``verdict``: 1 for food, 0 for non-food. Ties are dropped."""
    return (
        votes.where(has_name() & F.col("is_food").isin(0, 1))
        .groupBy("name")
        .agg(F.sum(2 * F.col("is_food") - 1).alias("lead"))
        .where(F.col("lead") != 0)
        .select("name", (F.col("lead") > 0).cast("int").alias("verdict"))
    )


def tag_with_keyword_sets(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the keywords that are exact substrings of the name, per distinct name and ``keyword_set``.

    The join key is the keyword's first character, so a name is only compared with keywords that start
    with one of its characters.
    """
    valid_keywords = keywords.where(
        F.isnotnull("keyword_set") & (F.col("keyword") != "")
    ).distinct()
    return (
        rows.select("name")
        .distinct()
        .withColumn("initial", F.explode(F.array_distinct(F.split("name", ""))))
        .join(
            broadcast_if_small(
                valid_keywords.withColumn("initial", F.substring("keyword", 1, 1))
            ),
            "initial",
        )
        .where(F.contains("name", "keyword"))
        .groupBy("name", "keyword_set")
        .agg(F.sort_array(F.collect_list("keyword")).alias("matched_keywords"))
        .withColumn("match_count", F.size("matched_keywords"))
    )


def compute_food_shares(
    rows: DataFrame, keywords: Sequence[str] = FOOD_KEYWORDS
) -> DataFrame:
    """Compute the share of rows that match a food keyword per list and day, overall and within the top ten."""
    is_food = F.col("is_food")
    in_top_ten = F.col("rank_no") <= 10
    block_counts = (
        with_bitmap_position(with_derived_columns(rows))
        .withColumn("is_food", contains_any("name", keywords))
        .groupBy(*BLOCK_KEY, "day")
        .agg(
            count_distinct_rows().alias("rows"),
            count_distinct_rows(is_food).alias("food"),
            count_distinct_rows(in_top_ten).alias("top_rows"),
            count_distinct_rows(in_top_ten & is_food).alias("top_food"),
        )
    )
    return block_counts.groupBy("dataset", "day").agg(
        F.sum("rows").alias("row_count"),
        F.sum("food").alias("food_rows"),
        (F.sum("food") / F.sum("rows")).alias("food_share"),
        F.try_divide(F.sum("top_food"), F.sum("top_rows")).alias("top_ten_food_share"),
    )


def evaluate_keyword_rule(
    votes: DataFrame, keywords: Sequence[str] = FOOD_KEYWORDS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each keyword and of the overall rule in one pass."""
    rules = {keyword: F.col("name").contains(keyword) for keyword in keywords}
    rules[OVERALL_RULE_LABEL] = contains_any("name", keywords)
    is_food = F.col("verdict") == 1
    rule_counts = (
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(is_match & is_food).alias("true_positives"),
            F.count_if(is_match & ~is_food).alias("false_positives"),
        )
        for keyword, is_match in rules.items()
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return (
        majority_vote_labels(votes)
        .agg(
            F.count_if(is_food).alias("food"),
            F.count_if(~is_food).alias("other"),
            F.array(*rule_counts).alias("rules"),
        )
        .select("food", "other", F.inline("rules"))
        .select(
            "keyword",
            true_positives,
            false_positives,
            (F.col("food") - true_positives).alias("false_negatives"),
            (F.col("other") - false_positives).alias("true_negatives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, "food").alias("recall_rate"),
        )
    )


def propose_keywords(
    votes: DataFrame,
    keywords: Sequence[str] = FOOD_KEYWORDS,
    max_picks: int = 15,
    min_names: int = 3,
    min_food_percent: int = 90,
) -> DataFrame:
    """Propose new keywords by greedy set cover over the false negatives of the current keywords.

    A term is a candidate if it occurs in at least ``min_names`` labelled names, of which at least
    ``min_food_percent`` percent are food.
    """
    is_false_negative = (F.col("verdict") == 1) & ~contains_any("name", keywords)
    labelled = materialize(
        majority_vote_labels(votes).withColumns(
            {"is_missed": is_false_negative, "terms": terms("name")}
        )
    )
    term_occurrences = labelled.withColumn("term", F.explode("terms"))
    candidate_terms = materialize(
        term_occurrences.groupBy("term")
        .agg(F.count("*").alias("names"), F.sum("verdict").alias("food"))
        .where(
            (F.col("names") >= min_names)
            & (100 * F.col("food") >= min_food_percent * F.col("names"))
        )
    )
    # False negatives with the same candidate terms are equivalent, so each iteration scans only the distinct term sets.
    uncovered = materialize(
        term_occurrences.where("is_missed")
        .join(candidate_terms, "term", "left_semi")
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .groupBy("terms")
        .agg(F.count("*").alias("names"))
    )

    proposals = []
    missed_count = labelled.where("is_missed").count()
    for pick_no in range(1, max_picks + 1):
        gains = (
            uncovered.withColumn("term", F.explode("terms"))
            .groupBy("term")
            .agg(F.sum("names").alias("gain"))
        )
        best = gains.orderBy(F.desc("gain"), "term").first()
        if best is None:
            break
        missed_count -= best.gain
        proposals.append(
            {
                "pick_no": pick_no,
                "term": best.term,
                "gained_names": best.gain,
                "still_missed": missed_count,
            }
        )
        uncovered = uncovered.where(~F.array_contains("terms", best.term))
    return votes.sparkSession.createDataFrame(
        pa.Table.from_pylist(proposals, _PROPOSAL_SCHEMA)
    )
