"""Detect product renames, as distinct from one product leaving a list and another entering it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.analytics.ranks import compute_capture_transitions
from ranklake.functions.text import terms
from ranklake.history.views import CAPTURE_KEY, build_capture_timeline
from ranklake.operators.distribution import compute_once, shuffled
from ranklake.operators.ranking import top_n_per_group
from ranklake.operators.similarity import (
    materialize_sets,
    find_long_candidate_pairs,
    select_long_set_candidates,
    similarity_from_overlap,
    prefix_filter_keys,
    subset_keys,
    verify_pairs,
)
from ranklake.workspace import materialize


def find_renames(history_df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pair names removed from and added to a list in the same capture when they are mutual best matches."""
    changed_df = compute_capture_transitions(
        history_df, build_capture_timeline(history_df)
    ).where(F.col("presence") != "kept")
    tokenized_df = changed_df.select(
        *CAPTURE_KEY,
        F.isnull("before").alias("is_new"),
        "name",
        terms("name").alias("terms"),
    )
    sets_df = _prune_with_bloom_filter(materialize_sets(tokenized_df), threshold)

    matches_df = _match_short_names(sets_df, threshold)
    long_sets_df = select_long_set_candidates(sets_df, threshold)
    if long_sets_df is not None:
        matches_df = matches_df.unionByName(
            _match_long_names(_deduplicate_equivalent_names(long_sets_df), threshold)
        )

    is_new = F.col("is_new")
    name = F.col("name")
    partner = F.col("partner")
    old_name = F.when(is_new, partner).otherwise(name)
    new_name = F.when(is_new, name).otherwise(partner)
    return (
        top_n_per_group(
            matches_df, [*CAPTURE_KEY, "name"], [F.desc("similarity"), "partner"], 1
        )
        .groupBy(
            *CAPTURE_KEY,
            old_name.alias("old_name"),
            new_name.alias("new_name"),
            "similarity",
        )
        .agg((F.count("*") == 2).alias("is_mutual"))
        .where("is_mutual")
        .drop("is_mutual")
    )


def _prune_with_bloom_filter(
    sets_df: DataFrame, threshold: float, num_words: int = 32
) -> DataFrame:
    """Drop terms definitely absent from the other side, then drop names with too few terms left to match.

    The terms on each side of a capture (removed or added names) are hashed into a Bloom filter of
    ``num_words`` 64-bit words, which stays small regardless of the capture's size.
    """

    def word_index(term: Column) -> Column:
        return F.pmod(F.shiftright(F.hash(term), 6), F.lit(num_words))

    def bit_mask(term: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(term), F.lit(64))
        )

    def might_contain(term: Column) -> Column:
        return F.get("other_side", word_index(term)).bitwiseAND(bit_mask(term)) != 0

    bloom_filter = F.array(
        *(F.expr(f"bit_or(IF(word = {word}, bit, 0))") for word in range(num_words))
    )
    bloom_filters_df = (
        sets_df.withColumn("term", F.explode("terms"))
        .withColumns(
            {"word": word_index(F.col("term")), "bit": bit_mask(F.col("term"))}
        )
        .groupBy(*CAPTURE_KEY, (~F.col("is_new")).alias("is_new"))
        .agg(bloom_filter.alias("other_side"))
    )
    return materialize(
        sets_df.join(materialize(bloom_filters_df), [*CAPTURE_KEY, "is_new"])
        .transform(compute_once, terms=F.filter("terms", might_contain))
        .where(F.size("terms") / F.col("size") >= threshold)
        .drop("other_side")
    )


def _match_short_names(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return candidate matches from the other side for each short name, including its best short-name match."""
    keyed_df = subset_keys(sets_df.drop("id"), threshold)
    candidates_df = keyed_df.groupBy(
        *CAPTURE_KEY,
        (~F.col("is_new")).alias("is_new"),
        "subset",
        F.col("size").alias("other_size"),
    ).agg(F.min("name").alias("partner"))
    return (
        keyed_df.join(shuffled(candidates_df), [*CAPTURE_KEY, "is_new", "subset"])
        .withColumn(
            "similarity",
            similarity_from_overlap(
                F.col("shared"), F.col("size"), F.col("other_size")
            ),
        )
        .where(F.col("similarity") >= threshold)
        .select(*CAPTURE_KEY, "is_new", "name", "partner", "similarity")
    )


def _deduplicate_equivalent_names(sets_df: DataFrame) -> DataFrame:
    """Deduplicate same-size names on one side that differ only in terms absent from the other side.

    They are equally similar to every name on that side, so only the first in sort order can be a best match.
    """
    exploded_df = sets_df.withColumn("term", F.explode("terms"))
    other_side_terms_df = exploded_df.select(
        *CAPTURE_KEY, (~F.col("is_new")).alias("is_new"), "term"
    ).distinct()
    shared_terms_df = (
        exploded_df.join(
            shuffled(materialize(other_side_terms_df)), other_side_terms_df.columns
        )
        .groupBy(sets_df.drop("terms").columns)
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    return materialize(
        top_n_per_group(
            shared_terms_df, [*CAPTURE_KEY, "is_new", "size", "terms"], ["name"], 1
        )
    )


def _match_long_names(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return each capture's similar old/new name pairs where at least one name is long, in both directions."""
    keys_df = prefix_filter_keys(sets_df, threshold, CAPTURE_KEY).join(
        sets_df.select("id", "is_new"), "id"
    )
    candidates_df = find_long_candidate_pairs(
        keys_df.where(~F.col("is_new")), keys_df.where("is_new"), threshold, CAPTURE_KEY
    )
    symmetric_pairs = F.stack(F.lit(2), "id", "other_id", "other_id", "id").alias(
        "id", "other_id"
    )
    return (
        materialize(
            verify_pairs(candidates_df, sets_df, threshold).select(
                symmetric_pairs, "similarity"
            )
        )
        .join(sets_df, "id")
        .join(
            sets_df.select(
                F.col("id").alias("other_id"), F.col("name").alias("partner")
            ),
            "other_id",
        )
        .select(*CAPTURE_KEY, "is_new", "name", "partner", "similarity")
    )
