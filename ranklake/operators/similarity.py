"""Join keys for Jaccard similarity joins on sets of terms.

Product names have a small vocabulary, so joining on shared terms produces a quadratic number of
pairs. Short sets are therefore keyed by every subset that could be their full intersection with a
matching set. For a given key, similarity depends only on the set sizes, so one representative per
size is enough and no pairs need to be generated.

Sets with more than :data:`MAX_SHORT_SET_SIZE` terms have too many subsets. They and their candidate matches
use prefix filtering, which is also exact. For approximate search, MinHash keys support sets of any size.

Sets are DataFrames with a sorted, distinct, non-empty ``terms`` array and the set's ``size``. The
array may omit terms that occur in no candidate match, which yields fewer keys without affecting similarity.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.operators.distribution import shuffled, tiled_join
from ranklake.workspace import materialize

MAX_SHORT_SET_SIZE = 12


def is_long_set() -> Column:
    """Return whether a set has too many terms to be keyed by its subsets."""
    return F.col("size") > MAX_SHORT_SET_SIZE


def similarity_from_overlap(
    overlap: Column, size: Column, other_size: Column
) -> Column:
    """Compute Jaccard similarity from the overlap and set sizes. This is a lower bound if more terms are shared."""
    return overlap / (size + other_size - overlap)


def subset_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Explode each short set's ``terms`` into every ``subset`` whose size, ``shared``, could meet the threshold."""
    masks_by_size = [
        [mask for mask in range(2**size) if mask.bit_count() / size >= threshold]
        for size in range(1, MAX_SHORT_SET_SIZE + 1)
    ]
    masks = F.from_json(F.lit(json.dumps(masks_by_size)), "array<array<int>>")
    masked_terms_sql = ", ".join(
        f"IF(getbit(_mask, {pos}) = 1, terms[{pos}], NULL)"
        for pos in range(MAX_SHORT_SET_SIZE)
    )
    return (
        sets.where(~is_long_set())
        .withColumn("_mask", F.explode(F.get(masks, F.size("terms") - 1)))
        .withColumn("shared", F.bit_count("_mask"))
        .where(F.col("shared") / F.col("size") >= threshold)
        .withColumn("subset", F.expr(f"concat_ws(' ', {masked_terms_sql})"))
        .drop("terms", "_mask")
    )


def select_long_set_candidates(sets: DataFrame, threshold: float) -> DataFrame | None:
    """Return the long sets and all sets large enough to match one, or None if there are no long sets."""
    size = F.col("size")
    min_long_size = sets.where(is_long_set()).agg(F.min(size)).first()[0]
    return (
        None
        if min_long_size is None
        else materialize(sets.where(size / min_long_size >= threshold))
    )


def prefix_filter_keys(
    sets: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Key each set by enough of its rarest terms to guarantee that similar sets share a ``term`` key.

    Applies the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006) within each ``group_cols`` group.
    Each set must have an ``id``. ``remaining`` counts the set's terms from the current one onward, rarest
    first, and ``typicality`` is the mean term frequency over the whole set.
    """
    set_terms = sets.select(*group_cols, "id", "size", F.explode("terms").alias("term"))
    frequencies = materialize(
        set_terms.groupBy(*group_cols, "term").agg(F.count("*").alias("frequency"))
    )
    return materialize(
        set_terms.join(
            shuffled(frequencies.where(F.col("frequency") > 1)), [*group_cols, "term"]
        )
        .groupBy(*group_cols, "id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "term")))["term"].alias(
                "by_rarity"
            ),
            (F.sum("frequency") / F.col("size")).alias("typicality"),
        )
        .select("*", F.posexplode("by_rarity").alias("place", "term"))
        .withColumn("remaining", F.size("by_rarity") - F.col("place"))
        .where(F.col("remaining") / F.col("size") >= threshold)
        .drop("by_rarity", "place")
    )


def find_long_candidate_pairs(
    keys: DataFrame,
    other_keys: DataFrame,
    threshold: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join two selections of :func:`prefix_filter_keys` output into candidate pairs with at least one long set.

    The second set's columns are prefixed with ``other_``. If two sets are similar, the smaller has enough
    terms from their first shared term onward to match a set of its own size. The join key must therefore be
    such a leading key for at least one side, which avoids pairing names that only share a common template.
    """
    join_cols = [*group_cols, "term"]
    size = F.col("size")
    other_size = F.col("other_size")
    is_leading_key = (
        similarity_from_overlap(F.col("remaining"), size, size) >= threshold
    )
    allowed_other_leads = F.explode(
        F.when(is_leading_key, F.lit([True, False])).otherwise(F.lit([True]))
    )
    other_df = other_keys.withColumn("leads", is_leading_key)
    other_df = other_df.withColumnsRenamed(
        {name: f"other_{name}" for name in other_df.columns if name not in join_cols}
    )
    return (
        tiled_join(
            keys.withColumn("other_leads", allowed_other_leads),
            other_df,
            [*join_cols, "other_leads"],
        )
        .where(F.greatest(size, other_size) > MAX_SHORT_SET_SIZE)
        .where(
            similarity_from_overlap(
                F.least("remaining", "other_remaining"), size, other_size
            )
            >= threshold
        )
    )


def minhash_keys(
    sets: DataFrame, num_trees: int = 24, depths: Sequence[int] = (1, 2, 3, 4, 5, 7)
) -> DataFrame:
    """Explode ``terms`` into one row per LSH forest ``key`` (Bawa, Condie and Ganesan, WWW 2005).

    Each tree randomly permutes the terms, and a key of depth d hashes the first d. Two sets share
    that key with a probability of about similarity ** d, so deep keys isolate close matches while
    shallow keys still find distant ones. Every set has at most one key per tree and depth. Short
    sets have far fewer, since trees that select the same terms produce the same key.
    """

    def hash_prefixes(permutation: Column) -> Column:
        return F.transform(
            F.lit(list(depths)),
            lambda depth: F.xxhash64(F.sort_array(F.slice(permutation, 1, depth))),
        )

    def permute_terms(tree_id: Column) -> Column:
        return F.sort_array(
            F.transform(
                "terms",
                lambda term: F.struct(F.xxhash64(tree_id, term), term.alias("term")),
            )
        )["term"]

    permutations = F.transform(F.sequence(F.lit(1), F.lit(num_trees)), permute_terms)
    return sets.withColumn(
        "key",
        F.explode(
            F.array_distinct(F.flatten(F.transform(permutations, hash_prefixes)))
        ),
    ).drop("terms")


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``(id, other_id)`` candidates that meet the threshold, with their exact ``similarity``."""
    term_sets = sets.select("id", "terms", "size")
    similarity = similarity_from_overlap(
        F.size(F.array_intersect("terms", "other_terms")),
        F.col("size"),
        F.col("other_size"),
    )
    return (
        pairs.select("id", "other_id")
        .distinct()
        .join(shuffled(term_sets), "id")
        .join(
            shuffled(term_sets.toDF("other_id", "other_terms", "other_size")),
            "other_id",
        )
        .select("id", "other_id", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def materialize_sets(df: DataFrame) -> DataFrame:
    """Materialize the rows with non-empty ``terms``, adding their ``size`` and a monotonically increasing ``id``."""
    sets = df.withColumns(
        {"id": F.monotonically_increasing_id(), "size": F.size("terms")}
    )
    return materialize(sets.where(F.col("size") > 0))
