"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

Each task writes the postings for its own partition, sorted by term, so building the index shuffles only term counts.
A search derives candidate start positions from the postings of each phrase's rarest term by subtracting that term's
offset in the phrase. It intersects the candidates with the postings of the second rarest term, then intersects the
few that remain with those of all other terms. Postings of common terms are therefore joined only within candidate
documents, and the join key includes the position, so frequent words cannot cause skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklake.llm.tables import DOCUMENT_KEY, document_key, join_summary
from ranklake.operators.distribution import broadcast_if_small, shuffled
from ranklake.workspace import materialize, materialized, create_scratch_folder

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_POSTING_COLUMNS = [*DOCUMENT_KEY, "position", "term"]
_MATCH_COLUMNS = ["phrase_id", "length", *DOCUMENT_KEY, "start"]


class PositionalIndex(NamedTuple):
    """``postings`` (``term``, document key, zero-based ``position``) and the ``lexicon`` (``term``, ``frequency``)."""

    postings: DataFrame
    lexicon: DataFrame


def split_words(text_col: str) -> Column:
    """Tokenize a text column into words, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lowercase only the ASCII letters of a word. ``lower`` is faster, but would also change non-ASCII letters."""
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def build_index(
    docs: DataFrame, index_dir: str | None = None, vocabulary: DataFrame | None = None
) -> PositionalIndex:
    """Index all documents. Pass a new ``index_dir`` to persist the index; the default is a scratch directory.

    If ``vocabulary`` is given, only the values in its ``term`` column are indexed, so only phrases made up of those
    terms can match.
    """
    spark = docs.sparkSession
    index_dir = index_dir or create_scratch_folder(docs.sparkSession)
    words = docs.select(*document_key(), split_words("text").alias("words"))
    words = words.select(
        *DOCUMENT_KEY, F.posexplode_outer("words").alias("position", "word")
    ).dropna(subset="word")
    postings = words.select(
        term_of(F.col("word")).alias("term"), *DOCUMENT_KEY, "position"
    )
    if vocabulary is not None:
        postings = join_summary(
            postings, vocabulary.select("term").distinct(), "term", "left_semi"
        )
    postings.sortWithinPartitions("term").write.parquet(
        f"{index_dir}/postings", compression="zstd"
    )
    stored_postings = spark.read.parquet(f"{index_dir}/postings")
    stored_postings.groupBy("term").agg(F.count("*").alias("frequency")).write.parquet(
        f"{index_dir}/lexicon"
    )
    return open_index(spark, index_dir)


def open_index(spark: SparkSession, index_dir: str) -> PositionalIndex:
    """Load the index that :func:`build_index` wrote to ``index_dir``."""
    return PositionalIndex(
        *(
            spark.read.parquet(f"{index_dir}/{table}")
            for table in PositionalIndex._fields
        )
    )


@materialized
def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of ``phrases``, each of which has a unique ``phrase_id`` and an array of ``terms``.

    A match is anchored on the phrase's rarest term, with ties going to the earliest term. Every other term must be
    within ``slop`` words of its expected position. Returns one row per match: ``phrase_id``, the phrase ``length``,
    the document key, the ``start`` position, and the maximum ``distance`` of any term from its expected position
    (0 for an exact match). Empty phrases never match, and matches in duplicate documents are deduplicated.
    """
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequency_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = terms.join(shuffled(index.lexicon), "term", "left").withColumn(
        "rank", F.rank().over(frequency_window)
    )
    terms = materialize(ranked.drop("frequency"))

    candidates = index.postings.join(
        broadcast_if_small(terms.where("rank = 1")), "term"
    )
    candidates = candidates.withColumn(
        "start", F.col("position") - F.col("offset")
    ).where(F.col("start") >= -slop)
    matches = materialize(
        candidates.select(*_MATCH_COLUMNS, F.lit(0).alias("distance")).distinct()
    )
    matches = materialize(
        _intersect_postings(
            matches,
            index,
            terms.where("rank = 2"),
            F.least(F.col("length") - 1, F.lit(1)),
            slop,
        )
    )
    return _intersect_postings(
        matches, index, terms.where("rank > 2"), F.col("length") - 2, slop
    )


def _intersect_postings(
    matches: DataFrame,
    index: PositionalIndex,
    terms: DataFrame,
    n_required: Column,
    slop: int,
) -> DataFrame:
    """Keep matches where ``n_required`` of the phrase's ``terms`` occur within ``slop`` of their expected positions."""
    postings = join_summary(
        index.postings, terms.select("term").distinct(), "term", "left_semi"
    )
    postings = join_summary(
        postings,
        matches.where(n_required > 0).select(DOCUMENT_KEY).distinct(),
        DOCUMENT_KEY,
        "left_semi",
    )
    probes = (
        matches.join(
            broadcast_if_small(terms.select("phrase_id", "offset", "term")), "phrase_id"
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    hit_counts = (
        probes.join(
            shuffled(postings.select(_POSTING_COLUMNS).distinct()),
            _POSTING_COLUMNS,
            "left_semi",
        )
        .groupBy(*_MATCH_COLUMNS, "offset")
        .agg(F.min(F.greatest("distance", F.abs("shift"))).alias("distance"))
        .groupBy(_MATCH_COLUMNS)
        .agg(F.max("distance").alias("distance"), F.count("*").alias("found"))
    )
    return (
        hit_counts.where(F.col("found") == n_required)
        .drop("found")
        .unionByName(matches.where(n_required <= 0))
    )
