"""Detect benchmark contamination in training documents with a positional index, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.llm.phrase_index import (
    PositionalIndex,
    build_index,
    find_phrases,
    term_of,
    split_words,
)
from ranklake.llm.tables import DOCUMENT_KEY, join_document_results
from ranklake.operators.distribution import broadcast_if_small, compute_once
from ranklake.workspace import materialize, materialized


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit`` (words in benchmark windows) and sorted ``item_ids``.

    A window is ``window`` consecutive words of an item's ``text``, or the whole text if it is shorter. Each word may
    be up to ``slop`` positions from its expected position. Pass a prebuilt ``index`` of these documents to reuse it
    across benchmarks; otherwise one is built for this benchmark's vocabulary.

    Null and empty texts have no words, and an item without words has no window. Long texts are not truncated. Rows
    with null or duplicate ids are each evaluated on their own text. Duplicate items count once, and an item with a
    null id adds to ``n_hit`` but not ``item_ids``. An empty benchmark gives no hits, and an empty corpus no rows.
    """
    hits = _find_benchmark_hits(docs, benchmark, window, slop, index)
    doc_stats = F.struct(
        "doc_id", F.size(split_words("text")).cast("long").alias("n_words")
    )
    return join_document_results(docs, hits, doc_stats).select(
        "doc.*",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return the rows in which :func:`contamination_report` finds no hits, preserving all columns."""
    return (
        join_document_results(
            docs, _find_benchmark_hits(docs, benchmark, window, slop, index)
        )
        .where(F.isnull("n_hit"))
        .select("doc.*")
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows: ``item_id``, ``terms`` and a ``phrase_id`` shared by identical windows."""

    def extract_window(start: Column) -> Column:
        # A slice would copy all of a long item's terms for each window.
        positions = F.sequence(start, F.least(start + window - 1, F.size("terms")))
        return F.transform(positions, lambda position: F.element_at("terms", position))

    items = compute_once(
        benchmark.select("item_id", "text"),
        terms=F.transform(split_words("text"), term_of),
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1))),
        extract_window,
    )
    phrases = items.where(F.size("terms") > 0).select(
        "item_id", F.explode(windows).alias("terms")
    )
    return phrases.withColumn("phrase_id", F.xxhash64("terms")).distinct()


@materialized
def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: PositionalIndex | None,
) -> DataFrame:
    """Return the document key, ``n_hit`` and ``item_ids`` for each document with at least one hit."""
    windows = materialize(build_benchmark_windows(benchmark, window))
    index = index or build_index(
        docs, vocabulary=windows.select(F.explode("terms").alias("term"))
    )
    matches = find_phrases(index, windows.select("phrase_id", "terms").distinct(), slop)

    end = F.col("start") + F.col("length")
    preceding_rows = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_rows), F.lit(0)), F.lit(0)
    )
    hit_counts = (
        matches.withColumn("n_hit", new_hit_count)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sum("n_hit").alias("n_hit"))
    )
    matched_items = (
        matches.select(*DOCUMENT_KEY, "phrase_id")
        .distinct()
        .join(broadcast_if_small(windows.select("phrase_id", "item_id")), "phrase_id")
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hit_counts.join(matched_items, DOCUMENT_KEY)
