"""Deterministic salting for rows with too many duplicates to process in one task.

Rows with the same id and text have the same hash, so partitioning by content cannot spread them across tasks. A salt
based on row position could, but it may change when a failed task is retried. Instead, heavily duplicated rows are
counted and then regenerated with one copy index per occurrence, which produces the same rows on every retry.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_summary,
    join_document_results,
)
from ranklake.operators.distribution import explode_range
from ranklake.workspace import materialize

# Estimated per-row overhead in a task, excluding the text.
_ROW_OVERHEAD_BYTES = 32


class NumberedRows(NamedTuple):
    """Corpus ``rows`` (``doc_id``, ``text``, ``copy``) and their total text size in bytes."""

    rows: DataFrame
    text_bytes: int


def number_duplicate_rows(docs: DataFrame, max_bytes: int) -> NumberedRows:
    """Assign a zero-based ``copy`` index to rows whose duplicates total more than ``max_bytes``; other rows get 0.

    Ids and texts are compared with null-safe equality. Only keys and sizes are shuffled to detect duplicates.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    zero = F.lit(0).cast("bigint")
    text_size = F.coalesce(F.max(F.octet_length("text")), zero).alias("size")
    key_stats = materialize(
        docs.groupBy(document_key()).agg((F.count("*") - 1).alias("repeats"), text_size)
    )
    is_skewed = F.col("repeats") * (F.col("size") + _ROW_OVERHEAD_BYTES) > max_bytes
    total_bytes, has_skew = key_stats.agg(
        F.sum((F.col("repeats") + 1) * F.col("size")), F.bool_or(is_skewed)
    ).first()
    if not has_skew:
        return NumberedRows(docs.withColumn("copy", zero), total_bytes or 0)

    skewed_keys = key_stats.where(is_skewed).drop("size")
    flagged_docs = join_document_results(docs, skewed_keys)
    distinct_skewed_docs = (
        flagged_docs.where(F.isnotnull("repeats"))
        .select("doc.*")
        .distinct()
        .select("*", *document_key())
    )
    copy_indices = explode_range(
        skewed_keys.withColumn("first", zero), "first", "repeats", "copy"
    )
    salted_docs = join_summary(copy_indices, distinct_skewed_docs, DOCUMENT_KEY).drop(
        *DOCUMENT_KEY
    )
    unskewed_docs = flagged_docs.where(F.isnull("repeats")).select(
        "doc.*", zero.alias("copy")
    )
    return NumberedRows(unskewed_docs.unionByName(salted_docs), total_bytes)
