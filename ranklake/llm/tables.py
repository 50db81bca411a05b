"""Corpus table schemas, and helpers for joining separately computed results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators.distribution import broadcast_if_small
from ranklake.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Join key that identifies documents even with null or duplicate ids. Rows with the same id and text share a key.
DOCUMENT_KEY = ["id_key", "text_key"]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns that ``SCHEMAS`` lists for it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_valid_utf8(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def document_key() -> list[Column]:
    """Return the expressions for the ``DOCUMENT_KEY`` columns. Neither is ever null."""
    return [
        F.coalesce("doc_id", F.lit(0)).alias("id_key"),
        F.xxhash64(F.isnull("doc_id"), "text").alias("text_key"),
    ]


def join_document_results(
    docs: DataFrame, results: DataFrame, doc: Column | None = None
) -> DataFrame:
    """Left join ``docs`` to the materialized ``results`` on the document key.

    Each row is wrapped in a ``doc`` struct, by default with all its columns, to avoid column name collisions.
    """
    keyed_docs = docs.select(
        (F.struct("*") if doc is None else doc).alias("doc"), *document_key()
    )
    return keyed_docs.join(broadcast_if_small(results), DOCUMENT_KEY, "left").drop(
        *DOCUMENT_KEY
    )


def unwrap_document(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``columns``, which replace any fields of the same name."""
    doc = F.col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return df.select(doc.alias("doc")).select("doc.*")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a per-key summary.

    The summary is materialized first so that its size can be checked for a broadcast join. If it is too large to
    broadcast, adaptive query execution can still split the join's skewed partitions.
    """
    return df.join(broadcast_if_small(materialize(summary)), keys, how)
