"""Queries that run each operator on a full table with production settings.

Each query takes a Spark session and the directory containing the tables in ``tables.SCHEMAS``. Most reduce the
operator's text and span output to counts and checksums, which are cheap to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.llm.decontamination import contamination_report
from ranklake.llm.language_id import train_language_model
from ranklake.llm.main_text import extract_main_text
from ranklake.llm.maxscore import quantise, search_top_k
from ranklake.llm.near_dedup import cluster_near_duplicates
from ranklake.llm.packing import pack_documents
from ranklake.llm.personal_data import PII_TYPES
from ranklake.llm.quality import co_train
from ranklake.llm.quality_features import extract_document_views
from ranklake.llm.sanitisation import find_personal_data
from ranklake.llm.substring_dedup import remove_repeated_passages
from ranklake.llm.tables import read_corpus
from ranklake.llm.token_attribution import attribute_tokens, split_sentences
from ranklake.workspace import materialize


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the template inferred for its host."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, assigning each token to the sentence that contains its middle character."""
    token_counts = attribute_tokens(
        read_corpus(spark, data_dir, "documents"), split_sentences, "middle"
    )
    return token_counts.select(
        "doc_id",
        "n_tokens",
        F.col("sections.end").alias("sentence_ends"),
        F.col("sections.n_tokens").cast("array<bigint>").alias("sentence_tokens"),
        F.col("sections.n_crossing").alias("crossing_tokens"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and checksum the remaining text."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into sequences of at most 2048 tokens, and checksum each piece."""
    return piece_checksums(pack_documents(read_corpus(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality and toxicity with co-trained classifiers, setting ``keep`` for high-quality, non-toxic documents."""
    views = materialize(
        extract_document_views(
            read_corpus(spark, data_dir, "documents"), ["source", "lang", "n_chars"]
        )
    )
    labels = read_corpus(spark, data_dir, "labels")
    quality, toxicity = (
        co_train(views, labels, label_col).scores()
        for label_col in ("quality", "toxic")
    )
    return views.select(
        "doc_id",
        quality["combined"].alias("score"),
        quality["text"].alias("text_score"),
        quality["metadata"].alias("metadata_score"),
        toxicity["combined"].alias("toxic_score"),
        ((quality["combined"] >= 0.5) & (toxicity["combined"] <= 0.5)).alias("keep"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and checksum the matching item ids."""
    report = contamination_report(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, selected by id hash, are held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    prediction = train_language_model(docs.where(~is_held_out)).predict()
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII and sensitive term spans as ``kind:start:end``, and count the PII spans by type."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [pii_type.name for pii_type in PII_TYPES]
    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(base_kinds), 256).alias("base_sha256"),
        format_spans([*base_kinds, "term"]).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingle sets have a weighted Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by quantized inner product for each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return search_top_k(
        quantise(embeddings.where(F.col("vec_id") % 100 == 0).distinct()),
        quantise(embeddings),
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    ids_crc32 = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )
