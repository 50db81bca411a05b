"""Extract hashed features for the two co-training views of a document: text and metadata."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ranklake.llm.arrays import Ragged, byte_lookup_table, rebatch_by_bytes
from ranklake.llm.tables import to_valid_utf8
from ranklake.llm.words import hash_byte_runs, hash_words

VIEWS = ("text", "metadata")
NUM_FEATURES = 1 << 20

_BATCH_BYTES = 1 << 20
# The lowest feature indices are reserved for quantized text statistics; the rest are hashed words.
_QUANTIZATION_LEVELS = 32
_RESERVED_FEATURES = 1024

# Byte classes whose proportions in the text are used as features.
_BYTE_CLASSES = [
    byte_lookup_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    byte_lookup_table(b"0123456789"),
    byte_lookup_table(b" \t"),
    byte_lookup_table(b"\n"),
    byte_lookup_table(b".,;:'\"()-"),
    byte_lookup_table(b"!?"),
    byte_lookup_table(b"#$%&*+/<=>@[\\]^_`{|}~"),
]


def extract_document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id`` and, for each of the ``VIEWS``, its distinct feature indices packed as uint32.

    The text view contains all words in the text, plus quantized statistics for length, character classes and
    repetition. The metadata view contains the value of each column in ``metadata_cols``, including nulls, both alone
    and crossed with the first column. Numeric values are bucketed by order of magnitude.
    """

    def hash_column(column: str):
        is_numeric = isinstance(docs.schema[column].dataType, NumericType)
        return F.xxhash64(
            F.lit(column),
            F.floor(F.log2(F.abs(column))) if is_numeric else F.col(column),
        )

    col_hashes = [hash_column(column) for column in metadata_cols]
    hashes = F.array(
        *col_hashes,
        *(F.xxhash64(col_hashes[0], col_hash) for col_hash in col_hashes[1:])
    ).cast("array<bigint>")
    indices = F.array_distinct(
        F.transform(
            hashes, lambda feature_hash: F.pmod(feature_hash, F.lit(NUM_FEATURES))
        )
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8(), indices.alias("metadata")
    )
    return rows.mapInArrow(
        _featurize_batches, "doc_id bigint, text binary, metadata binary"
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        indices = batch["metadata"]
        metadata = Ragged.of_lengths(
            indices.flatten().to_numpy().astype("<u4"),
            indices.value_lengths().to_numpy(),
        )
        text = _text_features(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text.to_binary(),
                "metadata": metadata.to_binary(),
            }
        )


def _text_features(column: pa.Array) -> Ragged:
    texts = Ragged.of(column)
    words = hash_words(column)
    lines = hash_byte_runs(texts, ~byte_lookup_table(b"\n"))
    word_features = _deduplicate_within_rows(
        Ragged(
            _RESERVED_FEATURES + words.values % (NUM_FEATURES - _RESERVED_FEATURES),
            words.bounds,
        )
    )
    byte_count, word_count, line_count = (
        np.maximum(rows.lengths, 1) for rows in (texts, words, lines)
    )

    ratios = [
        Ragged(byte_class.take(texts.values), texts.bounds).sums() / byte_count
        for byte_class in _BYTE_CLASSES
    ]
    ratios += [
        word_features.lengths / word_count,
        _deduplicate_within_rows(lines).lengths / line_count,
    ]
    length_stats = [word_count, (byte_count / word_count) ** 3, word_count / line_count]
    levels = (
        np.stack([*np.sqrt(ratios) * 12, *np.log2(length_stats)], axis=1)
        .clip(0, _QUANTIZATION_LEVELS - 1)
        .astype("<u4")
    )
    stat_features = levels + _QUANTIZATION_LEVELS * np.arange(
        levels.shape[1], dtype="<u4"
    )
    merged = np.insert(
        word_features.values,
        np.repeat(word_features.bounds[:-1], levels.shape[1]),
        stat_features.ravel(),
    )
    return Ragged.of_lengths(merged, word_features.lengths + levels.shape[1])


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    pairs = np.sort(rows.owners << 32 | rows.values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return Ragged.of_lengths(
        pairs.astype("<u4"), np.bincount(pairs >> 32, minlength=len(rows.lengths))
    )
