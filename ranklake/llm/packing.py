"""Order-preserving packing of documents into training sequences, with cut points chosen by dynamic programming.

The corpus is treated as one token stream in ``doc_id`` order. A single shuffle range-partitions it into shards.
Each task tokenizes its shard in batches and splits each batch at minimum cost. Only the last sequence of a batch,
about one in 700, is shorter than it would be with a single pass over the whole corpus.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import (
    Ragged,
    byte_lookup_table,
    rebatch_by_bytes,
    concat_ranges,
)
from ranklake.llm.repeats import number_duplicate_rows
from ranklake.llm.tables import to_valid_utf8
from ranklake.llm.tokenizer import ByteTokenizer, distribute_tokenizer

# Past this limit, shards grow in size rather than number, which bounds the sample used to compute their boundaries.
MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 16
_PACKING_BATCH_BYTES = 4 << 20

_SENTENCE_TERMINATORS = byte_lookup_table(b".!?")
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "token_ids binary"
)


class PackingCosts(NamedTuple):
    """Maximum sequence length in tokens, and cut penalties measured in padding tokens.

    Cuts between documents are free. Mid-sentence cuts are considered only in sentences long enough to justify the cost.
    """

    window: int = 2048
    between_sentences: int = 24
    inside_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    costs: PackingCosts = PackingCosts(),
    eos_id: int = 1,
    tokenizer_path: str | None = None,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Append ``eos_id`` to each document and split into pieces that fill sequences of at most ``costs.window`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids`` as little-endian uint32. Sequence ids
    increase with ``doc_id`` but are not consecutive. The result is independent of the input partitioning.

    Null or empty text yields the single token ``eos_id``, and long text spans as many sequences as needed.
    Null ids sort first, and rows with the same id are ordered by text hash. Duplicate rows are all packed, across as
    many shards as they fill. Empty input returns no rows.
    """
    if costs.window < 1 or min(costs) < 0:
        raise ValueError(f"The window must be positive, and no cost negative: {costs}")
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    numbered, text_bytes = number_duplicate_rows(docs, shard_bytes // 4)
    keyed = numbered.select("doc_id", "text", _stream_sort_key().alias("place"))
    boundaries = _compute_shard_boundaries(keyed, text_bytes, shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, Ragged.of(sort_keys, boundaries.dtype).values, "right"
            ),
            pa.int32(),
        )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for batch in rebatch_by_bytes(batches, _PACKING_BATCH_BYTES):
            first_id = max(next_id, batch["shard"][0].as_py() << 40)
            pieces = _pack_batch(batch, get_tokenizer(), costs, eos_id, first_id)
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return (
        keyed.withColumn("shard", assign_shard("place"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("place")
        .select("shard", "doc_id", to_valid_utf8())
        .mapInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``length`` and its pieces' ``token_ids`` in order, padded to ``window``.

    A sequence whose length is a power of two is left unpadded, as it can be batched with others of the same length.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))["token_ids"]
    length = F.sum("length")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0).otherwise(window - length).cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return pieces.groupBy("sequence_id").agg(
        length.alias("length"), F.concat(token_ids, padding).alias("token_ids")
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the cut ``positions`` that minimize total padding plus ``penalties``. Ties favor the later cut.

    Positions must be ascending and at most ``window`` apart; the first and last are always selected. Total padding up
    to a cut is the capacity of the windows used minus the cut's position, so the best predecessor is the reachable cut
    with the lowest cumulative window and penalty cost. A monotonic queue tracks that minimum in linear time.
    """
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        best = queue[0]
        cost = best[0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))

    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _stream_sort_key() -> Column:
    """Build a 16-byte key that sorts by id, then by a text hash whose low bits distinguish duplicate rows."""
    unsigned_id = F.coalesce(
        F.col("doc_id").cast("bigint").bitwiseXOR(F.lit(-(1 << 63))), F.lit(0)
    )
    hex_parts = (
        F.lpad(F.hex(part), 16, "0")
        for part in (unsigned_id, F.xxhash64("text").bitwiseXOR(F.col("copy")))
    )
    return F.unhex(F.concat(*hex_parts))


def _compute_shard_boundaries(
    docs: DataFrame, total_bytes: int, shard_bytes: int
) -> np.ndarray:
    """Return the start keys of roughly equal-sized shards, estimated from a deterministic size-weighted sample."""
    num_shards = min(MAX_SHARDS, math.ceil(total_bytes / shard_bytes))
    if num_shards <= 1:
        return np.empty(0, "S16")
    bytes_per_sample = math.ceil(total_bytes / num_shards / _SAMPLES_PER_SHARD)
    sampled_docs = docs.where(
        F.pmod(F.xxhash64("place"), F.lit(bytes_per_sample)) < F.octet_length("text")
    )
    sampled_keys = np.sort(
        Ragged.of(
            sampled_docs.select("place").distinct().toArrow()["place"], "S16"
        ).values
    )
    return sampled_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].copy()


def _pack_batch(
    docs: pa.RecordBatch,
    tokenizer: ByteTokenizer,
    costs: PackingCosts,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    texts = Ragged.of(docs["text"])
    ids = tokenizer.encode(texts)
    stream = Ragged.of_lengths(
        np.insert(ids.values, ids.bounds[1:], eos_id), ids.lengths + 1
    )
    ends_sentence = _ends_sentence(texts.values, tokenizer.byte_bounds(ids.values)[1:])
    # A document's last sentence ends at its EOS token.
    ends_sentence[ids.bounds[1:][ids.lengths > 0] - 1] = False
    sentence_bounds = np.flatnonzero(
        np.append(True, np.insert(ends_sentence, ids.bounds[1:], True))
    )

    positions, penalties = _candidate_cuts(stream.bounds, sentence_bounds, costs)
    cuts = np.array(choose_cuts(positions.tolist(), penalties.tolist(), costs.window))
    pieces = Ragged(stream.values, np.union1d(cuts, stream.bounds))
    starts = pieces.bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (stream.bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts - stream.bounds[doc_idx],
            "length": pieces.lengths,
            "doc_tokens": stream.lengths[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "token_ids": pieces.to_binary(),
        }
    )


def _ends_sentence(data: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Return whether each token ends in a newline, or in a sentence terminator followed by a space."""
    last_byte = data[token_ends - 1]
    next_byte = data.take(token_ends, mode="clip")
    return (last_byte == ord("\n")) | (
        _SENTENCE_TERMINATORS[last_byte] & (next_byte == ord(" "))
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_bounds: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties. Long sentences get a candidate every 1/64 of a window."""
    step = max(1, costs.window // 64)
    lengths = np.diff(sentence_bounds)
    inner_counts = np.where(
        lengths > min(costs.inside_sentence, costs.window), (lengths - 1) // step, 0
    )
    inner = np.repeat(sentence_bounds[:-1], inner_counts) + step * concat_ranges(
        np.ones_like(inner_counts), inner_counts
    )
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[inner] = costs.inside_sentence
    penalties[sentence_bounds] = costs.between_sentences
    penalties[doc_bounds] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
