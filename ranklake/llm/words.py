"""Vectorized hashing of words and word shingles for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranklake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    byte_lookup_table,
    mix64,
    sliding_view,
    concat_ranges,
)

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD_BYTES = byte_lookup_table(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(0x80, 0x100))
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> Ragged:
    """Return a case-insensitive, unsigned 32-bit hash of each word in each text."""
    return hash_byte_runs(Ragged.of(pc.utf8_lower(texts)), _WORD_BYTES)


def hash_byte_runs(texts: Ragged, byte_table: np.ndarray) -> Ragged:
    """Return, per text, an unsigned 32-bit hash of each maximal run of the bytes marked in ``byte_table``."""
    data, bounds = texts
    in_run = np.pad(byte_table.take(data), 1)
    is_boundary = in_run[:-1] != in_run[1:]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & in_run[1:])
    lengths = np.flatnonzero(is_boundary & in_run[:-1]) - starts

    # Read each run in 8-byte blocks, and hash each block with its offset in the run.
    block_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(np.zeros_like(starts), block_counts)
    blocks = sliding_view(np.pad(data, (0, 8)), "<u8")[
        np.repeat(starts, block_counts) + offsets
    ]
    blocks &= _LOW_BYTE_MASKS[np.minimum(np.repeat(lengths, block_counts) - offsets, 8)]
    hashes = Ragged.of_lengths(
        mix64(blocks + offsets.view(np.uint64) * GOLDEN_GAMMA), block_counts
    ).sums()
    return Ragged((hashes >> 32).astype("<u4"), np.searchsorted(starts, bounds))


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Return an unsigned 64-bit hash of every ``size`` consecutive words. A shorter, non-empty text is one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded_values = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    padded = Ragged.of_lengths(
        mix64(padded_values.astype(np.uint64) + GOLDEN_GAMMA),
        words.lengths + pad_lengths,
    )
    window_count = max(0, len(padded.values) - size + 1)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes ^= padded.values[offset : offset + window_count]
    shingle_counts = np.maximum(padded.lengths - size + 1, 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(padded.bounds[:-1], shingle_counts)]), shingle_counts
    )
