"""Select the suffixes of a block of texts that must be sorted to find every duplicate byte window.

A window's anchor is its minimizer: the start position of its half-length substring with the smallest hash
(Roberts et al., 2004). It depends only on the window's contents, so identical windows have their anchors at
the same offset, and adjacent windows usually share one. The suffix at an anchor, together with the few bytes
before it, therefore represents all of those windows.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ranklake.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, sliding_view, concat_ranges

# Distances from an anchor back to the start of its nearest and farthest windows. near > far means an empty extent.
MATCH_EXTENT_DTYPE = np.dtype([("near", "u1"), ("far", "u1")])

# Texts are hashed in chunks that fit in the CPU cache. A position within a chunk fits in the low bits of a hash.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
_SUFFIX_BATCH_SIZE = 1 << 18


class Suffixes(NamedTuple):
    """Suffix positions in a block (``place``), with their window extents (``reach``) and document indices (``doc``)."""

    place: np.ndarray
    reach: np.ndarray
    doc: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(field[indexer] for field in self))


def max_anchor_offset(width: int) -> int:
    """Return the maximum offset of an anchor within a window of the given width."""
    return width - width // 2


def make_match_extents(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    return (
        np.stack([near, far], axis=1).astype(np.uint8).ravel().view(MATCH_EXTENT_DTYPE)
    )


def empty_match_extents(count: int) -> np.ndarray:
    return make_match_extents(np.full(count, 255), np.zeros(count))


class AnchoredTexts:
    """The texts of a block, prepared for finding duplicate windows of ``width`` bytes."""

    def __init__(self, texts: Ragged, width: int):
        self.texts, self.width = texts, width
        self.margin = max_anchor_offset(width)
        self.anchor_width = width - self.margin
        self._padded = np.pad(texts.values, (self.margin, width))

    def anchors(self) -> Suffixes:
        """Return the anchors of all windows that don't cross a document boundary, in document order."""
        data, offsets = self.texts
        num_windows = max(0, len(data) - self.width + 1)
        window_starts = [np.empty(0, np.int32)]
        anchor_positions = [np.empty(0, np.int32)]
        prev_anchor = -1
        for start in range(0, num_windows, _CHUNK_SIZE):
            minimizers = start + self._minimizers(
                data[start : start + _CHUNK_SIZE + self.width - 1]
            )
            run_starts = np.flatnonzero(
                np.diff(minimizers, prepend=np.int32(prev_anchor))
            )
            window_starts.append((start + run_starts).astype(np.int32))
            anchor_positions.append(minimizers[run_starts])
            prev_anchor = minimizers[-1]
        first = np.concatenate(window_starts)
        positions = np.concatenate(anchor_positions)
        doc_idx = (np.searchsorted(offsets, positions, "right") - 1).astype(np.int32)
        offsets = offsets.astype(np.int32)
        last = np.minimum(
            np.append(first, np.int32(num_windows))[1:] - 1,
            offsets[doc_idx + 1] - self.width,
        )
        first = np.maximum(first, offsets[doc_idx])
        return Suffixes(
            positions, make_match_extents(positions - last, positions - first), doc_idx
        ).take(first <= last)

    def fingerprints(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` bytes starting at each position."""
        words = sliding_view(self._padded[self.margin :], "<u8")
        hashes = np.zeros(len(positions), np.uint64)
        for offset in _word_offsets(length):
            hashes = mix64(hashes ^ words[positions + offset])
        return hashes

    def sort(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct records, the index of each record's first suffix, and each suffix's record index.

        A record is a row of bytes: ``width`` bytes from the anchor, the preceding ``margin`` bytes reversed, and the
        extent. Bytes outside the suffix's windows are zeroed. Repetitive text has an anchor at every byte, so records
        are built in batches, and each batch is deduplicated before merging.
        """
        record_dtype = np.dtype(
            f"S{self.width + self.margin + MATCH_EXTENT_DTYPE.itemsize}"
        )
        records = [np.empty(0, record_dtype)]
        first_indices = [np.empty(0, int)]
        inverses = [np.empty(0, int)]
        offset = 0
        for start in range(0, len(suffixes.place), _SUFFIX_BATCH_SIZE):
            batch = (
                self._records(suffixes.take(slice(start, start + _SUFFIX_BATCH_SIZE)))
                .ravel()
                .view(record_dtype)
            )
            distinct, first_idx, inverse = np.unique(
                batch, return_index=True, return_inverse=True
            )
            records.append(distinct)
            first_indices.append(start + first_idx)
            inverses.append(offset + inverse)
            offset += len(distinct)
        distinct, first_idx, inverse = np.unique(
            np.concatenate(records), return_index=True, return_inverse=True
        )
        matrix = distinct.view(np.uint8).reshape(-1, record_dtype.itemsize)
        return (
            matrix,
            np.concatenate(first_indices)[first_idx],
            inverse[np.concatenate(inverses)],
        )

    def _records(self, suffixes: Suffixes) -> np.ndarray:
        context = sliding_window_view(self._padded, self.margin + self.width)[
            suffixes.place
        ]
        near = suffixes.reach["near"][:, None]
        far = suffixes.reach["far"][:, None]
        after = context[:, self.margin :] * (
            np.arange(self.width, dtype=np.uint8) < self.width - near
        )
        before = context[:, self.margin - 1 :: -1] * (
            np.arange(self.margin, dtype=np.uint8) < far
        )
        return np.hstack([after, before, near, far])

    def _minimizers(self, chunk: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum-hash substring for each window in a chunk."""
        words = sliding_view(chunk, "<u8") * GOLDEN_GAMMA
        words ^= words >> 32
        num_substrings = len(chunk) - self.anchor_width + 1
        hashes = np.zeros(num_substrings, np.uint64)
        for offset in _word_offsets(self.anchor_width):
            hashes += words[offset : offset + num_substrings]
            hashes *= GOLDEN_GAMMA
        hashes = hashes & ~_POSITION_MASK | np.arange(num_substrings, dtype=np.uint64)
        span = 1
        while span <= self.margin:
            step = min(span, self.margin + 1 - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return (hashes & _POSITION_MASK).astype(np.int32)


def split_into_windows(
    suffixes: Suffixes, mask: np.ndarray
) -> tuple[Suffixes, np.ndarray]:
    """Expand each suffix selected by ``mask`` into one per window start. Also return each result's source index."""
    near, far = (
        np.where(mask, suffixes.reach[field], 0).astype(np.int32)
        for field in MATCH_EXTENT_DTYPE.names
    )
    source_idx = np.repeat(np.arange(len(near)), far - near + 1)
    extents = suffixes.reach[source_idx]
    extents[mask[source_idx]] = (0, 0)
    return (
        Suffixes(
            concat_ranges(suffixes.place - far, far - near + 1),
            extents,
            suffixes.doc[source_idx],
        ),
        source_idx,
    )


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of eight-byte words that together cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]
