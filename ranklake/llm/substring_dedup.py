"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Documents are hashed into blocks, and each block's anchors are counted across the corpus. A suffix whose anchor
   occurs only once shares no window with any other suffix, so it does not need to be sorted.
2. Each block sorts its remaining suffixes and sends one front-coded run to each partition. Suffixes with the same
   prefix go to the same partition.
3. Each partition merges its runs with a loser tree into a sparse suffix array and a longest common prefix (LCP)
   array. Equal windows form intervals of the suffix array, so the partition can report to each block which windows
   also occur in an earlier document.
4. Each block removes those windows.

The text is shuffled once, and steps 1, 2 and 4 reuse that shuffle. Hashes only determine what is sorted and where;
every removal is based on a byte comparison. A block deduplicates its suffixes before sending them.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.anchors import (
    MATCH_EXTENT_DTYPE,
    AnchoredTexts,
    Suffixes,
    max_anchor_offset,
    empty_match_extents,
    split_into_windows,
)
from ranklake.llm.arrays import Ragged, lengths_to_offsets, build_struct_list_array
from ranklake.llm.blocks import (
    BLOCK_BYTES,
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    Blocks,
    decode_responses,
    build_partition_messages,
    build_responses,
    decode_total_counts,
)
from ranklake.llm.repeats import number_duplicate_rows
from ranklake.llm.string_merge import Run, common_prefix_lengths, front_code, merge_runs

_RUN_SCHEMA = "block int, part int, suffixes bigint, run binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, the ``n_bytes`` of its UTF-8 text, the maximal ``removed`` spans (``start`` and
    ``end`` byte offsets, end exclusive) and the ``kept`` bytes, which may begin or end inside a character. Matches
    never cross document boundaries and are computed on the original input, not on the text left after removal.

    An anchor that occurs more than ``hot_anchor`` times would skew its partition, so each of its windows is sorted as
    a separate suffix, which spreads them across all partitions. Neither this nor ``block_bytes`` affects the result.

    Null text is treated as empty, and long text is processed in full. Duplicates within a document are kept. Rows with
    the same id each get a result and are not deduplicated against each other. A row with a null id is neither earlier
    nor later than any other, so it is left intact and causes no removals. Copies of a heavily duplicated row are spread
    across blocks. Empty input returns no rows.
    """
    if not 16 <= min_bytes <= 255:
        raise ValueError(f"min_bytes must be from 16 to 255, not {min_bytes}.")
    numbered_docs, text_bytes = number_duplicate_rows(docs, block_bytes // 4)
    blocks = Blocks.of(docs.sparkSession, text_bytes, block_bytes)
    block_id = (
        F.pmod(F.xxhash64("doc_id", "text", "copy"), F.lit(blocks.count))
        .cast("int")
        .alias("block")
    )
    texts = blocks.gather(
        numbered_docs.select(block_id, "doc_id", F.col("text").cast("binary")), "block"
    )

    def count_anchors(rows: pa.Table) -> pa.Table:
        return _Block(rows, min_bytes).request_totals(blocks)

    def build_sorted_runs(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _SortedBlock(_Block(rows, min_bytes), totals, hot_anchor, blocks).runs()

    def find_matches(runs: pa.Table) -> pa.Table:
        return _find_earlier_windows(runs, min_bytes)

    def remove_matches(rows: pa.Table, responses: pa.Table) -> pa.Table:
        totals = responses.filter(pc.field("is_total"))
        matches = responses.filter(~pc.field("is_total"))
        block = _Block(rows, min_bytes)
        return block.without(
            _SortedBlock(block, totals, hot_anchor, blocks).repeated(
                decode_responses(matches, MATCH_EXTENT_DTYPE)
            )
        )

    totals = blocks.add_up(texts.applyInArrow(count_anchors, REQUEST_SCHEMA))
    totals = blocks.deal(totals.withColumn("is_total", F.lit(True)), "block")
    runs = texts.cogroup(totals.groupBy("block")).applyInArrow(
        build_sorted_runs, _RUN_SCHEMA
    )
    matches = (
        blocks.gather(runs, "part")
        .applyInArrow(find_matches, RESPONSE_SCHEMA)
        .withColumn("is_total", F.lit(False))
    )
    return texts.cogroup(blocks.gather(totals.union(matches), "block")).applyInArrow(
        remove_matches, _RESULT_SCHEMA
    )


class _Block:
    """A block's documents, sorted by id. The order is the same in every step, so responses are matched by position."""

    def __init__(self, rows: pa.Table, width: int):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.texts = AnchoredTexts(Ragged.of(self.rows["text"]), width)

    @cached_property
    def anchors(self) -> Suffixes:
        all_anchors = self.texts.anchors()
        return all_anchors.take(
            self.rows["doc_id"].is_valid().to_numpy()[all_anchors.doc]
        )

    def anchor_fingerprints(self) -> np.ndarray:
        return self.texts.fingerprints(self.anchors.place, self.texts.anchor_width)

    def request_totals(self, blocks: Blocks) -> pa.Table:
        return blocks.request_totals(
            self.number, *np.unique(self.anchor_fingerprints(), return_counts=True)
        )

    def without(self, duplicates: Suffixes) -> pa.Table:
        """Return the result rows with duplicate windows removed.

        ``duplicates`` must be in text order, with each suffix's ``reach`` set to the extent of its duplicate windows.
        """
        data, offsets = self.texts.texts
        start = duplicates.place.astype(np.int64) - duplicates.reach["far"]
        end = (
            duplicates.place.astype(np.int64)
            - duplicates.reach["near"]
            + self.texts.width
        )
        is_span_start = np.ones(len(start), bool)
        is_span_start[1:] = (start[1:] > end[:-1]) | (
            duplicates.doc[1:] != duplicates.doc[:-1]
        )
        start = start[is_span_start]
        end = end[np.roll(is_span_start, -1)]
        doc = duplicates.doc[is_span_start]

        segment_lengths = np.diff(
            np.stack([start, end], axis=1).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_lengths = Ragged(
            end - start, lengths_to_offsets(np.bincount(doc, minlength=len(self.rows)))
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": build_struct_list_array(
                    span_lengths.bounds,
                    start=start - offsets[doc],
                    end=end - offsets[doc],
                ),
                "kept": Ragged.of_lengths(
                    kept_bytes, np.diff(offsets) - span_lengths.sums()
                ).to_binary(),
            }
        )


class _DistinctSuffixes:
    """Suffixes in document order, deduplicated into the sorted ``records`` of their first occurrences (``firsts``)."""

    def __init__(self, block: _Block, suffixes: Suffixes):
        self.suffixes = suffixes
        self.records, self.firsts, self._record_of = block.texts.sort(suffixes)
        doc_ids = block.doc_ids[suffixes.doc]
        self.first_doc_ids = doc_ids[self.firsts]
        self._is_later = doc_ids > self.first_doc_ids[self._record_of]

    def spread(self, match_extents: np.ndarray) -> np.ndarray:
        """Map per-record match extents back to all suffixes. A copy in a later document matches its full extent."""
        return np.where(
            self._is_later, self.suffixes.reach, match_extents[self._record_of]
        )


class _SortedBlock:
    """Encodes a block's suffixes at non-unique anchors as sorted runs, and maps match results back to the suffixes."""

    def __init__(
        self, block: _Block, totals: pa.Table, hot_anchor: int, blocks: Blocks
    ):
        self._block = block
        counts = decode_total_counts(totals)[
            np.unique(block.anchor_fingerprints(), return_inverse=True)[1]
        ]
        self._shared = _DistinctSuffixes(block, block.anchors.take(counts > 1))

        text_order = np.argsort(self._shared.firsts)
        first_suffixes = self._shared.suffixes.take(self._shared.firsts[text_order])
        is_hot = counts[counts > 1][self._shared.firsts[text_order]] > hot_anchor
        suffixes, source_indices = split_into_windows(first_suffixes, is_hot)
        self._sent = _DistinctSuffixes(block, suffixes)
        self._source = text_order[source_indices]
        self._distance = first_suffixes.place[source_indices] - suffixes.place

        positions = suffixes.place[self._sent.firsts]
        texts = block.texts
        window_hashes, anchor_hashes = (
            texts.fingerprints(positions, length)
            for length in (texts.width, texts.anchor_width)
        )
        self._parts = blocks.part_of(
            np.where(
                is_hot[source_indices[self._sent.firsts]], window_hashes, anchor_hashes
            )
        )
        self._sending_order = np.argsort(self._parts, kind="stable")

    def runs(self) -> pa.Table:
        """Return one ``_RUN_SCHEMA`` row per partition, in the format read by :func:`_unpack_run`."""
        records = self._sent.records[self._sending_order]
        width = self._block.texts.width
        partitions, run_lengths = np.unique(self._parts, return_counts=True)
        fields = [
            Ragged.of_lengths(
                self._sent.first_doc_ids[self._sending_order].astype("<i8"), run_lengths
            ),
            Ragged.of_lengths(records[:, width:], run_lengths),
            *front_code(records[:, :width], run_lengths),
        ]
        # Use zstd because the shuffle codec only compresses repeated sequences, and front coding leaves few of those.
        compress = zstandard.ZstdCompressor(level=1).compress
        runs = [
            compress(b"".join(field.row(run).tobytes() for field in fields))
            for run in range(len(partitions))
        ]
        return build_partition_messages(
            self._block.number,
            partitions,
            suffixes=run_lengths,
            run=pa.array(runs, pa.binary()),
        )

    def repeated(self, match_extents: np.ndarray) -> Suffixes:
        """Return the suffixes that share windows with an earlier document, with ``reach`` narrowed to those windows."""
        sent_extents = self._sent.spread(match_extents[np.argsort(self._sending_order)])
        has_match = sent_extents["near"] <= sent_extents["far"]
        record_extents = empty_match_extents(len(self._shared.firsts))
        for bound, reducer in (("near", np.minimum), ("far", np.maximum)):
            reducer.at(
                record_extents[bound],
                self._source[has_match],
                (sent_extents[bound] + self._distance)[has_match].astype(np.uint8),
            )
        extents = self._shared.spread(record_extents)
        return self._shared.suffixes._replace(reach=extents).take(
            extents["near"] <= extents["far"]
        )


def _unpack_run(row: dict, width: int) -> tuple[Run, np.ndarray, np.ndarray]:
    """Decompress a run into its front-coded suffixes, their document ids, and the remaining bytes of their records."""
    count = row["suffixes"]
    data = zstandard.decompress(row["run"])
    doc_ids = np.frombuffer(data, "<i8", count)
    payloads = np.frombuffer(
        data,
        np.uint8,
        count * (max_anchor_offset(width) + MATCH_EXTENT_DTYPE.itemsize),
        doc_ids.nbytes,
    )
    encoded = data[doc_ids.nbytes + payloads.nbytes :]
    return Run(encoded[:count], encoded[count:]), doc_ids, payloads.reshape(count, -1)


def _find_earlier_windows(runs: pa.Table, width: int) -> pa.Table:
    """Merge a partition's runs and return, per suffix, the extent of its windows that occur in an earlier document."""
    encoded_runs, doc_ids, payloads = zip(
        *(_unpack_run(run, width) for run in runs.to_pylist())
    )
    order, suffix_lcps = merge_runs(encoded_runs, width)
    doc_ids = np.concatenate(doc_ids)[order]
    payloads = np.concatenate(payloads)[order]
    left_contexts = payloads[:, : -MATCH_EXTENT_DTYPE.itemsize]
    extents = (
        payloads[:, -MATCH_EXTENT_DTYPE.itemsize :].ravel().view(MATCH_EXTENT_DTYPE)
    )
    contexts, context_ids = np.unique(
        left_contexts.ravel().view(f"S{left_contexts.shape[1]}"), return_inverse=True
    )
    context_lcps = common_prefix_lengths(
        contexts.view(np.uint8).reshape(len(contexts), -1)
    )

    match_extents = empty_match_extents(len(order))
    for distance in range(left_contexts.shape[1] + 1):
        # Two windows starting this far before their anchors are equal if they match on both sides of the anchor.
        candidates = np.flatnonzero(
            (extents["near"] <= distance) & (distance <= extents["far"])
        )
        suffix_group = np.cumsum(suffix_lcps < width - distance)[candidates]
        context_group = np.cumsum(context_lcps < distance)[context_ids[candidates]]
        windows, window_ids = np.unique(
            suffix_group << 32 | context_group, return_inverse=True
        )
        min_doc_ids = np.full(len(windows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[candidates])
        duplicates = order[candidates[doc_ids[candidates] > min_doc_ids[window_ids]]]
        match_extents["near"][duplicates] = np.minimum(
            match_extents["near"][duplicates], distance
        )
        match_extents["far"][duplicates] = distance
    return build_responses(
        runs, Ragged.of_lengths(match_extents, runs["suffixes"].to_numpy())
    )
