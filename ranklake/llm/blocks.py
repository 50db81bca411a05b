"""Partition a corpus into blocks of bounded size, and count fingerprints across all blocks.

A corpus has one shingle per word and about one anchor per dozen bytes. Shuffling a row for each would take many
times the corpus size, so they are packed: each block sends every partition of the fingerprint space one row with
its distinct fingerprints in that partition, and gets one row of totals back. Even a very frequent fingerprint is
sent only once per block.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from ranklake.llm.arrays import Ragged
from ranklake.operators.distribution import task_count

BLOCK_BYTES = 8 << 20
REQUEST_SCHEMA = "block int, part int, fingerprints binary, counts binary"
RESPONSE_SCHEMA = "block int, part int, answers binary"

# The top 24 bits of a fingerprint determine its partition, and only the remaining bits are sent. Partitions hold
# about a million fingerprints at any corpus size, so about one in a million collides and shares another's count.
_SENT_FINGERPRINT_BYTES = 5
_PARTITION_BITS = 64 - 8 * _SENT_FINGERPRINT_BYTES


class Blocks(NamedTuple):
    """The number of corpus blocks and of tasks processing them. There are as many fingerprint partitions as blocks."""

    count: int
    tasks: int

    @classmethod
    def of(
        cls, spark: SparkSession, text_bytes: int, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        num_tasks = task_count(spark, text_bytes)
        return cls(
            num_tasks * max(1, math.ceil(text_bytes / block_bytes / num_tasks)),
            num_tasks,
        )

    def deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Repartition by the block or partition id in ``id_col``, giving each task the same number of ids."""
        return df.repartitionById(self.tasks, id_col)

    def gather(self, df: DataFrame, id_col: str) -> GroupedData:
        return self.deal(df, id_col).groupBy(id_col)

    def part_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the partition id of each uint64 fingerprint. Ids are non-decreasing in the fingerprint value."""
        return (
            (fingerprints >> (64 - _PARTITION_BITS)) * self.count >> _PARTITION_BITS
        ).astype(np.int32)

    def request_totals(
        self, block_id: int, fingerprints: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build a block's ``REQUEST_SCHEMA`` rows from its sorted, distinct fingerprints and their local counts."""
        truncated = (
            fingerprints.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_SENT_FINGERPRINT_BYTES]
        )
        packed = (
            np.ascontiguousarray(truncated).ravel().view(f"V{_SENT_FINGERPRINT_BYTES}")
        )
        partition_ids, sizes = np.unique(self.part_of(fingerprints), return_counts=True)
        return build_partition_messages(
            block_id,
            partition_ids,
            fingerprints=Ragged.of_lengths(packed, sizes).to_binary(),
            counts=Ragged.of_lengths(counts.astype("<u4"), sizes).to_binary(),
        )

    def add_up(self, requests: DataFrame) -> DataFrame:
        """Sum counts across blocks into ``RESPONSE_SCHEMA`` rows. Decode them with :func:`decode_total_counts`."""
        return self.gather(requests, "part").applyInArrow(_add_up, RESPONSE_SCHEMA)


def build_partition_messages(
    block_id: int, partition_ids: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build one message row from a block to each partition, with ``columns`` as the payload."""
    return pa.table(
        {
            "block": np.full(len(partition_ids), block_id, np.int32),
            "part": partition_ids,
            **columns,
        }
    )


def build_responses(requests: pa.Table, results: Ragged) -> pa.Table:
    """Build one ``RESPONSE_SCHEMA`` row for each request that a partition received."""
    return requests.select(["block", "part"]).append_column(
        "answers", results.to_binary()
    )


def decode_responses(responses: pa.Table, dtype: np.dtype | str) -> np.ndarray:
    """Decode a block's responses into a flat array, in request order."""
    return Ragged.of(responses.sort_by("part")["answers"], dtype).values


def decode_total_counts(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each fingerprint that a block requested. Counts saturate at 2^32 - 1."""
    return decode_responses(responses, "<u4")


def _add_up(requests: pa.Table) -> pa.Table:
    counts = Ragged.of(requests["counts"], "<u4")
    padded = np.zeros((len(counts.values), 8), np.uint8)
    padded[:, :_SENT_FINGERPRINT_BYTES] = Ragged.of(
        requests["fingerprints"]
    ).values.reshape(-1, _SENT_FINGERPRINT_BYTES)
    _, inverse = np.unique(padded.ravel().view("<u8"), return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse, counts.values), np.iinfo(np.uint32).max
    ).astype("<u4")
    return build_responses(requests, Ragged(totals[inverse], counts.bounds))
