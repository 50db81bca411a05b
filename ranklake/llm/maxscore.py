"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Vectors are sparse maps from terms to signed integer weights. Candidates are hash-partitioned into shards and queries
into blocks, both of bounded size, and each task searches one shard's inverted index for one query block. The k results
per shard are then merged for each query. Nothing is broadcast or collected.
"""

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged
from ranklake.operators.ranking import top_n_per_group
from ranklake.workspace import materialize

_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# Each shard is searched in geometrically growing segments, so the pruning threshold is already high by the time the
# large segments are reached.
_FIRST_SEGMENT, _SEGMENT_GROWTH = 1024, 16
_MIN_QUERIES_PER_TASK = 32


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each ``vec_id`` with a ``vector`` mapping each dimension of its ``embedding`` to ``floor(scale * x)``.

    Null embeddings and those with a null or non-finite component are dropped. Weights are clamped to the int64 range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        "embedding",
        lambda x, i: F.struct(i.cast("long"), F.floor(x.cast("double") * scale)),
    )
    return embeddings.where(is_finite).select(
        "vec_id", F.map_from_entries(entries).alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    task_postings: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of type ``map<bigint, bigint>``. A task holds about ``task_postings``
    entries from each input; this setting does not affect the result.

    Ties go to the smaller id. Missing terms have weight 0, so vectors may be empty or differ in length, and zero or
    negative scores are ranked normally. Rows with a null id or vector are ignored, and null weights count as 0.
    Duplicate candidates are ranked separately, and queries with the same id share one result list. Scores that overflow
    int64 are computed exactly and clamped in the output. If either input is empty, the result is empty.
    """
    queries, candidates = (
        materialize(_prune_duplicate_vectors(df, k)) for df in (queries, candidates)
    )
    (query_count, query_load), (_, candidate_load) = (
        df.agg(F.count("*"), F.coalesce(F.sum(F.size("vector") + 1), F.lit(1))).first()
        for df in (queries, candidates)
    )
    num_shards = math.ceil(candidate_load / task_postings)
    blocks_for_parallelism = min(
        queries.sparkSession.sparkContext.defaultParallelism / num_shards,
        query_count / _MIN_QUERIES_PER_TASK,
    )
    num_blocks = math.ceil(max(query_load / task_postings, blocks_for_parallelism))

    def group_by_cell(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        cells = df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id", F.map_values("vector")), F.lit(num_partitions)),
        ).withColumn(replica_col, replica_ids)
        cells = cells.select(
            (F.col("shard").cast("long") * num_blocks + F.col("block")).alias("cell"),
            "vec_id",
            "vector",
        )
        # Cells are CPU-intensive relative to their size in bytes, so Spark must not coalesce these partitions.
        return cells.repartition(
            min(2 * num_shards * num_blocks, 1 << 20), "cell"
        ).groupBy("cell")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    query_groups = group_by_cell(queries, "block", num_blocks, "shard", num_shards)
    candidate_groups = group_by_cell(
        candidates, "shard", num_shards, "block", num_blocks
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    return top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], k
    ).withColumnRenamed("position", "rank")


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop rows with nulls and cap duplicates at ``k``. Duplicates share a task, and ``k`` already fill a result."""
    entries = F.map_entries(F.col("vector").cast("map<bigint, bigint>")).alias(
        "entries"
    )
    counts = (
        vectors.select(F.col("vec_id").cast("long"), entries)
        .dropna()
        .groupBy("vec_id", "entries")
        .count()
    )
    copies = F.array_repeat(
        F.map_from_entries("entries"), F.least("count", F.lit(k)).cast("int")
    )
    return counts.select("vec_id", F.explode(copies).alias("vector"))


class Postings(NamedTuple):
    """A term's posting list in a segment: ascending ``rows``, their ``weights``, and the min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    least: int
    greatest: int


class Segment:
    """An inverted index over a subset of the candidates, sorted by id."""

    def __init__(self, candidates: pa.Table):
        self.ids = candidates["vec_id"].to_numpy()
        terms, weights = _entries(candidates["vector"])
        order = np.argsort(terms.values, kind="stable")
        self._terms, counts = np.unique(terms.values, return_counts=True)
        self._rows, self._weights = (
            Ragged.of_lengths(values[order], counts)
            for values in (terms.owners, weights.values)
        )
        self._opened: dict[int, Postings | None] = {}

    def postings(self, term: int) -> Postings | None:
        if term not in self._opened:
            idx = np.searchsorted(self._terms, term)
            self._opened[term] = None
            if idx < len(self._terms) and self._terms[idx] == term:
                weights = self._weights.row(idx)
                self._opened[term] = Postings(
                    self._rows.row(idx), weights, int(weights.min()), int(weights.max())
                )
        return self._opened[term]

    def above(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of candidates that score above ``threshold``.

        The terms with the smallest upper bounds are non-essential as long as those bounds sum to at most the threshold:
        they cannot qualify a candidate on their own. Posting lists of essential terms are scanned in full. The rest are
        probed in descending order of upper bound, only for candidates that can still exceed the threshold.
        """
        terms = [
            (weight, postings)
            for term, weight in query.items()
            if weight and (postings := self.postings(term))
        ]
        terms.sort(key=lambda pair: _score_upper_bound(*pair))
        cumulative_bounds = list(
            accumulate(_score_upper_bound(*pair) for pair in terms)
        )
        num_non_essential = bisect_right(cumulative_bounds, threshold)
        fits_int64 = (
            sum(abs(weight) * max(-p.least, p.greatest) for weight, p in terms)
            < _INT64_INFO.max // 2
        )

        scores = np.zeros(len(self.ids), np.int64 if fits_int64 else object)
        for weight, postings in terms[num_non_essential:]:
            np.add.at(
                scores,
                postings.rows,
                postings.weights.astype(scores.dtype, copy=False) * weight,
            )
        rows = np.arange(len(scores))
        for i in reversed(range(num_non_essential)):
            rows = rows[scores[rows] > threshold - cumulative_bounds[i]]
            if not len(rows):
                break
            weight, postings = terms[i]
            positions = postings.rows[:-1].searchsorted(rows)
            positions = positions[postings.rows[positions] == rows]
            scores[postings.rows[positions]] += (
                postings.weights[positions].astype(scores.dtype, copy=False) * weight
            )
        rows = rows[scores[rows] > threshold]
        return self.ids[rows], scores[rows]


def _score_upper_bound(weight: int, postings: Postings) -> int:
    """Return a term's maximum contribution to a score. It contributes 0 to candidates that lack the term."""
    return max(weight * postings.least, weight * postings.greatest, 0)


def _entries(vectors: pa.ChunkedArray) -> tuple[Ragged, Ragged]:
    """Return the terms and weights of each vector as ragged arrays."""
    maps = vectors.combine_chunks()
    offsets = maps.offsets.to_numpy()
    span = slice(offsets[0], offsets[-1])
    return tuple(
        Ragged(array[span].fill_null(0).to_numpy(), offsets - offsets[0])
        for array in (maps.keys, maps.items)
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    segments = []
    size = _FIRST_SEGMENT
    while len(shard) and len(queries):
        segments.append(Segment(shard[:size]))
        shard, size = shard[size:], size * _SEGMENT_GROWTH
    if not segments:
        return _HIT_SCHEMA.empty_table()

    hits, (terms, weights) = [], _entries(queries["vector"])
    for i, query_id in enumerate(queries["vec_id"].to_pylist()):
        query, top_k = dict(zip(terms.row(i).tolist(), weights.row(i).tolist())), []
        for segment in segments:
            # Ids increase across segments, so later candidates lose ties and must strictly exceed the threshold.
            ids, scores = segment.above(
                query, top_k[-1][1] if len(top_k) == k else -math.inf
            )
            order = np.argsort(-scores, kind="stable")
            order = (order[ids[order] != query_id] if skip_own_id else order)[:k]
            top_k = sorted(
                [*top_k, *zip(ids[order].tolist(), scores[order].tolist())],
                key=lambda hit: -hit[1],
            )[:k]
        hits += [
            (query_id, vec_id, min(max(score, _INT64_INFO.min), _INT64_INFO.max))
            for vec_id, score in top_k
        ]
    return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), _HIT_SCHEMA)
