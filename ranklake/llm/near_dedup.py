"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

1. Deduplicate identical texts, and weight shingles by their document frequency across all distinct texts.
2. Filter out texts whose fraction of weight in shared shingles is below the threshold, since they cannot match any
   other text. MinHash the rest and assign each to one LSH bucket per band.
3. Compare each text with two pivots and a subset of the other members of its largest bucket. This merges a cluster
   of near duplicates in linear time, regardless of its size.
4. Check all remaining pairs in buckets that still contain multiple clusters, so no edge is missed.

Comparisons run in tiles of bounded size. Each tile skips pairs it has already merged and returns one edge per member,
so candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged, rebatch_by_bytes
from ranklake.llm.blocks import BLOCK_BYTES, REQUEST_SCHEMA, Blocks, decode_total_counts
from ranklake.llm.tables import join_summary, total_text_bytes, to_valid_utf8
from ranklake.llm.weighted_minhash import (
    TOLERANCE,
    WeightedMinHashSampler,
    weighted_jaccard,
)
from ranklake.llm.words import hash_shingles, hash_words
from ranklake.operators.components import connected_components
from ranklake.operators.distribution import broadcast_if_small, shuffled
from ranklake.workspace import materialize, materialized

_BATCH_BYTES = 1 << 20
_SKETCH_SCHEMA = "key binary, shingles binary, weights binary, total double, centrality double, buckets array<bigint>"
# Load that each text's buckets and metadata add to a tile, measured in shingles.
_ROW_OVERHEAD = 200


class SimilarityConfig(NamedTuple):
    """Similarity and LSH settings for near-duplicate detection.

    A shingle's weight is its count in the text times its inverse document frequency ``ln((N + 1) / df)``, scaled to
    range from ``idf_floor`` for a shingle in every text to 1 for a shingle in only one. Without a floor, near
    duplicates would score as less similar the more of them there are. The default bands miss one in 14,000 pairs
    exactly at the threshold, and one in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 24
    rows: int = 5

    def idf(self, frequencies: np.ndarray, text_count: int) -> np.ndarray:
        return 1 - (1 - self.idf_floor) * np.log(frequencies) / math.log(text_count + 1)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    tile_load: int = 200_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``class_size`` in rows.

    A cluster contains all documents transitively connected by identical or similar texts. Each tile compares about
    ``tile_load`` shingles against as many others. Neither ``tile_load`` nor ``block_bytes`` affects the result.

    Case and ASCII punctuation are ignored. Null text is treated as empty, texts without words match only identical
    texts, a text shorter than a shingle forms one shingle, and long texts are compared in full. Duplicate rows and null
    ids are clustered normally; a cluster with only null ids has a null ``class_id``. Empty input returns no rows.
    """
    return _assign_clusters(docs, similarity, block_bytes, tile_load).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    tile_load: int = 200_000,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each :func:`cluster_near_duplicates` cluster.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, any one is kept.
    """
    clusters = _assign_clusters(docs, similarity, block_bytes, tile_load)
    canonical_keys = clusters.where("is_first").select(
        F.struct("doc_id", "key").alias("identity")
    )
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.struct("doc_id", _text_hash_key()).alias("identity"),
    )
    return (
        keyed.join(shuffled(canonical_keys), "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("doc.*")
    )


@materialized
def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int, tile_load: int
) -> DataFrame:
    doc_keys = materialize(docs.select("doc_id", _text_hash_key()))
    sketches = materialize(
        _build_sketches(
            docs, doc_keys.select("key").distinct().count(), similarity, block_bytes
        )
    )
    members = materialize(_bucket_members(sketches))

    def find_components(tiles: DataFrame) -> DataFrame:
        tiled = tiles.join(shuffled(sketches), "key").groupBy("tile")
        edges = tiled.applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity.threshold),
            "node binary, other binary",
        )
        return broadcast_if_small(materialize(connected_components(edges)))

    first_pass = find_components(_build_primary_tiles(members, tile_load))
    second_pass = find_components(
        _build_remaining_tiles(
            materialize(_with_cluster_labels(members, first_pass)), tile_load
        )
    )
    doc_keys = materialize(_with_cluster_labels(doc_keys, first_pass, second_pass))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "key")
    clusters = doc_keys.groupBy("class").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    labels = {"class_id": F.col("first.doc_id"), "is_first": sort_key == F.col("first")}
    return (
        join_summary(doc_keys, clusters, "class")
        .withColumns(labels)
        .drop("class", "first")
    )


def _text_hash_key() -> Column:
    return F.unhex(F.md5(to_valid_utf8())).alias("key")


def _with_cluster_labels(texts: DataFrame, *component_mappings: DataFrame) -> DataFrame:
    """Add the cluster label ``class``, starting from each text's key and applying each component mapping in order."""
    texts = texts.withColumn("class", F.col("key"))
    for mapping in component_mappings:
        joined = texts.join(mapping.toDF("class", "component"), "class", "left")
        texts = joined.withColumn("class", F.coalesce("component", "class")).drop(
            "component"
        )
    return texts


def _build_sketches(
    docs: DataFrame, text_count: int, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build a sketch (``_SKETCH_SCHEMA``) for each distinct text that could be similar to another."""
    blocks = Blocks.of(docs.sparkSession, total_text_bytes(docs), block_bytes)
    keyed = docs.select(_text_hash_key(), to_valid_utf8()).mapInArrow(
        _hash_distinct_texts, "key binary, words binary"
    )
    keyed = keyed.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(blocks.count)).cast("int")
    )
    texts = (
        blocks.deal(keyed, "block").dropDuplicates(["block", "key"]).groupBy("block")
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, indices_by_text, _ = _shingle_counts(block, similarity)
        return blocks.request_totals(
            block["block"][0].as_py(), shingles, np.bincount(indices_by_text.values)
        )

    def compute_sketches(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _sketch_block(block, decode_total_counts(totals), text_count, similarity)

    totals = blocks.add_up(texts.applyInArrow(count_shingles, REQUEST_SCHEMA))
    return texts.cogroup(blocks.gather(totals, "block")).applyInArrow(
        compute_sketches, _SKETCH_SCHEMA
    )


def _hash_distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word hashes of each text, deduplicating texts within the partition."""
    seen = set()
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        new_rows = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen
        }
        seen.update(new_rows)
        texts = batch.take(pa.array(new_rows.values(), pa.int64()))
        yield pa.record_batch(
            {"key": texts["key"], "words": hash_words(texts["text"]).to_binary()}
        )


def _shingle_counts(
    block: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return a block's sorted distinct shingles, each text's ascending indices into them, and the per-text counts."""
    occurrences = hash_shingles(
        Ragged.of(block["words"], "<u4"), similarity.shingle_words
    )
    shingles, indices = np.unique(occurrences.values, return_inverse=True)
    pairs, counts = np.unique(occurrences.owners << 32 | indices, return_counts=True)
    return (
        shingles,
        Ragged.of_lengths(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(block))
        ),
        counts,
    )


def _sketch_block(
    block: pa.Table,
    frequencies: np.ndarray,
    text_count: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    distinct_shingles, (indices, bounds), counts = _shingle_counts(block, similarity)
    shingles = Ragged(distinct_shingles[indices], bounds)
    weights = Ragged(
        (counts * similarity.idf(frequencies, text_count)[indices]).astype("<f4"),
        bounds,
    )
    is_shared = (frequencies > 1)[indices]
    total_weight = Ragged(weights.values.astype(np.float64), bounds).sums()
    shared_weight = Ragged(weights.values.astype(np.float64) * is_shared, bounds).sums()
    can_match = (total_weight > 0) & (
        shared_weight >= (similarity.threshold - TOLERANCE) * total_weight
    )

    sampler = WeightedMinHashSampler(similarity.bands, similarity.rows)
    candidates = np.flatnonzero(can_match)
    buckets = np.array(
        [sampler.band_hashes(shingles.row(i), weights.row(i)) for i in candidates],
        np.int64,
    )
    mask = is_shared & np.repeat(can_match, shingles.lengths)
    lengths = Ragged(is_shared, bounds).sums()[candidates]
    return pa.table(
        {
            "key": block["key"].take(candidates),
            "shingles": Ragged.of_lengths(shingles.values[mask], lengths).to_binary(),
            "weights": Ragged.of_lengths(weights.values[mask], lengths).to_binary(),
            "total": total_weight[candidates],
            # Shared minus unique weight: the source of many edited copies shares the most and has no unique shingles.
            "centrality": (2 * shared_weight - total_weight)[candidates],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(candidates) + 1) * similarity.bands, buckets.ravel()
            ),
        }
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the bucket's ``size`` (total load) and two ``pivots``."""
    load = (F.length("weights") / 4 + _ROW_OVERHEAD).alias("load")
    members = sketches.select(
        "key", "centrality", load, F.explode("buckets").alias("bucket")
    )
    pivots = (
        F.max(F.struct(sort_key, "key"))["key"]
        for sort_key in (F.col("centrality"), F.xxhash64("key"))
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.sum("load").alias("size"),
        F.array(*pivots).alias("pivots"),
    )
    return join_summary(
        members.drop("centrality"), buckets.where("texts > 1").drop("texts"), "bucket"
    )


def _hash_partition(key: str, num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_partitions)


def _build_primary_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign each text to one slice of its largest bucket, and replicate that bucket's pivots to all its slices."""
    primary = (
        members.groupBy("key")
        .agg(F.max(F.struct("size", "bucket", "pivots")).alias("home"))
        .select("key", "home.*")
    )
    tile = F.xxhash64(
        "bucket", _hash_partition("key", F.ceil(F.col("size") / tile_load))
    ).alias("tile")
    return _with_cluster_labels(
        primary.select(
            tile, F.explode(F.array_append("pivots", F.col("key"))).alias("key")
        ).distinct()
    )


def _build_remaining_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Build tiles covering every pair of texts that share a bucket but are still in different clusters.

    Texts are grouped by the dominant cluster of their largest such bucket, and by whether they already belong to it
    (``settled``). Groups are hash-partitioned into slices, and a tile is a pair of slices. A text is sent only to tiles
    with groups it shares a bucket with, and ``settled`` texts need no comparison within their own group.
    """
    cluster_loads = members.groupBy("bucket", "class").agg(F.sum("load").alias("load"))
    dominant_clusters = cluster_loads.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("load", "class"))["class"].alias("main"),
    )
    members = join_summary(
        members, dominant_clusters.where("classes > 1").drop("classes"), "bucket"
    )

    primary = members.groupBy("key", "class", "load").agg(
        F.max(F.struct("size", "bucket", "main"))["main"].alias("home")
    )
    is_member = F.col("home") == F.col("class")
    texts = materialize(
        primary.withColumns(
            {"settled": is_member, "group": F.xxhash64("home", is_member)}
        ).drop("home")
    )
    groups = texts.groupBy("group").agg(
        F.ceil(F.sum("load") / tile_load).alias("slices")
    )
    texts = materialize(join_summary(texts, groups, "group"))

    members = members.select("bucket", "key").join(broadcast_if_small(texts), "key")
    bucket_groups = members.groupBy(
        "bucket", F.struct("group", "slices").alias("other")
    ).count()
    pairs = (
        join_summary(members, bucket_groups, "bucket")
        .where(
            (F.col("group") != F.col("other.group"))
            | (~F.col("settled") & (F.col("count") > 1))
        )
        .select(
            "key",
            "class",
            "other",
            F.xxhash64("group", _hash_partition("key", F.col("slices"))).alias("own"),
        )
        .distinct()
        .withColumn(
            "slice",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("other.slices") - 1)),
        )
    )
    other_id = F.xxhash64("other.group", "slice")
    return pairs.select(
        F.xxhash64(F.least("own", other_id), F.greatest("own", other_id)).alias("tile"),
        "key",
        "class",
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges that merge clusters wherever two texts in the tile share a bucket and meet the threshold."""
    shingles = Ragged.of(tile["shingles"], "<u8")
    weights = Ragged.of(tile["weights"], "<f4").values
    totals = tile["total"].to_numpy()
    clusters = tile["class"].combine_chunks().dictionary_encode()
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    cluster_ids = clusters.indices.to_numpy()
    roots = np.arange(len(clusters.dictionary))

    pending = np.argsort(-tile["centrality"].to_numpy())
    while len(pending) > 1:
        idx, pending = pending[0], pending[1:]
        root = roots[cluster_ids[idx]]
        candidates = pending[roots[cluster_ids[pending]] != root]
        candidates = candidates[(buckets[candidates] == buckets[idx]).any(axis=1)]
        if len(candidates):
            matches = candidates[
                weighted_jaccard(shingles, weights, totals, idx, candidates)
                >= threshold - TOLERANCE
            ]
            roots[np.isin(roots, roots[cluster_ids[matches]])] = root
    return pa.table(
        {"node": clusters.dictionary, "other": clusters.dictionary.take(roots)}
    )
