import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ranklake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ranklake.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def brute_force_near_dedup(rows, config=SimilarityConfig()):
    texts = {text or "" for _, text in rows}
    shingle_counts = {}
    for text in texts:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
    texts_by_shingle = defaultdict(list)
    for text in sorted(texts):
        for shingle in shingle_counts[text]:
            texts_by_shingle[shingle].append(text)

    def idf(shingle):
        normalised_idf = math.log(
            (len(texts) + 1) / len(texts_by_shingle[shingle])
        ) / math.log(len(texts) + 1)
        return config.idf_floor + (1 - config.idf_floor) * normalised_idf

    weights = {
        text: Counter(
            {shingle: n * idf(shingle) for shingle, n in shingle_counts[text].items()}
        )
        for text in texts
    }
    clusters = {text: {text} for text in texts}
    for a, b in {
        pair
        for group in set(map(tuple, texts_by_shingle.values()))
        for pair in itertools.combinations(group, 2)
    }:
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        if (
            intersection / (weights[a].total() + weights[b].total() - intersection)
            >= config.threshold
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[min(clusters[text or ""])].append(doc_id)
    for members in ids_by_cluster.values():
        yield from (
            (doc_id, min(set(members) - {None}, default=None), len(members))
            for doc_id in members
        )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_clusters():
    """Build clusters near the similarity threshold: variants with and without their original, an edit chain and exact duplicates."""
    rng = random.Random(1)
    texts = [
        generate_text("star", 120),
        *(edited(generate_text("star", 120), 1 + n % 4, rng) for n in range(60)),
    ]
    texts += [edited(generate_text("cloud", 110), 1 + n % 2, rng) for n in range(40)]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: edited(text, 2, rng),
        initial=generate_text("chain", 150),
    )
    texts += [generate_text("copied", 40)] * 70 + [
        generate_text(n, 50) + generate_text("footer", 60) for n in range(20)
    ]
    texts += [
        "Two words",
        "two, WORDS!",
        "two words more",
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_clusters_match_brute_force_with_small_tiles_and_blocks(spark, nothing_fits):
    rows = make_near_duplicate_clusters() + make_edge_case_documents()
    actual = cluster_near_duplicates(
        documents(spark, rows), block_bytes=20_000, tile_load=1_500
    ).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows))


def test_clusters_match_brute_force_on_sample_corpus_and_long_texts(spark, corpus_dir):
    long_text = generate_text("long", 60_000)
    rows = [
        (-1, long_text),
        (-2, edited(long_text, 700, random.Random(1))),
        (-3, long_text[:300_000] + generate_text("other end", 30_000)),
    ]
    rows += read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows))
    assert sorted(actual)[:3] == [(-3, -3, 1), (-2, -2, 2), (-1, -2, 2)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    docs_df = documents(
        spark,
        [(3, text), (2, text + "more"), (None, text), *make_edge_case_documents()],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 900, 902, 903, None, -5, 904, 904, 905]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 100, 5000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=400, rows=5)
    elements = rng.integers(1 << 63, size=size, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 5, (2, size)).astype(np.float32)
    collision_rate = np.mean(
        sampler.sample(elements, weights_a) == sampler.sample(elements, weights_b)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.035,
    )
