import math
import random

import pyarrow as pa
import pytest

from ranklake.llm import queries, statements
from ranklake.llm.maxscore import Segment, quantise, search_top_k
from tests.llm.corpora import assert_same_rows, run_sql, table

VECTOR_TYPE = pa.map_(pa.int64(), pa.int64())


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=VECTOR_TYPE)


def inner_product(left, right):
    return sum((weight or 0) * (right.get(term) or 0) for term, weight in left.items())


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in candidate_rows
            if vec_id not in (None, query_id) and vector is not None
        ]
        top_k = sorted(
            (-inner_product(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, vec_id, min(-score, 2**63 - 1))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def generate_sparse_rows(num_rows):
    """Generate sparse vectors with small positive and negative weights, so that many scores tie."""
    rng = random.Random(num_rows)
    return [
        (
            n,
            {
                term: rng.randint(-4, 4)
                for term in rng.sample(range(30), rng.randrange(12))
            },
        )
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("task_postings", [1 << 20, 200])
def test_search_matches_brute_force_regardless_of_sharding(spark, task_postings):
    rows = generate_sparse_rows(2500) + [
        (7, {1: 4, 2: 4}),
        (7, {1: 4, 2: 4}),
        (None, {1: 9}),
        (-1, None),
        (-2, {3: None}),
    ]
    rows += [(-3, {99: 2**62}), (-4, {99: 2**40}), (9999, {99: 5})]
    query_rows = [*rows[10:60], (-4, {99: 2**40}), (-9, {}), (-8, {1234: 1})]
    result_df = search_top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        5,
        task_postings=task_postings,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(query_rows, rows, 5))


@pytest.mark.parametrize("threshold", [-math.inf, -3, 0, 10, 25, 1000])
def test_pruning_keeps_all_candidates_above_threshold(threshold):
    rows = generate_sparse_rows(400)
    segment = Segment(
        pa.table(
            {
                "vec_id": range(400),
                "vector": pa.array([vector for _, vector in rows], VECTOR_TYPE),
            }
        )
    )
    for _, query in rows[:40]:
        scores = {vec_id: inner_product(query, vector) for vec_id, vector in rows}
        assert dict(zip(*segment.above(query, threshold))) == {
            n: s for n, s in scores.items() if s > threshold
        }


def test_excludes_null_and_non_finite_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    quantised_df = quantise(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    )
    assert dict(quantised_df.collect()) == {1: {0: 512, 1: -1}, 2: {0: 1024}, 3: {}}
    assert sorted(
        search_top_k(quantised_df.where("vec_id = 1"), quantised_df).collect()
    ) == [(1, 1, 2, 512 * 1024), (1, 2, 3, 0)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, generate_sparse_rows(5))
    empty_df = make_vectors_df(spark, [])
    assert (
        search_top_k(vectors_df, empty_df).collect()
        == search_top_k(empty_df, vectors_df).collect()
        == []
    )


def test_sample_corpus_results_match_sql(spark, corpus_dir):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert_same_rows(
        result_df.collect(), run_sql(corpus_dir, statements.NEAREST_VECTORS)
    )
