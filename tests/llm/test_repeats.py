"""Data skew tests: a heavily duplicated row must not overload a single task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ranklake.llm.maxscore import search_top_k
from ranklake.llm.packing import pack_documents
from ranklake.llm.repeats import number_duplicate_rows
from ranklake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id bigint, text string"
PASSAGE = "The same row was delivered again and again, with nothing to tell one delivery from the next."
NUM_COPIES = 600


@pytest.fixture(scope="module")
def crowded(spark):
    return spark.createDataFrame(
        [(1, PASSAGE[:60]), *[(2, PASSAGE)] * NUM_COPIES, (3, PASSAGE), (4, None)],
        SCHEMA,
    )


def get_largest_task_share(df):
    rows_by_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_by_task.values()) / rows_by_task.total()


@pytest.mark.parametrize("limits", ["spark", "nothing_fits"])
def test_numbers_only_heavily_duplicated_rows_and_preserves_all_rows(
    spark, limits, request
):
    request.getfixturevalue(limits)
    frequent_rows = [(1, "a"), (None, "a"), (0, "a"), (1, None), (1, ""), (None, None)]
    rare_rows = [(2, "a"), (2, "a"), (1, "b" * 5000)]
    docs_df = spark.createDataFrame(frequent_rows * 9 + rare_rows, SCHEMA).withColumns(
        {"copy": F.lit(7), "repeats": F.lit(7)}
    )
    numbered_df, text_bytes = number_duplicate_rows(docs_df, 100)
    expected = [
        (*row, copy_index) for row in frequent_rows for copy_index in range(9)
    ] + [(*row, 0) for row in rare_rows]
    assert Counter(map(tuple, numbered_df.collect())) == Counter(expected)
    assert text_bytes == sum(len(text or "") for _, text, _ in expected)


def test_numbering_empty_input_returns_no_rows(spark):
    numbered_df, text_bytes = number_duplicate_rows(
        spark.createDataFrame([], SCHEMA), 0
    )
    assert (numbered_df.count(), text_bytes) == (0, 0)


def test_substring_dedup_distributes_duplicate_rows_across_tasks(crowded):
    result_df = remove_repeated_passages(crowded, block_bytes=4096)
    removed = Counter(
        (row.doc_id, row.n_bytes - len(row.kept)) for row in result_df.collect()
    )
    assert removed == {(1, 0): 1, (2, 60): NUM_COPIES, (3, len(PASSAGE)): 1, (4, 0): 1}
    assert get_largest_task_share(result_df) < 0.4


def test_packing_distributes_duplicate_rows_across_tasks(crowded, encode):
    result_df = pack_documents(crowded, shard_bytes=8192)
    pieces = result_df.collect()
    assert sum(piece.length for piece in pieces if piece.doc_id == 2) == NUM_COPIES * (
        len(encode(PASSAGE).ids) + 1
    )
    assert get_largest_task_share(result_df) < 0.4
    assert sorted(
        pack_documents(crowded.repartition(7), shard_bytes=8192).collect()
    ) == sorted(pieces)


def test_search_returns_duplicate_candidates_up_to_k(spark):
    schema = "vec_id bigint, vector map<bigint, bigint>"
    queries_df = spark.createDataFrame([(0, {0: 1}), (9, {0: -1})], schema)
    candidates_df = spark.createDataFrame(
        [(1, {0: 5})] * 2 + [(2, {0: 3})] * NUM_COPIES + [(3, {0: 4})], schema
    )
    hits = sorted(search_top_k(queries_df, candidates_df, k=4).collect())
    assert [hit.vec_id for hit in hits] == [1, 1, 3, 2, 2, 2, 2, 2]
