"""Tests for cluster conditions: task failures, reordered rows and executors without this package installed."""

import subprocess
import sys
from pathlib import Path

import pytest

from ranklake.llm.near_dedup import cluster_near_duplicates
from ranklake.llm.packing import pack_documents
from ranklake.llm.substring_dedup import remove_repeated_passages
from tests.helpers import fail_first_task_attempt
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)

ROWS = [
    (doc_id, generate_text(doc_id % 7, 120) + generate_text(doc_id, 3))
    for doc_id in range(30)
] + make_edge_case_documents()


@pytest.fixture
def disturbed(spark):
    return fail_first_task_attempt(documents(spark, ROWS[::-1]).repartition(5))


def test_substring_dedup_is_deterministic_under_retries_and_reordering(disturbed):
    actual = [
        (row.doc_id, bytes(row.kept))
        for row in remove_repeated_passages(disturbed).collect()
    ]
    assert_same_rows(
        actual,
        [
            (row[0], row[-1])
            for row in test_substring_dedup.brute_force_substring_dedup(ROWS, 50)
        ],
    )


def test_near_dedup_is_deterministic_under_retries_and_reordering(disturbed):
    assert_same_rows(
        cluster_near_duplicates(disturbed).collect(),
        test_near_dedup.brute_force_near_dedup(ROWS),
    )


def test_packing_is_deterministic_under_retries_and_reordering(spark, disturbed):
    assert_same_rows(
        *(
            pack_documents(docs_df, shard_bytes=5_000).collect()
            for docs_df in (disturbed, documents(spark, ROWS))
        )
    )


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.append({str(Path(__file__).parents[2])!r})
from ranklake.llm.packing import pack_documents
from ranklake.session import build_session
print(pack_documents(build_session("local[1]").sql("SELECT 1 AS doc_id, 'a b' AS text")).first().length)
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.split()[-1:] == ["3"], result.stderr[-2000:]
