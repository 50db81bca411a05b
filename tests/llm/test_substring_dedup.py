import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranklake.llm.anchors import AnchoredTexts
from ranklake.llm.arrays import Ragged
from ranklake.llm.string_merge import Run, front_code, merge_runs
from ranklake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    get_final_plan,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def brute_force_substring_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                duplicate_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, rows, width=50, **options):
    result = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, width))


def generate_overlapping_documents(seed):
    """Generate documents from excerpts of a few sources, some periodic, so that matches start and end at varied offsets."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 60),
        "a" * 200,
        "ab\0" * 70,
        "é" * 90,
        "".join(rng.choices("01", k=300)),
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        return source[
            (start := rng.randrange(len(source))) : start + rng.randrange(120)
        ]

    return [
        (rng.randrange(60), "".join(sample_excerpt() for _ in range(rng.randrange(5))))
        for _ in range(80)
    ]


@pytest.mark.parametrize(
    "width, options",
    [
        (50, {}),
        (50, {"block_bytes": 700, "hot_anchor": 6}),
        (17, {"block_bytes": 2000, "hot_anchor": 1}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, width, options):
    assert_matches_brute_force(
        spark,
        generate_overlapping_documents(width) + make_edge_case_documents(),
        width,
        **options,
    )


def test_match_requires_50_bytes_in_single_earlier_document(spark):
    text = generate_text("edges", 40).replace("é", "e")
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"%{text[:49]}%"),
        (4, f"#{text[:50]}#"),
        (5, text[70:130]),
    ]
    removed = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert removed == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_matches_brute_force_on_sample_corpus_and_long_texts(spark, corpus_dir):
    long_text = generate_text("long", 40_000)
    rows = [
        (-2, long_text + "=" * 300_000),
        (-1, long_text[::-1] + long_text[-999:] + "=" * 70),
    ]
    assert_matches_brute_force(
        spark, rows + read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_text_is_shuffled_once(spark, corpus_dir):
    plan = get_final_plan(
        remove_repeated_passages(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
    assert plan.count("count_anchors") == 1


@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=5, max_size=5), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merge_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = [string.encode() for run in runs for string in sorted(run)]
    prefix_lengths, suffixes = front_code(
        np.array(list(map(list, strings)), np.uint8), np.array(list(map(len, runs)))
    )
    encoded_runs = [
        Run(prefix_lengths.row(i).tobytes(), suffixes.row(i).tobytes())
        for i in range(len(runs))
    ]
    order, lcp_lengths = merge_runs(encoded_runs, 5)
    merged = [strings[i] for i in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=90), max_size=4), st.integers(16, 50))
def test_every_window_belongs_to_exactly_one_anchor(texts, width):
    block = Ragged.of(pa.array(texts, pa.string()))
    anchors = AnchoredTexts(block, width).anchors()
    anchor_ranges = zip(anchors.place.tolist(), anchors.reach.tolist())
    window_starts = [
        start
        for position, (min_offset, max_offset) in anchor_ranges
        for start in range(position - max_offset, position - min_offset + 1)
    ]
    assert window_starts == [
        start
        for a, b in zip(block.bounds, block.bounds[1:])
        for start in range(a, b - width + 1)
    ]
