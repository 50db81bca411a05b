import itertools
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged
from ranklake.llm.packing import (
    PackingCosts,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from ranklake.llm.token_attribution import (
    attribute_tokens,
    concat_fields,
    split_sentences,
)
from ranklake.llm.tokenizer import ByteTokenizer
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    get_final_plan,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

FRAGMENTS = [
    *" \n\r\t.,!?:'-s1aZé한😀  　\x85\x1c\0",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
    "\n\n",
]


@pytest.fixture(scope="module")
def tokenizer(vocabulary_file):
    return ByteTokenizer(Path(vocabulary_file).read_text("utf-8"))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    token_ids = tokenizer.encode(Ragged.of(pa.array(texts, pa.string())))
    assert [token_ids.row(i).tolist() for i in range(len(texts))] == [
        encode(text).ids for text in texts
    ]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
        )


def is_token_in_range(token_span, start, end, rule):
    token_start, token_end = token_span
    if rule == "proportional":
        return max(0, min(token_end, end) - max(token_start, start)) / (
            token_end - token_start
        )
    return (
        start
        <= {
            "first": token_start,
            "middle": (token_start + token_end) // 2,
            "last": token_end - 1,
        }[rule]
        < end
    )


@pytest.mark.parametrize("rule", ["first", "middle", "last", "proportional"])
def test_attributes_tokens_by_character_span(spark, encode, rule):
    spans = [
        (None, None),
        (0, 3),
        (3, 9),
        (9, 10),
        (2, 40),
        (25, 10**9),
        (-4, 1),
        (7, 7),
        (9, 2),
    ]
    sections = F.array(
        *(
            F.struct(F.lit("part"), F.lit(a).cast("long"), F.lit(b).cast("long"))
            for a, b in spans
        )
    )
    rows = make_edge_case_documents()
    for (doc_id, text), row in zip(
        rows,
        attribute_tokens(documents(spark, rows), sections, rule).collect(),
        strict=True,
    ):
        tokens = encode(text).offsets
        assert (row.doc_id, row.n_tokens, row.sections[0].n_tokens) == (
            doc_id,
            len(tokens),
            len(tokens),
        )
        for _, start, end, n_tokens, n_crossing in row.sections:
            assert 0 <= start <= end <= len(text or "")
            assert n_tokens == pytest.approx(
                sum(is_token_in_range(token, start, end, rule) for token in tokens)
            )
            assert n_crossing == sum(
                0 < is_token_in_range(token, start, end, "proportional") < 1
                for token in tokens
            )


def test_sentences_cover_text_and_token_counts_sum_to_total(spark, encode):
    rows = [
        (1, "One. Two!\nThree 3.5 é? "),
        (2, "End."),
        (3, " Next"),
        (4, generate_text("long", 300_000)),
        *make_edge_case_documents(),
    ]
    token_counts_df = attribute_tokens(documents(spark, rows), split_sentences)
    assert "Exchange" not in get_final_plan(token_counts_df)
    actual = token_counts_df.collect()
    assert [
        [(section.start, section.end) for section in row.sections] for row in actual[:3]
    ] == [
        [(0, 5), (5, 10), (10, 23)],
        [(0, 4)],
        [(0, 5)],
    ]
    for (_, text), row in zip(rows, actual, strict=True):
        assert "".join(
            text[section.start : section.end] for section in row.sections
        ) == (text or "")
        assert (
            sum(section.n_tokens for section in row.sections)
            == row.n_tokens
            == len(encode(text).ids)
        )


def test_concat_fields_creates_one_section_per_field(spark):
    records_df = table(
        spark,
        [(1, "Hel", None, "lo world")],
        doc_id=pa.int64(),
        **dict.fromkeys("abc", pa.string()),
    )
    [row] = attribute_tokens(
        concat_fields(records_df, ["a", "b", "c"], ""),
        F.col("sections"),
        "proportional",
    ).collect()
    assert list(map(tuple, row.sections)) == [
        ("a", 0, 3, 0.6, 1),
        ("b", 3, 3, 0, 0),
        ("c", 3, 11, 1.4, 1),
    ]


def test_handles_empty_input_and_null_sections(spark):
    assert attribute_tokens(documents(spark, []), split_sentences).collect() == []
    assert attribute_tokens(documents(spark, [(1, "a b")]), F.lit(None)).collect() == [
        (1, 2, [])
    ]
    assert pack_documents(documents(spark, [])).collect() == []


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 7)), min_size=1, max_size=9)
)
def test_choose_cuts_minimises_cost(steps):
    positions = [0, *itertools.accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(cuts):
        return sum(
            6 - (b - a) + penalties[b] if b - a <= 6 else np.inf
            for a, b in itertools.pairwise(cuts)
        )

    inner_positions = positions[1:-1]
    candidates = [
        [0, *subset, positions[-1]]
        for count in range(len(positions))
        for subset in itertools.combinations(inner_positions, count)
    ]
    chosen_cuts = choose_cuts(positions, list(penalties.values()), 6)
    assert chosen_cuts in candidates and compute_cost(chosen_cuts) == min(
        map(compute_cost, candidates)
    )


def unpack_documents(pieces, window):
    """Reassemble documents from packed pieces in order, asserting that sequences are contiguous and fit the context window."""
    docs, sequence_lengths = [], defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start, piece.length) == (
            docs[-1][0],
            len(docs[-1][2]),
            len(token_ids),
        )
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= window - len(token_ids)
        )
        docs[-1][2].extend(token_ids)
        sequence_lengths[piece.sequence_id] += len(token_ids)
    return docs


def test_packing_preserves_tokens_and_order_regardless_of_partitioning(spark, encode):
    rows = [(n, generate_text(n, 7 * n)) for n in range(40)] + [
        (77, "word " * 30_000),
        (2**62, "x" * 9_000),
        *make_edge_case_documents(),
    ]
    options = {"costs": PackingCosts(window=100), "shard_bytes": 9_000}
    pieces = pack_documents(documents(spark, rows), **options).collect()
    docs = unpack_documents(pieces, 100)
    assert_same_rows(
        docs,
        [
            (doc_id, len(encode(text).ids) + 1, [*encode(text).ids, 1])
            for doc_id, text in rows
        ],
    )
    assert [doc[0] for doc in docs] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert len({piece.sequence_id >> 40 for piece in pieces}) > 1
    assert_same_rows(
        pack_documents(
            documents(spark, rows[::-1]).repartition(7), **options
        ).collect(),
        pieces,
    )


def test_packing_splits_sample_corpus_at_sentence_boundaries_with_little_padding(
    spark, corpus_dir, encode
):
    rows = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    pieces = pack_documents(documents(spark, rows)).collect()
    texts = dict(rows)
    assert [
        (doc_id, token_ids[:-1])
        for doc_id, _, token_ids in unpack_documents(pieces, 2048)
    ] == [(n, encode(t).ids) for n, t in rows]
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    boundary_chars = [
        texts[p.doc_id][encode(texts[p.doc_id]).offsets[p.start][0] - 1]
        for p in pieces
        if p.start
    ]
    assert sum(char in ".!?\n" for char in boundary_chars) > 0.95 * len(boundary_chars)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encode):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b"), (2, "c"), (3, "d e f")]), PackingCosts(window=6)
    )
    sequences = (
        assemble_sequences(pieces_df, window=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences] == [
        [*encode("a b").ids, 1, *encode("c").ids, 1, 9],
        [*encode("d e f").ids, 1],
    ]
