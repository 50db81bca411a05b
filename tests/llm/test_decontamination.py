import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from ranklake.llm import queries, statements
from ranklake.llm.decontamination import contamination_report, drop_contaminated
from ranklake.llm.phrase_index import build_index, find_phrases, open_index
from tests.helpers import executed_plans
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    table,
)

PASSAGE = generate_text("item", 25)
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (1, PASSAGE),
    (10, " ".join(PASSAGE.split()[5:16])),
    (2, "Short ÉTÉ item"),
    (3, "la " * 14),
    (4, "İSTANBUL"),
    (5, "it's"),
    (None, generate_text("no id", 12)),
    (6, None),
    (7, "?!"),
]
ROWS = [
    (1, f"before {PASSAGE} after"),
    (2, "_".join(PASSAGE.replace("k", "K").split()[:10])),
    (3, " ".join(PASSAGE.split()[:9])),
    (4, "short été item, SHORT\nÉTÉ--ITEM"),
    (5, "la " * 9 + "di " + "la " * 12),
    (6, generate_text("long", 100_000) + PASSAGE),
    (904, PASSAGE),
    *[(7, PASSAGE * 2)] * 3,
    *make_edge_case_documents(),
]


def words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(words(text)) - 9, bool(words(text)))):
            ngram_index.setdefault(words(text)[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions |= set(range(start, start + size))
                    matched_item_ids |= ngram_index[tokens[start : start + size]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def test_report_matches_brute_force_without_broadcast(spark, nothing_fits):
    report = contamination_report(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(report.collect(), brute_force_contamination(ROWS, BENCHMARK_ITEMS))


def test_drop_contaminated_with_persisted_full_index_matches_brute_force(
    spark, tmp_path
):
    docs = documents(spark, ROWS)
    build_index(docs, str(tmp_path))
    filtered = drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), index=open_index(spark, str(tmp_path))
    )
    assert filtered.columns == docs.columns
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(
            ROWS, brute_force_contamination(ROWS, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert_same_rows(filtered.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (ROWS[:3], [])])
def test_empty_tables(spark, rows, items):
    report = contamination_report(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(report.collect(), brute_force_contamination(rows, items))


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [rng.choices("abcdefg", range(1, 8), k=60) for _ in range(8)]
    phrases = [rng.choices("abcdefg", k=size) for size in (1, 2, 3, 4, 5)] + [
        texts[0][9:15],
        ["a", "absent"],
        [],
    ]
    frequency, expected = Counter(word for text in texts for word in text), []
    for phrase_id, phrase in enumerate(phrases[:-1]):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: frequency[phrase[offset]]
        )
        for doc_id, text in enumerate(texts):
            for start in [
                pos - rarest_offset
                for pos, word in enumerate(text)
                if word == phrase[rarest_offset]
            ]:
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(text)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(phrase)
                )
                expected += [(phrase_id, doc_id, start, distance)] * (distance <= 2)

    index = build_index(documents(spark, list(enumerate(map(" ".join, texts)))))
    phrases_df = table(
        spark,
        list(enumerate(phrases)),
        phrase_id=pa.int64(),
        terms=pa.list_(pa.string()),
    )
    matches = find_phrases(index, phrases_df, slop=2).select(
        "phrase_id", "id_key", "start", "distance"
    )
    assert {row[3] for row in expected} == {0, 1, 2}
    assert_same_rows(matches.collect(), expected)


def test_sample_contamination_matches_sql(spark, corpus_dir):
    with executed_plans(spark) as plans:
        actual = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
    assert any(row.contaminated for row in actual)
    assert_same_rows(actual, run_sql(corpus_dir, statements.BENCHMARK_CONTAMINATION))
