"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import math
import random
import re

import pytest

from ranklake.llm import queries
from ranklake.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosure_risks,
    find_personal_data,
    sanitise,
)
from tests.brute_force.sanitisation import sanitised
from tests.helpers import executed_plans
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns(spark, nothing_fits):
    rng = random.Random(1)
    fragments = [
        *"@.+- _é😀\n(0a",
        "a@b.cd",
        "10.0.255.7",
        "1.256",
        "0007.",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(800)
    ] + make_edge_case_documents()
    rows += [(None, "x a@b.cd"), *[(904, "é 1.2.3.4 a@b.c_d@e.f")] * 2]
    actual = find_personal_data(
        documents(spark, rows), SanitisationPolicy(min_contexts=10**6)
    ).collect()
    spans = [
        (row.doc_id, sorted(tuple(span[:3]) for span in row.spans)) for row in actual
    ]
    assert_same_rows(
        spans,
        [(doc_id, sorted(find_reference_pii_spans(text))) for doc_id, text in rows],
    )


def test_masks_overlapping_spans_and_spans_at_end_of_long_text(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000} x{'1 ' * 100_000}x "
    cases = {
        "né a@b.example, 10.0.0.1; 4111-1111-1111-1111 😀": "né [EMAIL], [IP]; [CARD] 😀",
        "call +1 555.10.20.30 now": "call [PHONE] now",
        "call +1 555 010 9999@b.example!": "call [PHONE][EMAIL]!",
        "Ask DR. X (sic) or Dr. Xavier": "Ask [ENTITY] (sic) or Dr. Xavier",
        long_text + "1.1.1.1;" * 20_000: long_text + "[IP];" * 20_000,
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(enumerate(cases)))
    result_df = sanitise(
        docs_df, SanitisationPolicy(protected_names=("Dr. X",), min_contexts=100)
    )
    assert result_df.columns == docs_df.columns
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def make_rare_term_documents():
    """Build documents where two rare terms co-occur with one email address. Only the first shares a stem with other words."""
    cooccurring = [
        f"{generate_text(n, 30)} Kowalczyk and Zyx77 at k@firm.example {generate_text(-n, 30)}"
        for n in range(1, 41)
    ]
    background = [
        f"{generate_text(n, 200)} and kowtow at {generate_text(-n, 200)}"
        for n in range(41, 100)
    ]
    duplicates = [f"{generate_text('copied', 30)} Quux once@firm.example"] * 30
    return list(
        enumerate(["Ask kowalczyk, or Zyx77.", *cooccurring, *background, *duplicates])
    )


def test_identifying_terms_are_generalised_or_removed_in_all_documents(spark):
    rows = make_rare_term_documents()
    actual = {
        row.doc_id: row for row in find_personal_data(documents(spark, rows)).collect()
    }
    assert actual[0].spans == [("term", 4, 13, "kow*"), ("term", 18, 23, "")]
    assert actual[0].sanitised == "Ask kow*, or ."
    for (doc_id, text), expected in list(
        zip(rows, sanitised([text for _, text in rows]))
    )[1:]:
        assert actual[doc_id].sanitised == expected
        assert ("Kow* and  at [EMAIL]" in expected) == (
            "Kowalczyk" in text
        ) and "Quux" not in expected
        assert (expected == text) == ("@" not in text)


def test_name_with_few_contexts_is_redacted_in_documents_containing_its_email(
    spark, nothing_fits
):
    filler = "and so on " * 20
    cases = [
        ("Abara a@firm.example", "Aba* [EMAIL]"),
        *[
            (f"{word} Brzoza b@firm.example", f"{word}  [EMAIL]")
            for word in ("and", "so", "on")
        ],
        *[
            (f"{word} b@firm.example", f"{word} [EMAIL]")
            for word in ("and", "so", "on")
        ],
        *[("Cwik c@firm.example", " [EMAIL]")] * 60,
        (f"cwik {filler}c@firm.example", f" {filler}[EMAIL]"),
        (f"Cwik {filler}a@firm.example", f"Cwik {filler}[EMAIL]"),
        ("Cwik and so on", "Cwik and so on"),
        *[(f"abacus {filler}", f"abacus {filler}")] * 30,
    ]
    result_df = sanitise(documents(spark, list(enumerate(text for text, _ in cases))))
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_disclosure_risk_is_mutual_information_over_information_content(spark):
    rows = make_rare_term_documents()
    terms_by_doc = [list(re.finditer(r"\w+", text)) for _, text in rows]
    num_context_terms = 0
    for (_, text), doc_terms in zip(rows, terms_by_doc):
        if mention := re.search("k@firm.example", text):
            start, end = mention.span()
            num_context_terms += sum(
                start - 80 <= term.start() < start or end < term.end() <= end + 80
                for term in doc_terms
            )
    prior = num_context_terms / (sum(map(len, terms_by_doc)) + 1)
    expected = pytest.approx(math.log(40 / 41 / prior) / -math.log(prior))
    assert dict(
        find_disclosure_risks(documents(spark, rows)).collect()
    ) == dict.fromkeys(["kowalczyk", "zyx77", "zyx*"], expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus_spans_match_reference_and_clean_documents_have_none(
    spark, corpus_dir
):
    texts = dict(read_sample_rows(corpus_dir, "documents", "doc_id", "text"))
    with executed_plans(spark) as plans:
        actual = queries.personal_data_spans(spark, corpus_dir).collect()
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
    assert len(actual) == len(texts)
    for row in actual:
        spans = find_reference_pii_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            serialised_spans.count(kind) for kind in REFERENCE_PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
