"""Test column expressions against Python reference implementations."""

import io
import json
import os.path
import re
import unicodedata
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ranklake.functions import clock, documents, listing, naming, text
from tests.helpers import evaluate

# Each Hypothesis example triggers a Spark job, so use a few examples with many values each.
few_large_examples = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)

# This timestamp falls in the hour skipped by DST in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 4, 59, 999999)
RECORDS_SCHEMA = "array<struct<rank: string, name: string, original_price: string, sale_price: string>>"


def text_lists(alphabet):
    return st.lists(
        st.text(alphabet, max_size=8), min_size=40, max_size=40, unique=True
    )


def test_rank_number_parses_only_plain_positive_integers(spark):
    cases = {"1": 1, "007": 7, "999999999": 999_999_999}
    cases |= dict.fromkeys(
        ["0", "000", "1000000000", "+1", " 1", "1\n", "1.0", "٣", "AD", "", None]
    )
    assert evaluate(spark, listing.rank_number, cases) == list(cases.values())


def test_amount_strips_commas_and_returns_null_for_invalid_values(spark):
    cases = {"39,900": 39_900, ",9,,0,": 90, "999,999,999,999": 999_999_999_999}
    cases |= dict.fromkeys(
        ["1,000,000,000,000", "0", "9,900원", "9,900~", "-5", ",", "N/A", None]
    )
    assert evaluate(spark, listing.amount, cases) == list(cases.values())


def test_keywords_match_substrings_without_unicode_normalization(spark):
    cases = {
        "햅쌀 10kg": 1,
        "우유 식빵": 1,
        "사과향 샴푸": 1,
        "포기김치": 0,
        unicodedata.normalize("NFD", "쌀"): 0,
        "": 0,
        None: 0,
    }
    assert evaluate(spark, text.keyword_label, cases) == list(cases.values())


def test_keyword_label_matches_literally_and_accepts_empty_list(spark):
    assert evaluate(
        spark, lambda name: text.keyword_label(name, [".*", "%"]), ["a", "a.*", "5%"]
    ) == [0, 1, 1]
    assert evaluate(spark, lambda name: text.keyword_label(name, []), ["쌀"]) == [0]


@few_large_examples
@given(text_lists("aAİΣς쌀ＫＧ㎖½é쌀 \t\n　\xa0😀"))
def test_terms_match_python_tokenization(spark, names):
    expected = [
        sorted(
            set(re.findall(r"\S+", unicodedata.normalize("NFKC", name).lower(), re.A))
        )
        for name in names
    ]
    assert evaluate(spark, text.terms, [*names, None]) == [*expected, None]


@few_large_examples
@given(text_lists('a쌀 _<>:"/\\|?*'))
def test_sanitizing_replaces_each_unsafe_character_and_is_idempotent(spark, names):
    actual = evaluate(
        spark,
        lambda name: F.array(
            sanitized := naming.sanitize_file_name(name),
            naming.sanitize_file_name(sanitized),
        ),
        names,
    )
    assert actual == [
        ["".join(c if c in "a쌀 " else "_" for c in name)] * 2 for name in names
    ]


@few_large_examples
@given(text_lists("a./\n쌀"))
def test_file_stem_matches_os_path(spark, paths):
    assert evaluate(spark, naming.file_stem, paths) == [
        os.path.splitext(os.path.basename(path))[0] for path in paths
    ]


@pytest.mark.parametrize("function", [naming.storable, naming.partition_name])
def test_names_map_to_unique_safe_path_segments(spark, function):
    names = [
        "shop_쌀 a",
        "",
        ".",
        "..",
        "a/b",
        "a:b",
        "a_b",
        "a\0b",
        "긴" * 300,
        "긴" * 301,
    ]
    segments = evaluate(spark, function, names)
    assert segments[0] == names[0]
    assert len(set(segments)) == len(names)
    assert all(
        0 < len(segment.encode()) <= 220 and not set(segment) & set("/:\0")
        for segment in segments
    )


def test_snapshot_paths_round_trip(spark):
    def round_trip(ts):
        path = naming.snapshot_path(F.lit("shop"), ts, F.lit("v1.2"))
        original_path = naming.snapshot_path_for_copy(
            naming.copy_path(F.lit("shop"), ts, F.lit("v1.2"))
        )
        return F.struct(path, original_path, *naming.parse_snapshot_path(path).values())

    [actual] = evaluate(spark, round_trip, [DST_GAP_TIMESTAMP], "timestamp_ntz")
    path = "/shop/2025/03/09/02/04/v1.2.snappy.parquet"
    assert list(actual.values()) == [
        path,
        path,
        "shop",
        datetime(2025, 3, 9, 2, 4),
        "v1.2",
    ]


def test_clock_functions_ignore_the_session_time_zone(spark):
    def apply_clock_functions(ts):
        round_trip_ts = clock.from_instant(clock.to_instant(ts))
        return F.struct(
            clock.run_stamp(ts),
            clock.truncate_to_minute(ts),
            clock.truncate_to_week(ts),
            round_trip_ts,
        )

    [actual] = evaluate(
        spark, apply_clock_functions, [DST_GAP_TIMESTAMP], "timestamp_ntz"
    )
    assert list(actual.values()) == [
        "2025.03.09 - 02:04:59",
        datetime(2025, 3, 9, 2, 4),
        date(2025, 3, 3),
        DST_GAP_TIMESTAMP,
    ]


@few_large_examples
@given(text_lists('a쌀 ,"\n\\#😀'))
def test_csv_document_matches_pandas_and_json_document_round_trips(spark, values):
    records = [
        dict(zip(listing.LISTING_FIELDS, values[start : start + 4]))
        for start in range(0, len(values), 4)
    ]
    expected_csv = io.BytesIO()
    pd.DataFrame(records).to_csv(
        expected_csv, encoding="utf-8-sig", lineterminator="\n"
    )

    def serialize_records(column):
        return F.array(documents.csv_document(column), documents.json_document(column))

    [(csv_text, json_text)] = evaluate(
        spark, serialize_records, [records], RECORDS_SCHEMA
    )
    assert csv_text.encode() == expected_csv.getvalue()
    assert json.loads(json_text) == records
    assert "\\uc300" not in json_text.lower()
