"""Test the file readers on random and corrupt input. All test data is synthetic."""

import random
import re

from ranklake.functions.listing import LISTING_FIELDS
from ranklake.sources.csv_files import parse_csv
from ranklake.sources.json_files import parse_json
from ranklake.sources.json_records import read_json_records
from ranklake.sources.parquet_files import TEXT_ROW_FORMAT, parse_parquet
from tests.brute_force.files import read_csv, read_json
from tests.helpers import as_tuples, make_df, make_parquet_bytes


def make_files_df(spark, contents):
    return make_df(spark, enumerate(contents), "file_id int, content binary")


def test_csv_parser_matches_stdlib_on_random_input(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "쌀",
        "NA",
        " ",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        '"',
        '""',
        '"x,\n"',
        " ",
        "\\",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)]
    parsed_df = parse_csv(make_files_df(spark, map(str.encode, texts)))

    statuses = set()
    for file_id, status, header, records in as_tuples(
        parsed_df.select("file_id", "status", "header", "records")
    ):
        text = texts[file_id]
        expected = read_csv(texts[file_id].encode())
        # The standard library accepts a quote inside an unquoted field, but RFC 4180 does not.
        has_stray_quote = '"' in re.sub(r'(?<![^,\n])"(?:[^"]|"")*+"', "", text)
        assert status == ("bad_quoting" if has_stray_quote else expected.status), repr(
            text
        )
        if status == "ok":
            padded_records = [
                record + [None] * (len(header) - len(record)) for record in records
            ]
            assert (header, padded_records) == (
                expected.header,
                expected.records,
            ), repr(text)
        statuses.add(status)
    assert len(statuses) == 5


def test_long_csv_fields_and_records_are_not_truncated(spark):
    wide_record = ",".join(f'"{i}"' for i in range(50_000))
    contents = [b'a\n"' + b'x""\n' * 200_000 + b'"', wide_record.encode()]
    parsed_df = parse_csv(make_files_df(spark, contents)).selectExpr(
        "column_count", "length(get(records, 0)[0])"
    )
    assert sorted(as_tuples(parsed_df)) == [(1, 600_000), (50_000, None)]


def test_json_values_preserve_text_representation(spark):
    content = '[{"a": 1.50, "b": -0}, {"a": true, "b": "\\uc300", "c": 1}, {"a": [1.0, {"k": "v"}], "b": null}, {}]'
    [(records,)] = as_tuples(
        parse_json(make_files_df(spark, [content.encode()]), ["a", "b"]).select(
            "records"
        )
    )
    expected = [("1.50", "-0"), ("true", "쌀"), ('[1.0,{"k":"v"}]', None), (None, None)]
    assert [tuple(record.values()) for record in records] == expected


def test_native_json_reader_matches_stdlib_on_malformed_input(spark, capsys):
    valid_json = r'[{"rank": 1.50, "name": "쌀 \"rank\": 7", "x": [1e3]}, {"rank": -0, "sale_price": true}, {}]'.encode()
    replacements = [b"", *(bytes([byte]) for byte in b"[]{},:\"'\\0.- \n\xff")]
    mutated = [
        valid_json[:offset] + replacement + valid_json[offset + 1 :]
        for offset in range(len(valid_json) + 1)
        for replacement in replacements
    ]
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    edge_cases = [
        None,
        b"null",
        b"[null]",
        b'[{}, ""]',
        b"[{}, [{}]]",
        b"[{}],[{}]",
        b"[{}],[{}]]",
        b"{}\n{}",
        b"[{}]\n[{}]",
    ]
    contents = [*mutated, *truncated, *edge_cases]
    records_df = read_json_records(make_files_df(spark, contents), LISTING_FIELDS)
    assert sorted(as_tuples(records_df)) == [
        (file_id, record_no, *record)
        for file_id, content in enumerate(contents)
        for record_no, record in enumerate(read_json(content) or [])
    ]
    records_df.explain()
    assert not re.search("EvalPython|MapIn", capsys.readouterr().out)


def test_corrupt_parquet_files_do_not_fail_the_job(spark):
    rng = random.Random(1)
    valid_parquet = make_parquet_bytes(
        {"n": range(50), "s": ["쌀", None] * 25}, row_group_size=20
    )
    mutated = [
        valid_parquet[:offset] + rng.randbytes(2) + valid_parquet[offset + 2 :]
        for offset in range(len(valid_parquet) - 1)
    ]
    results = as_tuples(
        parse_parquet(make_files_df(spark, mutated), TEXT_ROW_FORMAT).selectExpr(
            "status", "size(rows)"
        )
    )
    assert len(results) == len(mutated)
    assert set(results) == {("ok", 50), ("corrupt", None)}
