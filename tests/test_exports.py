"""The files and logs that the crawl flows leave behind. All pages are made up for the tests."""

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ranklake.crawl.exporting import (
    crawl_to_snapshot,
    export_overall_pages,
    label_pages,
)
from ranklake.functions.listing import LISTING_FIELDS
from ranklake.functions.naming import DEFAULT_SHOP
from tests.helpers import (
    assert_same_rows,
    read_file_tree,
    make_df,
    make_item_html,
    make_page_html,
    read_parquet_rows,
)

NOON = datetime(2025, 1, 2, 12)
PAGE = make_page_html(
    make_item_html(),
    make_item_html("2", None),
    make_item_html("007", '휴지 "특대", 30롤', None, "900"),
)
RECORDS = [
    ("1", "햅쌀 10kg", "39,900", "29,900"),
    ("007", '휴지 "특대", 30롤', "N/A", "900"),
]
CSV_TEXT = """﻿,rank,name,original_price,sale_price
0,1,햅쌀 10kg,"39,900","29,900"
1,007,"휴지 ""특대"", 30롤",N/A,900
"""


def make_pages_df(spark, *captures):
    """Build a pages DataFrame from (query string, HTML) pairs, with capture times one hour apart."""
    timestamps = [NOON + timedelta(hours=i) for i in range(len(captures))]
    rows = [
        (ts.hour, DEFAULT_SHOP.base_url + query, ts, ts, html)
        for ts, (query, html) in zip(timestamps, captures)
    ]
    return make_df(spark, rows, "listing_pages")


def test_export_writes_three_formats_and_overwrites_on_rerun(spark, tmp_path):
    export_overall_pages(
        make_pages_df(spark, ("", make_page_html(*[make_item_html()] * 5))),
        str(tmp_path),
    )
    export_overall_pages(
        make_pages_df(spark, ("", PAGE), ("?groupCode=1", PAGE)), str(tmp_path)
    )

    files = read_file_tree(tmp_path / "2025-01-02")
    parquet_file = pq.ParquetFile(tmp_path / "2025-01-02/shop_all_12.parquet")
    expected = [dict(zip(LISTING_FIELDS, record)) for record in RECORDS]
    assert set(files) == {"shop_all_12.csv", "shop_all_12.json", "shop_all_12.parquet"}
    assert files["shop_all_12.csv"].decode() == CSV_TEXT
    assert (
        json.loads(files["shop_all_12.json"])
        == expected
        == parquet_file.read().to_pylist()
    )
    assert "햅쌀".encode() in files["shop_all_12.json"]
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert read_parquet_rows(tmp_path / "log/reject_totals", "reason", "count") == [
        ("missing_item", 197),
        ("missing_name", 1),
    ]


def test_labelling_accepts_custom_slot_limit_and_keywords(spark, tmp_path):
    label_pages(
        make_pages_df(spark, ("", PAGE)), str(tmp_path), slots=4, keywords=["휴지"]
    )
    assert read_parquet_rows(tmp_path / "listings", "slot", "label") == [(1, 0), (3, 1)]
    assert read_parquet_rows(tmp_path / "rejects", "slot", "reason") == [
        (2, "missing_name"),
        (4, "missing_item"),
    ]


def test_recrawl_in_same_minute_overwrites_only_groups_with_records(spark, tmp_path):
    groups_df = make_df(
        spark,
        [(name, code, None, None) for code, name in enumerate("abc")],
        "category_groups",
    )

    def run_crawl(*captures):
        pages_df = make_pages_df(
            spark,
            *((f"?groupCode={'abc?'.index(group)}", html) for group, html in captures),
        )
        requests = [
            (i, NOON + timedelta(hours=i), group, None)
            for i, (group, _) in enumerate(captures)
        ]
        output_dirs = str(tmp_path / "exports"), str(tmp_path / "lake")
        crawl_to_snapshot(
            make_df(spark, requests, "crawl_requests"),
            groups_df,
            pages_df,
            *output_dirs,
            NOON,
        )

    run_crawl(("a", PAGE), ("b", PAGE), ("c", "<p>blocked"))
    run_crawl(
        ("a", make_page_html(make_item_html(name="new"))),
        ("b", "<p>blocked"),
        ("?", PAGE),
    )

    snapshot_dir = tmp_path / "lake/shop/2025/01/02/12/00"
    assert set(read_file_tree(snapshot_dir)) == {
        "shop_a.snappy.parquet",
        "shop_b.snappy.parquet",
    }
    assert read_parquet_rows(snapshot_dir / "shop_a.snappy.parquet", "name") == [
        ("new",)
    ]
    assert read_parquet_rows(
        snapshot_dir / "shop_b.snappy.parquet", "Unnamed: 0", "rank", "original_price"
    ) == [
        (0, "1", "39,900"),
        (1, "007", None),
    ]
    assert (tmp_path / "exports/shop_b.csv").read_text("utf-8") == CSV_TEXT
    assert not list(tmp_path.glob("exports/shop_c.*"))
    assert read_parquet_rows(tmp_path / "exports/log/unknown_groups", "group_name") == [
        ("?",)
    ]


@pytest.mark.parametrize(
    ("job", "pattern", "start"),
    [
        ("sink_csv_bom", "*.csv", "﻿,dataset,captured_at,rank,"),
        ("sink_json_records", "*.json", '{"dataset":'),
    ],
)
def test_history_files_are_partitioned_by_dataset_with_unescaped_hangul(
    spark, awkward, tmp_path, job, pattern, start
):
    awkward.run(spark, job, out_dir=str(tmp_path))
    text_by_partition = {
        file.parent.name: file.read_text("utf-8") for file in tmp_path.rglob(pattern)
    }
    assert len(text_by_partition) == len(
        {row.dataset for row in awkward.rows("listing_rows")}
    )
    assert all(text.startswith(start) for text in text_by_partition.values())
    assert "햅쌀" in text_by_partition["list=shop_all"]


def test_pages_without_records_are_not_exported(spark, awkward, tmp_path):
    export_counts = awkward.run(
        spark, "export_formats", out_dir=str(tmp_path)
    ).collect()
    assert {file.name for file in tmp_path.iterdir()} == {
        f"{row.page_id}.{row.format}" for row in export_counts
    }
