"""The jobs on plain folders, run through the command line. The damaged files are made up for the tests."""

import io
import json
import random
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ranklake.__main__ import build_parser, main
from ranklake.functions.naming import ShopConfig
from ranklake.lake.migration import migrate_listings
from ranklake.lake.snapshots import latest_snapshots_by_day, read_lake
from ranklake.lake.upkeep import compact
from ranklake.plans import all_jobs
from ranklake.plans.folders import inspect_parquet_folder, load_csv_folder
from ranklake.session import MAX_CSV_BYTES, overridden
from ranklake.sources.csv_files import csv_to_dataframe
from ranklake.sources.parquet_files import read_footers
from tests.helpers import (
    assert_same_rows,
    read_file_tree,
    make_df,
    make_item_html,
    make_page_html,
    make_parquet_bytes,
    read_parquet_rows,
    write_file_tree,
)

pytestmark = pytest.mark.usefixtures("spark")

CSV_FILES = {
    "shop_all": '﻿,rank,name,price\n0,1,"휴지 ""특대"",\n30롤","1,900"\n1,2,NA,N/A\n',
    "a": "x,y\r\n1,true\r\n,False\r\n",
    "b": "y,x\n1.5e3,2025-01-02\n-2\n",
    "v1.2": "only\n+7\n",
    "_쌀 a+b 5%": "empty,text\n, padded \n",
}


def test_loaded_csv_files_match_pandas(tmp_path):
    ignored_files = {
        "notes.txt": b"a\n1",
        "UPPER.CSV": b"a\n1",
        ".hidden.csv": b"a\n1",
        "sub/c.csv": b"a\n1",
    }
    corrupt_files = {"cut.csv": b'a\n"1', "empty.csv": b""}
    valid_files = {f"{stem}.csv": text.encode() for stem, text in CSV_FILES.items()}
    input_dir = write_file_tree(
        tmp_path / "in", valid_files | ignored_files | corrupt_files
    )

    options = [
        "--lake",
        str(tmp_path / "lake"),
        "--root",
        "test",
        "--run-time",
        "2024-01-02T03:04:59",
        "--with-copies",
    ]
    main(["load_csv_folder", input_dir, "--out-dir", str(tmp_path), *options])

    snapshot_dir = "test/2024/01/02/03/04"
    lake_files = read_file_tree(tmp_path / "lake")
    assert len(lake_files) == 2 * len(CSV_FILES)
    for stem in CSV_FILES:
        snapshot = lake_files[f"{snapshot_dir}/{stem}.snappy.parquet"]
        expected = pd.read_csv(io.BytesIO(valid_files[f"{stem}.csv"])).to_parquet()
        pd.testing.assert_frame_equal(
            pd.read_parquet(io.BytesIO(snapshot)), pd.read_parquet(io.BytesIO(expected))
        )
        assert lake_files[f"verify/{snapshot_dir}/{stem}_1.snappy.parquet"] == snapshot
    assert read_parquet_rows(
        tmp_path / "quarantine", "file_name", "status", "content"
    ) == [
        ("cut.csv", "bad_quoting", b'a\n"1'),
        ("empty.csv", "no_header", b""),
    ]


def test_chunked_load_matches_whole_file_load(spark, tmp_path):
    records = [f'{i},"line\n""{"쌀" * (i % 90)}"",\n",{i},True' for i in range(60)]
    text = "\r\n".join(['\ufeff\n,"a.b\nc",n,N', *records, "+300,N/A,.5"])
    files = {
        "large": text.encode(),
        "stray": b'a\n1"\n' + b"2\n" * 300,
        "long record": b'a,b\n1,"' + b"x\n" * 900 + b'"\n2,y',
        "header only": b"a,b,c,d,e,f,g,h\n",
        "two faults": b"a\n1,2,3,4,5,6,7\n8\n\xff\n",
    }
    rng, fragments = (
        random.Random(1),
        [b"1", b"ab", b",", b"\n", b"\n", b"\r\n", b',"x\n""y",', "쌀".encode()] * 6,
    )
    fragments += [b'"', b"\r", b"\xec\x8c", b"\x80"]
    prefixes = [b"a,b,c,d\n", b'\xef\xbb\xbf"a",b,c,d\n', b"\xef\xbb\xbf\r\n\n"]
    files |= {
        i: rng.choice(prefixes) + b"".join(rng.choices(fragments, k=i % 15))
        for i in range(200)
    }
    input_dir = write_file_tree(
        tmp_path / "in", {f"{name}.csv": content for name, content in files.items()}
    )

    def run_load(out_dir):
        loaded_files = load_csv_folder(
            spark, input_dir, out_dir=str(out_dir), run_time=datetime(2025, 1, 1)
        ).collect()
        snapshots = {
            file: pq.ParquetFile(f"{out_dir}/lake{file.file_path}").read()
            for file in loaded_files
        }
        return snapshots, read_parquet_rows(
            out_dir / "quarantine", "file_name", "status", "content"
        )

    with overridden(spark, {MAX_CSV_BYTES.key: "7"}):
        chunked_result = run_load(tmp_path / "chunks")
    whole_file_result = run_load(tmp_path / "whole")
    assert (
        chunked_result[1] == whole_file_result[1]
        and chunked_result[0] == whole_file_result[0]
    )


def test_lake_round_trip_preserves_names_and_row_counts_for_any_file_size(
    spark, tmp_path
):
    def make_listing_csv(num_records):
        return b"rank,name,original_price,sale_price\n" + b"".join(
            b"%d,%s,9,8\n" % (n, b"x" * 250) for n in range(num_records)
        )

    for row_counts in (
        {"big": 3, "쌀" * 80: 40_000, "a 10:30": 1},
        {"big": 40_000, "쌀" * 80: 2, "a 10:30": 5},
    ):
        input_dir = write_file_tree(
            tmp_path / "in",
            {
                f"{stem}.csv": make_listing_csv(count)
                for stem, count in row_counts.items()
            },
        )
        load_csv_folder(
            spark,
            input_dir,
            root="r" * 300,
            out_dir=str(tmp_path),
            run_time=datetime(2025, 1, 1),
        )

    lake_df = read_lake(spark, f"{tmp_path}/lake")
    expected = [("r" * 300, *entry) for entry in row_counts.items()]
    assert_same_rows(
        migrate_listings(lake_df, f"{tmp_path}/table")
        .groupBy("root", "dataset")
        .count(),
        expected,
    )
    assert_same_rows(
        latest_snapshots_by_day(lake_df).select("root", "dataset", "row_count"),
        expected,
    )
    assert_same_rows(
        compact(lake_df, f"{tmp_path}/compact").select("root", "dataset", "kept_rows"),
        expected,
    )


def test_load_defaults_to_current_time_and_uses_session_mount_table(spark, tmp_path):
    write_file_tree(tmp_path / "in", {"a.csv": b"v\n1"})
    start_time = datetime.now().replace(second=0, microsecond=0)
    with overridden(spark, {"fs.viewfs.mounttable.shop.link./data": tmp_path.as_uri()}):
        load_csv_folder(
            spark, "viewfs://shop/data/in", out_dir="viewfs://shop/data/new/out"
        )
        [snapshot] = latest_snapshots_by_day(
            read_lake(spark, "viewfs://shop/data/new/out/lake")
        ).collect()
    assert start_time <= snapshot.snapshot_at <= datetime.now()
    assert read_parquet_rows(f"{tmp_path}/new/out/lake{snapshot.file_path}", "v") == [
        (1,)
    ]
    assert (
        build_parser().parse_args(["category_crawl_to_snapshot", "tables"]).run_time
        is None
    )


def test_csv_to_dataframe_infers_schema(spark):
    df = csv_to_dataframe(
        make_df(spark, [("a.csv", CSV_FILES["a"].encode())], "lake_files")
    )
    assert df.dtypes == [("x", "double"), ("y", "boolean")] and df.collect() == [
        (1, True),
        (None, False),
    ]
    with pytest.raises(ValueError, match="bad_quoting"):
        csv_to_dataframe(make_df(spark, [("a.csv", b'a\n"')], "lake_files"))


def test_empty_folder_loads_nothing(tmp_path):
    (tmp_path / "in").mkdir()
    main(["load_csv_folder", str(tmp_path / "in"), "--out-dir", str(tmp_path)])
    assert read_file_tree(tmp_path / "lake") == {}


def test_saved_pages_are_exported_and_then_labelled(tmp_path):
    html = make_page_html(make_item_html(), make_item_html("2", "사과향 샴푸", None))
    pages_dir = write_file_tree(
        tmp_path / "pages", {"shop_all.html": html.encode(), "blocked.html": b"<p>busy"}
    )

    main(["export_html_folder", pages_dir, "--out-dir", str(tmp_path / "exports")])
    main(
        [
            "label_json_folder",
            str(tmp_path / "exports"),
            "--out-dir",
            str(tmp_path),
            "--keywords",
            "샴푸",
            "비누",
        ]
    )

    labelled_files = read_file_tree(tmp_path / "labelled")
    assert {name: json.loads(content) for name, content in labelled_files.items()} == {
        "exports/shop_all.json": [
            {
                "rank": "1",
                "name": "햅쌀 10kg",
                "original_price": "39,900",
                "sale_price": "29,900",
                "label": 0,
            },
            {
                "rank": "2",
                "name": "사과향 샴푸",
                "original_price": "N/A",
                "sale_price": "29,900",
                "label": 1,
            },
        ]
    }


def test_inspects_all_files_recursively_regardless_of_name(tmp_path):
    valid_bytes = make_parquet_bytes(
        {"a": [1, None, 3]}, compression="gzip", row_group_size=2
    )
    files = {
        "a/b/c/d/e/f/g/deep.snappy.parquet": valid_bytes,
        "_SUCCESS": b"",
        "a/cut._COPYING_": valid_bytes[:-5],
    }
    main(
        [
            "inspect_parquet_folder",
            write_file_tree(tmp_path / "lake", files),
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert read_parquet_rows(
        tmp_path / "report",
        "file_path",
        "status",
        "row_group_count",
        "codec",
        "null_cells",
    ) == [
        ("/_SUCCESS", "empty", None, None, None),
        ("/a/b/c/d/e/f/g/deep.snappy.parquet", "ok", 2, "GZIP", 1),
        ("/a/cut._COPYING_", "corrupt", None, None, None),
    ]


def test_inspection_detects_corruption_in_any_split_of_large_file(spark, tmp_path):
    values = [None if i % 10 == 0 else f"value {i}" for i in range(5000)]
    valid_bytes = make_parquet_bytes(
        {"a": values}, row_group_size=700, write_page_checksum=True
    )
    corrupt_bytes = (
        valid_bytes[: len(valid_bytes) // 2]
        + bytes(50)
        + valid_bytes[len(valid_bytes) // 2 + 50 :]
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        report_df = inspect_parquet_folder(
            spark,
            write_file_tree(tmp_path, {"sound": valid_bytes, "damaged": corrupt_bytes}),
        )
    assert_same_rows(
        report_df.select(
            "file_path", "status", "size_bytes", "row_count", "null_cells"
        ),
        [
            ("/sound", "ok", len(valid_bytes), 5000, 500),
            ("/damaged", "corrupt", len(valid_bytes), None, None),
        ],
    )
    footers_df = read_footers(
        make_df(spark, [("/damaged", corrupt_bytes)], "lake_files")
    )
    assert_same_rows(
        footers_df.select("status", "row_count", "row_group_count"), [("ok", 5000, 8)]
    )


def test_every_job_is_a_documented_command():
    parser = build_parser()
    usage = parser.format_help()
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8")
    assert all(name in usage and f"`{name}`" in job_docs for name in all_jobs())
    options = parser.parse_args(
        [
            "overall_list_export",
            "tables",
            "--shop",
            "https://corner.example/top",
            "corner",
        ]
    )
    assert options.shop == ShopConfig("https://corner.example/top", "corner")
