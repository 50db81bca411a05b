"""The rules for kept and skipped slots, and recovery after a redesign. All pages are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ranklake.crawl.extraction import (
    FieldSelector,
    PageLayout,
    listings,
    extract_items,
    rejects,
)
from ranklake.crawl.repair import recover_fields
from ranklake.sources.markup import SelectorStep
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    make_df,
    group_by,
    make_item_html,
    make_page_html,
    read_parquet_rows,
)

COMPLETE_RECORD = ("1", "햅쌀 10kg", "39,900", "29,900")
# Case name -> (HTML of the page's only item, expected record or rejection reason).
CASES = {
    "whole": (make_item_html(), COMPLETE_RECORD),
    "no prices": (
        make_item_html(original_price=None, sale_price=None),
        (*COMPLETE_RECORD[:2], "N/A", "N/A"),
    ),
    "empty elements": (make_item_html("", "", "", ""), ("", "", "", "")),
    "badge as rank": (make_item_html(rank="BEST"), ("BEST", *COMPLETE_RECORD[1:])),
    "more classes": (
        make_item_html().replace("text text__value", "text__value big text"),
        COMPLETE_RECORD,
    ),
    "fewer classes": (
        make_item_html().replace("text text__value", "text__value"),
        (*COMPLETE_RECORD[:2], "N/A", "N/A"),
    ),
    "wrapped price": (
        make_item_html().replace('seller">', 'seller"><b>'),
        (*COMPLETE_RECORD[:3], "N/A"),
    ),
    "no name": (make_item_html(name=None), "missing_name"),
    "no rank or name": (make_item_html(rank=None, name=None), "missing_rank"),
    "no item": ("", "missing_item"),
}


def parse_pages(spark, pages, **options):
    return extract_items(
        make_df(spark, pages.items(), "page_id string, html string"), **options
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    parsed_df = parse_pages(
        spark,
        {case: make_page_html(item) for case, (item, _) in CASES.items()},
        slots=1,
    )
    records = {row[0]: row[3:] for row in as_tuples(listings(parsed_df))}
    return records | {
        case: reason for case, _, reason in as_tuples(rejects(parsed_df, 1))
    }


@pytest.mark.parametrize("case", CASES)
def test_item_is_extracted_or_rejected(outcomes, case):
    assert outcomes[case] == CASES[case][1]


def test_rejected_slot_counts_toward_slot_limit(spark):
    items = [
        make_item_html(str(slot), None if slot == 7 else "same")
        for slot in range(1, 206)
    ]
    listings_df = listings(parse_pages(spark, {"long": make_page_html(*items)})).select(
        "row_index", "slot"
    )
    assert_same_rows(
        listings_df, enumerate(slot for slot in range(1, 201) if slot != 7)
    )


def test_every_slot_is_extracted_or_rejected_in_truncated_pages(spark):
    rng = random.Random(3)
    html = make_page_html(
        *(
            make_item_html(rng.choice(["1", None]), rng.choice(["a", "", None]))
            for _ in range(12)
        )
    )
    pages = {str(length): html[:length] for length in range(0, len(html), 7)} | {
        "null": None
    }
    parsed_df = parse_pages(spark, pages, slots=10)
    slots = as_tuples(
        listings(parsed_df)
        .select("page_id", "slot")
        .union(rejects(parsed_df, 10).drop("reason"))
    )
    assert sorted(slots) == sorted(
        (page_id, slot) for page_id in pages for slot in range(1, 11)
    )


def test_extracts_items_with_custom_layout(spark):
    layout = PageLayout(
        lists=(SelectorStep("dl", id="staff"),),
        item_tag="dd",
        fields={
            "full name": FieldSelector((SelectorStep("b"),)),
            "photo": FieldSelector((SelectorStep("img"),), attribute="src"),
        },
    )
    html = "<dl><dd><b>other</b></dl><dl id=staff><dt>A<dd><b>Kim</b><img src=k.png><dt>B<dd>vacant</dl>"
    items_df = parse_pages(spark, {"page": html}, layout=layout).select(
        F.inline("items")
    )
    assert_same_rows(items_df, [(1, "Kim", "k.png"), (2, None, None)])


def test_recovers_fields_from_locations_validated_against_earlier_pages(
    spark, tmp_path
):
    records = [
        (str(slot), f"product {slot}", f"{slot},900", f"{slot},500")
        for slot in range(1, 11)
    ]
    shipping_html = (
        '<div class="shipping"><span class="text text__value">3,000</span></div></a>'
    )
    original_html = make_page_html(
        *(make_item_html(*record).replace("</a>", shipping_html) for record in records)
    )
    renamed_class_html = original_html.replace("box__price-seller", "final")
    html_with_banner = original_html.replace(
        '"container">', '"container"><div>banner</div>'
    )
    pages = [
        (page_id, None, datetime(2025, 1, 1) + timedelta(page_id), None, html)
        for page_id, html in enumerate(
            [original_html, renamed_class_html, html_with_banner, "<p>blocked", None]
        )
    ]

    recovered_df = recover_fields(make_df(spark, pages, "listing_pages"), str(tmp_path))

    rows_by_page = group_by(
        as_tuples(recovered_df.select("page_id", "slot", "field", "value")),
        lambda row: row[0],
    )
    fields = ["rank", "name", "original_price", "sale_price"]
    assert set(rows_by_page) == {1, 2}
    assert set(rows_by_page[1]) == {
        (1, int(record[0]), "sale_price", record[3]) for record in records
    }
    assert set(rows_by_page[2]) == {
        (2, int(record[0]), *value)
        for record in records
        for value in zip(fields, record)
    }
    assert not any(
        "shipping" in location
        for (location,) in read_parquet_rows(tmp_path / "locations", "location")
    )


def test_recovers_sale_prices_after_redesign(spark, sample, tmp_path):
    pages_df = spark.read.parquet(f"{sample.folder}/listing_pages.parquet")
    holdout_df = pages_df.where(
        "captured_at >= timestamp_ntz'2025-01-09' AND contains(html, 'box__price-seller')"
    )
    redesigned_df = holdout_df.withColumn(
        "html", F.replace("html", F.lit("box__price-seller"), F.lit("cost"))
    )
    recovered_df = recover_fields(
        pages_df.join(holdout_df, "page_id", "left_anti").union(redesigned_df),
        str(tmp_path),
    )

    items_df = (
        extract_items(holdout_df)
        .select("page_id", F.inline("items"))
        .where("sale_price != ''")
    )
    expected = set(as_tuples(items_df.select("page_id", "slot", "sale_price")))
    prices = as_tuples(
        recovered_df.where("field = 'sale_price'").select("page_id", "slot", "value")
    )
    actual = {
        row for row in prices if row[0] in {page_id for page_id, _, _ in expected}
    }
    assert len(expected) > 500
    assert len(actual & expected) >= 0.97 * len(actual | expected)
