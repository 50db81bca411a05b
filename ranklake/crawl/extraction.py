"""Extraction of ranked lists from captured pages.

:func:`extract_items` parses each page once and stores its items in an array column. Slot validation
rules are Spark expressions over that array, so they require no shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.listing import PRICE_FIELDS, fill_missing_price
from ranklake.operators.distribution import spread
from ranklake.operators.per_row import map_rows
from ranklake.sources.markup import SelectorStep, find_all, parse_html, get_text

DEFAULT_MAX_SLOTS = 200


class FieldSelector(NamedTuple):
    """Selector for a field within an item. Reads the first match's ``attribute`` if specified, otherwise its text."""

    location: tuple[SelectorStep, ...]
    attribute: str | None = None


class PageLayout(NamedTuple):
    """Selectors for a site's ranked list.

    Slot i is the i-th ``item_tag`` child of an element matching ``lists``. If there are several, the
    first in document order is used.
    """

    lists: tuple[SelectorStep, ...]
    fields: Mapping[str, FieldSelector]
    item_tag: str = "li"


# Selectors for the shop's best-seller pages.
_PRICE_VALUE_STEP = SelectorStep("span", classes=("text", "text__value"))
BEST_SELLER_LAYOUT = PageLayout(
    lists=(
        SelectorStep("div", id="container"),
        SelectorStep("div", 2),
        SelectorStep("ul"),
    ),
    fields={
        "rank": FieldSelector(
            (SelectorStep("a"), SelectorStep("div", 1), SelectorStep("span"))
        ),
        "name": FieldSelector(
            (SelectorStep("a"), SelectorStep("div", 2), SelectorStep("p"))
        ),
        "original_price": FieldSelector(
            (SelectorStep("div", classes=("box__price-original",)), _PRICE_VALUE_STEP)
        ),
        "sale_price": FieldSelector(
            (SelectorStep("div", classes=("box__price-seller",)), _PRICE_VALUE_STEP)
        ),
    },
)


def find_items(page: Element, layout: PageLayout) -> list[Element]:
    """Return the item element for each slot. If several lists match, later ones fill slots that earlier ones lack."""
    item_lists = [
        list_element.findall(layout.item_tag)
        for list_element in find_all(page, layout.lists)
    ]
    if len(item_lists) == 1:
        return item_lists[0]
    slot_by_item = {
        item: slot for items in item_lists for slot, item in enumerate(items)
    }
    first_item_by_slot = {}
    for item in filter(slot_by_item.__contains__, page.iter(layout.item_tag)):
        first_item_by_slot.setdefault(slot_by_item[item], item)
    return list(first_item_by_slot.values())


def extract_field_value(item: Element, selector: FieldSelector) -> str | None:
    """Return a field's value from an item: None if the element is missing, an empty string if it is empty."""
    matches = find_all(item, selector.location)
    if not matches:
        return None
    return (
        matches[0].get(selector.attribute)
        if selector.attribute
        else get_text(matches[0])
    )


def extract_items(
    pages: DataFrame,
    layout: PageLayout = BEST_SELLER_LAYOUT,
    slots: int | None = DEFAULT_MAX_SLOTS,
) -> DataFrame:
    """Replace each page's ``html`` with the ``items`` in its first ``slots`` slots, or all slots if None.

    Each item has a 1-based ``slot`` and the layout's fields. ``item_count`` is the count before the
    limit is applied. ``has_html`` and ``has_container`` (whether the list selector's first step
    matched) indicate why a page has no items.
    """

    def parse_page(html: str | None) -> dict:
        page = parse_html(html or "")
        items = find_items(page, layout)
        return {
            "has_html": bool(html),
            "has_container": bool(items or find_all(page, layout.lists[:1])),
            "item_count": len(items),
            "items": [
                (
                    slot,
                    *(
                        extract_field_value(item, selector)
                        for selector in layout.fields.values()
                    ),
                )
                for slot, item in enumerate(items[:slots], 1)
            ],
        }

    fields_ddl = "".join(f", `{name}`: string" for name in layout.fields)
    schema = f"has_html boolean, has_container boolean, item_count int, items array<struct<slot: int{fields_ddl}>>"
    return map_rows(spread(pages), parse_page, ["html"], schema, drop=["html"])


def is_complete(item: Column) -> Column:
    """Check that an item has both a rank element and a name element. Empty elements count as present."""
    return item["rank"].isNotNull() & item["name"].isNotNull()


def valid_items() -> Column:
    """Return a page's complete items, with missing prices replaced by the placeholder."""

    def fill_prices(item: Column) -> Column:
        for price_field in PRICE_FIELDS:
            item = item.withField(price_field, fill_missing_price(item[price_field]))
        return item

    return F.transform(F.filter("items", is_complete), fill_prices)


def export_records() -> Column:
    """Return a page's :func:`valid_items` with only the four exported fields."""
    return F.transform(valid_items(), lambda item: item.dropFields("slot"))


def listings(parsed_df: DataFrame, *page_columns: str | Column) -> DataFrame:
    """Return one row per valid item, with a 0-based ``row_index`` within its page."""
    exploded_df = parsed_df.select(
        "page_id", *page_columns, F.posexplode(valid_items()).alias("row_index", "item")
    )
    return exploded_df.select(*exploded_df.columns[:-1], "item.*")


def rejects(parsed_df: DataFrame, slots: int = DEFAULT_MAX_SLOTS) -> DataFrame:
    """Return one row per skipped slot, with the first failed check as ``reason``. Later items keep their slots."""
    item = F.get("items", F.col("slot") - 1)
    reason = (
        F.when(item.isNull(), "missing_item")
        .when(item["rank"].isNull(), "missing_rank")
        .when(item["name"].isNull(), "missing_name")
    )
    return (
        parsed_df.withColumn(
            "slot", F.explode(F.sequence(F.lit(1), F.lit(slots), F.lit(1)))
        )
        .select("page_id", "slot", reason.alias("reason"))
        .dropna(subset=["reason"])
    )
