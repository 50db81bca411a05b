"""Recover values that the extractor missed after a site redesign.

Pages with a missing list or field are searched for all candidate locations. Each location is then
scored by how well its values agree with those of the same products on earlier pages.
"""

from collections.abc import Iterator
from itertools import product
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.crawl.extraction import (
    BEST_SELLER_LAYOUT,
    DEFAULT_MAX_SLOTS,
    PageLayout,
    extract_field_value,
    find_items,
    extract_items,
)
from ranklake.operators.distribution import spread
from ranklake.operators.per_row import map_rows
from ranklake.operators.ranking import top_n_per_group
from ranklake.sinks.tables import write_table
from ranklake.sources.markup import parse_html, get_text
from ranklake.workspace import materialize

LIST_PSEUDO_FIELD = "(list)"
_CANDIDATE_SCHEMA = "struct<lost: string, location: string, slot: int, field: string, name: string, value: string>"


def recover_fields(
    pages_df: DataFrame,
    out_folder: str,
    layout: PageLayout = BEST_SELLER_LAYOUT,
    min_agreements: int = 5,
    min_agreement_rate: float = 0.2,
) -> DataFrame:
    """Return one row per recovered ``value``, with its page, slot, field and source ``location``.

    Locations confirmed by earlier pages are written to ``locations`` for use in updating the layout.
    Prices change over time, so even the correct location agrees only partially. Each page uses its
    highest-scoring confirmed location.
    """
    # Keep the HTML of pages with missing fields alongside their items to avoid joining it back later.
    with_source_df = pages_df.select(
        "page_id", "captured_at", "html", F.col("html").alias("source")
    )
    checked_df = extract_items(with_source_df, layout).withColumn(
        "lost_parts", _missing_fields(layout)
    )
    has_missing_fields = F.size("lost_parts") > 0
    checked_df = materialize(
        checked_df.withColumn("html", F.when(has_missing_fields, F.col("source"))).drop(
            "source"
        )
    )
    parsed_df = checked_df.drop("html", "lost_parts")
    incomplete_df = checked_df.where(has_missing_fields).select(
        "page_id", "captured_at", "html", "lost_parts"
    )
    candidates_df = materialize(_extract_candidate_values(incomplete_df, layout))

    confirmed_df = _score_locations(candidates_df, parsed_df, layout).where(
        (F.col("agreements") >= min_agreements)
        & (F.col("agreement_rate") >= min_agreement_rate)
    )
    locations_df = write_table(confirmed_df, f"{out_folder}/locations")
    page_locations_df = (
        candidates_df.select("page_id", "lost", "location")
        .distinct()
        .join(locations_df, ["lost", "location"])
    )
    score_order = [F.desc("agreements"), F.desc("agreement_rate"), "location"]
    best_locations_df = top_n_per_group(
        page_locations_df, ["page_id", "lost"], score_order, 1
    )
    recovered_df = candidates_df.join(
        best_locations_df.drop("position"), ["page_id", "lost", "location"]
    )
    deduplicated_df = top_n_per_group(
        recovered_df,
        ["page_id", "slot", "field"],
        [F.col("lost") != LIST_PSEUDO_FIELD],
        1,
    )
    return deduplicated_df.select(
        "page_id", "slot", "field", "value", "location", "agreement_rate"
    )


def _missing_fields(layout: PageLayout, non_null_threshold: float = 0.1) -> Column:
    """Return the fields whose non-null rate across a page's items is at most ``non_null_threshold``.

    If every field is missing, :data:`LIST_PSEUDO_FIELD` is appended to mark the whole list as missing.
    """

    def is_missing(field: str) -> Column:
        return F.size(F.array_compact(f"items.{field}")) <= non_null_threshold * F.size(
            "items"
        )

    missing_fields = F.array_compact(
        F.array(*(F.when(is_missing(field), field) for field in layout.fields))
    )
    all_missing = F.size(missing_fields) == len(layout.fields)
    return F.when(
        all_missing, F.array_append(missing_fields, LIST_PSEUDO_FIELD)
    ).otherwise(missing_fields)


def _extract_candidate_values(
    incomplete_df: DataFrame, layout: PageLayout
) -> DataFrame:
    """Extract values from every candidate ``location`` for each page's missing list or fields (``lost``)."""

    def extract_list_candidates(page: Element) -> Iterator[tuple]:
        for location, items in _candidate_lists(page, layout.item_tag):
            for slot, item in enumerate(items[:DEFAULT_MAX_SLOTS], 1):
                values = {
                    name: extract_field_value(item, selector)
                    for name, selector in layout.fields.items()
                }
                for field, value in values.items():
                    yield LIST_PSEUDO_FIELD, location, slot, field, values[
                        "name"
                    ], value

    def extract_field_candidates(page: Element, field: str) -> Iterator[tuple]:
        for slot, item in enumerate(find_items(page, layout)[:DEFAULT_MAX_SLOTS], 1):
            name = extract_field_value(item, layout.fields["name"])
            for location, text in _candidate_fields(item).items():
                yield field, location, slot, field, name, text

    def parse_page(html: str | None, missing_fields: list[str]) -> dict:
        page, candidates = parse_html(html or ""), []
        for field in missing_fields:
            candidates += (
                extract_list_candidates(page)
                if field == LIST_PSEUDO_FIELD
                else extract_field_candidates(page, field)
            )
        return {
            "readings": [(*metadata, value) for *metadata, value in candidates if value]
        }

    input_cols = ["html", "lost_parts"]
    extracted_df = map_rows(
        spread(incomplete_df),
        parse_page,
        input_cols,
        f"readings array<{_CANDIDATE_SCHEMA}>",
        drop=input_cols,
    )
    return extracted_df.select("page_id", "captured_at", F.inline("readings"))


def _candidate_lists(
    page: Element, item_tag: str
) -> Iterator[tuple[str, list[Element]]]:
    """Yield a CSS selector and the items for every element with ``item_tag`` children.

    Each selector is a positional path from the nearest element with an ID.
    """
    stack = [(page, "")]
    while stack:
        element, path = stack.pop()
        if items := element.findall(item_tag):
            yield f"{path}{item_tag}", items
        for tag in {child.tag for child in element}:
            for position, child in enumerate(element.findall(tag), 1):
                child_path = (
                    f"{tag}#{child.get('id')}"
                    if child.get("id")
                    else f"{path}{tag}:nth-of-type({position})"
                )
                stack.append((child, f"{child_path} > "))


def _candidate_fields(item: Element) -> dict[str, str]:
    """Map each ``parent.class > child.class`` selector in the item to the text of its first match."""

    def get_selectors(element: Element) -> list[str]:
        return [
            f"{element.tag}.{class_name}"
            for class_name in element.get("class", "").split()
        ] or [element.tag]

    text_by_selector = {}
    for parent in item.iter():
        for child in parent:
            for parent_selector, child_selector in product(
                get_selectors(parent), get_selectors(child)
            ):
                text_by_selector.setdefault(
                    f"{parent_selector} > {child_selector}", get_text(child)
                )
    return text_by_selector


def _score_locations(
    candidates_df: DataFrame, parsed_df: DataFrame, layout: PageLayout
) -> DataFrame:
    """Compute the count and rate of candidate values that match earlier pages, per missing field and location.

    Ranks are joined on slot, names on their own value, and other fields on product name. Only
    candidates whose join key appears on an earlier page are scored.
    """
    field = F.col("field")
    join_key = (
        F.when(field == "rank", F.col("slot").cast("string"))
        .when(field == "name", F.col("value"))
        .otherwise(F.col("name"))
    )
    known_values_df = materialize(
        parsed_df.select("captured_at", F.inline("items"))
        .unpivot(["captured_at", "slot", "name"], list(layout.fields), "field", "value")
        .where(F.col("value") != "")
        .groupBy("field", join_key.alias("subject"), "value")
        .agg(F.min("captured_at").alias("confirmed_from"))
    )
    known_keys_df = known_values_df.groupBy("field", "subject").agg(
        F.min("confirmed_from").alias("known_from")
    )
    agreement_count = F.count_if(F.col("confirmed_from") < F.col("captured_at"))
    return (
        candidates_df.withColumn("subject", join_key)
        .join(known_keys_df, ["field", "subject"])
        .where(F.col("known_from") < F.col("captured_at"))
        .join(known_values_df, ["field", "subject", "value"], "left")
        .groupBy("lost", "location")
        .agg(
            agreement_count.alias("agreements"),
            (agreement_count / F.count("*")).alias("agreement_rate"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
