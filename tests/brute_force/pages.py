"""Reference implementations of the page jobs, using the standard library's HTML parser and XPath."""

import re
from collections import Counter
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.etree.ElementTree import TreeBuilder

from ranklake.plans import sql_statements
from tests.brute_force import expected_rows
from tests.brute_force.files import FIELDS, food_label, null_if_missing
from tests.helpers import as_tuples, group_by


class HtmlTreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree, self.open_tags = TreeBuilder(), []
        self.handle_starttag("root", [])

    def handle_starttag(self, tag, attributes):
        if tag in ("div", "p", "ul", "li"):
            self.handle_endtag("p")
        if tag == "li" and [name for name in self.open_tags if name in ("ul", "li")][
            -1:
        ] == ["li"]:
            self.handle_endtag("li")
        self.tree.start(tag, {name: value or "" for name, value in attributes})
        self.open_tags.append(tag)
        if tag in ("img", "br", "meta", "input"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in self.open_tags:
            while self.tree.end(self.open_tags.pop()).tag != tag:
                pass

    def handle_data(self, data):
        if self.open_tags[-1] not in ("script", "style"):
            self.tree.data(data)


def parse_html(html):
    parser = HtmlTreeParser()
    parser.feed(html or "")
    parser.close()
    parser.handle_endtag("root")
    return parser.tree.close()


def text(element):
    return (
        None
        if element is None
        else re.sub("[ \t\r\n\f\xa0]+", " ", "".join(element.itertext())).strip(" ")
    )


def slots(root, list_path):
    items = []
    for list_element in root.findall(list_path):
        items += list_element.findall("li")[len(items) :]
    return list(enumerate(items, 1))


def price(item, kind):
    boxes = (
        box
        for box in item.iter("div")
        if f"box__price-{kind}" in box.get("class", "").split()
    )
    spans = (span for box in boxes for span in box.findall("span"))
    return text(
        next(
            (
                span
                for span in spans
                if {"text", "text__value"} <= set(span.get("class", "").split())
            ),
            None,
        )
    )


def record(item):
    rank = text(item.find(".//a/div[1]/span"))
    name = text(item.find(".//a/div[2]/p"))
    return rank, name, price(item, "original"), price(item, "seller")


@cache
def pages(tables):
    """Parse each page into all ``items`` and valid ``kept`` items, as tuples of slot, rank, name and both prices."""
    parsed = []
    for page in tables.rows("listing_pages"):
        root = parse_html(page.html)
        items = [
            (slot, *record(item))
            for slot, item in slots(root, ".//div[@id='container']/div[2]/ul")
        ]
        valid = [filled(item) for item in items[:200] if None not in item[:3]]
        has_container = root.find(".//div[@id='container']") is not None
        parsed.append(
            SimpleNamespace(
                **vars(page), items=items, kept=valid, has_container=has_container
            )
        )
    return parsed


def filled(values):
    return tuple("N/A" if value is None else value for value in values)


@cache
def requests(tables):
    """Return the crawl requests in time order, each with its resolved ``url``, ``dataset`` and ``page``."""
    request_times = {
        request.request_id: request.requested_at
        for request in tables.rows("crawl_requests")
    }
    by_url = group_by(
        sorted(pages(tables), key=lambda page: (page.captured_at, page.page_id)),
        lambda page: page.url,
    )
    resolved = []
    for request_id, *_, url, dataset in as_tuples(
        tables.sql(sql_statements()["request_resolution"])
    ):
        start = request_times[request_id]
        matches = (
            page
            for page in by_url[url]
            if url and start <= page.captured_at <= start + timedelta(seconds=600)
        )
        page = next(matches, None)
        resolved.append(
            SimpleNamespace(
                request_id=request_id, at=start, url=url, dataset=dataset, page=page
            )
        )
    return sorted(resolved, key=lambda request: (request.at, request.request_id))


def get_latest_requests(tables):
    return {
        request.dataset: request
        for request in requests(tables)
        if request.page and request.page.kept
    }


def get_valid_page_items(tables):
    return [
        (page, index, *item)
        for page in pages(tables)
        for index, item in enumerate(page.kept)
    ]


@expected_rows
def html_folder_item_scan(tables):
    return [(page.page_id, *item) for page in pages(tables) for item in page.items]


@expected_rows
def pages_to_labelled_listings(tables):
    for page, _, slot, *fields in get_valid_page_items(tables):
        yield page.page_id, slot, page.url, page.captured_at, *fields, food_label(
            fields[1]
        )


@expected_rows
def stream_page_extraction(tables):
    for page, index, _, *fields in get_valid_page_items(tables):
        minute = page.captured_at.replace(second=0, microsecond=0)
        yield page.page_id, index, page.url, minute, *fields, food_label(fields[1])


@expected_rows
def overall_list_export(tables):
    for page, index, slot, *fields in get_valid_page_items(tables):
        if page.url == "https://shop.example/best":
            yield page.page_id, slot, index, *fields


@expected_rows
def extraction_rejects(tables):
    for page in pages(tables):
        for slot, rank, name, *_ in page.items[:200]:
            if None in (rank, name):
                yield page.page_id, slot, (
                    "missing_rank" if rank is None else "missing_name"
                )
        yield from (
            (page.page_id, slot, "missing_item")
            for slot in range(len(page.items) + 1, 201)
        )


@expected_rows
def page_extraction_health(tables):
    for page in pages(tables):
        checks = {
            "no_html": page.html,
            "no_container": page.has_container,
            "no_items": page.items,
            "all_rejected": page.kept,
            "over_cap": len(page.items) <= 200,
        }
        null_price_counts = (
            sum(page.items[slot - 1][index] is None for slot, *_ in page.kept)
            for index in (3, 4)
        )
        status = next((reason for reason in checks if not checks[reason]), "ok")
        yield page.page_id, status, len(page.items), len(
            page.kept
        ), *null_price_counts, bool(page.kept)


@expected_rows
def layout_drift_alerts(tables):
    dated_items = [
        (page.captured_at.date(), item)
        for page in pages(tables)
        for item in page.items[:200]
    ]
    totals = Counter(day for day, _ in dated_items)
    for index, field in enumerate(FIELDS, 1):
        non_null = Counter(day for day, item in dated_items if item[index] is not None)
        for day in totals:
            prior_week = [day - timedelta(lag) for lag in range(1, 8)]
            prior_non_null, prior_total = (
                sum(counts[date] for date in prior_week)
                for counts in (non_null, totals)
            )
            baseline = prior_non_null / prior_total if prior_total else None
            alert = 5 * non_null[day] * prior_total < 4 * prior_non_null * totals[day]
            yield day, field, totals[day], non_null[day], non_null[day] / totals[
                day
            ], baseline, alert


@expected_rows
def custom_selector_extraction(tables):
    for page in tables.rows("pages"):
        for slot, item in slots(parse_html(page.html), ".//nav/ul"):
            link = item.find(".//a")
            yield page.page_id, slot, text(link), (
                None if link is None else link.get("href")
            )


@expected_rows
def category_list_export(tables):
    latest_requests = get_latest_requests(tables)
    for request in requests(tables):
        if request.page:
            outcome = (
                "exported" if request.page.kept else "empty",
                request.page.page_id,
                len(request.page.kept),
            )
        else:
            outcome = "no_page" if request.url else "unknown_group", None, None
        yield request.request_id, request.dataset, *outcome, latest_requests.get(
            request.dataset
        ) is request


@expected_rows
def category_crawl_to_snapshot(tables):
    for dataset, request in get_latest_requests(tables).items():
        for index, (_, *fields) in enumerate(request.page.kept):
            yield dataset, index, *map(
                null_if_missing, fields
            ), f"/shop/2025/01/13/03/04/{dataset}.snappy.parquet"


@expected_rows
def crawl_retry_worklist(tables):
    pages_by_url = group_by(pages(tables), lambda page: page.url)
    for url, url_requests in group_by(
        requests(tables), lambda request: request.url
    ).items():
        last_success = max(
            (page.captured_at for page in pages_by_url[url] if page.kept), default=None
        )
        pending_times = [
            request.at
            for request in url_requests
            if last_success is None or request.at > last_success
        ]
        if url and pending_times:
            failure_count = sum(
                page.captured_at >= min(pending_times) for page in pages_by_url[url]
            )
            yield url, len(pending_times), min(
                pending_times
            ), last_success, failure_count


@expected_rows
def explode_items(tables):
    return [row[:2] for row in html_folder_item_scan(tables)]


@expected_rows
def extract_rank_name(tables):
    return [row[:4] for row in html_folder_item_scan(tables)]


@expected_rows
def extract_prices(tables):
    return [row[:2] + row[4:] for row in html_folder_item_scan(tables)]


@expected_rows
def fill_missing_prices(tables):
    return map(filled, extract_prices(tables))


@expected_rows
def first_n_slots(tables):
    return [row for row in html_folder_item_scan(tables) if row[1] <= 200]


@expected_rows
def drop_incomplete(tables):
    return [
        (page.page_id, slot, rank, name)
        for page, _, slot, rank, name, *_ in get_valid_page_items(tables)
    ]


@expected_rows
def row_index(tables):
    return [
        (page.page_id, slot, index)
        for page, index, slot, *_ in get_valid_page_items(tables)
    ]


@expected_rows
def project_listing(tables):
    return [
        (page.page_id, index, *fields)
        for page, index, _, *fields in get_valid_page_items(tables)
    ]


@expected_rows
def export_formats(tables):
    for page in pages(tables):
        for file_format in ("json", "csv", "parquet") if page.kept else ():
            yield page.page_id, file_format, len(page.kept), sum(
                len(item[2]) for item in page.kept
            )


@expected_rows
def nonempty_datasets(tables):
    datasets = {
        page_id: re.sub(
            r'[<>:"/\\|?*]',
            "_",
            f"shop_{group or 'all'}" + ("" if sub_group is None else f"_{sub_group}"),
        )
        for page_id, kind, group, sub_group in as_tuples(
            tables.sql(sql_statements()["page_category_lookup"])
        )
        if kind != "unknown"
    }
    valid_pages = [
        page for page in pages(tables) if page.kept and page.page_id in datasets
    ]
    for dataset, dataset_pages in group_by(
        valid_pages, lambda page: datasets[page.page_id]
    ).items():
        yield dataset, len(dataset_pages), sum(len(page.kept) for page in dataset_pages)
