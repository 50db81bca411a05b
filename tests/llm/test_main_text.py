import html
import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ranklake.llm import queries
from ranklake.llm.main_text import extract_main_text
from ranklake.llm.templates import (
    _place_classes,
    deduce_templates,
    extract_host,
    with_templates,
)
from tests.llm.corpora import assert_same_rows, generate_text, read_sample_rows, table

# Synthetic site layouts. Only the first two identify their sections with semantic tags or class names.
LAYOUTS = {
    "semantic": (
        "<header><h1>Our site</h1><nav>{menu}</nav></header>"
        "<main><article><header><h1>{title}</h1><p>{name}</p></header>"
        "{body}<aside>{advert}</aside><footer>{name}</footer></article><section id=comments>{comments}</section></main>"
        "<form><label>Search</label><button>Go</button></form><footer>{teaser}</footer>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div class=mainMenu>{menu}</div><div class=post><h1>{title}</h1>"
        "<div class=entry>{body}<div class=ad>{teaser}</div></div></div><div id=sidebar>{teaser}</div></div></form>"
    ),
    "opaque": (
        "<div class=a1>{menu}</div><div class=b2><div class=c3><p>{teaser}</p></div>"
        "<div class=d4><h1>{title}</h1>{body}"
        "<div class=e5>{advert}</div><p>Subscribe to read more stories like this one.</p></div>"
        "<div class=f6><h3>Readers say</h3>{comments}</div></div><div class=g7>All rights reserved.</div>"
    ),
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div>We use cookies.</div>",
    "tables": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>Imprint and privacy</table>",
    "divisions": (
        "<div class=x><div class=post-header><h1>{title}</h1></div><div class=y>{divisions}</div>"
        "<div class=z><h3>Reader comments</h3><p>{teaser}</p></div></div><div class=v>{teaser}</div>"
    ),
    "lines": "<div><h3>Elsewhere</h3><p>{teaser}</p></div><div><h2>{title}</h2>{lines}</div><div>{comments}</div>",
    "flat": "<div class=w>{menu}<h2>{title}</h2>{body}{comments}<p>Printed from our site.</p></div>",
}


def page(layout, page_number):
    rng = random.Random(f"{layout}{page_number}")

    def generate_line(max_words):
        return " ".join(generate_text(rng.random(), rng.randint(3, max_words)).split())

    title = generate_line(8)
    paragraphs = [generate_line(60) for _ in range(rng.randint(1, 7))]
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>\n  {paragraph}</p>" for paragraph in paragraphs),
        divisions="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        lines="<br><br>".join(paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{generate_line(3)}</a>" for n in range(5))
        + "</ul>",
        name=generate_line(3),
        teaser=generate_line(30),
        advert=generate_text(rng.randrange(3), 12),
        comments="".join(
            f"<div class=k><div>{generate_line(3)}</div><p>{generate_line(90)}</p></div>"
            for _ in range(rng.randrange(6))
        ),
    )
    return (
        f"https://{layout}.example/{page_number}",
        f"<html><title>{title}</title><body>{markup}",
        "\n".join([title, *paragraphs]),
    )


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def sites(spark):
    generated_pages = [
        page(layout, page_number) for layout in LAYOUTS for page_number in range(40)
    ]
    # A third of one host's pages are duplicates of one article with different comments.
    url, markup, text = page("bare", 0)
    generated_pages += [
        (
            f"{url}?{n}",
            markup.replace("<div>We", f"<div class=ad>{n}</div><div>We"),
            text,
        )
        for n in range(20)
    ]
    pages_df = pages(
        spark,
        [
            (page_id, url, markup)
            for page_id, (url, markup, _) in enumerate(generated_pages)
        ],
    )
    templates_df = deduce_templates(pages_df)
    actual = {
        row.url: row.text for row in extract_main_text(pages_df, templates_df).collect()
    }
    return (
        templates_df.collect(),
        actual,
        {url: text for url, _, text in generated_pages},
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(sites, layout):
    _, actual, expected = sites
    assert [
        (actual[url], text)
        for url, text in expected.items()
        if layout in url and actual[url] != text
    ] == []


def make_single_host_pages(spark, generated_pages):
    return pages(
        spark,
        [
            (n, f"https://hot.example/{n}", markup)
            for n, (_, markup, _) in enumerate(generated_pages)
        ],
    )


def test_infers_template_for_rare_layout_on_hot_host(spark):
    generated_pages = [page("opaque", n) for n in range(40)] + [
        page("semantic", n) for n in range(760)
    ]
    actual = extract_main_text(make_single_host_pages(spark, generated_pages)).collect()
    assert len(actual) == len(generated_pages)
    assert [
        row.page_id for row in actual if row.text != generated_pages[row.page_id][2]
    ] == []


def test_pages_on_multi_layout_host_get_only_matching_template_classes(
    spark, nothing_fits
):
    opaque_pages = [page("opaque", n) for n in range(40)]
    generated_pages = [
        (url, markup.replace("class=", f"class=v{n}"), text)
        for n in range(70)
        for url, markup, text in opaque_pages
    ]
    pages_df = make_single_host_pages(spark, generated_pages).union(
        pages(spark, [(n, *row[:2]) for n, row in enumerate(opaque_pages)])
    )
    templates_df = deduce_templates(pages_df)
    matched = (
        with_templates(pages_df.select(extract_host("url"), "html"), templates_df)
        .select("template")
        .distinct()
        .collect()
    )
    assert max(len(json.loads(row.template)) for row in matched) == 5
    actual = extract_main_text(pages_df, templates_df).collect()
    assert len(actual) == len(generated_pages) + len(opaque_pages)
    assert [
        row.page_id for row in actual if row.text != generated_pages[row.page_id][2]
    ] == []


def test_template_classes_form_hierarchy(sites):
    classes = [row for row in sites[0] if row.host == "opaque.example"]
    [root] = [row for row in classes if row.parent == 0]
    assert len(root.texts) == 3 and not root.repeats and not root.varies
    children = [
        (len(row.roles), row.repeats, row.varies)
        for row in classes
        if row.parent == root["class"]
    ]
    menu_entry = (1, True, False)
    paragraph = (1, True, True)
    comment = (3, True, True)
    assert sorted(children) == [menu_entry, paragraph, comment]


@pytest.mark.parametrize(
    "tokens, valid",
    [
        ([1, 2, ~2, 3, ~3, 2, ~2, 3, 9, ~3, 4, ~4, ~1], {10: 0, 20: 10}),
        ([1, 2, ~2, 3, ~3, 3, ~3, 2, ~2, 9, 4, ~4, ~1], {10: 0}),
        ([1, 2, ~2, 4, ~4, 3, ~3, 9, ~1], {10: 0}),
        ([9, 1, 4, ~4, ~1, 2, ~2, 3, ~3], {20: 0}),
    ],
)
def test_classes_must_be_ordered_and_nested(tokens, valid):
    classes = [
        {"class": 10, "roles": [1, 4], "texts": [9]},
        {"class": 20, "roles": [2, 3], "texts": []},
    ]
    placements = _place_classes(np.array(tokens, "<i8").tobytes(), json.dumps(classes))[
        "placements"
    ]
    assert {class_id: parent for class_id, _, parent, _ in placements} == valid


def test_handles_edge_case_pages_without_template(spark, nothing_fits):
    long_text = " ".join(generate_text("long", 150_000).split())
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (
            None,
            "not a url",
            "just  text &amp; &#x1F600;&nbsp;more",
            "just text & 😀 more",
        ),
        (
            3,
            "//a.example",
            "<p>one<script>'<p>no'</script> <b>t</b>wo<br>three<p hidden>no<p>cut <a",
            "one two\nthree\ncut",
        ),
        (4, "//b.example", "<div>" * 5000 + "deep", "deep"),
        (5, "//c.example", f"<article><p>{long_text}</article>", long_text),
        (6, *page("semantic", 1)),
        *[(7, *page("named", 1))] * 5,
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert_same_rows(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_sample_corpus_main_text_matches_article_elements(spark, corpus_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
                "<b>", ""
            ),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = read_sample_rows(corpus_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(markup), len(extract_article_text(markup)))
        for page_id, url, markup in rows
    ]
    assert_same_rows(
        queries.main_text_extraction(spark, corpus_dir).collect(), expected
    )
