"""Test the HTML parser against the trees specified by the HTML standard. All malformed markup is synthetic."""

import time
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranklake.sources.markup import SelectorStep, find_all, parse_html, get_text
from tests import awkward_tables
from tests.helpers import InputTables, assert_same_rows, make_item_html, make_page_html


def serialise_element(element):
    children = "".join(
        f"{child.tag}({serialise_element(child)}){child.tail or ''}"
        for child in element
    )
    return (element.text or "") + children


@pytest.mark.parametrize(
    ("html", "tree"),
    [
        ("<ul><li>a<li>b</ul>", "ul(li(a)li(b))"),
        ("<ul><li>a<ul><li>b</ul><LI>c</LI></ul>", "ul(li(aul(li(b)))li(c))"),
        ("<ul><li><div><p>a<li>b", "ul(li(div(p(a)))li(b))"),
        ("<div><p>a<p>b<div>c</div></div>", "div(p(a)p(b)div(c))"),
        ("<p>a<div>b</div></p>", "p(a)div(b)p()"),
        ("<p><b>a<p>b", "p(b(a))p(b(b))"),
        ("<a>one<a>two", "a(one)a(two)"),
        ("<li><a>Home<p>sub</a></li> <li>plain</li>", "li(a(Home)p(a(sub))) li(plain)"),
        ("<a>1<div>2<p>3</a>4</p>5</div>", "a(1)div(a(2)p(a(3)4)5)"),
        ("<a>1<div>2<a>3", "a(1)div(a(2)a(3))"),
        ("<b><table><td>1</b>2", "b(table(td(12)))"),
        ("<svg><title/></svg><p>a", "svg(title())p(a)"),
        (
            "<svg><defs><style/></defs><path/><g/></svg><svg/><p>a",
            "svg(defs(style())path()g())svg()p(a)",
        ),
        ("<script/><p>a</script><svg></svg>", "script()svg()"),
        ("<div><img><br/>a</span></div>", "div(img()br()a)"),
        ("<div/>a", "div(a)"),
        ("<span><div>a</span>b</div>", "span(div(ab))"),
        ("<p>a<!-- </p> -->b<!-->c", "p(abc)"),
        ("<p>a<script>x = '</p><li>'</SCRIPT >b", "p(ascript()b)"),
        ("<textarea><li></textarea>", "textarea(<li>)"),
        ("<template><li>a</li></template>b", "template()b"),
        ("<p title='a > b'>1 < 2 <3", "p(1 < 2 <3)"),
        ("<p>a<span class='cut > off", "p(a)"),
        ("<p>a<!-- cut <b>", "p(a)"),
        ("<p>a</", "p(a</)"),
        ("<!DOCTYPE html><?xml?><p>&lt;b&gt; &amp &#49920;", "p(<b> & 쌀)"),
    ],
)
def test_malformed_html_is_parsed_like_a_browser(html, tree):
    assert serialise_element(parse_html(html)) == tree


def test_misnested_tags_and_svg_do_not_drop_items(spark, tmp_path):
    misnested_item = make_item_html("1").replace("</a>", "<p>free shipping</a>")
    page_html = make_page_html(
        misnested_item, "\n", make_item_html("2"), "\n", make_item_html("3")
    )
    timestamp = datetime(2025, 1, 1)
    prefixes = ["", "<svg><title/></svg>", "<svg><defs><style/></defs></svg>"]
    menu_html = (
        '<nav><ul><li><a href="/x">Home<p>sub</a></li>\n<li>plain</li></ul></nav>'
    )
    captures = [
        (page_id, None, timestamp, timestamp, prefix + page_html)
        for page_id, prefix in enumerate(prefixes)
    ]
    awkward_tables.write(
        tmp_path, {"listing_pages": captures, "pages": [(1, None, menu_html)]}
    )

    tables = InputTables(str(tmp_path), timestamp)
    slots = [(page_id, slot) for page_id in range(3) for slot in (1, 2, 3)]
    assert_same_rows(tables.run(spark, "explode_items"), slots)
    listings_df = tables.run(spark, "pages_to_labelled_listings").select(
        "page_id", "slot", "rank", "sale_price"
    )
    assert_same_rows(
        listings_df, [(page_id, slot, str(slot), "29,900") for page_id, slot in slots]
    )
    assert_same_rows(
        tables.run(spark, "custom_selector_extraction"),
        [(1, 1, "Home", "/x"), (1, 2, None, None)],
    )


def test_attributes_are_decoded_and_duplicates_keep_first_value():
    [link] = parse_html(
        """<A HREF="?a=1&amp;b=2&copy=3" href=other class='x y' id=z hidden>"""
    )
    assert link.attrib == {
        "href": "?a=1&b=2&copy=3",
        "class": "x y",
        "id": "z",
        "hidden": "",
    }


def test_get_text_collapses_only_ascii_whitespace_and_nbsp():
    assert (
        get_text(parse_html("<p> A &amp;\n&nbsp;<b>B</b><style>p {}</style>　 </p>"))
        == "A & B　"
    )


def test_find_all_returns_nested_matches_in_document_order():
    page = parse_html("<div><div><p>inner</p></div><p>outer</p></div>")
    assert [
        get_text(element)
        for element in find_all(page, [SelectorStep("div"), SelectorStep("p")])
    ] == ["inner", "outer"]


def test_selector_position_counts_siblings_with_same_tag():
    page = parse_html("<main><h2>x</h2><div>a</div><p>y</p><div>b</div></main>")
    assert [
        get_text(element)
        for element in find_all(page, [SelectorStep("main"), SelectorStep("div", 2)])
    ] == ["b"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <!-- --> = \" ' & a b p li ul td table script template x".split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_input(tokens):
    assert parse_html("".join(tokens)).tag == ""


@pytest.mark.parametrize(
    "piece",
    ["<div><p>", "<a title='", "<!--", "<script>", "<li><b>x", "<", "<div><a></a>"],
)
def test_parses_repeated_unclosed_markup_within_time_limit(piece):
    start = time.process_time()
    get_text(parse_html(piece * 20_000))
    assert time.process_time() - start < 5
