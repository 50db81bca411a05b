"""A lenient single-page HTML parser with declarative element selectors.

It follows browser error recovery wherever list extraction depends on it: void elements, unclosed paragraphs,
items, cells and links, misnested and stray end tags, markup inside scripts and comments, and truncated
pages. It doesn't move elements out of tables and doesn't insert ``html``, ``body`` or ``tbody``.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from html import unescape
from html.entities import html5
from itertools import pairwise
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS_PATTERN = (
    "script|style|textarea|title|xmp|iframe|noembed|noframes|noscript"
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_SCOPE_TAGS = frozenset("applet caption marquee object table td template th".split())
_STRUCTURAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | {"button", "select", "tbody", "tfoot", "thead", "tr"}
)
_LIST_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE_TAGS),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_SCOPE_TAGS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
# End tag -> scope boundaries it can't cross. Inline end tags stop at any structural element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_STRUCTURAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(("table", "tbody", "tfoot", "thead", "tr"), {"table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS | {"button"},
}

_ATTRIBUTES_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_SELF_CLOSING_FOREIGN_PATTERN = r"(?<=/>)(?:[^<]++|<(?!/?(?:svg|math)\b))*+</"
_MARKUP_PATTERN = re.compile(
    rf"""<( /[a-z]++>                                                       # the usual end tag
          | (?i:({_RAW_TEXT_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}>(?!{_SELF_CLOSING_FOREIGN_PATTERN})
                (?:[^<]++|<(?!/\2[\s/>]))*+)                                # a raw-text tag and its text
          | /?[a-zA-Z]{_ATTRIBUTES_PATTERN}>?                                       # any other tag, even a cut-off one
          | !--(?:-?>|.*?(?:--!?>|\Z))                                      # a comment
          | (?:[!?]|/(?!\Z))[^>]*+>?                                        # a doctype or the like
          )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_PATTERN = re.compile(
    rf"(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>(.*)", re.ASCII | re.DOTALL
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
_WHITESPACE_PATTERN = re.compile("[ \t\n\f\r\xa0]+")


class SelectorStep(NamedTuple):
    """One step of a selector. The first step matches descendants, and later steps match direct children.

    ``position`` is the 1-based index among siblings with the same tag. ``classes`` must all be present, in any order.
    """

    tag: str
    position: int | None = None
    id: str | None = None
    classes: tuple[str, ...] = ()


def find_all(root: Element, selector: Sequence[SelectorStep]) -> list[Element]:
    """Return the descendants of ``root`` that match ``selector``, in document order."""
    matches = None
    for tag, position, element_id, classes in selector:
        if position:
            parents = root.iter() if matches is None else matches
            matches = [
                child
                for parent in parents
                for child in parent.findall(tag)[position - 1 : position]
            ]
        elif matches is None:
            matches = [element for element in root.iter(tag) if element is not root]
        else:
            matches = [child for parent in matches for child in parent.findall(tag)]
        if element_id is not None:
            matches = [
                element for element in matches if element.get("id") == element_id
            ]
        for class_name in classes:
            matches = [
                element
                for element in matches
                if class_name in element.get("class", "").split()
            ]
    if len(matches) > 1:
        match_set = set(matches)
        return [
            element for element in root.iter(selector[-1].tag) if element in match_set
        ]
    return matches


def get_text(element: Element) -> str:
    """Return the element's text with whitespace collapsed and trimmed, excluding scripts, styles and comments."""
    text = "".join(element.itertext()) if len(element) else element.text or ""
    return _WHITESPACE_PATTERN.sub(" ", text).strip(" ")


def parse_html(html: str) -> Element:
    """Parse a page into an element tree with an unnamed root."""
    parts = _MARKUP_PATTERN.split(html)
    tokens, texts = ["", *parts[1::3]], parts[::3]
    parsed_tags = {token: _parse_tag(token) for token in set(tokens)}
    builder = _TreeBuilder()
    for token, text in zip(tokens, texts):
        is_end_tag, tag, attributes, raw_text = parsed_tags[token]
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes, token.endswith("/>"))
        if text or raw_text:
            builder.add_text(raw_text + text)
    return builder.finish()


class _TreeBuilder:
    """Incremental tree builder that tracks open elements and implicitly closed formatting elements to reopen."""

    def __init__(self):
        self._builder = TreeBuilder()
        self._open = [self._builder.start("", {})]
        self._interrupted = {}
        self._open_count = defaultdict(int)

    def start(self, tag: str, attributes: dict, is_self_closing: bool = False) -> None:
        if tag == "a":
            self.end(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            if self._open_count["p"]:
                self._close(("p",), _END_TAG_SCOPES["p"])
        elif self._interrupted and tag not in _STRUCTURAL_TAGS:
            self._resume_formatting()
        self._open.append(self._builder.start(tag, attributes))
        self._open_count[tag] += 1
        if tag in _VOID_TAGS or (
            is_self_closing and (self._open_count["svg"] or self._open_count["math"])
        ):
            self._pop()

    def end(self, tag: str) -> None:
        if tag in self._interrupted:
            del self._interrupted[tag]
        elif tag == self._open[-1].tag:
            self._pop()
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in ("body", "html"):
            closed = self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
                _END_TAG_SCOPES.get(tag, _STRUCTURAL_TAGS),
            )
            if not closed and tag == "p":
                self.start(tag, {})
                self._pop()

    def add_text(self, text: str) -> None:
        if self._interrupted:
            self._resume_formatting()
        self._builder.data(unescape(text))

    def finish(self) -> Element:
        while self._open:
            self._pop()
        root = self._builder.close()
        for template in list(root.iter("template")):
            template.text, template[:] = None, []
        return root

    def _pop(self) -> Element:
        tag = self._open.pop().tag
        self._open_count[tag] -= 1
        return self._builder.end(tag)

    def _resume_formatting(self) -> None:
        for tag, attributes in self._interrupted.items():
            self._open.append(self._builder.start(tag, attributes))
            self._open_count[tag] += 1
        self._interrupted.clear()

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, moving its open blocks after it and wrapping their content in a clone of it."""
        closed = self._close((tag,), _SCOPE_TAGS) if self._open_count[tag] else []
        for parent, block in pairwise(closed):
            if block.tag in _STRUCTURAL_TAGS:
                parent.remove(block)
        for block in closed:
            if block.tag in _STRUCTURAL_TAGS:
                self.start(block.tag, block.attrib)
                self._builder.start(tag, closed[0].attrib)
                clone = self._builder.end(tag)
                clone.text, clone[:] = block.text, block[:]

    def _close(
        self, target_tags: Collection[str], boundary_tags: Collection[str]
    ) -> list[Element]:
        for count, element in enumerate(reversed(self._open), 1):
            if element.tag in target_tags:
                closed = [self._pop() for _ in range(count)][::-1]
                if not any(inner.tag in _SCOPE_TAGS for inner in closed):
                    self._interrupted |= {
                        inner.tag: inner.attrib
                        for inner in closed[1:]
                        if inner.tag in _FORMATTING_TAGS
                    }
                return closed
            if element.tag in boundary_tags:
                break
        return []


def _parse_tag(token: str) -> tuple[bool, str, dict[str, str], str]:
    """Parse a token into its end-tag flag, tag name (empty for non-tags), attributes and visible raw text."""

    def decode_entity(entity: re.Match) -> str:
        # Decode only complete entities in attributes, so that "?a=1&copy=2" is left unchanged.
        return (
            unescape(entity[0])
            if entity[1] in html5 or entity[1][0] == "#"
            else entity[0]
        )

    match = _TAG_PATTERN.match(token)
    if not match:
        return False, "", {}, ""
    slash, tag, attribute_text, raw_text = match.groups()
    reversed_attributes = reversed(
        _ATTRIBUTE_PATTERN.findall(attribute_text)
    )  # Keep the first of any duplicates.
    attributes = {
        name.lower(): _ENTITY_PATTERN.sub(decode_entity, "".join(value))
        for name, *value in reversed_attributes
    }
    return (
        bool(slash),
        tag.lower(),
        attributes,
        "" if tag.lower() in ("script", "style") else raw_text,
    )
