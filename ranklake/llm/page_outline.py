"""Parse an HTML page into block-level elements, text blocks and a token sequence for template induction.

A token represents the start or end of a block-level element, or a text block. Each token hash includes the path of
ancestor block elements, so identical tags or text at different DOM paths produce different tokens.
"""

import re
from typing import NamedTuple
from xml.etree.ElementTree import Element

from xxhash import xxh3_64_intdigest

from ranklake.sources.markup import parse_html

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into prose tags and page layout tags.
_PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav search section "
    "table tbody td tfoot th thead tr".split()
)
_BOX_TAGS = _PROSE_TAGS | LAYOUT_TAGS
# Elements whose content is excluded from the page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")


class BlockElement(NamedTuple):
    """A block-level element with its DOM path hash (``role``) and the index of its ``parent``."""

    element: Element
    role: int
    parent: int


class TextBlock(NamedTuple):
    """A run of ``text`` directly inside the element at index ``box``. ``own_chars`` counts its non-link characters."""

    box: int
    text: str
    token: int
    own_chars: int


class PageOutline:
    """A page's block-level elements (``boxes``), text ``blocks`` and ``tokens``, in document order.

    ``boxes[0]`` is the page root. Each token is paired with the ``role`` of its element, which is also that element's
    start token.
    """

    def __init__(self, html: str):
        self.boxes: list[BlockElement] = []
        self.blocks: list[TextBlock] = []
        self.tokens: list[tuple[int, int]] = []
        self._box = -1
        self._texts = []
        self._link_chars = 0
        self._open_links = 0

        root = parse_html(html)
        self._start_box(root)
        self._add_text(root.text)
        stack = [(root, iter(root))]
        while stack:
            parent, children = stack[-1]
            element = next(children, None)
            if element is None:
                stack.pop()
                self._leave(parent)
            elif element.tag in _NON_TEXT_TAGS or (
                element.attrib and _is_hidden(element)
            ):
                self._add_text(element.tail)
            else:
                self._enter(element)
                stack.append((element, iter(element)))
        self._end_box()

    def _enter(self, element: Element) -> None:
        if element.tag in _BOX_TAGS:
            self._start_box(element)
        elif element.tag in ("br", "hr"):
            self._end_block()
        self._open_links += element.tag == "a"
        self._add_text(element.text)

    def _leave(self, element: Element) -> None:
        if element.tag in _BOX_TAGS:
            self._end_box()
        self._open_links -= element.tag == "a"
        self._add_text(element.tail)

    def _start_box(self, element: Element) -> None:
        self._end_block()
        role = _hash_token(
            f"<{element.tag} {_element_signature(element)}",
            self.boxes[self._box].role if self.boxes else 0,
        )
        self.boxes.append(BlockElement(element, role, self._box))
        self.tokens.append((role, role))
        self._box = len(self.boxes) - 1

    def _end_box(self) -> None:
        self._end_block()
        _, role, self._box = self.boxes[self._box]
        self.tokens.append((~role, role))

    def _add_text(self, text: str | None) -> None:
        if text:
            self._texts.append(text)
            if self._open_links:
                self._link_chars += len(" ".join(text.split())) + 1

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                role = self.boxes[self._box].role
                self.blocks.append(
                    TextBlock(
                        self._box,
                        text,
                        _hash_token(f">{text}", role),
                        max(0, len(text) - self._link_chars),
                    )
                )
                self.tokens.append((self.blocks[-1].token, role))
            self._texts, self._link_chars = [], 0


def _element_signature(element: Element) -> str:
    """Return a signature that distinguishes same-tag siblings: the first class, the id, or a leading block child's tag."""
    name = (element.get("class") or element.get("id", "")).partition(" ")[0]
    if (
        not name
        and element.tag in ("div", "td")
        and len(element)
        and element[0].tag in _BOX_TAGS
    ):
        return f"<{element[0].tag}"
    return _SERIAL_NUMBER_PATTERN.sub("", name)


def _is_hidden(element: Element) -> bool:
    return "hidden" in element.attrib or bool(
        _HIDDEN_STYLE_PATTERN.search(element.get("style", ""))
    )


def _hash_token(label: str, role: int) -> int:
    return xxh3_64_intdigest(label.encode(), role) >> 1
