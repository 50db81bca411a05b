"""Extract the main text of web pages from the main content slots of their host's template.

The template identifies static text, which boxes (block-level elements) are lists of records such as comments, and how
much page-specific text each slot typically holds. The article is the subtree where most of that text is expected, even
on a page whose own article is short. Semantic markup is an extra signal, and the only one for hosts with too few pages.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.page_outline import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    TextBlock,
    BlockElement,
    PageOutline,
)
from ranklake.llm.tables import to_valid_utf8
from ranklake.llm.templates import deduce_templates, extract_host, with_templates
from ranklake.operators.distribution import spread
from ranklake.operators.per_row import map_rows

# Tags, and keywords in CSS classes, ids and ARIA roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Score multiplier for a box containing the headline; applied again if it is or contains an `article` or `main` element.
_CUE = 5
# Weight applied to the length of static text, headings and records when locating the article.
_FAINT = 0.05


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, one single-spaced line per block.

    ``templates`` is the output of :func:`deduce_templates` and is inferred from ``pages`` by default. The HTML is
    shuffled only if the templates, or the layouts of pages whose host has a large template, are too large to broadcast.

    Null and empty pages yield empty text. Long, truncated and malformed pages are parsed in full, as in a browser.
    Pages without a URL are treated as one host. Null and duplicate ids pass through, and duplicate pages count once
    towards the template. Ties between article candidates go to the first. Empty input returns no rows.
    """
    templates = deduce_templates(pages) if templates is None else templates
    df = spread(
        pages.select("page_id", "url", extract_host("url"), to_valid_utf8("html"))
    )
    df = with_templates(df, templates).drop("host")
    return map_rows(
        df,
        _extract_page_text,
        ["html", "template"],
        "text string",
        ["html", "template"],
    )


def _extract_page_text(html: str, template: str | None) -> dict:
    return {
        "text": "\n".join(
            block.text
            for block in _Page(
                PageOutline(html), json.loads(template or "[]")
            ).article()
        )
    }


class _Page:
    """A page outline matched against its host's template. Boxes are referenced by index; parents precede children."""

    def __init__(self, outline: PageOutline, classes: list[dict]):
        self._boxes = outline.boxes
        self._blocks = outline.blocks
        self._fixed = {
            token for template_class in classes for token in template_class["texts"]
        }
        self._class_of = {
            role: template_class
            for template_class in classes
            for role in template_class["roles"]
        }
        self._slots = {
            slot["role"]: slot
            for template_class in classes
            for slot in template_class.get("slots", [])
        }
        self._children = defaultdict(list)
        for idx, box in enumerate(self._boxes):
            self._children[box.parent].append(idx)
        self._section_headings = {
            box.role for box in self._boxes if box.element.tag in ("h1", "h2", "h3")
        }
        self._first_blocks: dict[int, TextBlock] = {}
        for block in self._blocks:
            for idx in takewhile(
                lambda idx: idx not in self._first_blocks, self._ancestors(block.box)
            ):
                self._first_blocks[idx] = block

        starts_record = [self._starts_record(box) for box in self._boxes]
        self._is_furniture = self._inherited(
            self._furniture(self._summed(list(starts_record)))
        )
        self._is_record = self._inherited(starts_record)
        self._headline = self._find_headline()

    def article(self) -> list[TextBlock]:
        """Return the blocks that make up the main text."""
        roots = self._principal_boxes()
        in_article = self._inherited(
            [idx in roots or idx == self._headline for idx in range(len(self._boxes))]
        )
        blocks = [
            block
            for block in self._blocks
            if in_article[block.box] and self._is_shown(block)
        ]
        non_records = [block for block in blocks if not self._is_record[block.box]]
        blocks = (
            non_records
            if any(self._tag(block.box) not in HEADING_TAGS for block in non_records)
            else blocks
        )

        # Text repeated on other pages is boilerplate, unless the whole article repeats: then the pages are duplicates.
        baseline = self._freshness({self._boxes[block.box].role for block in blocks})
        content = [
            block
            for block in blocks
            if block.token not in self._fixed and not self._is_stock(block, baseline)
        ]
        has_body = any(self._tag(block.box) not in HEADING_TAGS for block in content)
        is_duplicate = not has_body and (not content or self._headline < 0)
        return [
            block
            for block in (blocks if is_duplicate else content)
            if not self._is_menu_entry(block)
        ]

    def _principal_boxes(self) -> set[int]:
        """Find the article's root boxes by descending into the top-scoring child until the text spans several."""
        weights = self._weights()
        hints = Counter(self._ancestors(self._headline))
        landmarks = [box.element.tag in ("article", "main") for box in self._boxes]
        hints.update(idx for idx, count in enumerate(self._summed(landmarks)) if count)
        root = 0
        while self._tag(root) != "article":
            scores = {
                i: weights[i] * _CUE ** hints[i]
                for i in self._children[root]
                if self._tag(i) in LAYOUT_TAGS
            }
            best = max(scores, key=scores.get, default=None)
            direct_text_weight = weights[root] - sum(weights[child] for child in scores)
            has_headline = (
                self._headline >= 0 and self._boxes[self._headline].parent == root
            )
            if best is None or scores[best] <= direct_text_weight * (
                2 * _CUE if has_headline else 2
            ):
                break
            peers = [
                child
                for child in scores
                if self._boxes[child].role == self._boxes[best].role
            ]
            if self._is_section(
                best,
                len(peers),
                scores[best] / sum(scores[peer] for peer in peers),
                hints[root] > 0,
            ):
                return {root} if root else set(peers)
            root = best
        return {root}

    def _is_section(
        self, idx: int, peer_count: int, score_share: float, parent_has_hint: bool
    ) -> bool:
        """Return whether a box is one of several same-role sections of a text, rather than a standalone page region."""
        element = self._boxes[idx].element
        template_class = self._class_of.get(self._boxes[idx].role)
        is_paragraph = not self._children[idx]
        can_be_section = (
            is_paragraph
            or element.tag in ("section", "table")
            or "class" in element.attrib
        )
        if template_class:
            return (can_be_section and template_class["varies"]) or score_share < 0.6
        return (
            (can_be_section and peer_count > 1)
            or (is_paragraph and parent_has_hint)
            or score_share < 0.6
        )

    def _find_headline(self) -> int:
        """Return the box index of the first page-specific ``h1``, else of an ``h2`` that starts its parent, else -1."""
        titles = [
            block for block in self._blocks if self._tag(block.box) in ("h1", "h2")
        ]
        for block in sorted(titles, key=lambda title: self._tag(title.box)):
            box = self._boxes[block.box]
            is_content = not self._is_furniture[block.box]
            if box.element.tag == "h2":
                is_content &= (
                    self._first_blocks[box.parent] is block
                    and not self._is_record[block.box]
                )
            else:
                is_content |= (
                    box.role in self._slots and self._freshness({box.role}) > 0.5
                )
            in_header = (
                self._tag(box.parent) == "header"
                and self._tag(self._boxes[box.parent].parent) == "article"
            )
            if (is_content or in_header) and block.token not in self._fixed:
                return block.box
        return -1

    def _weights(self) -> list[float]:
        """Return each subtree's text weight, scaling each slot's text to its typical page-specific length."""
        chars = [0.0] * len(self._boxes)
        chars_by_role = Counter()
        for block in filter(self._is_shown, self._blocks):
            weighted_chars = block.own_chars * (
                _FAINT if block.token in self._fixed else 1
            )
            chars[block.box] += weighted_chars
            chars_by_role[self._boxes[block.box].role] += weighted_chars
        for idx, box in enumerate(self._boxes):
            if chars[idx] and box.role in self._slots:
                chars[idx] *= (
                    self._slots[box.role]["fresh_chars"] / chars_by_role[box.role]
                )
            if self._is_record[idx] or box.element.tag in HEADING_TAGS:
                chars[idx] *= _FAINT
        return self._summed(chars)

    def _furniture(self, record_counts: list[int]) -> list[bool]:
        """Flag boxes as boilerplate based on their markup or heading, given the number of records in each.

        Boxes that wrap the headline and much of the text, or nearly all the text, are exempt regardless of their name.
        """
        chars, block_counts = [0] * len(self._boxes), [0] * len(self._boxes)
        for block in self._blocks:
            chars[block.box] += block.own_chars * (
                block.token not in self._fixed and self._tag(block.box) != "h1"
            )
            block_counts[block.box] += 1
        chars, block_counts = self._summed(chars), self._summed(block_counts)
        landmarks = self._summed(
            [box.element.tag in ("h1", "main") for box in self._boxes]
        )

        def is_boilerplate(idx: int) -> bool:
            if landmarks[idx]:
                return (
                    _has_boilerplate_name(self._boxes[idx])
                    and chars[idx] <= chars[0] / 3
                )
            covers_page = (
                not landmarks[0]
                and block_counts[idx] > 2
                and chars[idx] > 0.9 * chars[0]
            )
            is_wrapper = covers_page and self._tag(idx) in ("div", "form")
            matches_name = _has_boilerplate_name(self._boxes[idx]) and not is_wrapper
            return matches_name or self._has_label(idx, record_counts[idx] > 0)

        return [False, *map(is_boilerplate, range(1, len(self._boxes)))]

    def _has_label(self, idx: int, has_records: bool) -> bool:
        """Return whether a box starts with a heading like "3 comments", or a static heading above a list of records."""
        first = self._first_blocks.get(idx)
        if (
            not first
            or self._boxes[first.box].parent != idx
            or self._tag(first.box) not in HEADING_TAGS
        ):
            return False
        words = [word for word in first.text.lower().split() if word.isalpha()]
        if first.token in self._fixed:
            return has_records or not _BOILERPLATE_WORDS.isdisjoint(words)
        return len(words) <= 2 and not _BOILERPLATE_WORDS.isdisjoint(words[-1:])

    def _is_shown(self, block: TextBlock) -> bool:
        return not self._is_furniture[block.box] or block.box == self._headline

    def _starts_record(self, box: BlockElement) -> bool:
        """Return whether the template repeats the box with multiple fields or with labels, like a comment or teaser."""
        box_class = self._class_of.get(box.role)
        if not (
            box_class
            and box_class["repeats"]
            and box_class["varies"]
            and box.element.tag in ("article", "div", "li")
        ):
            return False
        field_count = sum(role in self._slots for role in box_class["roles"])
        return (
            field_count > 1 or bool(box_class["texts"])
        ) and self._section_headings.isdisjoint(box_class["roles"])

    def _is_stock(self, block: TextBlock, baseline_ratio: float) -> bool:
        """Return whether a block is in a dedicated slot that rotates through a few recurring texts, such as ads."""
        box = self._boxes[block.box]
        is_separate = (
            "div" in (box.element.tag, self._tag(box.parent))
            or "class" in box.element.attrib
        )
        return (
            is_separate
            and box.element.tag not in HEADING_TAGS
            and self._freshness({box.role}) < baseline_ratio / 2
        )

    def _is_menu_entry(self, block: TextBlock) -> bool:
        """Return whether a block contains only links and is in a list or box that is also link-only on other pages."""
        slot = self._slots.get(self._boxes[block.box].role)
        return (
            not block.own_chars
            and self._tag(block.box) in ("", "div", "li")
            and not (slot and slot["chars"])
        )

    def _freshness(self, roles: set[int]) -> float:
        slots = [self._slots[role] for role in roles & self._slots.keys()]
        chars = sum(slot["chars"] for slot in slots)
        return sum(slot["fresh_chars"] for slot in slots) / chars if chars else 1.0

    def _tag(self, idx: int) -> str:
        return self._boxes[max(idx, 0)].element.tag

    def _ancestors(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._boxes[idx].parent

    def _inherited(self, flags: list[bool]) -> list[bool]:
        for idx, box in enumerate(self._boxes[1:], 1):
            flags[idx] = flags[idx] or flags[box.parent]
        return flags

    def _summed(self, values: list[float]) -> list[float]:
        for idx in range(len(self._boxes) - 1, 0, -1):
            values[self._boxes[idx].parent] += values[idx]
        return values


def _has_boilerplate_name(box: BlockElement) -> bool:
    if box.element.tag in _BOILERPLATE_TAGS:
        return True
    if not box.element.attrib or box.element.tag in HEADING_TAGS:
        return False
    names = " ".join(
        box.element.get(attribute, "") for attribute in ("class", "id", "role")
    )
    return not _BOILERPLATE_WORDS.isdisjoint(
        word.lower() for word in _NAME_WORD_PATTERN.findall(names)
    )
