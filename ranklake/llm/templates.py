"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens generated by the same part
of a template occur equally often on each page, so they share an occurrence vector over the host's pages. A class of
such tokens is valid if they have the same order on all pages, and if each of its occurrences lies within a single gap
of another class. Valid classes nest to form the template, and text that it does not generate fills its slots.

Each vector is stored as a hash computed by partial aggregation, and classes are validated independently on each page,
so a host's pages are never collected in one task. Its classes need not be collected either: pages with the same set of
roles share a layout, and a layout only includes the classes of those roles, however many others the host has.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.page_outline import PageOutline
from ranklake.llm.tables import join_summary, to_valid_utf8
from ranklake.operators.distribution import spread
from ranklake.operators.per_row import map_rows
from ranklake.workspace import materialize, materialized

_TOKENS_SCHEMA = "sequence binary, tokens array<struct<token: bigint, role: bigint, chars: bigint, count: bigint>>"
_PLACEMENTS_SCHEMA = "placements array<struct<class: bigint, order: bigint, parent: bigint, repeats: boolean>>"
# Templates with up to this many tokens are joined to their host's pages in full. Larger ones are split by layout.
_WHOLE_TEMPLATE_TOKENS = 1000


def extract_host(url: str) -> Column:
    """Extract a URL's lowercase host, without user info or port. A null URL gives an empty string."""
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.lower(F.coalesce(host, F.lit(""))).alias("host")


@materialized
def deduce_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Infer each ``host``'s template and return one row per equivalence ``class``.

    A class must contain a tag and occur on at least ``min_pages`` distinct pages, regardless of host size. Each row has
    its ``parent`` class, whether it ``repeats`` within that parent, whether its count ``varies`` between pages, the
    ``roles`` of its container elements, the tokens of its static ``texts``, and its ``slots``. A slot is the text
    directly inside the containers of one ``role``, with its mean non-link ``chars`` per page, and the ``fresh_chars``
    that remain after deduplicating the texts.
    """
    parsed = map_rows(
        spread(pages.select(extract_host("url"), to_valid_utf8("html"))),
        _count_tokens,
        ["html"],
        _TOKENS_SCHEMA,
        ["html"],
    )
    distinct_pages = parsed.withColumn("page", F.xxhash64("sequence")).dropDuplicates(
        ["host", "page"]
    )
    distinct_pages = materialize(_with_layout_hash(distinct_pages))
    tokens = materialize(
        distinct_pages.select("host", "page", F.inline("tokens"))
        .groupBy("host", "token", "role")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("class"),
            F.count("*").alias("pages"),
            (F.min("count") < F.max("count")).alias("varies"),
            F.sum(F.col("chars") * F.col("count")).alias("chars"),
            F.max("chars").alias("fresh_chars"),
        )
    )
    frequent_tokens = materialize(tokens.where(F.col("pages") >= min_pages))
    layouts = materialize(_explode_layout_roles(distinct_pages))

    # Unrelated template parts can share a vector by chance. Split invalid classes by role, then revalidate all classes.
    initial_classes = _find_valid_classes(
        frequent_tokens, distinct_pages, layouts
    ).select("host", "class", F.lit(True).alias("is_valid"))
    refined_class = F.when(F.col("is_valid"), F.col("class")).otherwise(
        F.xxhash64("class", "role")
    )
    regrouped_tokens = join_summary(
        frequent_tokens, initial_classes, ["host", "class"], "left"
    ).withColumn("class", refined_class)
    classes = materialize(
        _find_valid_classes(regrouped_tokens, distinct_pages, layouts)
    )

    size_columns = ("chars", "fresh_chars")
    text_sizes = (
        tokens.groupBy("host", "role")
        .agg(*(F.sum(name).alias(name) for name in size_columns))
        .where("chars is not null")
    )
    slots = classes.select(
        "host", "class", "pages", F.explode("roles").alias("role")
    ).join(text_sizes, ["host", "role"])
    slot = F.struct(
        "role", *((F.col(name) / F.col("pages")).alias(name) for name in size_columns)
    )
    slots = slots.groupBy("host", "class").agg(
        F.sort_array(F.collect_list(slot)).alias("slots")
    )
    class_metadata = classes.select(
        "host", "class", "parent", "repeats", "varies", "roles", "texts"
    )
    return class_metadata.join(slots, ["host", "class"], "left")


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``template`` column to rows of ``host`` and ``html``: a JSON array with all the page's classes, or null."""
    template_sizes = templates.groupBy("host").agg(
        F.sum(F.size("roles") + F.size("texts")).alias("tokens")
    )
    large_hosts = materialize(
        template_sizes.where(F.col("tokens") > _WHOLE_TEMPLATE_TOKENS).select("host")
    )
    entry = F.struct("class", "repeats", "varies", "roles", "texts", "slots")
    host_templates = (
        join_summary(templates, large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(_listed(entry))
    )
    if large_hosts.isEmpty():
        return join_summary(pages, host_templates, "host", "left")

    pages = pages.withColumn("markup", F.xxhash64("html"))
    large_host_pages = join_summary(
        pages.select("host", "markup", "html"), large_hosts, "host", "left_semi"
    )
    parsed = _with_layout_hash(
        map_rows(large_host_pages, _count_tokens, ["html"], _TOKENS_SCHEMA, ["html"])
    )
    parsed = materialize(parsed.select("host", "markup", "layout", "roles").distinct())
    layout_templates = _collect_per_layout(
        templates, _explode_layout_roles(parsed), entry
    )
    pages_with_layout = join_summary(
        pages, parsed.drop("roles"), ["host", "markup"], "left"
    ).fillna({"layout": 0})
    all_templates = layout_templates.unionByName(
        host_templates.withColumn("layout", F.lit(0))
    )
    return join_summary(
        pages_with_layout, all_templates, ["host", "layout"], "left"
    ).drop("markup", "layout")


def _with_layout_hash(parsed: DataFrame) -> DataFrame:
    pages = parsed.withColumn("roles", F.sort_array(F.array_distinct("tokens.role")))
    return pages.withColumn("layout", F.xxhash64("roles"))


def _explode_layout_roles(pages: DataFrame) -> DataFrame:
    layouts = pages.select("host", "layout", "roles").distinct()
    return layouts.select("host", "layout", F.explode("roles").alias("role"))


def _collect_per_layout(
    classes: DataFrame, layouts: DataFrame, entry: Column
) -> DataFrame:
    # A class's tokens always co-occur, so one role suffices as the join key and no list exceeds a page's token count.
    layout_classes = join_summary(
        layouts, classes.withColumn("role", F.col("roles")[0]), ["host", "role"]
    )
    return layout_classes.groupBy("host", "layout").agg(_listed(entry))


def _listed(entry: Column) -> Column:
    return F.to_json(F.sort_array(F.collect_list(entry))).alias("template")


def _find_valid_classes(
    tokens: DataFrame, pages: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return the token classes that are consistently ordered and properly nested on all pages, with their parents."""
    classes = tokens.groupBy("host", "class", "pages", "varies").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("token") == F.col("role"), F.col("role")))
        ).alias("roles"),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("chars"), F.col("token")))
        ).alias("texts"),
    )
    classes = classes.where(F.size("roles") > 0)
    layout_classes = _collect_per_layout(
        classes, layouts, F.struct("class", "roles", "texts")
    )
    pages_with_classes = join_summary(
        pages.select("host", "layout", "sequence"), layout_classes, ["host", "layout"]
    )
    input_columns = ["sequence", "template"]
    placements = map_rows(
        pages_with_classes,
        _place_classes,
        input_columns,
        _PLACEMENTS_SCHEMA,
        input_columns,
    )
    class_stats = (
        placements.select("host", F.inline("placements"))
        .groupBy("host", "class")
        .agg(
            F.count("*").alias("pages"),
            (F.min("order") == F.max("order")).alias("has_one_order"),
            F.mode("parent", deterministic=True).alias("parent"),
            F.bool_or("repeats").alias("repeats"),
        )
    )
    return classes.join(class_stats.where("has_one_order"), ["host", "class", "pages"])


def _count_tokens(html: str) -> dict:
    outline = PageOutline(html)
    chars = {block.token: block.own_chars for block in outline.blocks}
    return {
        "sequence": np.array([token for token, _ in outline.tokens], "<i8").tobytes(),
        "tokens": [
            (token, role, chars.get(token), count)
            for (token, role), count in Counter(outline.tokens).items()
        ],
    }


def _place_classes(sequence: bytes, classes: str) -> dict:
    """Return the classes that are ordered and properly nested on one page, each with its order hash and parent."""
    token_to_class, text_tokens = {}, set()
    for entry in json.loads(classes):
        roles = entry["roles"]
        token_to_class |= dict.fromkeys(
            [*roles, *(~role for role in roles), *entry["texts"]], entry["class"]
        )
        text_tokens.update(entry["texts"])
    tokens = [
        token
        for token in np.frombuffer(sequence, "<i8").tolist()
        if token in token_to_class
    ]
    # Static text may appear in a container of a nested class (e.g. a notice among paragraphs), but not outside the
    # tags of its own class.
    orders = {
        class_id: order
        for class_id, order in _find_class_orders(tokens, token_to_class).items()
        if text_tokens.isdisjoint((order[0], order[-1]))
    }

    parents = {}
    parent_occurrences = defaultdict(list)
    stack = [(0, -1)]
    for position, token in enumerate(tokens):
        class_id = token_to_class[token]
        if class_id not in orders or token in text_tokens:
            continue
        if token == orders[class_id][0]:
            parents[class_id], occurrence = stack[-1]
            parent_occurrences[class_id].append(occurrence)
            stack.append((class_id, position))
        while stack[-1][0] != class_id:
            # Drop the improperly nested class: it starts in one gap of the current class and extends into the next.
            del orders[stack.pop()[0]]
        if token == orders[class_id][-1]:
            stack.pop()
    repeats = {
        class_id: len(set(occurrences)) < len(occurrences)
        for class_id, occurrences in parent_occurrences.items()
    }
    return {
        "placements": [
            (class_id, hash(order), parents[class_id], repeats[class_id])
            for class_id, order in orders.items()
        ]
    }


def _find_class_orders(
    tokens: Sequence[int], token_to_class: dict[int, int]
) -> dict[int, tuple[int, ...]]:
    """Return the token order of each class whose tokens appear in the same order in every occurrence."""
    tokens_by_class = defaultdict(list)
    for token in tokens:
        tokens_by_class[token_to_class[token]].append(token)
    orders = {
        class_id: tuple(dict.fromkeys(class_tokens))
        for class_id, class_tokens in tokens_by_class.items()
    }
    return {
        class_id: order
        for class_id, order in orders.items()
        if tuple(tokens_by_class[class_id])
        == order * (len(tokens_by_class[class_id]) // len(order))
    }
