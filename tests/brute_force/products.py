"""Nested-loop reference implementations of the product name jobs and the iterative jobs."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise
from statistics import fmean, median_low
from types import SimpleNamespace

from tests.brute_force import expected_rows
from tests.brute_force.files import food_label
from tests.helpers import group_by


def words(name):
    return re.findall(
        r"\S+", unicodedata.normalize("NFKC", name or "").lower(), re.ASCII
    )


@cache
def terms(name):
    return frozenset(words(name))


def similarity(name, other):
    overlap = len(terms(name) & terms(other))
    return overlap / (len(terms(name)) + len(terms(other)) - overlap)


def number(text, max_digits):
    return (
        (int(text) or None) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text) else None
    )


@cache
def rows(tables):
    """Return deduplicated listing rows with derived ``rank_no``, sale ``price`` and ``week`` fields."""
    distinct = {
        (row.dataset, row.captured_at, row.row_index): row
        for row in tables.rows("listing_rows")
    }
    return [
        SimpleNamespace(
            **vars(row),
            rank_no=number(row.rank or "", 9),
            price=number((row.sale_price or "").replace(",", ""), 12),
            week=row.captured_at.date() - timedelta(row.captured_at.weekday()),
        )
        for row in distinct.values()
    ]


def get_latest_prices(listings):
    priced = sorted(
        (row for row in listings if row.name and row.price),
        key=lambda row: (row.captured_at, -row.price),
    )
    return {row.name: row.price for row in priced}


def get_majority_labels(tables):
    votes = Counter(
        (vote.name, vote.is_food) for vote in tables.rows("name_labels") if vote.name
    )
    return {
        name: int(votes[name, 1] > votes[name, 0])
        for name, _ in votes
        if votes[name, 1] != votes[name, 0]
    }


def find_similar_names(names, threshold):
    """Map each name to all names that meet the Jaccard similarity threshold, including itself."""
    inverted_index = group_by(
        ((term, name) for name in names for term in terms(name)),
        lambda posting: posting[0],
    )
    similar = {}
    for name in names:
        overlaps = Counter(
            other for term in terms(name) for _, other in inverted_index[term]
        )
        candidates = (
            other
            for other, count in overlaps.items()
            if count / len(terms(name)) >= threshold
        )
        similar[name] = [
            other for other in candidates if similarity(name, other) >= threshold
        ]
    return similar


@expected_rows
def unit_prices(tables):
    size_pattern = re.compile(r"([0-9]{1,6}(?:\.[0-9]{1,3})?)(g|kg|ml|l)")
    for name, price in get_latest_prices(rows(tables)).items():
        sizes = (size_pattern.fullmatch(word.replace(",", "")) for word in words(name))
        packs = (
            re.fullmatch("x([0-9]{1,3})|([0-9]{1,3})(?:개|팩|박스|세트)", word)
            for word in words(name)
        )
        size = next(filter(None, sizes), None)
        count = next((int(pack[1] or pack[2]) for pack in packs if pack), 1)
        if size and (
            total := float(
                Fraction(size[1]) * count * (1000 if size[2] in ("kg", "l") else 1)
            )
        ):
            yield name, (
                "g" if "g" in size[2] else "ml"
            ), count, total, price, 100 * price / total


@expected_rows
def brand_share(tables):
    for key, listings in group_by(
        rows(tables), lambda row: (row.dataset, row.week)
    ).items():
        brands = Counter(
            next((word for word in words(row.name) if word[0] != "["), None)
            for row in listings
        )
        del brands[None]
        shares = {brand: count / brands.total() for brand, count in brands.items()}
        for position, brand in enumerate(
            sorted(brands, key=lambda brand: (-brands[brand], brand))[:5], 1
        ):
            yield *key, position, brand, brands[brand], shares[brand], sum(
                share**2 for share in shares.values()
            )


@expected_rows
def trending_terms(tables):
    weeks = group_by(
        {(row.week, row.name) for row in rows(tables)}, lambda pair: pair[0]
    )
    counts = {
        week: Counter(term for _, name in pairs for term in terms(name))
        for week, pairs in weeks.items()
    }
    for week, curr in counts.items():
        prev = counts.get(week - timedelta(7))
        if prev is not None:
            growth = {
                term: (curr[term] + 1) / (prev[term] + 1)
                for term in curr
                if 5 <= curr[term] > prev[term]
            }
            for rank, term in enumerate(
                sorted(growth, key=lambda term: (-growth[term], -curr[term], term))[
                    :20
                ],
                1,
            ):
                yield week, rank, term, curr[term], prev[term], growth[term]


@expected_rows
def rename_detection(tables):
    def find_best_match(name, candidates):
        return min(candidates, key=lambda other: (-similarity(name, other), other))

    for dataset, listings in group_by(rows(tables), lambda row: row.dataset).items():
        captures = group_by(listings, lambda row: row.captured_at)
        snapshots = [
            (ts, {row.name for row in captures[ts] if terms(row.name)})
            for ts in sorted(captures)
        ]
        for (_, before), (ts, after) in pairwise(snapshots):
            removed, added = before - after, after - before
            for old in removed if added else ():
                new = find_best_match(old, added)
                if find_best_match(new, removed) == old and similarity(old, new) >= 0.7:
                    yield dataset, ts, old, new, similarity(old, new)


@expected_rows
def product_identity_clusters(tables):
    observations = sorted(
        {(row.captured_at, row.name) for row in rows(tables) if terms(row.name)}
    )
    names_by_first_seen = dict.fromkeys(name for _, name in observations)
    unvisited = find_similar_names(names_by_first_seen, 0.8)
    for canonical_name in names_by_first_seen:
        members, frontier = [], [canonical_name]
        while frontier:
            name = frontier.pop()
            if name in unvisited:
                members.append(name)
                frontier += unvisited.pop(name)
        yield from ((name, canonical_name, len(members)) for name in members)


@expected_rows
def cross_list_popularity(tables):
    log_ranks = defaultdict(dict)
    ranked = (row for row in rows(tables) if row.name and row.rank_no)
    for (name, dataset), listings in group_by(
        ranked, lambda row: (row.name, row.dataset)
    ).items():
        log_ranks[name][dataset] = fmean(math.log(row.rank_no) for row in listings)

    def score(name):
        return fmean(
            value + offsets.get(dataset, 0)
            for dataset, value in log_ranks[name].items()
        )

    offsets = {}
    for _ in range(10):
        residuals = defaultdict(list)
        for name, dataset_log_ranks in log_ranks.items():
            for dataset in (
                dataset_log_ranks.keys() - {"shop_all"}
                if len(dataset_log_ranks) > 1
                else ()
            ):
                residuals[dataset].append(score(name) - dataset_log_ranks[dataset])
        offsets = {dataset: fmean(values) for dataset, values in residuals.items()}
    return [
        (name, len(dataset_log_ranks), math.exp(score(name)))
        for name, dataset_log_ranks in log_ranks.items()
    ]


@expected_rows
def food_label_propagation(tables):
    edges = {
        (row.name, row.dataset)
        for row in rows(tables)
        if row.name and row.dataset != "shop_all"
    }
    by_name = group_by(edges, lambda edge: edge[0])
    by_dataset = group_by(edges, lambda edge: edge[1])
    labels = get_majority_labels(tables)
    scores = {name: labels.get(name, 0.5) for name in by_name}
    for _ in range(10):
        means = {
            dataset: fmean(scores[name] for name, _ in adj)
            for dataset, adj in by_dataset.items()
        }
        scores = {
            name: labels.get(name, fmean(means[dataset] for _, dataset in adj))
            for name, adj in by_name.items()
        }
    return [(name, name in labels, float(score)) for name, score in scores.items()]


@expected_rows
def price_tiers(tables):
    def assign_tiers(prices, centres):
        def find_nearest_tier(price):
            return min(
                range(3),
                key=lambda tier: Fraction(
                    max(price, centres[tier]), min(price, centres[tier])
                ),
            )

        return group_by(prices, find_nearest_tier)

    for dataset, listings in group_by(rows(tables), lambda row: row.dataset).items():
        if prices := sorted(get_latest_prices(listings).values()):
            centres = [
                prices[math.ceil(sixths * len(prices) / 6) - 1] for sixths in (1, 3, 5)
            ]
            for _ in range(10):
                tiers = assign_tiers(prices, centres)
                centres = [
                    median_low(tiers.get(tier, [centres[tier]])) for tier in range(3)
                ]
            for tier, members in assign_tiers(prices, centres).items():
                yield dataset, tier + 1, centres[tier], len(members), min(members), max(
                    members
                )


@expected_rows
def food_keyword_expansion(tables):
    labels = get_majority_labels(tables)
    freq = Counter(term for name in labels for term in terms(name))
    food_freq = Counter(term for name in labels if labels[name] for term in terms(name))
    missed = {name for name in labels if labels[name] and not food_label(name)}
    for step in range(1, 16):
        gains = Counter(
            term
            for name in missed
            for term in terms(name)
            if 27 <= 9 * freq[term] <= 10 * food_freq[term]
        )
        if gains:
            best_term = min(gains, key=lambda term: (-gains[term], term))
            missed = {name for name in missed if best_term not in terms(name)}
            yield step, best_term, gains[best_term], len(missed)
