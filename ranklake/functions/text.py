"""Normalization, tokenization and keyword matching for product and category names."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName, as_column

# Keywords for the rule-based food label: rice, ramen, soy milk, milk, apple, Vienna sausage, meat, tuna, drink,
# bread, fruit, egg and potato.
FOOD_KEYWORDS = (
    "쌀",
    "라면",
    "두유",
    "우유",
    "사과",
    "비엔나",
    "고기",
    "참치",
    "음료",
    "빵",
    "과일",
    "계란",
    "감자",
)


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as an exact substring. Return false for null."""
    matches = (as_column(text).contains(keyword) for keyword in keywords)
    return F.coalesce(reduce(operator.or_, matches, F.lit(False)), F.lit(False))


def keyword_label(
    name: ColumnOrName, keywords: Sequence[str] = FOOD_KEYWORDS
) -> Column:
    """Return 1 if the name contains any of the keywords, otherwise 0."""
    return contains_any(name, keywords).cast("long")


def normalize_unicode(text: ColumnOrName, form: Literal["NFC", "NFKC"]) -> Column:
    """Normalize Unicode text in the JVM using Spark's bundled ICU library, as there is no built-in function for it.

    Catalyst treats the call as non-deterministic, so apply filters first and project the result before joining on it.
    """
    text = as_column(text)
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        text,
        F.lit(form == "NFKC"),
    )
    return F.when(text.isNotNull(), composed)


def normalized_lookup_key(text: ColumnOrName) -> Column:
    """Build a lookup key that ignores case, surrounding spaces and Hangul composition. Return null if it is empty."""
    return F.nullif(F.lower(F.trim(normalize_unicode(text, "NFC"))), F.lit(""))


def words(name: ColumnOrName) -> Column:
    """Split the NFKC-normalized, lowercased name on ASCII whitespace and return the non-empty tokens in order."""
    return F.array_remove(F.split(F.lower(normalize_unicode(name, "NFKC")), r"\s+"), "")


def brand(tokens: ColumnOrName) -> Column:
    """Return the first token from :func:`words` that isn't a ``[badge]``, or null if there is none."""
    return F.get(F.filter(tokens, lambda token: ~token.startswith("[")), 0)


def terms(name: ColumnOrName) -> Column:
    """Return the sorted, distinct tokens from :func:`words`."""
    return F.sort_array(F.array_distinct(words(name)))
