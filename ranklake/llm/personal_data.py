"""Locate personally identifiable information (PII) in documents by regex, using only built-in Spark functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.llm.tables import DOCUMENT_KEY

# A term is a run of letters, marks and digits.
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class PiiType(NamedTuple):
    """A PII type, defined by a regex ``pattern`` and a validator that each match must pass."""

    name: str
    pattern: str | Column
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    passes_luhn = (
        F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0
    )
    return F.when(
        (F.length(match) >= 16) & F.length(_extract_digits(match)).between(16, 19),
        passes_luhn,
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


# The patterns use possessive quantifiers and only match from the start of a character run. They are equivalent to
# the naive regexes, but run in linear time and without recursion on arbitrarily long runs.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def whole_term_pattern(alternatives: Column) -> Column:
    """Build a regex that matches any pattern in the ``alternatives`` array, except inside a longer term."""
    return F.concat(
        F.lit(f"(?<!{TERM_CHARACTER})(?:"),
        F.array_join(alternatives, "|"),
        F.lit(f")(?!{TERM_CHARACTER})"),
    )


def named_entity_pii_type(names: Sequence[str]) -> PiiType:
    """Build the ``entity`` PII type, which matches the literal ``names`` case-insensitively, longest first."""
    quoted = [
        r"(?iu:\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E)"
        for name in sorted(names, key=len, reverse=True)
    ]
    return PiiType("entity", whole_term_pattern(F.lit(quoted)))


def locate(
    docs: DataFrame, pii_types: Sequence[PiiType], context_chars: int = 0
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each PII type and return those that pass validation.

    ``docs`` must contain the document key and ``text``. The result has one row per match: the key, ``kind``,
    ``value``, ``start`` and ``end`` in code points, ``byte_start`` and ``byte_end``, and up to ``context_chars``
    characters ``before`` and ``after`` it, truncated at the adjacent match of the same pattern.

    Spark extracts matches without their offsets, so the text is also split on the pattern and offsets are derived
    from a cumulative sum of gap and match lengths. This avoids shuffling the full text.
    """
    matches = docs.select(
        *DOCUMENT_KEY, "text", F.inline(F.array(*map(_find_matches, pii_types)))
    )
    matches = matches.where(F.array_contains("valid", True)).withColumn(
        "gaps", F.split("text", F.col("pattern"))
    )
    next_gaps = F.slice("gaps", 2, F.size("values")).alias("next")
    exploded_match = F.posexplode(
        F.arrays_zip("values", "valid", "gaps", next_gaps)
    ).alias("number", "match")
    gap = F.col("match.gaps")
    value = F.col("match.values")
    details = F.struct(
        value.alias("value"),
        F.right(gap, F.lit(context_chars)).alias("before"),
        F.left(F.col("match.next"), F.lit(context_chars)).alias("after"),
    )
    segment_lengths = matches.select(*DOCUMENT_KEY, "kind", exploded_match).select(
        *DOCUMENT_KEY,
        "kind",
        "number",
        (F.length(gap) + F.length(value)).alias("characters"),
        (F.octet_length(gap) + F.octet_length(value)).alias("bytes"),
        F.when(F.col("match.valid"), details).alias("details"),
    )

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    end_offsets = segment_lengths.distinct().withColumns(
        {
            "end": F.sum("characters").over(cumulative_window),
            "byte_end": F.sum("bytes").over(cumulative_window),
        }
    )
    return end_offsets.where(F.isnotnull("details")).select(
        *DOCUMENT_KEY,
        "kind",
        "details.*",
        (F.col("end") - F.length("details.value")).alias("start"),
        "end",
        (F.col("byte_end") - F.octet_length("details.value")).alias("byte_start"),
        "byte_end",
    )


def _find_matches(kind: PiiType) -> Column:
    def build_match_struct(values: Column) -> Column:
        valid = F.transform(values, lambda value: kind.is_valid(value)).alias("valid")
        return F.struct(
            F.lit(kind.name).alias("kind"),
            pattern.alias("pattern"),
            values.alias("values"),
            valid,
        )

    pattern = F.lit(kind.pattern)
    return F.transform(
        F.array(F.regexp_extract_all("text", pattern, 0)), build_match_struct
    )[0]
