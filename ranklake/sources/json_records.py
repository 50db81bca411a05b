"""Parsing of JSON exports with Spark's native parser, so file contents never pass through Python.

That parser is lenient in two ways that matter here: it ignores anything after the first value, and reformats numbers.
To compensate, numbers are quoted and each file is wrapped in an outer array ending in a sentinel that must be parsed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.operators.distribution import compute_once

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def read_json_records(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each file's ``content`` into one row per record, with a 0-based ``record_no`` and ``fields`` as strings.

    Numbers and booleans keep their original text, nested values are reserialized by Spark, and missing keys are null.
    Files that aren't exactly one UTF-8 array of objects produce no rows; ``json_files.parse_json`` reports the reason.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", ""
    )
    key_pattern = "|".join(map(re.escape, fields))
    quoted = F.regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
    )
    # A file can't contain its own checksum, so it can't forge the sentinel and end parsing early.
    sentinel = F.md5("content")
    wrapped = F.concat(
        F.lit("["),
        quoted,
        F.lit(","),
        F.to_json(F.array(F.struct(sentinel.alias(fields[0])))),
        F.lit("]"),
    )
    record_schema = ", ".join(f"`{field}`: string" for field in fields)
    parts = F.from_json(
        wrapped, f"array<array<struct<{record_schema}>>>", _STRICT_JSON_OPTIONS
    )
    parsed_df = compute_once(
        files_df, _parts=parts, _mark=sentinel, _items=F.json_array_length(text)
    )

    records = F.get("_parts", 0)
    sentinel_array = F.get("_parts", 1)
    is_fully_parsed = F.get(sentinel_array, 0)[fields[0]] == F.col("_mark")
    has_only_objects = F.size(F.array_compact(records)) == F.col("_items")
    other_columns = files_df.drop("content").columns
    records_df = parsed_df.where(is_fully_parsed & has_only_objects).select(
        *other_columns, F.posexplode(records).alias("record_no", "record")
    )
    return records_df.select(*other_columns, "record_no", "record.*")
