"""Strict parsing of files that contain a single JSON array of objects.

Spark's parser doesn't report why a file is invalid, and it reformats numbers in nested values. This module uses the
standard library for jobs that need the failure reason or the original number text. Other jobs use ``json_records``.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ranklake.operators.per_row import map_rows


class _RawNumber(str):
    """The original text of a JSON number."""


def parse_json(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each file's ``content``, adding ``status`` and, when the status is ``ok``, ``records``.

    Each record contains ``fields`` as strings: numbers and booleans keep their JSON text, and missing keys
    are null. The error statuses are ``no_content``, ``not_utf8``, ``not_json`` and ``not_an_array_of_objects``.
    ``content`` is retained only for files with an error status.
    """

    def parse_file(content: bytes | None) -> dict:
        status, records = _decode_records(content, fields)
        return {
            "status": status,
            "records": records,
            "content": content if records is None else None,
        }

    record_schema = ", ".join(f"`{field}`: string" for field in fields)
    schema = f"content binary, status string, records array<struct<{record_schema}>>"
    return map_rows(files_df, parse_file, ["content"], schema, drop=["content"])


def _decode_records(
    content: bytes | None, fields: Sequence[str]
) -> tuple[str, list[tuple] | None]:
    if content is None:
        return "no_content", None
    try:
        items = json.loads(
            content.decode("utf-8-sig"),
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )
        if not isinstance(items, list) or not all(
            isinstance(item, dict) for item in items
        ):
            return "not_an_array_of_objects", None
        return "ok", [
            tuple(_to_utf8(item.get(field)) for field in fields) for item in items
        ]
    except UnicodeDecodeError:
        return "not_utf8", None
    except (ValueError, RecursionError):
        return "not_json", None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_utf8(value: object) -> bytes | None:
    if value is None:
        return None
    # JSON escapes can produce unpaired surrogates, which UTF-8 can't encode.
    return (value if isinstance(value, str) else _to_json(value)).encode(
        errors="replace"
    )


def _to_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )
