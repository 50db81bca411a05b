"""Reading and writing the category taxonomy as manually maintained YAML."""

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.operators.per_row import map_rows
from ranklake.sinks.tables import check_safe_to_overwrite
from ranklake.sources.tables import SCHEMAS


def read_taxonomy_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 YAML file, or a folder of them, into the ``category_groups`` schema.

    Groups may be top-level or nested under a section key, and ``displayName`` is optional::

        orchard:
          groupCode: 17
          subGroups:
            - name: pear
              subGroupCode: 713
    """

    def parse_file(content: bytes) -> dict:
        return {
            "groups": _parse_groups(yaml.safe_load(content.decode("utf-8-sig")) or {})
        }

    files_df = spark.read.format("binaryFile").load(path).select("content")
    parsed_df = map_rows(
        files_df,
        parse_file,
        ["content"],
        f"groups array<struct<{SCHEMAS['category_groups']}>>",
        ["content"],
    )
    return parsed_df.select(F.inline("groups"))


def write_taxonomy_yaml(groups: DataFrame, folder: str) -> None:
    """Write ``category_groups`` as human-editable YAML that :func:`read_taxonomy_yaml` can read back."""

    def serialize_group(
        name: str,
        code: int,
        display_name: str | None,
        sub_groups: list[dict | None] | None,
    ) -> dict:
        sub_group_entries = sub_groups and [
            sub
            and {
                "name": sub["name"],
                "subGroupCode": sub["sub_group_code"],
                "displayName": sub["display_name"],
            }
            for sub in sub_groups
        ]
        group = {
            "groupCode": code,
            "displayName": display_name,
            "subGroups": sub_group_entries,
        }
        return {
            "value": yaml.safe_dump({name: group}, allow_unicode=True, sort_keys=False)
        }

    check_safe_to_overwrite(groups.sparkSession, folder)
    columns = ["group_name", "group_code", "display_name", "sub_groups"]
    map_rows(
        groups.select(columns), serialize_group, columns, "value string", columns
    ).write.mode("overwrite").text(folder)


def _parse_groups(section: object) -> list[tuple]:
    if not isinstance(section, dict):
        raise ValueError(
            f"Expected groups, each with a groupCode, but found {section!r}"
        )
    groups = []
    for name, entry in section.items():
        if isinstance(entry, dict) and "groupCode" in entry:
            sub_group_entries = entry.get("subGroups")
            sub_groups = sub_group_entries and [
                _parse_sub_group(sub) if sub else None for sub in sub_group_entries
            ]
            groups.append(
                (
                    str(name),
                    entry["groupCode"],
                    _str_or_none(entry.get("displayName")),
                    sub_groups,
                )
            )
        else:
            groups += _parse_groups(entry)
    return groups


def _parse_sub_group(entry: dict) -> tuple:
    return (
        _str_or_none(entry.get("name")),
        entry.get("subGroupCode"),
        _str_or_none(entry.get("displayName")),
    )


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)
