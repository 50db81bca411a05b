"""Test loading the category taxonomy from YAML and resolving crawl requests against it."""

from datetime import datetime

import pytest

from ranklake.crawl.resolution import (
    UnknownGroupError,
    resolve_requests,
    suggest_groups,
)
from ranklake.crawl.taxonomy import flatten
from ranklake.functions.naming import ShopConfig
from ranklake.sources.taxonomy_yaml import read_taxonomy_yaml
from tests import awkward_tables
from tests.helpers import InputTables, assert_same_rows, make_df

TAXONOMY_YAML = """
Corner shop:
  orchard:  # 과수원
    groupCode: 17
    subGroups:
      - name: 배/감
        subGroupCode: 713
      - name: 배/감
        subGroupCode: 714
      - name: plum
        subGroupCode: 0
  tools:
    groupCode: 18
"""


@pytest.fixture(scope="module")
def groups(spark, tmp_path_factory):
    yaml_path = tmp_path_factory.mktemp("tree") / "tree.yml"
    yaml_path.write_text(TAXONOMY_YAML, encoding="utf-8")
    return read_taxonomy_yaml(spark, str(yaml_path))


def make_requests_df(spark, *categories):
    rows = [
        (request_id, datetime(2025, 1, 1), *category)
        for request_id, category in enumerate(categories)
    ]
    return make_df(spark, rows, "crawl_requests")


def test_flatten_keeps_groups_without_subgroups(groups):
    expected = [
        ("orchard", 0, 17, "배/감", 713, True),
        ("orchard", 1, 17, "배/감", 714, False),
        ("orchard", 2, 17, "plum", 0, True),
        ("tools", None, 18, None, None, False),
    ]
    assert_same_rows(flatten(groups), expected)


def test_requests_resolve_with_custom_shop_config(spark, groups):
    expected = {
        ("orchard", "배/감"): (
            "subgroup",
            "/top?groupCode=17&subGroupCode=713",
            "corner_orchard_배_감",
        ),
        ("orchard", "plum"): ("fallback", "/top?groupCode=17", "corner_orchard_plum"),
        ("tools", "배/감"): ("fallback", "/top?groupCode=18", "corner_tools_배_감"),
        ("tools", ""): ("group", "/top?groupCode=18", "corner_tools_"),
        ("tools", None): ("group", "/top?groupCode=18", "corner_tools"),
        ("과수원", "plum"): ("unknown_group", None, None),
    }
    resolved_df = resolve_requests(
        make_requests_df(spark, *expected), groups, ShopConfig("/top", "corner")
    )
    assert_same_rows(resolved_df.select("status", "url", "dataset"), expected.values())


def test_group_is_suggested_for_exactly_one_typo(spark, groups):
    expected = dict.fromkeys(
        ["tool", "toools", "fools", "tolos", "otols", "toosl"], "tools"
    )
    expected |= dict.fromkeys(["too", "oolst", "", "과수원"])
    requests_df = make_requests_df(
        spark, *((name, None) for name in [*expected, "tools", None])
    )
    assert_same_rows(
        suggest_groups(requests_df, groups).drop("request_count"), expected.items()
    )


def test_strict_mode_raises_with_unknown_group_names(spark, groups):
    requests_df = make_requests_df(
        spark, ("tools", "x"), ("toys", None), ("toys", "y"), (None, None)
    )
    with pytest.raises(UnknownGroupError, match="Unknown groups: None, 'toys'$"):
        resolve_requests(requests_df, groups, strict=True)
    assert (
        resolve_requests(
            make_requests_df(spark, ("tools", "x")), groups, strict=True
        ).count()
        == 1
    )


@pytest.mark.parametrize("job", ["request_resolution", "lookup_group"])
def test_strict_mode_reports_all_unknown_groups(spark, tmp_path, job):
    group_names = sorted(f"group {i}" for i in range(300))
    awkward_tables.write(
        tmp_path,
        {
            "crawl_requests": [
                (request_id, None, name, None)
                for request_id, name in enumerate(group_names)
            ]
        },
    )
    with pytest.raises(UnknownGroupError, match=group_names[-1]) as exc_info:
        InputTables(str(tmp_path), None).run(spark, job, strict=True)
    assert (
        exc_info.value.names
        == group_names
        == sorted(
            name for (name,) in spark.read.parquet(exc_info.value.table).collect()
        )
    )
