"""Test that row deduplication matches ``distinct`` regardless of the query plan."""

import pytest

from ranklake.operators.copies import drop_duplicate_rows
from ranklake.session import MAX_BROADCAST_BYTES, overridden
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_removes_only_exact_duplicate_rows(spark, broadcast_bytes):
    numbers = [None, -64, -1, 0, 63, 64, 2**31 - 1]
    rows = [("single", number, "a") for number in numbers[1:]]
    rows += [(f"twice {number}", number, "a") for number in numbers] * 2
    rows += [(None, 1, None), (None, 1, None), ("unequal", 1, "a"), ("unequal", 1, "b")]
    df = make_df(spark, rows, "key string, number int, value string")
    with overridden(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        assert_same_rows(drop_duplicate_rows(df, ["key"], "number"), set(rows))
