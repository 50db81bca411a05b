"""Test that incrementally maintained tables reach the same state regardless of batching, row order or interruptions."""

import random
from datetime import datetime

import pytest
from ranklake.history.seen import SeenRowLog
from tests.helpers import assert_same_rows, make_df


def test_deduplicates_across_batches_at_boundary_row_indexes(spark, tmp_path):
    def make_batch_df(*row_indexes):
        rows = [("list", datetime(2025, 1, 1), index) for index in row_indexes]
        return make_df(
            spark, rows, "dataset string, captured_at timestamp_ntz, row_index int"
        )

    seen_log = SeenRowLog(spark, str(tmp_path))
    seen_log.admit(make_batch_df(0, 63, -1, 2**31 - 1), 0)
    new_rows_df = seen_log.admit(
        make_batch_df(0, 1, 31, 63, 64, 127, -1, -64, 2**31 - 1), 1
    )
    assert sorted(row.row_index for row in new_rows_df.collect()) == [
        -64,
        1,
        31,
        64,
        127,
    ]
