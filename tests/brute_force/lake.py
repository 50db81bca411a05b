"""Reference implementations of the data lake jobs, loading every file as an Arrow table."""

import io
import re
from contextlib import suppress
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import expected_rows
from tests.brute_force.files import FIELDS, compare_row_multisets
from tests.helpers import group_by

ARROW_TO_SQL_TYPES = {
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
}


def locate(path):
    match = re.fullmatch(r"/([^/]+)/(\d{4}(?:/\d\d){4})/([^/]+)\.snappy\.parquet", path)
    try:
        return match[1], match[3], datetime.strptime(match[2], "%Y/%m/%d/%H/%M")
    except (TypeError, ValueError):
        return None, None, None


@cache
def files(tables):
    parsed_files = []
    for file in tables.rows("lake_files"):
        try:
            parquet_file = pq.ParquetFile(io.BytesIO(file.content))
            footer, table = parquet_file.metadata, parquet_file.read()
        except (pa.ArrowException, OSError):
            footer = table = None
        root, dataset, snapshot_at = locate(file.file_path)
        parsed_files.append(
            SimpleNamespace(
                **vars(file),
                footer=footer,
                table=table,
                root=root,
                dataset=dataset,
                at=snapshot_at,
            )
        )
    return parsed_files


def get_readable_snapshots(tables):
    """Return the readable snapshots in chronological order."""
    return sorted(
        (file for file in files(tables) if file.at and file.footer),
        key=lambda file: file.at,
    )


def group_snapshots_by_dataset(tables):
    return group_by(
        get_readable_snapshots(tables), lambda file: (file.root, file.dataset)
    )


@expected_rows
def parquet_lake_inspection(tables):
    for file in files(tables):
        size = None if file.content is None else len(file.content)
        footer = file.footer
        if footer:
            codec = (
                footer.row_group(0).column(0).compression if footer.num_rows else None
            )
            null_count = sum(
                column.to_pylist().count(None) for column in file.table.columns
            )
            counts = footer.num_rows, footer.num_columns, footer.num_row_groups
            yield file.file_path, "ok", size, *counts, codec, file.table.column_names, null_count
        else:
            yield file.file_path, {None: "missing", 0: "empty"}.get(
                size, "corrupt"
            ), size, *[None] * 6


@expected_rows
def parquet_footer_stats(tables):
    for file in tables.rows("lake_files"):
        with suppress(pa.ArrowException, OSError):
            footer = pq.read_metadata(io.BytesIO(file.content))
            codec = (
                footer.row_group(0).column(0).compression
                if footer.num_rows and footer.num_columns
                else None
            )
            yield file.file_path, footer.num_rows, footer.num_columns, footer.num_row_groups, codec


@expected_rows
def verification_copy_diff(tables):
    files_by_path = {file.file_path: file for file in files(tables)}
    for copy in files(tables):
        path, match_count = re.subn(
            r"^/verify(/.*)_1(\.snappy\.parquet)$", r"\1\2", copy.file_path
        )
        if not match_count or not locate(path)[2]:
            continue
        original = files_by_path.get(path)
        if not original:
            yield path, "no_snapshot", None, None, None
        elif not (original.footer and copy.footer):
            yield path, "unreadable", None, None, None
        elif set(original.table.schema) != set(copy.table.schema):
            yield path, "schema_differs", None, None, None
        else:
            serialized_rows = (
                [repr(sorted(row.items())) for row in file.table.to_pylist()]
                for file in (original, copy)
            )
            yield path, *compare_row_multisets(*serialized_rows)


@expected_rows
def lake_listing_migration(tables):
    def cast_to_string(value):
        if isinstance(value, float):
            return np.format_float_positional(value, trim="-")
        return None if value is None else str(value)

    for file in files(tables):
        if file.at and file.footer and set(FIELDS) <= set(file.table.column_names):
            for record_no, row in enumerate(file.table.to_pylist()):
                string_values = (cast_to_string(row[field]) for field in FIELDS)
                yield file.root, file.at, file.dataset, record_no, row.get(
                    "Unnamed: 0"
                ), *string_values


@expected_rows
def lake_schema_drift(tables):
    def get_column_types(file):
        return {
            field.name: ARROW_TO_SQL_TYPES.get(field.type, "other")
            for field in file.table.schema
        }

    for key, snapshots in group_snapshots_by_dataset(tables).items():
        for pair in pairwise(snapshots):
            old_types, new_types = map(get_column_types, pair)
            for name in old_types.keys() | new_types.keys():
                change = (
                    "added"
                    if name not in old_types
                    else "removed" if name not in new_types else "retyped"
                )
                if old_types.get(name) != new_types.get(name):
                    yield *key, pair[1].at, name, pair[0].at, change, old_types.get(
                        name
                    ), new_types.get(name)


@expected_rows
def lake_daily_compaction(tables):
    for key, snapshots in group_snapshots_by_dataset(tables).items():
        duplicate_timestamps = {
            current.at
            for previous, current in pairwise(snapshots)
            if current.table.equals(previous.table)
        }
        for day, daily_snapshots in group_by(
            snapshots, lambda file: file.at.date()
        ).items():
            row_counts_before = [len(file.table) for file in daily_snapshots]
            row_counts_after = [
                len(file.table)
                for file in daily_snapshots
                if file.at not in duplicate_timestamps
            ]
            yield *key, day, len(row_counts_before), sum(row_counts_before), len(
                row_counts_after
            ), sum(row_counts_after)


@expected_rows
def lake_restore_check(tables):
    return [
        (file.file_path, len(file.table), True)
        for file in get_readable_snapshots(tables)
    ]


@expected_rows
def lake_retention(tables):
    latest_at = max((file.at for file in files(tables) if file.at), default=None)
    latest_path_by_day = {
        (*key, file.at.date()): file.file_path
        for key, snapshots in group_snapshots_by_dataset(tables).items()
        for file in snapshots
    }
    for file in files(tables):
        if not file.at:
            yield file.file_path, "ignore", 0
        elif file.at >= latest_at - timedelta(hours=168):
            yield file.file_path, "keep_recent", 0
        elif file.file_path in latest_path_by_day.values():
            yield file.file_path, "keep_daily", 0
        else:
            yield file.file_path, "expire", len(file.content or b"")


@expected_rows
def lake_as_of(tables):
    non_empty_snapshots = {
        key: [file for file in snapshots if len(file.table)]
        for key, snapshots in group_snapshots_by_dataset(tables).items()
    }
    days = [
        file.at.toordinal()
        for snapshots in non_empty_snapshots.values()
        for file in snapshots
    ]
    for key, snapshots in non_empty_snapshots.items():
        for day in range(min(days, default=0), max(days, default=-1) + 1):
            for file in [file for file in snapshots if file.at.toordinal() <= day][-1:]:
                age_days = day - file.at.toordinal()
                yield *key, datetime.fromordinal(
                    day
                ).date(), file.file_path, file.at, len(file.table), age_days
