"""Reference implementations of the export file jobs, processing one file and one load run at a time."""

import csv
import io
import json
import posixpath
import re
from collections import Counter
from datetime import datetime
from functools import cache
from types import SimpleNamespace

from pandas.io.parsers.readers import STR_NA_VALUES

from tests.brute_force import expected_rows

FIELDS = ["rank", "name", "original_price", "sale_price"]
# A product is labelled as food if its name contains any of these keywords.
FOOD_KEYWORDS = [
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
]
CASTS = {
    "bigint": int,
    "double": float,
    "boolean": lambda cell: cell.lower() == "true",
    "string": str,
}


def food_label(name):
    return int(bool(re.search("|".join(FOOD_KEYWORDS), name or "")))


def null_if_missing(value):
    return None if value in STR_NA_VALUES else value


@cache
def read_csv(content, encoding="utf-8-sig"):
    def make_failure(status):
        return SimpleNamespace(status=status, ok=False)

    if content is None:
        return make_failure("no_content")
    try:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.decode(encoding), newline=""), strict=True
            )
            if row
        ]
    except UnicodeDecodeError:
        return make_failure("not_utf8")
    except csv.Error:
        return make_failure("bad_quoting")
    if not rows:
        return make_failure("no_header")
    header, *data_rows = rows
    if len(set(header)) < len(header):
        return make_failure("repeated_column")
    if any(len(row) > len(header) for row in data_rows):
        return make_failure("too_many_fields")
    records = [
        [null_if_missing(field) for field in row + [""] * (len(header) - len(row))]
        for row in data_rows
    ]
    short_row_count = sum(len(row) < len(header) for row in data_rows)
    null_count = sum(record.count(None) for record in records)
    return SimpleNamespace(
        status="ok",
        ok=True,
        header=header,
        records=records,
        short=short_row_count,
        missing=null_count,
    )


def read_json(content):
    def reject_constant(_):
        raise ValueError

    try:
        items = json.loads(
            (content or b"").decode("utf-8-sig"),
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    bool_strings = {True: "true", False: "false"}
    return [
        tuple(bool_strings.get(value, value) for value in map(item.get, FIELDS))
        for item in items
    ]


def extract_listing_records(table):
    return [
        tuple(map(dict(zip(table.header, record)).get, FIELDS))
        for record in table.records
    ]


def infer_column_types(table):
    for column_no, name in enumerate(table.header):
        cells = [record[column_no] for record in table.records]
        non_null_cells = [cell for cell in cells if cell is not None]
        if all(re.fullmatch(r"[+-]?[0-9]{1,18}", cell or "") for cell in cells):
            data_type = "bigint"
        elif all(
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell)
            for cell in non_null_cells
        ):
            data_type = "double"
        else:
            data_type = (
                "boolean"
                if all(cell.lower() in ("true", "false") for cell in non_null_cells)
                else "string"
            )
        yield name or f"Unnamed: {column_no}", data_type, cells


@cache
def writes(tables, extension):
    """Return the file writes with the given extension in chronological order, each with its ``stem``."""
    pattern = re.compile(rf"([^./][^/]*)\.{extension}")
    name_matches = (
        (write, pattern.fullmatch(write.file_name))
        for write in tables.rows("export_files")
    )
    matching_writes = [
        SimpleNamespace(**vars(write), stem=match[1])
        for write, match in name_matches
        if match
    ]
    return sorted(matching_writes, key=lambda write: (write.written_at, write.file_id))


def get_latest_files(tables, extension):
    return {(write.folder, write.stem): write for write in writes(tables, extension)}


def parse_valid_csv_files(files):
    return [
        (file, read_csv(file.content)) for file in files if read_csv(file.content).ok
    ]


def iter_runs_with_files(tables):
    for run in sorted(
        tables.rows("load_runs"), key=lambda run: (run.started_at, run.run_id)
    ):
        prior_writes = (
            write
            for write in writes(tables, "csv")
            if write.written_at <= run.started_at
        )
        yield run, {
            write.file_name: write
            for write in prior_writes
            if write.folder == run.folder
        }.values()


@expected_rows
def csv_file_validation(tables):
    for write in writes(tables, "csv"):
        table = read_csv(write.content)
        details = [None] * 5
        if table.ok:
            has_bom = write.content.startswith(b"\xef\xbb\xbf")
            details = (
                has_bom,
                table.header,
                len(table.records),
                table.short,
                table.missing,
            )
        yield write.file_id, table.status, *details


@expected_rows
def csv_folder_to_snapshot(tables):
    for file, table in parse_valid_csv_files(get_latest_files(tables, "csv").values()):
        for column_no, (name, data_type, cells) in enumerate(infer_column_types(table)):
            for record_no, cell in enumerate(cells):
                values = (
                    cast(cell) if cell and cast_type == data_type else None
                    for cast_type, cast in CASTS.items()
                )
                yield file.folder, file.stem, record_no, column_no, name, data_type, *values


@expected_rows
def csv_listing_ingest(tables):
    for write in writes(tables, "csv"):
        encoding, table = "utf-8", read_csv(write.content)
        if table.status == "not_utf8":
            encoding = "cp949"
            table = read_csv(write.content, "cp949")
        if table.ok and set(FIELDS) <= set(table.header):
            for record_no, record in enumerate(extract_listing_records(table)):
                yield write.file_id, record_no, write.stem, encoding, *record


@expected_rows
def food_label_export(tables):
    for file in get_latest_files(tables, "json").values():
        for record_no, record in enumerate(read_json(file.content) or []):
            yield file.folder, file.file_name, record_no, *record, food_label(record[1])


@expected_rows
def export_twin_reconciliation(tables):
    csv_files = get_latest_files(tables, "csv")
    for key, json_file in get_latest_files(tables, "json").items():
        records = read_json(json_file.content)
        if key not in csv_files:
            yield *key, "no_csv", None, None, None
        elif records is None or not read_csv(csv_files[key].content).ok:
            yield *key, "unreadable", None, None, None
        else:
            json_records = [tuple(map(null_if_missing, record)) for record in records]
            yield *key, *compare_row_multisets(
                json_records, extract_listing_records(read_csv(csv_files[key].content))
            )


def compare_row_multisets(left, right):
    left, right = Counter(left), Counter(right)
    status = "equal" if left == right else "different"
    return (
        status,
        (left & right).total(),
        (left - right).total(),
        (right - left).total(),
    )


@expected_rows
def snapshot_load_replay(tables):
    lake, write_counts = {}, Counter()
    for run, files in iter_runs_with_files(tables):
        for file, table in parse_valid_csv_files(files):
            path = f"/shop/{run.started_at:%Y/%m/%d/%H/%M}/{file.stem}.snappy.parquet"
            lake[path] = run.run_id, file.file_id, len(table.records), len(table.header)
            write_counts[path] += 1
    return [(path, *metadata, write_counts[path]) for path, metadata in lake.items()]


@expected_rows
def resumable_incremental_load(tables):
    previous_files = {}
    for run, files in iter_runs_with_files(tables):
        changed_files = [
            file
            for file in files
            if (file.file_name, file.content) not in previous_files.get(run.folder, ())
        ]
        previous_files[run.folder] = {(file.file_name, file.content) for file in files}
        row_counts = [
            len(table.records) for _, table in parse_valid_csv_files(changed_files)
        ]
        yield run.run_id, run.folder, len(row_counts), len(files) - len(
            changed_files
        ), len(changed_files) - len(row_counts), sum(row_counts)


@expected_rows
def stream_csv_loader(tables):
    lake = {}
    for file, table in parse_valid_csv_files(writes(tables, "csv")):
        key = file.folder, file.stem, file.written_at.replace(second=0, microsecond=0)
        lake[key] = (
            *key,
            file.file_id,
            len(table.records),
            len(table.header),
            table.missing,
        )
    return lake.values()


@expected_rows
def list_csv_files(tables):
    return [
        (file.folder, file.file_name)
        for file in get_latest_files(tables, "csv").values()
        if file.content is not None
    ]


@expected_rows
def scan_csv(tables):
    for file, table in parse_valid_csv_files(writes(tables, "csv")):
        columns = [
            [build_typed_field(name, data_type, cell) for cell in cells]
            for name, data_type, cells in infer_column_types(table)
        ]
        yield from (
            (file.file_id, record_no, list(fields))
            for record_no, fields in enumerate(zip(*columns))
        )


def build_typed_field(name, data_type, cell):
    values = {
        f"{cast_type}_value": cast(cell) if cell and cast_type == data_type else None
        for cast_type, cast in CASTS.items()
    }
    return {"name": name, "data_type": data_type, **values}


@expected_rows
def csv_to_parquet(tables):
    for file, table in parse_valid_csv_files(writes(tables, "csv")):
        names, data_types, _ = map(list, zip(*infer_column_types(table)))
        yield file.file_id, len(table.records), names, data_types


@expected_rows
def sink_snapshot(tables):
    for file, table in parse_valid_csv_files(get_latest_files(tables, "csv").values()):
        yield file.folder, file.stem, datetime(2025, 1, 13, 3, 4), len(table.records)


@expected_rows
def scan_json_records(tables):
    for file in writes(tables, "json"):
        yield from (
            (file.file_id, record_no, *record)
            for record_no, record in enumerate(read_json(file.content) or [])
        )


@expected_rows
def file_stem(tables):
    for file in tables.rows("export_files"):
        yield file.file_id, posixpath.splitext(posixpath.basename(file.file_name))[0]


@expected_rows
def null_tokens(tables):
    return {
        (
            row.dataset,
            row.captured_at,
            row.row_index,
            *(null_if_missing(getattr(row, field)) for field in FIELDS),
        )
        for row in tables.rows("listing_rows")
    }
