"""Load CSV files that are too large to parse in one task, with the same results as for small files.

Spark's CSV source can't split a file with multiline values. However, a newline ends a record if and
only if an even number of quotes precedes it, and quotes can be counted in parallel. All large files are
therefore split into record-aligned chunks together, and the chunks are parsed like small files.
Only the final step, which concatenates a file's converted chunks, runs as one task per file.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.documents import BYTE_ORDER_MARK
from ranklake.loading.conversion import is_readable, to_parquet
from ranklake.operators.distribution import compute_once
from ranklake.operators.per_row import map_rows
from ranklake.session import MAX_CSV_BYTES
from ranklake.sources.csv_files import (
    STATUSES,
    compatible_type_mask,
    narrowest_type,
    parse_csv,
    untyped_columns,
)
from ranklake.sources.files import Folder, repartition_by_file_size
from ranklake.workspace import materialize

# A single value can't exceed 2 GB, so larger files are quarantined as multiple rows.
_QUARANTINE_CHUNK_BYTES = 64 * 1024 * 1024
_BOM = BYTE_ORDER_MARK.encode()
_SCAN_SCHEMA = "quotes bigint, is_utf8 boolean, by_parity array<struct<cut: bigint, is_well_quoted: boolean>>"


def load_large_files(
    listing: DataFrame, root: str, lake: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Load each ``source`` file under ``root`` to its ``paths`` in the lake, preserving its original ``names``.

    Returns rows as ``convert_csv_to_parquet`` does, but only unreadable files have ``content``, starting at ``offset``.
    """
    spark = listing.sparkSession
    folder = Folder(spark, root)
    segments = materialize(_scan_segments(listing, folder, MAX_CSV_BYTES.of(spark)))
    scan_errors = segments.where(F.isnotnull("status")).select("source", "status")
    chunks = materialize(
        _build_chunk_ranges(segments.join(scan_errors, "source", "left_anti"))
    )

    type_masks = F.transform(
        untyped_columns(), lambda column: compatible_type_mask(column, text_columns)
    ).alias("fits")
    count_cols = ["record_count", "missing_cells"]
    parsed = materialize(
        parse_csv(_read_chunks(chunks, folder)).select(
            "source", "status", "column_count", *count_cols, type_masks
        )
    )
    file_stats = (
        parsed.unionByName(scan_errors, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.min_by(
                "status", F.array_position(F.lit(list(STATUSES)), F.col("status"))
            ).alias("status"),
            F.max("column_count").alias("column_count"),
            *(F.sum(col_name).alias(col_name) for col_name in count_cols),
        )
    )
    files = materialize(listing.join(file_stats, "source"))

    column_types = (
        parsed.select("source", F.posexplode("fits").alias("place", "fits"))
        .groupBy("source", "place")
        .agg(narrowest_type(F.bit_and("fits")).alias("data_type"))
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "data_type")))[
                "data_type"
            ].alias("data_types")
        )
    )
    valid_chunks = chunks.join(
        files.where(is_readable())
        .select("source", "paths", "names")
        .join(column_types, "source"),
        "source",
    )
    typed_cols = F.zip_with(
        untyped_columns(),
        "data_types",
        lambda column, data_type: column.withField("data_type", data_type),
    )
    converted = compute_once(
        parse_csv(_read_chunks(valid_chunks, folder)), columns=typed_cols
    )
    _concat_parquet_chunks(
        converted.select(
            "paths", "start", to_parquet("columns", "names").alias("content")
        ),
        lake,
    )
    rejected = _read_quarantine_chunks(files.where(~is_readable()), folder)
    return (
        files.where(is_readable())
        .drop("file_size")
        .unionByName(rejected, allowMissingColumns=True)
    )


def _scan_segments(listing: DataFrame, folder: Folder, chunk_bytes: int) -> DataFrame:
    """Scan each file segment for its first record boundary (``cut``) and its error ``status``, if any."""

    def read_and_scan(source: str, start: int) -> dict:
        with folder.open(source) as file:
            if file is None:
                return {}
            # Read a few extra bytes on each side to interpret characters and quotes at the segment boundaries.
            lookbehind = min(start, 4)
            return _scan_segment(
                file.read_at(lookbehind + chunk_bytes + 4, start - lookbehind),
                start,
                lookbehind,
                chunk_bytes,
            )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(chunk_bytes))
    ).alias("start")
    segments = listing.select(
        "source",
        F.col("file_size").alias("size"),
        F.lit(chunk_bytes).alias("file_size"),
        starts,
    )
    # Each window partition has one row per segment, about 100,000 for a 1 TB file.
    cumulative_quotes = F.sum("quotes").over(
        Window.partitionBy("source").orderBy("start")
    )
    parity_result = F.get(
        "by_parity", ((cumulative_quotes - F.col("quotes")) % 2).cast("int")
    )
    has_unclosed_quote = (F.col("start") + chunk_bytes >= F.col("size")) & (
        cumulative_quotes % 2 == 1
    )
    status = (
        F.when(F.isnull("quotes"), "no_content")
        .when(~F.col("is_utf8"), "not_utf8")
        .when(~parity_result["is_well_quoted"] | has_unclosed_quote, "bad_quoting")
    )
    scanned = map_rows(
        repartition_by_file_size(segments),
        read_and_scan,
        ["source", "start"],
        _SCAN_SCHEMA,
    )
    return scanned.select(
        "source", "size", parity_result["cut"].alias("cut"), status.alias("status")
    )


def _scan_segment(data: bytes, start: int, lookbehind: int, length: int) -> dict:
    """Return a ``_SCAN_SCHEMA`` row for the bytes after ``lookbehind``, for both even and odd prior quote counts."""
    end = min(lookbehind + length, len(data))
    # Treat the start and end of the file, and a byte order mark, as newlines.
    has_bom = start == lookbehind and data.startswith(_BOM)
    normalized = (b"\n" * len(_BOM) + data[len(_BOM) :] if has_bom else data) + b"\n"
    values = np.frombuffer(normalized, np.uint8)
    quotes, newlines = (
        lookbehind + np.flatnonzero(values[lookbehind:end] == ord(char))
        for char in '"\n'
    )
    byte_before_eol = np.where(
        values[newlines - 1] == ord("\r"), values[newlines - 2], values[newlines - 1]
    )
    newlines = newlines[byte_before_eol != ord("\n")]

    def scan_with_parity(parity: int) -> tuple[int | None, bool]:
        record_ends = newlines[np.searchsorted(quotes, newlines) % 2 == parity]
        adjacent_bytes = values[
            np.concatenate([quotes[parity::2] - 1, quotes[1 - parity :: 2] + 1])
        ]
        return (
            start - lookbehind + record_ends[0] + 1 if len(record_ends) else None
        ), bool(np.isin(adjacent_bytes, list(b'",\r\n')).all())

    def next_char_boundary(offset: int) -> int:
        return offset + int(np.argmax(values[offset : offset + 4] & 0xC0 != 0x80))

    text = data[
        next_char_boundary(lookbehind) if start else 0 : next_char_boundary(end)
    ]
    return {
        "quotes": len(quotes),
        "is_utf8": text.decode(errors="replace").encode() == text,
        "by_parity": [scan_with_parity(0), scan_with_parity(1)],
    }


def _build_chunk_ranges(segments: DataFrame) -> DataFrame:
    """Build ``start``/``end`` byte ranges between a file's split points. The first split point is ``header_end``."""
    file_window = Window.partitionBy("source").orderBy("start")
    split_points = (
        segments.select("source", F.explode(F.array("cut", "size")).alias("start"))
        .dropna()
        .distinct()
    )
    end = F.coalesce(F.lead("start").over(file_window), "start")
    return split_points.withColumns(
        {"header_end": F.min("start").over(file_window), "end": end}
    )


def _read_chunks(chunks: DataFrame, folder: Folder) -> DataFrame:
    """Read each chunk's ``content``, prepending the header so it parses as a standalone CSV file."""

    def read_chunk(source: str, header_end: int, start: int, end: int) -> dict:
        with folder.open(source) as file:
            return {
                "content": file.read_at(header_end, 0)
                + file.read_at(end - start, start)
            }

    repartitioned = repartition_by_file_size(
        chunks.withColumn("file_size", F.col("end") - F.col("start"))
    )
    return map_rows(
        repartitioned,
        read_chunk,
        ["source", "header_end", "start", "end"],
        "content binary",
        rows_at_once=1,
    )


def _read_quarantine_chunks(files: DataFrame, folder: Folder) -> DataFrame:
    def read_chunk(source: str, offset: int) -> dict:
        with folder.open(source) as file:
            return (
                {}
                if file is None
                else {"content": file.read_at(_QUARANTINE_CHUNK_BYTES, offset)}
            )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(_QUARANTINE_CHUNK_BYTES))
    )
    chunks = repartition_by_file_size(
        files.withColumn("offset", offsets).withColumn(
            "file_size", F.lit(_QUARANTINE_CHUNK_BYTES)
        )
    )
    return map_rows(
        chunks, read_chunk, ["source", "offset"], "content binary", rows_at_once=1
    )


def _concat_parquet_chunks(chunks: DataFrame, lake: str) -> None:
    """Write one Parquet file per target path, with the chunks' ``content`` as row groups ordered by ``start``."""
    folder = Folder(chunks.sparkSession, lake)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["file_path"].to_pylist(), batch["content"]) for batch in batches
        )
        for file_path, file_rows in groupby(rows, key=lambda row: row[0]):
            tables = (
                pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
                    use_threads=False
                )
                for _, content in file_rows
            )
            first_table = next(tables)
            with folder.create(file_path) as sink, pq.ParquetWriter(
                sink, first_table.schema, compression="snappy"
            ) as writer:
                for table in filter(len, chain([first_table], tables)):
                    writer.write_table(table)
        yield from ()

    chunks_by_path = chunks.select(
        F.explode("paths").alias("file_path"), "start", "content"
    ).repartition("file_path")
    written = chunks_by_path.sortWithinPartitions("file_path", "start").mapInArrow(
        write_partition, "file_path string"
    )
    written.write.format("noop").mode("append").save()
