"""Per-list exports: one JSON, one CSV and one Parquet file with a shared filename stem."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName
from ranklake.functions.documents import csv_document, json_document
from ranklake.sinks.files import to_parquet_bytes, write_files


def parquet_document(records: ColumnOrName) -> Column:
    """Serialize an array of structs to the bytes of a Snappy-compressed Parquet file."""

    @F.arrow_udf("binary")
    def encode(record_lists: pa.Array) -> pa.Array:
        tables = (
            pa.Table.from_struct_array(records.values) for records in record_lists
        )
        return pa.array([to_parquet_bytes(table) for table in tables], pa.binary())

    return encode(records)


DOCUMENT_FORMATS = {
    "json": json_document,
    "csv": csv_document,
    "parquet": parquet_document,
}


def export_lists(
    lists: DataFrame, folder: str, formats: tuple[str, ...] = tuple(DOCUMENT_FORMATS)
) -> None:
    """Write each row's ``records`` to ``<folder>/<stem>.<format>`` in one pass, overwriting that list's files."""
    documents = (
        F.struct(
            F.concat(F.lit("/"), "stem", F.lit(f".{extension}")).alias("file_path"),
            DOCUMENT_FORMATS[extension]("records").cast("binary").alias("content"),
        )
        for extension in formats
    )
    write_files(lists.select(F.inline(F.array(*documents))), folder)
