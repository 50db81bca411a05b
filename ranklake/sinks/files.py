"""Executor-side writers for files whose paths are derived from the data.

Exports and snapshots are single files with fixed names, and each snapshot has its own schema.
Spark's writers support neither, so tasks write them through Arrow's filesystem API.
"""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.jvm import make_folder
from ranklake.operators.per_row import map_rows, small_arrow_batches
from ranklake.sources.files import Folder


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``root``, overwriting only that file.

    Readers never see a partially written file. Paths must be unique. Rows with null content are skipped.
    """
    with small_arrow_batches(files.sparkSession):
        with_file_writes(
            files.select("file_path", "content").dropna(), root
        ).write.format("noop").mode("append").save()


def with_file_writes(files: DataFrame, root: str) -> DataFrame:
    """Return the rows with a null ``file_path``. Evaluating the result writes the rest, as in :func:`write_files`."""
    folder = Folder(files.sparkSession, root)

    def write_file(file_path: str | None, content: bytes | None) -> dict:
        if file_path is None:
            return {"is_written": False, "content": content}
        with folder.create(file_path) as stream:
            stream.write(content)
        return {"is_written": True}

    make_folder(files.sparkSession, root)
    # The filter depends on task output, so the optimizer can't infer an empty result and prune the writes.
    results = map_rows(
        files,
        write_file,
        ["file_path", "content"],
        "is_written boolean, content binary",
        ["content"],
    )
    return results.where(~F.col("is_written")).drop("is_written")


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize an Arrow table to the bytes of a Snappy-compressed Parquet file."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="snappy")
    return sink.getvalue().to_pybytes()
