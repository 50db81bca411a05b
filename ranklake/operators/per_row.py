"""Apply Python functions to one row (a page or a file) at a time using Arrow."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ranklake.session import overridden

# Rows contain whole documents, so convert only a few to Python objects at a time.
_ROWS_PER_BATCH = 32
_BATCH_BYTES = 2 * 1024 * 1024


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to a few megabytes.

    Spark's default batch size suits small rows, and would load thousands of whole files into a worker's memory at once.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def map_rows(
    df: DataFrame,
    func: Callable[..., dict],
    input_cols: Sequence[str],
    schema: str,
    drop: Sequence[str] = (),
    rows_at_once: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and add the dict it returns as the columns in ``schema``.

    Missing keys become null. Array values may be returned as Arrow arrays, which stay in Arrow format.
    Columns not in ``drop`` pass through as Arrow buffers. The function is opaque to Catalyst, so filter
    and select before calling this.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)
    passthrough_schema = df.drop(*drop).schema
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                chunk = batch.slice(start, rows_at_once)
                results = list(
                    map(func, *(chunk[name].to_pylist() for name in input_cols))
                )
                columns = [
                    _to_arrow_array(
                        [result.get(field.name) for result in results], field.type
                    )
                    for field in arrow_type
                ]
                yield pa.RecordBatch.from_arrays(
                    chunk.select(passthrough_cols).columns + columns, output_cols
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    arrays = [
        value.cast(data_type.value_type)
        for value in values
        if isinstance(value, pa.Array)
    ]
    if not arrays:
        return pa.array(values, data_type)
    offsets = list(
        accumulate((0 if value is None else len(value) for value in values), initial=0)
    )
    is_null = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(arrays), data_type, mask=is_null
    )
