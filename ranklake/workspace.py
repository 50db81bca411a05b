"""Shared storage for intermediate tables and default outputs.

Everything that a later stage depends on is stored under ``spark.checkpoint.dir``, so losing an
executor only requires retrying the tasks it was running.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ranklake.jvm import TemporaryFolder, qualify_path
from ranklake.session import overridden

# Shuffle files aren't needed once the table is written, and mitigating join skew is worth an extra shuffle.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ranklake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, out_folder: str | None, prefix: str
) -> str:
    """Return a job's output URI: ``out_folder`` if given, otherwise a unique path under the shared root."""
    return qualify_path(
        spark, out_folder or f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is removed when the enclosing :func:`scratch_scope`, or else the application, exits."""
    folder = TemporaryFolder(spark, shared_root(spark))
    _scratch_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Remove the scratch folders created in a ``with`` block on exit. They must not be read afterwards."""
    folders: list[TemporaryFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield folders
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a shared Parquet table and read it back, using the ``reader`` session if given.

    This truncates the lineage like a checkpoint, and also gives later stages column pruning and
    accurate size statistics for join planning.
    """
    table_path = f"{create_scratch_folder(df.sparkSession)}/table"
    with overridden(df.sparkSession, _MATERIALIZE_SETTINGS):
        df.write.parquet(table_path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(table_path)


def materialized[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and remove its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result = materialize(operator(*args, **kwargs))
            result_folder = folders.pop()
        _scratch_folders.get([]).append(result_folder)
        return result

    return wrapper
