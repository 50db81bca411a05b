"""Helpers for features PySpark exposes only through the JVM: Hadoop file system access and query input size."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which may be relative or on the default file system."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve a path through any mount table to its URI on the underlying file system. The path need not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    suffix = ""
    while not (filesystem.exists(hadoop_path) or hadoop_path.isRoot()):
        hadoop_path, suffix = (
            hadoop_path.getParent(),
            f"/{hadoop_path.getName()}{suffix}",
        )
    return (
        filesystem.resolvePath(hadoop_path)
        .toString()
        .removesuffix("/" if suffix else "")
        + suffix
    )


def get_hadoop_overrides(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop configuration overrides, whether set at startup or at runtime."""
    settings = {
        key.removeprefix("spark.hadoop."): value
        for key, value in sorted(spark.conf.getAll.items())[::-1]
    }
    return {
        key: value for key, value in settings.items() if not key.startswith("spark.")
    }


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob (empty if it is missing). Meant for partitions, not data files."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    matches = filesystem.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return [status.getPath().getName() for status in matches]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within the same file system."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they don't exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


class TemporaryFolder:
    """A uniquely named folder created under ``parent``. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "scratch"):
        self._filesystem, self._path = _get_filesystem_and_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)
        self.uri: str = self._filesystem.makeQualified(self._path).toString()

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the tables that ``df`` reads, using plan statistics without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
