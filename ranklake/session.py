"""Spark session creation, library settings and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches repeat the same plans, and streams run in separate sessions. These settings let them share compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


class SizeLimit(NamedTuple):
    """A size threshold that affects execution plans but never results. Configurable per session via ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Above this size a join side is shuffled instead of broadcast.
MAX_BROADCAST_BYTES = SizeLimit("spark.ranklake.maxBroadcastBytes", 32 * 1024 * 1024)
# Above this row count a group is split and sorted across multiple tasks instead of in one.
MAX_GROUP_ROWS = SizeLimit("spark.ranklake.maxGroupRows", 20_000)
# Approximate number of rows per sort task.
MAX_TASK_ROWS = SizeLimit("spark.ranklake.maxTaskRows", 500_000)
# Above this size a CSV file in a folder is parsed in chunks across multiple tasks instead of in one.
MAX_CSV_BYTES = SizeLimit("spark.ranklake.maxCsvBytes", 8 * 1024 * 1024)
# Above this size a stateless stream's backlog is processed in multiple micro-batches.
MAX_BATCH_BYTES = SizeLimit("spark.ranklake.maxBatchBytes", 16 * 1024**3)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library works with any other session too."""
    builder = SparkSession.builder.appName("ranklake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
