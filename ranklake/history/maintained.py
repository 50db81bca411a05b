"""Tables maintained incrementally from batches of listing rows.

Each table matches a full recomputation, regardless of batch boundaries, late arrivals or
duplicates. Applying a batch is idempotent, including after a restart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.history.seen import SeenRowLog
from ranklake.history.series import (
    ListSubset,
    apply_with_skew_split,
    select_product_rows,
)
from ranklake.history.views import (
    LIST_PRODUCT_KEY,
    deduplicate_rows,
    has_name,
    get_latest_captures,
    timestamped_price,
)
from ranklake.operators.distribution import broadcast_if_small
from ranklake.operators.series import with_run_numbers
from ranklake.sinks.tables import BatchLog, UpsertTable
from ranklake.workspace import materialize, scratch_scope

_AMOUNT_COLUMNS = ["original_amount", "sale_amount"]

_LIST_SCHEMA = """
    dataset string, row_index int, captured_at timestamp_ntz,
    rank string, name string, original_price string, sale_price string
"""
_CATALOG_SCHEMA = """
    name string, first_seen timestamp_ntz, last_seen timestamp_ntz, row_count bigint, list_count bigint,
    best_rank int, latest struct<captured_at: timestamp_ntz, negated: bigint>
"""
_OBSERVATION_SCHEMA = """
    dataset string, captured_at timestamp_ntz, row_index int, name string,
    original_amount bigint, sale_amount bigint
"""
_VERSION_SCHEMA = """
    dataset string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    original_amount bigint, sale_amount bigint, sighting_count bigint, last_seen timestamp_ntz
"""

# Aggregate function per column for merging a product's partial catalog entries.
_CATALOG_MERGE_AGGREGATES = {
    "first_seen": F.min,
    "last_seen": F.max,
    "row_count": F.sum,
    "list_count": F.sum,
    "best_rank": F.min,
    "latest": F.max,
}


class CurrentLists:
    """The latest capture of each list. A newer capture replaces the whole list; an older one is ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _LIST_SCHEMA, ["dataset"])

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of rows into the table."""
        if self._table.is_due(batch_id):
            existing = self._table.read(among=batch_df.select("dataset"))
            self._table.merge(
                get_latest_captures(
                    existing.union(batch_df.select(existing.columns))
                ).distinct(),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the rows of each list's latest capture."""
        return self._table.read()


class ProductCatalog:
    """One entry per product, with first and last seen times, row and list counts, best rank and latest price.

    Counts are additive because two logs deduplicate rows and (list, product) pairs against
    earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._seen = SeenRowLog(spark, f"{folder}/seen")
        self._listed = BatchLog(
            spark, f"{folder}/listed", "dataset string, name string"
        )
        self._entries = UpsertTable(
            spark, f"{folder}/entries", _CATALOG_SCHEMA, ["name"]
        )

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's products into the catalog."""
        if not self._entries.is_due(batch_id):
            return
        new_rows = self._seen.admit(batch_df, batch_id).where(has_name())
        partial_entries = materialize(
            deduplicate_rows(new_rows, "name", "rank_no", "sale_amount")
            .groupBy(*LIST_PRODUCT_KEY, "sale_amount")
            .agg(
                F.min("captured_at").alias("first_seen"),
                F.max("captured_at").alias("last_seen"),
                F.count("*").alias("row_count"),
                F.min("rank_no").alias("best_rank"),
            )
            .withColumn("latest", timestamped_price("last_seen"))
        )
        batch_pairs = partial_entries.select(LIST_PRODUCT_KEY).distinct()
        known_pairs = self._listed.read(before=batch_id).join(
            broadcast_if_small(batch_pairs), LIST_PRODUCT_KEY, "left_semi"
        )
        new_pairs = self._listed.replace(
            batch_pairs.join(known_pairs, LIST_PRODUCT_KEY, "left_anti"), batch_id
        )
        existing = self._entries.read(among=partial_entries.select("name"))
        partial_entries = partial_entries.unionByName(
            new_pairs.withColumn("list_count", F.lit(1)), allowMissingColumns=True
        )
        self._entries.merge(self._add_up(existing, partial_entries), batch_id)

    def read(self) -> DataFrame:
        """Return the current catalog."""
        return (
            self._entries.read()
            .withColumn("latest_price", -F.col("latest.negated"))
            .drop("latest")
        )

    @staticmethod
    def _add_up(existing: DataFrame, partial_entries: DataFrame) -> DataFrame:
        aggregates = (
            agg_func(column).alias(column)
            for column, agg_func in _CATALOG_MERGE_AGGREGATES.items()
        )
        return (
            existing.union(partial_entries.select(existing.columns))
            .groupBy("name")
            .agg(*aggregates)
        )


class PriceHistory:
    """SCD Type 2 history of the original and sale prices of each product on each list.

    A late-arriving capture can split an existing version, so product rows are also logged on arrival. A batch
    reopens only the versions that extend past one of its observations and rebuilds them from the log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sightings = BatchLog(spark, f"{folder}/sightings", _OBSERVATION_SCHEMA)
        self._versions = UpsertTable(
            spark,
            f"{folder}/versions",
            _VERSION_SCHEMA,
            [*LIST_PRODUCT_KEY, "valid_from"],
        )

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of rows, extending, splitting or correcting the existing versions."""
        if not self._versions.is_due(batch_id):
            return
        incoming = self._sightings.replace(
            select_product_rows(batch_df, *_AMOUNT_COLUMNS), batch_id
        )
        if self._sightings.batch_ids(before=batch_id):
            self._revise(incoming, batch_id)
        else:
            initial_versions = apply_with_skew_split(
                incoming,
                lambda subset: _merge_consecutive_versions(
                    _observations_to_versions(incoming, subset), subset.span
                ),
            )
            self._versions.merge(initial_versions, batch_id)

    def read(self) -> DataFrame:
        """Return all versions. The current version for each list and product has a null ``valid_to``."""
        return self._versions.read().drop("last_seen")

    def _revise(self, incoming: DataFrame, batch_id: int) -> None:
        earliest = materialize(
            incoming.groupBy(LIST_PRODUCT_KEY).agg(
                F.min("captured_at").alias("earliest")
            )
        )
        existing = materialize(
            self._versions.read(among=earliest.select(LIST_PRODUCT_KEY))
        )
        invalidated_from = F.when(
            F.col("last_seen") >= F.col("earliest"), F.col("valid_from")
        )
        reopen_times = materialize(
            earliest.join(existing, LIST_PRODUCT_KEY, "left")
            .groupBy(LIST_PRODUCT_KEY)
            .agg(F.min(F.least("earliest", invalidated_from)).alias("reopen_at"))
        )
        # The version preceding the reopened ones keeps its observations, but its valid_to may change.
        reaches_reopen_time = F.isnull("valid_to") | (
            F.col("valid_to") >= F.col("reopen_at")
        )
        affected_versions = existing.join(reopen_times, LIST_PRODUCT_KEY).where(
            reaches_reopen_time
        )
        preceding_versions = affected_versions.where(
            F.col("valid_from") < F.col("reopen_at")
        )
        logged_rows = self._logged_since(reopen_times)
        needs_replay = F.col("captured_at") >= F.col("reopen_at")
        replay_rows = (
            logged_rows.join(reopen_times, LIST_PRODUCT_KEY)
            .where(needs_replay)
            .drop("reopen_at")
        )

        def rebuild_versions(subset: ListSubset) -> DataFrame:
            seed_versions = preceding_versions.where(subset.condition).drop(
                "reopen_at", "valid_to"
            )
            return _merge_consecutive_versions(
                _observations_to_versions(replay_rows, subset).unionByName(
                    seed_versions
                ),
                subset.span,
            )

        self._versions.merge(
            apply_with_skew_split(logged_rows, rebuild_versions),
            batch_id,
            removed=affected_versions,
        )

    def _logged_since(self, reopen_times: DataFrame) -> DataFrame:
        """Read each list's logged rows from its own earliest ``reopen_at``, so a late capture affects no other list."""
        start_times = materialize(
            reopen_times.groupBy("dataset").agg(F.min("reopen_at").alias("start"))
        )
        min_start = start_times.agg(F.min("start")).first()[0]
        logged_rows = self._sightings.read().where(
            F.col("captured_at") >= timestamp_ntz_literal(min_start)
            if min_start
            else F.lit(False)
        )
        is_in_range = F.col("captured_at") >= F.col("start")
        return (
            logged_rows.join(broadcast_if_small(start_times), "dataset")
            .where(is_in_range)
            .drop("start")
        )


def _observations_to_versions(product_rows: DataFrame, subset: ListSubset) -> DataFrame:
    """Create one version for each observation in the subset that has a sale amount."""
    observations = subset.sightings(product_rows)
    return observations.where(F.isnotnull("sale_amount")).select(
        *LIST_PRODUCT_KEY,
        *_AMOUNT_COLUMNS,
        F.col("captured_at").alias("valid_from"),
        F.col("captured_at").alias("last_seen"),
        F.lit(1).alias("sighting_count"),
    )


def _merge_consecutive_versions(
    versions: DataFrame, bucket_span: timedelta | None
) -> DataFrame:
    """Merge consecutive versions with equal prices. Each ends when the next starts, not when the product is delisted."""
    same_original, same_sale = (
        F.col(f"previous.{column}").eqNullSafe(F.col(column))
        for column in _AMOUNT_COLUMNS
    )
    return (
        with_run_numbers(
            versions,
            LIST_PRODUCT_KEY,
            "valid_from",
            _AMOUNT_COLUMNS,
            same_original & same_sale,
            bucket_span,
        )
        .groupBy(*LIST_PRODUCT_KEY, "run_no", *_AMOUNT_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("following.valid_from", "valid_from").alias("valid_to"),
            F.sum("sighting_count").alias("sighting_count"),
            F.max("last_seen").alias("last_seen"),
        )
    )
