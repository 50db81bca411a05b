"""Resolution of crawl requests against the category tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig, dataset_name, list_url
from ranklake.functions.text import normalized_lookup_key
from ranklake.operators.distribution import broadcast_if_small, is_small
from ranklake.sinks.tables import write_table
from ranklake.workspace import materialize, resolve_output_folder


class UnknownGroupError(LookupError):
    """Raised when requests reference groups that are not in the category tree.

    ``table`` is the path to a Parquet table of all unknown groups, and ``total`` is their count. They
    are also listed in ``names`` and the error message, unless the table is too large to collect.
    """

    def __init__(self, unknown_df: DataFrame, table: str):
        self.table, self.total = table, unknown_df.count()
        self.names = (
            [name for (name,) in unknown_df.orderBy("group_name").collect()]
            if is_small(unknown_df)
            else None
        )
        names_text = (
            "too many to show"
            if self.names is None
            else ", ".join(map(repr, self.names))
        )
        super().__init__(
            f"The tree lacks {self.total} requested groups; see {table}. Unknown groups: {names_text}"
        )


def resolve_requests(
    requests_df: DataFrame,
    groups: DataFrame,
    shop: ShopConfig = DEFAULT_SHOP,
    strict: bool = False,
) -> DataFrame:
    """Add ``status``, group and subgroup codes, list ``url`` and ``dataset`` to each request by exact name match.

    The status is ``subgroup``, ``group``, ``fallback`` (the subgroup is unknown or has no code, so the
    group's list is used instead) or ``unknown_group``. With ``strict``, unknown groups raise
    :class:`UnknownGroupError`.
    """
    first_match_index = (
        F.array_position("sub_groups.name", F.col("sub_group_name")).cast("int") - 1
    )
    is_known_group = F.isnotnull("group_code")
    status = (
        F.when(~is_known_group, "unknown_group")
        .when(F.col("sub_group_code") != 0, "subgroup")
        .when(F.col("sub_group_name") != "", "fallback")
        .otherwise("group")
    )
    resolved_df = (
        requests_df.join(
            broadcast_if_small(groups.select("group_name", "group_code", "sub_groups")),
            "group_name",
            "left",
        )
        .withColumn(
            "sub_group_code", F.get("sub_groups.sub_group_code", first_match_index)
        )
        .select(
            *requests_df.columns,
            status.alias("status"),
            "group_code",
            "sub_group_code",
            list_url("group_code", "sub_group_code", shop).alias("url"),
            F.when(
                is_known_group, dataset_name("group_name", "sub_group_name", shop)
            ).alias("dataset"),
        )
    )
    if strict and not unknown_groups(resolved_df).isEmpty():
        table = resolve_output_folder(requests_df.sparkSession, None, "unknown-groups")
        raise UnknownGroupError(
            write_table(
                unknown_groups(resolved_df).select("group_name").distinct(), table
            ),
            table,
        )
    return resolved_df


def unknown_groups(resolved_df: DataFrame) -> DataFrame:
    """Return the requests that can't be crawled because their group is not in the category tree."""
    return resolved_df.where(F.isnull("group_code")).select(
        "request_id", "requested_at", "group_name", "sub_group_name"
    )


def resolve_requests_normalized(requests_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Map requests to canonical names and codes by key or display name, ignoring case, spaces and Unicode form.

    Key matches take precedence over display name matches. Ties go to the first group name in sort
    order and the first subgroup by position.
    """

    def explode_spellings(key: str, display_name: str) -> Column:
        return F.posexplode(F.array(key, display_name)).alias("preference", "spelling")

    group_lookup_df = (
        groups.select(
            "group_name", "group_code", explode_spellings("group_name", "display_name")
        )
        .withColumn("group_key", normalized_lookup_key("spelling"))
        .groupBy("group_key")
        .agg(F.min(F.struct("preference", "group_name", "group_code")).alias("best"))
        .select("group_key", "best.*")
    )
    sub_group_lookup_df = (
        groups.select("group_name", F.posexplode("sub_groups").alias("position", "sub"))
        .select("*", explode_spellings("sub.name", "sub.display_name"))
        .withColumn("sub_group_key", normalized_lookup_key("spelling"))
        .groupBy("group_name", "sub_group_key")
        .agg(F.min_by("sub", F.struct("preference", "position")).alias("sub"))
    )
    matched_by = (
        F.when(F.isnull("preference"), "none")
        .when(F.col("preference") == 0, "key")
        .otherwise("display_name")
    )
    # Normalization is expensive, so resolve each distinct spelling once and join the result back to the requests.
    request_spellings_df = requests_df.select(
        "request_id", F.struct("group_name", "sub_group_name").alias("spelling")
    )
    resolved_df = materialize(
        request_spellings_df.select("spelling")
        .distinct()
        .withColumns(
            {
                f"{level}_key": normalized_lookup_key(f"spelling.{level}_name")
                for level in ("group", "sub_group")
            }
        )
        .join(broadcast_if_small(group_lookup_df), "group_key", "left")
        .join(
            broadcast_if_small(sub_group_lookup_df),
            ["group_name", "sub_group_key"],
            "left",
        )
        .select(
            "spelling",
            matched_by.alias("matched_by"),
            "group_name",
            "group_code",
            F.col("sub.name").alias("sub_group_name"),
            "sub.sub_group_code",
        )
    )
    return request_spellings_df.join(broadcast_if_small(resolved_df), "spelling").drop(
        "spelling"
    )


def suggest_groups(requests_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each unknown group's ``request_count`` and, as ``suggestion``, a known group at edit distance 1.

    An edit is an insertion, deletion, substitution or adjacent transposition. Such names become equal
    after deleting at most one character from each, so joining on those deletion variants avoids a
    cross join with all groups. Ties go to the first group name in sort order.
    """

    def with_deletion_variants(df: DataFrame, name_col: str) -> DataFrame:
        positions_df = df.withColumn(
            f"{name_col}_place", F.explode(F.sequence(F.lit(1), F.length(name_col) + 1))
        )
        return positions_df.withColumn(
            "variant",
            F.xxhash64(F.overlay(name_col, F.lit(""), f"{name_col}_place", 1)),
        )

    unknown_df = (
        requests_df.where(F.isnotnull("group_name"))
        .groupBy("group_name")
        .agg(F.count("*").alias("request_count"))
        .join(groups, "group_name", "left_anti")
    )
    known_variants_df = with_deletion_variants(
        groups.select(F.col("group_name").alias("suggestion")), "suggestion"
    )
    max_name_length = groups.agg(F.max(F.length("group_name"))).scalar()
    position = F.col("group_name_place")
    transposed_name = F.overlay(
        "group_name", F.reverse(F.substr("group_name", position, F.lit(2))), position
    )
    suggestions_df = (
        with_deletion_variants(
            unknown_df.where(F.length("group_name") <= max_name_length + 1),
            "group_name",
        )
        .join(broadcast_if_small(known_variants_df), "variant")
        .where(
            (F.levenshtein("group_name", "suggestion", 1) == 1)
            | (transposed_name == F.col("suggestion"))
        )
        .groupBy("group_name")
        .agg(F.min("suggestion").alias("suggestion"))
    )
    return unknown_df.join(suggestions_df, "group_name", "left")


def find_dataset_name_collisions(resolved_df: DataFrame) -> DataFrame:
    """Return dataset names shared by multiple category spellings, whose exports overwrite each other."""
    spellings_df = (
        resolved_df.dropna(subset=["dataset"])
        .groupBy("dataset", "url", "group_name", "sub_group_name")
        .agg(
            F.count("*").alias("request_count"),
            F.max(F.struct("requested_at", "request_id")).alias("last"),
        )
    )
    return (
        spellings_df.groupBy("dataset")
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("request_count").alias("request_count"),
            F.count_distinct("url").alias("url_count"),
            F.max("last")["request_id"].alias("last_request_id"),
        )
        .where(F.col("spelling_count") > 1)
    )
