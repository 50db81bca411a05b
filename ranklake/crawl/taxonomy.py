"""Flatten and validate the manually maintained taxonomy, and look up categories by URL or dataset name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.naming import (
    DEFAULT_SHOP,
    ShopConfig,
    dataset_name,
    sanitize_file_name,
)
from ranklake.operators.distribution import broadcast_if_small


def flatten(groups: DataFrame) -> DataFrame:
    """Return one row per subgroup or childless group. ``is_first`` flags the entry a name lookup resolves to."""
    is_first_occurrence = (
        F.array_position("sub_groups.name", F.col("sub.name")) == F.col("position") + 1
    )
    return groups.select(
        "*", F.posexplode_outer("sub_groups").alias("position", "sub")
    ).select(
        "group_name",
        "position",
        "group_code",
        F.col("sub.name").alias("sub_group_name"),
        "sub.sub_group_code",
        F.coalesce(is_first_occurrence, F.lit(False)).alias("is_first"),
    )


def validate_taxonomy(groups: DataFrame) -> DataFrame:
    """Return one row per entry and ``problem`` that would misdirect a crawl or overwrite another list's files."""
    shared_group_codes = (
        groups.withColumn("users", F.count("*").over(Window.partitionBy("group_code")))
        .where(F.col("users") > 1)
        .select(
            "group_name",
            F.lit(-1).alias("position"),
            F.lit("shared_group_code").alias("problem"),
        )
    )
    name = F.col("sub_group_name")
    has_code = F.coalesce("sub_group_code", F.lit(0)) != 0
    file_name_window = Window.partitionBy("group_name", sanitize_file_name(name))
    checks = {
        "no_name": name.isNull() | (name == ""),
        "no_code": ~has_code,
        "shadowed": name.isNotNull() & ~F.col("is_first"),
        "shared_code": has_code
        & (F.count("*").over(Window.partitionBy("sub_group_code")) > 1),
        "file_name_clash": F.min(name).over(file_name_window)
        != F.max(name).over(file_name_window),
    }
    sub_group_problems = (
        flatten(groups)
        .dropna(subset=["position"])
        .withColumns(checks)
        .unpivot(
            ["group_name", "position", "sub_group_name"],
            list(checks),
            "problem",
            "applies",
        )
        .where("applies")
        .drop("applies")
    )
    return shared_group_codes.unionByName(sub_group_problems, allowMissingColumns=True)


def list_taxonomy_datasets(
    groups: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Return the distinct ``dataset`` names of the overall list, every group and every named subgroup."""
    group_datasets = groups.select(
        dataset_name("group_name", F.lit(None), shop).alias("dataset")
    )
    sub_group_datasets = flatten(groups).select(
        dataset_name("group_name", "sub_group_name", shop)
    )
    overall_dataset = groups.sparkSession.range(1).select(F.lit(shop.overall_dataset))
    return group_datasets.union(sub_group_datasets).union(overall_dataset).distinct()


def map_datasets_to_groups(
    datasets: DataFrame, groups: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Map each distinct ``dataset`` to a ``group_name`` by longest prefix match, dropping unmatched datasets.

    Each underscore-delimited prefix is used as a join key, which avoids comparing each name with every group.
    """
    prefix = f"{shop.prefix}_"
    unprefixed_name = F.substr("dataset", F.lit(len(prefix) + 1))
    return (
        datasets.select("dataset")
        .where(F.col("dataset").startswith(prefix))
        .distinct()
        .withColumn("parts", F.split(unprefixed_name, "_"))
        .withColumn("taken", F.explode(F.sequence(F.lit(1), F.size("parts"))))
        .select(
            "dataset",
            F.array_join(F.slice("parts", 1, F.col("taken")), "_").alias("group_name"),
        )
        .join(groups.select("group_name"), "group_name", "left_semi")
        .groupBy("dataset")
        .agg(F.max_by("group_name", F.length("group_name")).alias("group_name"))
    )


def classify_pages(
    pages: DataFrame, groups: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Derive each page's ``list_kind`` (overall, group, subgroup or unknown) and category from its URL.

    If groups share a code, prefer one that contains the subgroup, then break ties by lowest name.
    """
    string_codes = {
        code: F.col(code).cast("string") for code in ("group_code", "sub_group_code")
    }
    entries = flatten(groups).withColumns(string_codes)
    group_lookup = entries.groupBy("group_code").agg(
        F.min("group_name").alias("group_name")
    )
    sub_group_lookup = entries.groupBy("group_code", "sub_group_code").agg(
        F.min(F.struct("group_name", "position", "sub_group_name")).alias("sub")
    )
    url_parts = F.split(F.substring_index("url", "#", 1), r"\?", 2)
    is_list = url_parts[0] == shop.base_url
    query = F.when(is_list, F.get(url_parts, 1))
    list_kind = (
        F.when(F.isnotnull("sub"), "subgroup")
        .when(F.isnotnull("group_name"), "group")
        .when(F.col("is_list") & F.isnull("group_code"), "overall")
        .otherwise("unknown")
    )
    return (
        pages.select(
            "page_id",
            is_list.alias("is_list"),
            _query_parameter(query, "groupCode").alias("group_code"),
            _query_parameter(query, "subGroupCode").alias("sub_group_code"),
        )
        .join(broadcast_if_small(group_lookup), "group_code", "left")
        .join(
            broadcast_if_small(sub_group_lookup),
            ["group_code", "sub_group_code"],
            "left",
        )
        .select(
            "page_id",
            list_kind.alias("list_kind"),
            F.coalesce("sub.group_name", "group_name").alias("group_name"),
            "sub.sub_group_name",
        )
    )


def _query_parameter(query: Column, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(query, F.lit(rf"(?:\A|&){name}(?:=|(?=&|\z))([^&]*)"), 1),
        0,
    )
