"""Helpers for list URLs, dataset names, file names and snapshot paths."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName, as_column
from ranklake.functions.clock import minute_parts

# Characters that are invalid in file names on at least one common platform.
UNSAFE_CHARACTERS = '<>:"/\\|?*'
SNAPSHOT_SUFFIX = ".snappy.parquet"
COPY_FOLDER = "/verify"
COPY_SUFFIX = "_1.snappy.parquet"
SUPERSEDED_FOLDER = "/superseded"

_MAX_NAME_BYTES = 220
_MINUTE_PATH_PATTERN = (
    r"/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)"
)
_SNAPSHOT_PATH_PATTERN = rf"\A{_MINUTE_PATH_PATTERN}\Q{SNAPSHOT_SUFFIX}\E\z"


@dataclass(frozen=True)
class ShopConfig:
    """The URL of a shop's overall list and the prefix for its dataset names and lake paths."""

    base_url: str = "https://shop.example/best"
    prefix: str = "shop"

    @property
    def overall_dataset(self) -> str:
        return f"{self.prefix}_all"


DEFAULT_SHOP = ShopConfig()


def list_url(
    group_code: ColumnOrName,
    sub_group_code: ColumnOrName,
    shop: ShopConfig = DEFAULT_SHOP,
) -> Column:
    """Build a category's list URL, omitting a null or 0 subgroup code. Return null if the group code is null."""
    sub_group_param = F.when(
        as_column(sub_group_code) != 0,
        F.concat(F.lit("&subGroupCode="), sub_group_code),
    )
    return F.concat(
        F.lit(f"{shop.base_url}?groupCode="), group_code, sub_group_param.otherwise("")
    )


def sanitize_file_name(name: ColumnOrName) -> Column:
    """Replace each character that is unsafe in file names with an underscore."""
    return F.translate(name, UNSAFE_CHARACTERS, "_" * len(UNSAFE_CHARACTERS))


def dataset_name(
    group: ColumnOrName, sub_group: ColumnOrName, shop: ShopConfig = DEFAULT_SHOP
) -> Column:
    """Build the sanitized name ``<prefix>_<group>_<subgroup>``, omitting a null subgroup."""
    return sanitize_file_name(F.concat_ws("_", F.lit(shop.prefix), group, sub_group))


def storable(name: ColumnOrName) -> Column:
    """Return the name if it is a safe path segment, otherwise a readable prefix followed by the name's hash.

    Names come from data, so they may be empty, exceed file system limits or attempt path traversal.
    """
    name = as_column(name)
    is_safe = name.rlike(r"\A(?!\.\.?\z)[^/:\p{Cntrl}]+\z") & (
        F.octet_length(name) <= _MAX_NAME_BYTES
    )
    safe_prefix = F.regexp_replace(F.substring(name, 1, 30), r"[^\p{L}\p{N}]", "_")
    return F.when(is_safe, name).otherwise(
        F.concat(safe_prefix, F.lit("~"), F.sha2(name, 256))
    )


def partition_name(name: ColumnOrName) -> Column:
    """Like :func:`storable`, but return a short value for a ``key=value`` partition that Spark won't escape."""
    name = as_column(name)
    allowed_chars = r"\p{L}\p{N}_. -"
    safe_prefix = F.regexp_replace(F.substring(name, 1, 50), f"[^{allowed_chars}]", "_")
    is_safe = name.rlike(rf"\A[{allowed_chars}]++\z") & (
        F.octet_length(name) <= _MAX_NAME_BYTES
    )
    return F.when(is_safe, name).otherwise(
        F.concat(safe_prefix, F.lit("~"), F.md5(name))
    )


def has_extension(file_name: ColumnOrName, extension: str) -> Column:
    """Check whether a file matches the glob ``*.<extension>``: case-sensitive, not hidden and not in a subfolder."""
    name = as_column(file_name)
    return name.endswith(f".{extension}") & ~name.startswith(".") & ~name.contains("/")


def file_stem(path: ColumnOrName) -> Column:
    """Return the base name without its last extension. Leading dots are not extension separators."""
    return F.regexp_replace(
        F.substring_index(path, "/", -1), r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1"
    )


def minute_folder(root: Column, loaded_at: ColumnOrName) -> Column:
    """Build the folder path for a load: ``/<root>/yyyy/MM/dd/HH/mm``."""
    return F.format_string(
        "/%s/%04d/%02d/%02d/%02d/%02d", root, *minute_parts(loaded_at)
    )


def snapshot_path(
    root: Column, loaded_at: ColumnOrName, dataset: ColumnOrName
) -> Column:
    """Build the path of a dataset's snapshot for the given load time."""
    return F.concat(
        minute_folder(root, loaded_at), F.lit("/"), dataset, F.lit(SNAPSHOT_SUFFIX)
    )


def copy_path(root: Column, loaded_at: ColumnOrName, dataset: ColumnOrName) -> Column:
    """Build the path of a dataset's verification copy for the given load time."""
    return F.concat(
        F.lit(COPY_FOLDER),
        minute_folder(root, loaded_at),
        F.lit("/"),
        dataset,
        F.lit(COPY_SUFFIX),
    )


def superseded_path(
    root: Column, loaded_at: ColumnOrName, dataset: ColumnOrName, file_id: ColumnOrName
) -> Column:
    """Build the path of a dataset version superseded by a later load in the same minute."""
    return F.concat(
        F.lit(SUPERSEDED_FOLDER),
        snapshot_path(root, loaded_at, F.concat_ws("/", file_id, dataset)),
    )


def parse_snapshot_path(path: ColumnOrName) -> dict[str, Column]:
    """Parse a snapshot path into ``root``, ``snapshot_at`` and ``dataset``. Other paths get a null ``snapshot_at``."""
    root, *time_parts, dataset = (
        F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, group) for group in range(1, 8)
    )
    snapshot_at = F.try_make_timestamp_ntz(
        *(part.try_cast("int") for part in time_parts), F.lit(0)
    )
    return {"root": root, "snapshot_at": snapshot_at, "dataset": dataset}


def snapshot_path_for_copy(path: ColumnOrName) -> Column:
    """Return the snapshot path for a verification copy, or null for any other path."""
    base_path = F.regexp_extract(
        path, rf"(?s)\A{COPY_FOLDER}(/.*)\Q{COPY_SUFFIX}\E\z", 1
    )
    original_path = F.concat(base_path, F.lit(SNAPSHOT_SUFFIX))
    return F.when(
        parse_snapshot_path(original_path)["snapshot_at"].isNotNull(), original_path
    )
