"""Extract metadata from the paths of files and archive members."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.parsing import empty_to_null
from shelfprice.rules import CHAIN_ZIP_PATTERN, SNAPSHOT_FOLDER_PATTERN


def extract_file_name(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def dated_folder(path: Column) -> Column:
    """Return the top-level directory if it matches the date pattern, or null. The date is not validated."""
    return empty_to_null(F.regexp_extract(path, f"^({SNAPSHOT_FOLDER_PATTERN})/", 1))


def zip_chain(path: Column) -> Column:
    """Return the chain id in an inner ZIP's file name, or null if there is none."""
    return F.regexp_extract(extract_file_name(path), CHAIN_ZIP_PATTERN, 1).try_cast(
        "bigint"
    )


def derive_path_id(path: Column, partition_key: str) -> Column:
    """Derive a file id from a `<partition_key>=<number>` parent directory, falling back to a hash of the path."""
    partition_value = F.regexp_extract(
        path, rf"/{partition_key}=(-?[0-9]+)/[^/]*\z", 1
    ).try_cast("bigint")
    return F.coalesce(partition_value, F.xxhash64(path))
