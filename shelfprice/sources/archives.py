"""Readers for daily feed archives: a ZIP with one inner ZIP per chain, each with a store file and a product file.

An archive is read in two passes and is never fully extracted. The first pass validates it and lists its
members, from which Spark selects the inner ZIPs to load by name. The second extracts each selected ZIP
once and assigns it to its own task, which streams its CSV files as blocks. Reading a ZIP requires seeking,
so an inner ZIP that is too large for memory is spilled to the cluster's shared scratch directory.
"""

import io
import lzma
import math
import struct
import zlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from itertools import islice
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.paths import (
    dated_folder,
    extract_file_name,
    derive_path_id,
    zip_chain,
)
from shelfprice.rules import ALLOWED_CHAINS, PRODUCTS_FILE, STORES_FILE
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import new_scratch_path
from shelfprice.schemas import CHAIN
from shelfprice.sources.csv_files import (
    BLOCK_COLUMNS,
    split_into_blocks,
    get_file_headers,
    is_utf8,
    make_status_block,
    with_header_names,
)
from shelfprice.sources.files import (
    READ_BUFFER_BYTES,
    SizedRow,
    list_files,
    read_files,
    seekable_copy,
    store_copy,
)
from shelfprice.storage import qualify_path

INNER_ZIP = ["archive_id", "member"]

_IN_MEMORY_BYTES = 32 << 20
# Archives with a larger uncompressed size are validated by multiple tasks.
_CHECKED_PER_TASK = 256 << 20
_LISTING = "readable boolean, entries array<struct<member: string, size_bytes: bigint>>"
# Exceptions the standard library raises for a corrupt, encrypted or unsupported ZIP.
_DAMAGE = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def find_archives(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the files at or under `paths` as archives, with columns `archive_id`, `landed_at` and `path`."""
    return _select_archive_metadata(list_files(spark, paths)).drop("market_id")


def stream_archives(
    spark: SparkSession, landing: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the paths and metadata of ZIP files arriving under `landing`, without reading their content.

    The market comes from the file's `market_id=<number>` partition directory and defaults to 0.
    Spark processes each path once, so every delivery needs a new file name and must be written atomically.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files = reader.load(
        landing,
        recursiveFileLookup=True,
        pathGlobFilter="*.zip",
        maxFilesPerTrigger=files_per_batch,
    )
    since_epoch = F.make_dt_interval(secs=F.unix_millis("modificationTime") / 1000)
    return _select_archive_metadata(
        files.withColumn(
            "landed_at", F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
        )
    )


def find_empty_archives(spark: SparkSession, landing: str) -> DataFrame:
    """List zero-byte ZIP files under `landing`. These trigger a `stream_archives` micro-batch but produce no rows."""
    return _select_archive_metadata(
        list_files(spark, [landing]).filter("size_bytes = 0 AND endswith(path, '.zip')")
    )


def inspect_archives(
    archives: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Validate each archive in a file table and list its members. Return one row per archive, without `content`.

    Adds `readable`, `snapshot_folder` (the latest top-level folder with a date-like name) and `members`.
    A member's `role` is "selected" if it is a ZIP named for an allowed chain directly in that folder, or in
    the root if there is no such folder. Other ZIPs there are "skipped", and all other members are "ignored".
    """
    listing_df = (
        _list_archives_in_shards(archives)
        if "path" in archives.columns
        else read_files(archives, _list_archive, _LISTING)
    )
    listing_df = listing_df.withColumn(
        "snapshot_folder", F.array_max(F.transform("entries.member", dated_folder))
    )
    files = F.filter("entries", lambda entry: ~entry["member"].endswith("/"))
    members = F.transform(
        files,
        lambda entry: _classify_entry(entry, F.col("snapshot_folder"), allowed_chains),
    )
    return listing_df.withColumn("members", members).drop("entries")


def build_manifest(opened: DataFrame) -> DataFrame:
    """List each file in the inspected archives with its role. An unreadable archive produces one "unreadable" row."""
    members_df = opened.select(
        "archive_id", "readable", "snapshot_folder", F.inline_outer("members")
    )
    return members_df.filter(F.col("member").isNotNull() | ~F.col("readable")).select(
        "archive_id",
        F.coalesce("member", F.lit("")).alias("member"),
        "size_bytes",
        "snapshot_folder",
        CHAIN,
        F.coalesce("role", F.lit("unreadable")).alias("role"),
    )


def unpack(
    archives: DataFrame,
    opened: DataFrame,
    names: Sequence[str] = (PRODUCTS_FILE, STORES_FILE),
    records: bool = True,
) -> DataFrame:
    """Read the CSV files in `names` as blocks from the selected inner ZIPs of `archives`.

    `opened` is the output of `inspect_archives`; only the archives it contains are read. Each inner ZIP
    produces at least one block per name, with status "ok", "bad_encoding", "missing" or "corrupt".
    If `records` is false, only the first block of each file is returned.
    """
    folder = qualify_path(
        archives.sparkSession, new_scratch_path(archives.sparkSession)
    )
    selected_members = F.filter("members", lambda member: member["role"] == "selected")[
        "member"
    ]
    is_nested = "path" in archives.columns
    if is_nested:
        inner_zips_df = opened.select(
            "archive_id", "path", F.explode(selected_members).alias("member")
        )
    else:
        selected_df = opened.select(
            "archive_id", selected_members.alias("selected")
        ).filter(F.size("selected") > 0)
        outer_zips_df = archives.select("archive_id", "content").join(
            selected_df, "archive_id"
        )
        extract = partial(_extract_selected, folder=folder)
        inner_zips_df = read_files(
            outer_zips_df, extract, "member string, content binary, path string"
        ).drop("selected")

    def read_inner_zip(stream: BinaryIO, row: dict) -> Iterator[SizedRow]:
        with (
            _open_member(ZipFile(stream), row["member"], folder)
            if is_nested
            else nullcontext(stream)
        ) as inner_stream:
            for name, csv_blocks in _read_csv_files(inner_stream, names).items():
                for block, size in islice(csv_blocks, None if records else 1):
                    yield block | {"csv_name": name}, size

    blocks_df = read_files(
        repartition_by_keys(inner_zips_df, *INNER_ZIP),
        read_inner_zip,
        f"csv_name string, csv_path string, {BLOCK_COLUMNS}",
    )
    return with_header_names(blocks_df.drop("path"))


def filter_blocks_by_name(blocks_df: DataFrame, name: str) -> DataFrame:
    """Filter extracted blocks to those from CSV files named `name`."""
    return blocks_df.filter(F.col("csv_name") == name)


def summarize_zip_status(blocks_df: DataFrame) -> DataFrame:
    """Return the path and read status of the product and store files in each extracted inner ZIP."""
    agg_exprs = [
        F.max(F.when(F.col("csv_name") == name, F.col(source_col))).alias(
            f"{prefix}_{suffix}"
        )
        for prefix, name in (("products", PRODUCTS_FILE), ("stores", STORES_FILE))
        for suffix, source_col in (("status", "status"), ("path", "csv_path"))
    ]
    return get_file_headers(blocks_df).groupBy(*INNER_ZIP).agg(*agg_exprs)


def _select_archive_metadata(files: DataFrame) -> DataFrame:
    market_id = F.regexp_extract("path", "/market_id=(-?[0-9]+)/", 1).try_cast("bigint")
    archive_id = derive_path_id(F.col("path"), "archive_id").alias("archive_id")
    return files.select(
        archive_id,
        F.coalesce(market_id, F.lit(0)).alias("market_id"),
        "landed_at",
        "path",
    )


def _classify_entry(
    entry: Column, folder: Column, allowed_chains: Sequence[int]
) -> Column:
    path = entry["member"]
    is_candidate = path.endswith(".zip") & (
        path == F.concat_ws("/", folder, extract_file_name(path))
    )
    chain = F.when(is_candidate, zip_chain(path))
    is_selected = chain.isin(*allowed_chains)
    return F.struct(
        path.alias("member"),
        entry["size_bytes"].alias("size_bytes"),
        chain.alias(CHAIN),
        F.when(is_selected, "selected")
        .when(is_candidate, "skipped")
        .otherwise("ignored")
        .alias("role"),
    )


def _list_archives_in_shards(archives: DataFrame) -> DataFrame:
    """List the members of archives referenced by path, sharding the validation of large archives across tasks."""
    shard_index = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    shards_df = read_files(archives, _count_shards, "shares int").withColumn(
        "share", shard_index
    )
    validated_df = read_files(
        repartition_by_keys(shards_df, "archive_id", "share"), _list_archive, _LISTING
    )
    is_readable = F.bool_and("readable")
    entries = F.when(is_readable, F.first("entries")).alias("entries")
    return validated_df.groupBy(*archives.columns).agg(
        is_readable.alias("readable"), entries
    )


def _count_shards(stream: BinaryIO, _: dict) -> Iterator[SizedRow]:
    try:
        sizes = [info.file_size for info in ZipFile(stream).infolist()]
    except _DAMAGE:
        sizes = []
    yield {
        "shares": max(1, min(len(sizes), math.ceil(sum(sizes) / _CHECKED_PER_TASK)))
    }, 0


def _list_archive(stream: BinaryIO, row: dict) -> Iterator[SizedRow]:
    """Yield an archive's entries, or mark it unreadable if a member in this row's shard fails validation."""
    try:
        archive = ZipFile(stream)
        _verify_members(
            archive, archive.infolist()[row.get("share", 0) :: row.get("shares", 1)]
        )
    except _DAMAGE:
        yield {"readable": False}, 0
        return
    sizes = {info.filename: info.file_size for info in archive.infolist()}
    entries = [{"member": name, "size_bytes": size} for name, size in sizes.items()]
    yield {"readable": True, "entries": entries}, sum(map(len, sizes))


def _verify_members(
    archive: ZipFile, members: Sequence[ZipInfo], texts: Sequence[str] = ()
) -> dict[str, bool]:
    """Decompress and discard `members`, raising on corruption. Return whether each path in `texts` is valid UTF-8."""
    is_utf8_by_path = {}
    for info in members:
        if not info.is_dir():
            with archive.open(info) as member:
                if info.filename in texts:
                    is_utf8_by_path[info.filename] = is_utf8(member)
                while member.read(READ_BUFFER_BYTES):
                    pass
    return is_utf8_by_path


def _extract_selected(stream: BinaryIO, row: dict, folder: str) -> Iterator[SizedRow]:
    """Yield a file table row per selected inner ZIP, with inline content or, if large, the path of a scratch copy."""
    archive = ZipFile(stream)
    for member in row["selected"]:
        if (size := archive.getinfo(member).file_size) <= _IN_MEMORY_BYTES:
            yield {"member": member, "content": archive.read(member)}, size
        else:
            yield {
                "member": member,
                "path": store_copy(archive.open(member), folder),
            }, 0


def _open_member(
    archive: ZipFile, member: str, folder: str
) -> AbstractContextManager[BinaryIO]:
    """Extract a member once, to memory or a scratch file, so that seeking is cheap."""
    if archive.getinfo(member).file_size <= _IN_MEMORY_BYTES:
        return io.BytesIO(archive.read(member))
    return seekable_copy(archive.open(member), folder)


def _read_csv_files(
    stream: BinaryIO, names: Sequence[str]
) -> dict[str, Iterator[SizedRow]]:
    """Validate an inner ZIP's checksums and encodings in one pass, then return the blocks of each file in `names`."""
    try:
        inner_zip = ZipFile(stream)
        paths = [_find_shallowest_path(inner_zip, name) for name in names]
        is_utf8_by_path = _verify_members(inner_zip, inner_zip.infolist(), paths)
    except _DAMAGE:
        return {name: iter([(make_status_block("corrupt"), 0)]) for name in names}
    return {
        name: _read_member_blocks(inner_zip, path, is_utf8_by_path.get(path))
        for name, path in zip(names, paths)
    }


def _find_shallowest_path(inner_zip: ZipFile, name: str) -> str | None:
    """Return the least nested path with file name `name`, breaking ties lexicographically."""
    paths = (path for path in inner_zip.namelist() if path.rpartition("/")[2] == name)
    return min(paths, key=lambda path: (path.count("/"), path), default=None)


def _read_member_blocks(
    inner_zip: ZipFile, path: str | None, is_decodable: bool | None
) -> Iterator[SizedRow]:
    error_block = make_status_block("missing" if path is None else "bad_encoding")
    for block, size in (
        split_into_blocks(inner_zip.open(path)) if is_decodable else [(error_block, 0)]
    ):
        yield block | {"csv_path": path}, size
