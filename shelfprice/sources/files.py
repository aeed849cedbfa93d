"""List files as DataFrames and read their content on executors.

A *file table* has one row per file, with either the bytes in `content` or a URI in `path`. Files
referenced by path are streamed by the task that reads them, so they can be of any size.
"""

import io
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.storage import resolve_filesystem, qualify_path

READ_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_ENTRY_SCHEMA = (
    "path string, is_file boolean, size_bytes bigint, landed_at timestamp_ntz"
)

# An output row of a file reader, with its approximate size in bytes.
SizedRow = tuple[dict, int]
# Called with an open file and its row from the file table.
FileReader = Callable[[BinaryIO, dict], Iterator[SizedRow]]


class StorageError(Exception):
    """Raised when a storage read fails. Unlike file corruption, this fails the task so that Spark retries it."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises `StorageError` on read failures so they are not mistaken for archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list `paths` as a file table, excluding hidden files.

    Each row includes `size_bytes` and `landed_at`, the file's modification time.

    Spark's binaryFile source skips empty files, but empty deliveries must be reported. Instead, the
    top level of each path is listed first, and its subdirectories are then listed in parallel.
    """
    uris = F.lit([qualify_path(spark, path) for path in paths]).cast("array<string>")
    roots_df = spark.range(1, numPartitions=1).select(
        F.explode(uris).alias("path"), F.lit(False).alias("is_file")
    )
    list_entries = partial(
        _list_entries, schema=to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    )
    top_level_df = roots_df.mapInArrow(
        partial(list_entries, recursive=False), _ENTRY_SCHEMA
    )
    entries_df = repartition_by_keys(top_level_df, "path").mapInArrow(
        partial(list_entries, recursive=True), _ENTRY_SCHEMA
    )
    return repartition_by_keys(
        entries_df.filter("is_file").drop("is_file"), "path"
    ).dropDuplicates(["path"])


def read_files(
    files_df: DataFrame, reader: FileReader, reader_schema: str
) -> DataFrame:
    """Apply `reader` to each file in a file table, replacing `content` with the columns in `reader_schema`.

    Rows are emitted in Arrow batches of bounded size, regardless of file size.
    """
    schema = StructType(
        [*files_df.drop("content").schema, *StructType.fromDDL(reader_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[SizedRow]:
        for batch in batches:
            for file in batch.to_pylist():
                with _open(file.pop("content", None), file.get("path")) as stream:
                    yield from (
                        (file | row, size) for row, size in reader(stream, file)
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row, size in iter_output_rows(batches):
            buffered_rows.append(row)
            buffered_bytes += size + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return files_df.mapInArrow(read_partition, schema)


def store_copy(stream: BinaryIO, folder: str) -> str:
    """Copy a stream to a new file in `folder` and return its URI. Runs on executors; see `qualify_path`."""
    name = uuid.uuid4().hex
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as file:
        shutil.copyfileobj(stream, file, READ_BUFFER_BYTES)
    return f"{folder}/{name}"


@contextmanager
def seekable_copy(stream: BinaryIO, folder: str) -> Iterator[BinaryIO]:
    """Open a temporary copy of a stream, written with `store_copy`, and delete it on exit."""
    uri = store_copy(stream, folder)
    try:
        with _open(None, uri) as temp_file:
            yield temp_file
    finally:
        file_system, path = resolve_filesystem(uri)
        file_system.delete_file(path)


@contextmanager
def _open(content: bytes | None, uri: str | None) -> Iterator[BinaryIO]:
    if content is not None:
        yield io.BytesIO(content)
        return
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        is_small = file.size() <= READ_BUFFER_BYTES
        yield (
            io.BytesIO(file.read())
            if is_small
            else io.BufferedReader(_StoredFile(file), READ_BUFFER_BYTES)
        )


def _list_entries(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through unchanged and expand every other entry into its listing."""
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            entries += (
                [entry]
                if entry["is_file"]
                else _list_uri_entries(entry["path"], recursive)
            )
        yield pa.RecordBatch.from_pylist(entries, schema)


def _list_uri_entries(uri: str, recursive: bool) -> list[dict]:
    file_system, path = resolve_filesystem(uri)
    root_info = file_system.get_file_info(path)
    file_infos = (
        [root_info]
        if root_info.is_file
        else file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
    )
    return [
        {
            "path": uri + relative_path,
            "is_file": info.is_file,
            "size_bytes": info.size,
            "landed_at": info.mtime,
        }
        for info in file_infos
        if not _is_hidden(relative_path := info.path.removeprefix(path))
    ]


def _is_hidden(relative_path: str) -> bool:
    return any(name.startswith((".", "_")) for name in relative_path.split("/"))
