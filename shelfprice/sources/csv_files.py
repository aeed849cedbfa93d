"""Read feed CSV files into DataFrames of raw records.

The reading task only decodes a file and splits it into *blocks* of complete records, each with the file's
header. Blocks are ordinary rows, so Spark distributes them across the cluster, splits the fields and maps
them by column name. No task holds a whole file in memory, and a large file is parsed by many tasks.
"""

import codecs
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import BinaryIO, TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.delimited import chain_column, column_index, split_fields
from shelfprice.functions.parsing import empty_to_null
from shelfprice.functions.paths import extract_file_name, derive_path_id
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.schemas import BRAND, CHAIN, PRODUCT_FIELDS, STORE_FIELDS
from shelfprice.sources.files import READ_BUFFER_BYTES, SizedRow, list_files, read_files

BLOCK_CHARS = 128 << 10
BLOCK_COLUMNS = (
    "status string, header string, first_row_no bigint, records array<string>"
)

# Block size for header-only reads. A longer header is still read in full.
_HEADER_CHARS = 256
# A record ends at a newline, unless it is inside a quoted field. Only a quote at the start of a field opens one.
_RECORD_PATTERN = re.compile(r'(?:[^"\n]+|(?<![^|\n])"[^"]*(?:""[^"]*)*"?|")+')


def find_uploads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the files at or under `paths` as uploads, with columns `file_id`, `file_path`, `landed_at` and `path`."""
    path = F.col("path")
    file_id = derive_path_id(path, "file_id").alias("file_id")
    return list_files(spark, paths).select(
        file_id, path.alias("file_path"), "landed_at", path
    )


def filter_uploads_by_name(uploads_df: DataFrame, name: str) -> DataFrame:
    """Return the uploads whose file name is exactly `name`."""
    return uploads_df.filter(extract_file_name(F.col("file_path")) == name)


def read_csv_blocks(files_df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Split each file in a file table into blocks. See `read_blocks` and `with_header_names`."""
    return with_header_names(
        read_files(
            files_df, lambda stream, _: read_blocks(stream, block_chars), BLOCK_COLUMNS
        )
    )


def with_header_names(blocks_df: DataFrame) -> DataFrame:
    """Add `names`, the column names parsed from each block's header, and the nullable `chain_column` among them."""
    parsed_df = with_columns_no_pushdown(
        blocks_df, {"names": split_fields(F.col("header"))}
    )
    return parsed_df.withColumn("chain_column", chain_column(F.col("names")))


def get_file_headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file, with its `status` and header but no records."""
    return blocks_df.filter("first_row_no = 1").drop("first_row_no", "records")


def parse_product_records(blocks_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the six raw product fields of each record, with empty and missing values as null.

    Files without a chain column produce no records.
    """
    column_mapping = {field: F.lit(field) for field in PRODUCT_FIELDS} | {
        CHAIN: F.col("chain_column")
    }
    records_df = _explode_records(
        blocks_df.filter(F.col("chain_column").isNotNull()), file_key, column_mapping
    )
    return records_df.select(
        *file_key,
        "row_no",
        *(empty_to_null(F.col(field)).alias(field) for field in PRODUCT_FIELDS),
    )


def store_records(blocks_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the five raw store fields of each record.

    A column missing from the header is read as an empty string. A field missing from a short record is null.
    """
    records_df = _explode_records(
        blocks_df, file_key, {field: F.lit(field) for field in STORE_FIELDS}
    )
    field_cols = (
        F.nvl2(F.col("indexes")[field], F.col(field), F.lit("")).alias(field)
        for field in STORE_FIELDS
    )
    return records_df.select(*file_key, "row_no", *field_cols)


def summarize_header_layouts(uploads_df: DataFrame) -> DataFrame:
    """Return the file count, chain column and missing columns for each distinct product upload header."""
    first_blocks_df = read_files(
        uploads_df,
        lambda stream, _: islice(read_blocks(stream, _HEADER_CHARS), 1),
        BLOCK_COLUMNS,
    )
    headers_df = with_header_names(first_blocks_df.filter(F.col("header") != ""))
    layouts_df = headers_df.groupBy(F.array_join("names", "|").alias("header")).agg(
        F.count("*").alias("files"),
        F.min("file_id").alias("first_file_id"),
        F.min_by("names", "file_id").alias("names"),
        F.min_by("chain_column", "file_id").alias("chain_column"),
    )
    missing_columns = F.array_except(
        F.lit([field for field in PRODUCT_FIELDS if field != CHAIN]), "names"
    )
    is_complete = F.col("chain_column").isNotNull() & (
        F.size(F.array_remove(missing_columns, BRAND)) == 0
    )
    return layouts_df.withColumns(
        {"missing_columns": missing_columns, "complete": is_complete}
    ).drop("names")


def make_status_block(status: str) -> dict:
    """Return a status-only block for a file that produces no records."""
    return {"status": status, "first_row_no": 1}


def read_blocks(stream: BinaryIO, block_chars: int = BLOCK_CHARS) -> Iterator[SizedRow]:
    """Yield `(block, size)` pairs from a seekable CSV file.

    Every file produces exactly one block with `first_row_no` 1. Its `status` is "ok", or "bad_encoding"
    if any part of the file is invalid UTF-8, in which case the file produces no records.
    """
    if not is_utf8(stream):
        yield make_status_block("bad_encoding"), 0
        return
    stream.seek(0)
    yield from split_into_blocks(stream, block_chars)


def split_into_blocks(
    stream: BinaryIO, block_chars: int = BLOCK_CHARS
) -> Iterator[SizedRow]:
    """Yield the blocks of a CSV file in a single sequential pass. The file must be valid UTF-8."""
    header, row_no = None, 1
    for records in _iter_record_batches(
        io.TextIOWrapper(stream, encoding="utf-8-sig"), block_chars
    ):
        if header is None:
            header = records.pop(0)
        if records:
            yield {
                "status": "ok",
                "header": header,
                "first_row_no": row_no,
                "records": records,
            }, sum(map(len, records))
            row_no += len(records)
    if row_no == 1:
        yield make_status_block("ok") | {"header": header}, 0


def is_utf8(stream: BinaryIO) -> bool:
    """Return whether a stream is valid UTF-8, consuming it until EOF or the first decoding error."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        while chunk := stream.read(READ_BUFFER_BYTES):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def _explode_records(
    blocks_df: DataFrame, file_key: Sequence[str], column_mapping: Mapping[str, Column]
) -> DataFrame:
    """Explode blocks into records, reading each field from its source column in `column_mapping`."""
    indexes = F.struct(
        *(
            column_index(F.col("names"), header).alias(field)
            for field, header in column_mapping.items()
        )
    )
    records_df = blocks_df.withColumn("indexes", indexes).select(
        *file_key,
        "indexes",
        "first_row_no",
        F.posexplode("records").alias("offset", "record"),
    )
    fields_df = records_df.withColumns(
        {
            "row_no": F.col("first_row_no") + F.col("offset"),
            "fields": split_fields(F.col("record")),
        }
    )
    return fields_df.withColumns(
        {field: F.get("fields", F.col("indexes")[field]) for field in column_mapping}
    )


def _iter_record_batches(text_stream: TextIO, chunk_size: int) -> Iterator[list[str]]:
    """Yield non-empty batches of complete records. Empty lines are skipped, except line 1, which is the header."""
    remainder = text_stream.read(1)
    if remainder == "\n":
        remainder = ""
        yield [""]
    while chunk := text_stream.read(max(chunk_size, len(remainder))):
        buffer = remainder + chunk
        records = _RECORD_PATTERN.findall(buffer)
        remainder = records.pop() if records and buffer.endswith(records[-1]) else ""
        if records:
            yield records
    if remainder:
        yield [remainder]
