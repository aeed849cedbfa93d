"""Append validated product records to typed staging tables, atomically per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import total
from shelfprice.operators.validation import (
    RECORD_COUNT_COLUMNS,
    validate_records,
    is_storable,
    staged_records,
    summarize_files,
)
from shelfprice.rules import ALLOWED_CHAINS, PRODUCTS_FILE
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize, scratch
from shelfprice.schemas import BARCODE, PRICE, PRODUCT_SCHEMA, build_count_schema
from shelfprice.sinks.exports import write_clean_csv
from shelfprice.sinks.versioned import AppendTables, Tables
from shelfprice.sources.csv_files import (
    read_csv_blocks,
    get_file_headers,
    parse_product_records,
    filter_uploads_by_name,
)


def open_record_staging(spark: SparkSession, target: str) -> AppendTables:
    """Open the `staging` table that `stage_records` appends to."""
    schemas = {
        "staging": f"source_file string, row_no bigint, feed_date date, {PRODUCT_SCHEMA}"
    }
    return AppendTables(spark, target, schemas)


def stage_records(
    raw: DataFrame, target: str, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> AppendTables:
    """Append the valid, typed records of every loadable file in `raw` in one commit, without deduplicating."""
    tables = open_record_staging(raw.sparkSession, target)
    with scratch(raw.sparkSession):
        tables.publish({"staging": staged_records(raw, allowed_chains)})
    return tables


def open_upload_staging(spark: SparkSession, target: str) -> AppendTables:
    """Open the upload staging tables: `staging` holds the records, and `files` holds one row per file."""
    schemas = {
        "files": f"file_id bigint, file_path string, status string, {build_count_schema(RECORD_COUNT_COLUMNS)}",
        "staging": f"file_id bigint, row_no bigint, {PRODUCT_SCHEMA}",
    }
    return AppendTables(spark, target, schemas)


def validate_uploads(
    uploads: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> Tables:
    """Validate the product files in `uploads`, and return the rows to append to the `open_upload_staging` tables.

    A file's `status` is bad_encoding, no_chain_column, quarantined, no_valid_rows or loaded.
    """
    blocks = materialize(
        read_csv_blocks(filter_uploads_by_name(uploads, PRODUCTS_FILE)), large_rows=True
    )
    validated = materialize(
        validate_records(parse_product_records(blocks, ["file_id"]), allowed_chains)
    )
    report = materialize(
        summarize_files(validated.withColumn("weight", F.lit(1)), ["file_id"])
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("chain_column").isNull(), "no_chain_column")
        .when(F.col("quarantined"), "quarantined")
        .when(F.col("loaded") == 0, "no_valid_rows")
        .otherwise("loaded")
    )
    files = (
        get_file_headers(blocks)
        .join(report, "file_id", "left")
        .fillna(0, RECORD_COUNT_COLUMNS)
        .withColumn("status", status)
    )
    quarantined = report.filter("quarantined").select("file_id")
    staged = lookup_join(
        validated.filter(is_storable()), quarantined, ["file_id"], "left_anti"
    )
    return {"files": files, "staging": staged}


def load_uploads(
    uploads: DataFrame, target: str, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Stage the product files in `uploads`, and return each file's status and the totals of its staged rows.

    Also writes a clean CSV copy of each loaded file to `<target>/clean/version=<version>/file_id=<id>`.
    """
    tables = open_upload_staging(uploads.sparkSession, target)
    with scratch(uploads.sparkSession):
        version = tables.write(validate_uploads(uploads, allowed_chains))
    staged = tables.read_version("staging", version)
    write_clean_csv(
        staged, f"{target}/clean/version={version}", partition_by=["file_id"]
    )
    tables.commit(version, "load")

    totals = staged.groupBy("file_id").agg(
        F.count_distinct(BARCODE).alias("barcodes"), total(PRICE).alias("price_total")
    )
    files = tables.read_version("files", version).select(
        "file_id", "status", "loaded", "rejected"
    )
    return files.join(totals, "file_id", "left").fillna(0)
