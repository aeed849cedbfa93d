"""Load standalone store and product files through staging into the served tables used by lookups and searches."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.jobs.refresh import read_market, open_served_tables
from shelfprice.jobs.staging import open_upload_staging, validate_uploads
from shelfprice.operators.catalog import cheapest, build_sorted_catalog
from shelfprice.operators.offers import get_store_display_fields
from shelfprice.operators.stores import filter_valid_stores, deduplicate_stores
from shelfprice.rules import ALLOWED_CHAINS, STORES_FILE
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import scratch
from shelfprice.schemas import PRODUCT_FIELDS, PRODUCT_KEY, STORE_KEY
from shelfprice.sinks.versioned import Tables
from shelfprice.sources.csv_files import (
    read_csv_blocks,
    find_uploads,
    store_records,
    filter_uploads_by_name,
)

log = logging.getLogger(__name__)


def serve_files(
    spark: SparkSession,
    paths: Sequence[str],
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    market_id: int = 0,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run `serve_uploads` on the files at or under `paths`, using their modification time as `landed_at`."""
    return serve_uploads(
        find_uploads(spark, paths), target, allowed_chains, market_id, staging_dir
    )


def serve_uploads(
    uploads: DataFrame,
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    market_id: int = 0,
    staging_dir: str | None = None,
) -> DataFrame:
    """Replace a market's served tables with a single load of `uploads` plus any rows pending in staging.

    `staging_dir` may be the target of earlier `load_uploads` calls, and defaults to `<target>/uploads`.
    Keeps the latest valid record per store, and the cheapest staged row per store and barcode. Staging is
    truncated only after both tables are published, so an interrupted load is safe to retry. Its `files` table
    retains a row for every product file. Returns the served prices, each with its `staged` row count,
    whether its store is `listed`, and the store's name and URL.
    """
    spark = uploads.sparkSession
    staging = open_upload_staging(spark, staging_dir or f"{target}/uploads")
    with scratch(spark):
        version = staging.write(validate_uploads(uploads, allowed_chains))
    staged = staging.read("staging").unionByName(
        staging.read_version("staging", version)
    )
    files = staging.read_version("files", version)

    id_columns = {
        "market_id": F.lit(market_id).cast("bigint"),
        "archive_id": F.lit(None).cast("bigint"),
    }
    tables = {
        "markets": lambda written: _build_ledger_entry(written).withColumns(id_columns),
        "stores": _parse_uploaded_stores(uploads, allowed_chains).withColumns(
            id_columns
        ),
        "products": build_sorted_catalog(cheapest(staged)).withColumns(id_columns),
    }
    open_served_tables(spark, target).publish(tables, "uploads")
    staging.compact(
        0,
        lambda existing: {
            "files": existing["files"].unionByName(files),
            "staging": staged.limit(0),
        },
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Product files by status: %s",
            dict(files.groupBy("status").count().collect()),
        )

    products, stores = read_market(spark, target, market_id)
    with_counts = products.join(
        staged.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("staged")), PRODUCT_KEY
    )
    enriched = lookup_join(
        with_counts,
        get_store_display_fields(stores).withColumn("listed", F.lit(True)),
        STORE_KEY,
        "left",
    )
    is_listed = F.col("listed").isNotNull().alias("listed")
    return enriched.select(
        *PRODUCT_FIELDS, "staged", is_listed, "comercio_nombre", "comercio_url"
    )


def _parse_uploaded_stores(
    uploads: DataFrame, allowed_chains: Sequence[int]
) -> DataFrame:
    upload_order = ["landed_at", "file_id"]
    blocks = repartition_by_keys(
        read_csv_blocks(filter_uploads_by_name(uploads, STORES_FILE)),
        "file_id",
        "first_row_no",
    )
    return deduplicate_stores(
        filter_valid_stores(store_records(blocks, upload_order), allowed_chains),
        [*upload_order, "row_no"],
    )


def _build_ledger_entry(written: Tables) -> DataFrame:
    """Count the written stores and products. Uploads have no snapshot date, so any later archive takes precedence."""
    is_store = F.col("is_store")
    rows = (
        written["stores"]
        .select(F.lit(True).alias("is_store"))
        .union(written["products"].select(F.lit(False)))
    )
    return rows.agg(
        F.count_if(is_store).alias("stores"),
        F.count_if(~is_store).alias("products"),
        F.lit(None).cast("string").alias("snapshot_date"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )
