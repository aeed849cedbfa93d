"""Daily archive ingestion. Each archive produces its own store table and lowest-price table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.jobs.archive_load import SUMMARY_COUNTS, ArchiveLoad
from shelfprice.operators.catalog import build_sorted_catalog
from shelfprice.operators.validation import RECORD_COUNT_COLUMNS
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.workspace import scratch
from shelfprice.schemas import PRODUCT_SCHEMA, STORE_SCHEMA, build_count_schema
from shelfprice.sinks.versioned import KeyedTables, NotPublishedError
from shelfprice.sources.archives import find_archives

log = logging.getLogger(__name__)

_FILE_STATUS_SCHEMA = "products_status string, products_path string, stores_status string, stores_path string"
_SCHEMAS = {
    "archives": (
        f"archive_id bigint, path string, snapshot_folder string, readable boolean, {build_count_schema(SUMMARY_COUNTS)}"
    ),
    "inner_zips": (
        f"archive_id bigint, member string, {_FILE_STATUS_SCHEMA}, quarantined boolean, {build_count_schema(RECORD_COUNT_COLUMNS)}"
    ),
    "stores": f"archive_id bigint, {STORE_SCHEMA}",
    "products": f"archive_id bigint, {PRODUCT_SCHEMA}",
}


def open_ingested_tables(spark: SparkSession, target: str) -> KeyedTables:
    """Open the `ingest` output at `target`: `stores`, `products`, and the `archives` and `inner_zips` reports."""
    return KeyedTables(spark, target, _SCHEMAS, ["archive_id"], precedence=["readable"])


def ingest(
    spark: SparkSession,
    paths: Sequence[str],
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    quarantine: bool = True,
) -> DataFrame:
    """Load the archives at or under `paths` into the tables at `target` and return one summary row per archive.

    Unreadable archives, corrupt inner ZIPs and quarantined files are reported without failing the job.
    All tables are published atomically. Re-ingesting an archive overwrites its existing rows, unless it
    has become unreadable.
    """
    tables = open_ingested_tables(spark, target)
    with scratch(spark):
        load = ArchiveLoad.of(find_archives(spark, paths), allowed_chains, quarantine)
        version = tables.publish(
            {
                "archives": load.summary,
                "inner_zips": load.inner_zips(),
                "stores": load.stores,
                "products": build_sorted_catalog(
                    load.candidates, within=["archive_id"]
                ),
            }
        )
    summary = tables.read_version("archives", version)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Ingest finished: %s",
            _compute_run_totals(summary, tables.read_version("inner_zips", version)),
        )
    return summary


def read_ingested(
    spark: SparkSession, target: str, archive_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the price and store tables of one ingested archive, defaulting to the latest snapshot date."""
    tables = open_ingested_tables(spark, target).snapshot()
    readable_archives = tables["archives"].filter("readable")
    if archive_id is not None:
        readable_archives = readable_archives.filter(F.col("archive_id") == archive_id)
    selected_archive = readable_archives.orderBy(
        F.desc("snapshot_folder"), F.desc("path")
    ).first()
    if selected_archive is None:
        raise NotPublishedError(f"No such archive has been ingested into {target}.")
    archive_filter = F.col("archive_id") == selected_archive.archive_id
    return tables["products"].filter(archive_filter), tables["stores"].filter(
        archive_filter
    )


def _compute_run_totals(summary: DataFrame, inner_zips: DataFrame) -> dict[str, int]:
    totals = summary.agg(
        F.count("*").alias("archives"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        *(F.sum(name).alias(name) for name in SUMMARY_COUNTS),
    )
    error_counts = inner_zips.agg(
        F.count_if(F.col("products_status") == "corrupt").alias("corrupt_zips"),
        F.count_if("quarantined").alias("quarantined_files"),
    )
    return totals.first().asDict() | error_counts.first().asDict()
