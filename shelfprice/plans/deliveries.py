"""Queries on raw deliveries: nested ZIP archives and standalone CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.jobs import ingest, refresh, staging, uploads
from shelfprice.jobs.archive_load import SUMMARY_COUNTS, ArchiveLoad, archive_stores
from shelfprice.operators import offers, republication
from shelfprice.rules import PRODUCTS_FILE, STORES_FILE
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import materialize, new_shared_path, new_scratch_path
from shelfprice.sinks.exports import export_parquet
from shelfprice.sinks.landing import land_files
from shelfprice.sources import archives, csv_files
from shelfprice.sources.archives import INNER_ZIP
from shelfprice.sources.schedule import select_feeds
from shelfprice.sources.tables import read_table


def ingest_archives(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest every archive from its ZIP file, and return the published lowest price per store and barcode."""
    target = target or new_shared_path(spark, "ingested")
    ingest.ingest(spark, [_land_archives(spark, data_dir)], target)
    return ingest.open_ingested_tables(spark, target).read("products")


def ingest_archive_stores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return each archive's store table. Also write a list of inner ZIPs with no readable store file."""
    target = target or new_shared_path(spark, "archive-stores")
    blocks = materialize(
        _unpack_archives(_read_archive_bytes(spark, data_dir), [STORES_FILE]),
        large_rows=True,
    )
    export_parquet(
        blocks.filter("status <> 'ok'").select(*INNER_ZIP, "status"),
        f"{target}/problems",
    )
    return export_parquet(archive_stores(blocks), f"{target}/stores")


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-archive counts of ZIPs selected and processed, and of rows staged, rejected and retained."""
    archive_load = ArchiveLoad.of(read_table(spark, data_dir, "feed_archives"))
    return archive_load.summary().select("archive_id", "readable", *SUMMARY_COUNTS)


def archive_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, quarantined and rejected product records, with reject reasons, per selected inner ZIP."""
    return ArchiveLoad.of(read_table(spark, data_dir, "feed_archives")).inner_zips()


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members, its snapshot directory, and the inner ZIPs selected for loading."""
    return archives.build_manifest(
        archives.inspect_archives(_read_archive_bytes(spark, data_dir))
    )


def inner_zip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the store and product files of each selected inner ZIP exist and are readable."""
    return archives.summarize_zip_status(
        _unpack_archives(
            _read_archive_bytes(spark, data_dir),
            [PRODUCTS_FILE, STORES_FILE],
            records=False,
        )
    )


def archive_product_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product records of all chains from the archives' ZIP files."""
    blocks = _unpack_archives(
        archives.find_archives(spark, [_land_archives(spark, data_dir)]),
        [PRODUCTS_FILE],
    )
    return csv_files.parse_product_records(
        repartition_by_keys(blocks, *INNER_ZIP, "first_row_no"), INNER_ZIP
    )


def archive_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw store records of all chains from the archives."""
    blocks = _unpack_archives(_read_archive_bytes(spark, data_dir), [STORES_FILE])
    return csv_files.store_records(
        repartition_by_keys(blocks, *INNER_ZIP, "first_row_no"), INNER_ZIP
    )


def archive_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archive with its market's previous one to detect stale republications and sudden data loss."""
    archive_load = ArchiveLoad.of(read_table(spark, data_dir, "feed_archives"))
    return republication.count_archive_changes(
        archive_load.opened.filter("readable"), archive_load.candidates
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archives and uploads that are byte-for-byte duplicates of an earlier one, each with its original."""

    def find_duplicates(kind: str, table: str, id_column: str) -> DataFrame:
        duplicates_df = republication.repeated_deliveries(
            read_table(spark, data_dir, table), id_column
        )
        return duplicates_df.select(F.lit(kind).alias("kind"), "*")

    return find_duplicates("archive", "feed_archives", "archive_id").union(
        find_duplicates("file", "feed_files", "file_id")
    )


def weekday_feed_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each refresh run's feed by local weekday, and find the landed archive that it would fetch."""
    selected_feeds = select_feeds(
        read_table(spark, data_dir, "refresh_runs"),
        read_table(spark, data_dir, "feed_archives"),
    )
    return selected_feeds.select("run_id", "weekday", "feed", "archive_id", "landed_at")


def scheduled_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Execute all refresh runs, and report each run's outcome, exit code and resulting serving state."""
    runs = read_table(spark, data_dir, "refresh_runs")
    feed_archives = read_table(spark, data_dir, "feed_archives")
    return refresh.run_refreshes(
        runs, feed_archives, target or new_shared_path(spark, "served")
    )


def downloaded_zip_to_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh each market from its downloaded ZIP files, and build price comparison documents from its serving tables."""
    target = target or new_shared_path(spark, "served")
    files = archives.find_archives(spark, [_land_archives(spark, data_dir)]).drop(
        "landed_at"
    )
    archive_metadata = read_table(spark, data_dir, "feed_archives").select(
        "archive_id", "market_id", "landed_at"
    )
    downloads = refresh.refresh_downloads(
        files.join(archive_metadata, "archive_id"), target
    )
    failure_counts = downloads.groupBy("market_id").agg(
        F.count_if(~F.col("readable")).alias("failed_refreshes")
    )

    serving_tables = refresh.open_served_tables(spark, target).snapshot()
    market_key = ["market_id", "archive_id"]
    documents = offers.documents(
        offers.get_catalog_offers(
            serving_tables["products"], serving_tables["stores"], market_key
        ),
        market_key,
    )
    columns = [*market_key, "failed_refreshes", *documents.drop(*market_key).columns]
    return lookup_join(documents, failure_counts, ["market_id"]).select(*columns)


def product_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded product files with differing headers into one raw table."""
    return csv_files.parse_product_records(
        _read_upload_blocks(spark, data_dir, PRODUCTS_FILE), ["file_id"]
    )


def store_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded store files into one raw table, distinguishing empty strings from missing fields."""
    return csv_files.store_records(
        _read_upload_blocks(spark, data_dir, STORES_FILE), ["file_id"]
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts that chains send, the column used as the chain ID, and any missing columns."""
    return csv_files.summarize_header_layouts(
        csv_files.filter_uploads_by_name(
            read_table(spark, data_dir, "feed_files"), PRODUCTS_FILE
        )
    )


def load_product_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate uploaded product files, write and stage a cleaned copy of each, and return a per-file report."""
    return staging.load_uploads(
        _land_uploads(spark, data_dir, PRODUCTS_FILE),
        target or new_shared_path(spark, "uploads"),
    )


def serve_uploaded_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage all uploaded store and product files, publish them to the serving tables, and return the served prices."""
    files = _land_uploads(spark, data_dir, PRODUCTS_FILE, STORES_FILE).drop("landed_at")
    file_metadata = read_table(spark, data_dir, "feed_files").select(
        "file_id", "landed_at"
    )
    landed_files = repartition_by_keys(
        materialize(files.join(file_metadata, "file_id")), "file_id"
    )
    return uploads.serve_uploads(
        landed_files, target or new_shared_path(spark, "served")
    )


def _read_archive_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_archives").select("archive_id", "content")


def _unpack_archives(
    files: DataFrame, names: list[str], records: bool = True
) -> DataFrame:
    return archives.unpack(
        files, materialize(archives.inspect_archives(files)), names, records
    )


def _land_archives(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark)
    land_files(
        read_table(spark, data_dir, "feed_archives"),
        "archive_id",
        "feed.zip",
        landing_dir,
    )
    return landing_dir


def _land_uploads(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    landing_dir = new_scratch_path(spark)
    for name in names:
        land_files(
            csv_files.filter_uploads_by_name(
                read_table(spark, data_dir, "feed_files"), name
            ),
            "file_id",
            name,
            landing_dir,
        )
    return csv_files.find_uploads(spark, [landing_dir])


def _read_upload_blocks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_by_keys(
        csv_files.read_csv_blocks(_land_uploads(spark, data_dir, name)),
        "file_id",
        "first_row_no",
    )
