"""Streaming queries that process all available data in a table and return the result.

Rerunning a query with the same `target` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.scaling.workspace import new_shared_path
from shelfprice.sources.tables import read_serving_tables, stream_table
from shelfprice.streaming.deliveries import SnapshotRefresh, StoreUploads, UploadStaging
from shelfprice.streaming.records import CurrentPrices, PriceAlerts, RejectMonitor
from shelfprice.streaming.requests import (
    BarcodeLookup,
    ShoppingVisits,
    TrendingBarcodes,
)


def snapshot_refresh_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh each market's served prices as archives arrive. Late or invalid archives never overwrite a snapshot."""
    job = SnapshotRefresh(spark, target or new_shared_path(spark, "served"))
    return job.catch_up(stream_table(spark, data_dir, "feed_archives"))


def stream_stage_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and stage each uploaded product file exactly once."""
    job = UploadStaging(spark, target or new_shared_path(spark, "uploads"))
    return job.catch_up(stream_table(spark, data_dir, "feed_files"))


def stream_store_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the store table as store files are uploaded."""
    job = StoreUploads(spark, target or new_shared_path(spark, "stores"))
    return job.catch_up(stream_table(spark, data_dir, "feed_files"))


def stream_current_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the current price per store and barcode as raw records arrive."""
    job = CurrentPrices(spark, target or new_shared_path(spark, "current-prices"))
    return job.catch_up(stream_table(spark, data_dir, "raw_productos"))


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count valid and rejected records by hour and reject reason, deduplicating redelivered records."""
    job = RejectMonitor(spark, target or new_shared_path(spark, "reject-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "raw_productos"))


def stream_price_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit alerts for daily price changes of 10% or more, and update them when late records arrive."""
    job = PriceAlerts(spark, target or new_shared_path(spark, "price-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "raw_productos"))


def stream_barcode_answers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming barcode requests and look up the cheapest offer for each in the serving tables."""
    job = BarcodeLookup(
        spark,
        target or new_shared_path(spark, "answers"),
        *read_serving_tables(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "barcode_requests"))


def stream_trending_barcodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the ten most requested barcodes over a sliding six-hour window."""
    job = TrendingBarcodes(spark, target or new_shared_path(spark, "trending"))
    return job.catch_up(stream_table(spark, data_dir, "barcode_requests"))


def stream_session_baskets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each client's barcode scans and price each session's basket at the lowest available prices."""
    job = ShoppingVisits(
        spark,
        target or new_shared_path(spark, "visits"),
        *read_serving_tables(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "barcode_requests"))
