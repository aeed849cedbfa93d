"""Queries that monitor raw feed data quality and lookup traffic."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import quality, recovery, sketches
from shelfprice.operators.catalog import get_daily_prices
from shelfprice.operators.comparison import get_store_prices
from shelfprice.operators.stores import daily_stores
from shelfprice.operators.validation import staged_records
from shelfprice.scaling.workspace import new_shared_path
from shelfprice.sinks.exports import export_parquet
from shelfprice.sources.tables import read_raw_products, read_serving_tables, read_table


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog rows restored or repriced by dropping unstorable records instead of quarantining whole files."""
    return recovery.find_salvageable_rows(read_raw_products(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each allowlisted chain's daily delivery for missing days, late files and dropped rows."""
    return quality.delivery_completeness(read_raw_products(spark, data_dir))


def allowlist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each chain outside the allowlist would add to the catalog."""
    return recovery.measure_allowlist_impact(read_raw_products(spark, data_dir))


def barcode_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing barcodes from other records with the same chain and description."""
    return recovery.recover_barcodes(read_raw_products(spark, data_dir))


def rejected_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse prices rejected for a peso sign or decimal comma, and validate them against that day's catalog."""
    return recovery.repair_prices(read_raw_products(spark, data_dir))


def store_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show for each day which stores sent prices without a store record, or a store record without prices."""
    stores = daily_stores(read_table(spark, data_dir, "raw_comercios"))
    return quality.check_store_coverage(
        get_daily_prices(read_raw_products(spark, data_dir)), stores
    )


def served_price_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per store, the served prices that differ from the latest feed price and the lookups they affect."""
    return quality.measure_staleness(
        get_store_prices(*read_serving_tables(spark, data_dir)),
        get_daily_prices(read_raw_products(spark, data_dir)),
        read_table(spark, data_dir, "barcode_requests"),
    )


def branch_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across each store's branches, before deduplication keeps only the lowest price."""
    return quality.compute_branch_spread(
        staged_records(read_raw_products(spark, data_dir))
    )


def reject_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small, reproducible random sample of rejected records, stratified by day and reject reason."""
    return quality.sample_rejects(read_raw_products(spark, data_dir))


def approx_distinct_barcodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one barcode sketch per day and chain, and merge them to estimate distinct counts at every grain."""
    daily_sketches = sketches.barcode_sketches(
        staged_records(read_raw_products(spark, data_dir))
    )
    return sketches.estimate_distinct_barcodes(
        export_parquet(
            daily_sketches, target or new_shared_path(spark, "barcode-sketches")
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's daily price quantiles to detect distribution shifts or scaling errors in deliveries."""
    return sketches.estimate_price_quantiles(
        staged_records(read_raw_products(spark, data_dir))
    )


def approx_frequent_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently requested barcodes (heavy hitters) without counting every barcode."""
    return sketches.find_frequent_barcodes(
        read_table(spark, data_dir, "barcode_requests")
    )
