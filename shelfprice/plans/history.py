"""Queries for price changes across daily loads."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.jobs.daily import get_feed_dates
from shelfprice.operators import history, price_moves
from shelfprice.operators.catalog import build_daily_catalog, get_daily_prices
from shelfprice.operators.stores import daily_stores
from shelfprice.scaling.workspace import materialize, new_shared_path
from shelfprice.sinks.exports import export_parquet
from shelfprice.sources.tables import read_raw_products, read_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products added, removed or changed in each daily load compared with the previous load."""
    return history.diff_consecutive_loads(
        materialize(build_daily_catalog(read_raw_products(spark, data_dir)))
    )


def price_history_intervals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the price validity intervals (SCD Type 2) for each store and barcode."""
    intervals = history.build_price_intervals(
        materialize(_read_daily_prices(spark, data_dir))
    )
    return export_parquet(intervals, target or new_shared_path(spark, "price-history"))


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index for each retail chain."""
    return history.compute_chained_index(
        materialize(_read_daily_prices(spark, data_dir))
    )


def price_vs_recent_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices at least 10% below the same store's minimum for that barcode over the previous seven days."""
    return price_moves.find_bargains(_read_daily_prices(spark, data_dir))


def price_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price cuts of 10% or more by the next price change, to separate promotions from lasting reductions."""
    return price_moves.classify_price_cuts(_read_daily_prices(spark, data_dir))


def price_rise_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each chain raises a barcode's price first or follows a competitor within three days."""
    return price_moves.count_rises_by_role(_read_daily_prices(spark, data_dir))


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup for each logged barcode request against the snapshot current at request time."""
    raw_stores = read_table(spark, data_dir, "raw_comercios")
    return history.answer_as_of(
        read_table(spark, data_dir, "barcode_requests"),
        _read_daily_prices(spark, data_dir),
        daily_stores(raw_stores),
        get_feed_dates(read_table(spark, data_dir, "raw_productos"), raw_stores),
    )


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_prices(read_raw_products(spark, data_dir))
