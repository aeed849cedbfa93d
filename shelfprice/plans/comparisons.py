"""Queries that compare served prices across stores, chains, brands and shoppers' baskets."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.models.price_levels import estimate_price_levels
from shelfprice.operators import baskets, comparison, store_pairs
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.sources.tables import read_serving_tables, read_table


def best_offer_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest store for each barcode, and the saving relative to the highest price."""
    return comparison.find_best_offers(_read_store_prices(spark, data_dir))


def store_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by how often they are the cheapest, and measure their prices against the median."""
    return comparison.rank_stores(_read_store_prices(spark, data_dir))


def store_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of stores: assortment overlap, which is cheaper, and the price ratio."""
    return store_pairs.compare_store_pairs(_read_store_prices(spark, data_dir))


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's overall price level, adjusted for its product assortment."""
    return estimate_price_levels(_read_store_prices(spark, data_dir))


def chain_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each barcode's lowest price into one column per allowed chain."""
    return comparison.pivot_prices_by_chain(
        _read_store_prices(spark, data_dir), ALLOWED_CHAINS
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag store prices that differ from their barcode's median by a factor of five or more."""
    return comparison.find_price_outliers(_read_store_prices(spark, data_dir))


def brand_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts and prices by chain and brand, with subtotals."""
    return comparison.build_brand_rollup(read_table(spark, data_dir, "productos"))


def store_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, list the most requested barcodes that other stores carry and it does not."""
    return comparison.find_unmet_demand(
        *read_serving_tables(spark, data_dir),
        read_table(spark, data_dir, "barcode_requests")
    )


def basket_cheapest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the store that covers the most items in each shopper's daily basket, breaking ties by lowest total."""
    return baskets.find_cheapest_store(
        read_table(spark, data_dir, "barcode_requests"),
        _read_store_prices(spark, data_dir),
    )


def basket_store_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of stores that together cover each shopper's daily basket."""
    return baskets.plan_store_cover(
        read_table(spark, data_dir, "barcode_requests"),
        _read_store_prices(spark, data_dir),
    )


def _read_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.get_store_prices(*read_serving_tables(spark, data_dir))
