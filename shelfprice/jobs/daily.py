"""Daily loads of raw records. Each load fully overwrites the data for its feed date."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import total
from shelfprice.operators.catalog import cheapest
from shelfprice.operators.offers import with_listed_flag
from shelfprice.operators.stores import daily_stores
from shelfprice.operators.validation import (
    find_quarantined_files_and_dates,
    staged_records,
)
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.workspace import scratch
from shelfprice.schemas import BARCODE, PRICE, PRODUCT_KEY, PRODUCT_SCHEMA, STORE_SCHEMA
from shelfprice.sinks.versioned import DailyTables


def get_feed_dates(*raw_tables: DataFrame) -> DataFrame:
    """Return the distinct `feed_date` values across all the given tables."""
    return reduce(
        DataFrame.union, (table.select("feed_date") for table in raw_tables)
    ).distinct()


def open_catalog_tables(spark: SparkSession, target: str) -> DailyTables:
    """Open the daily `products` table written by `publish_catalog`."""
    return DailyTables(spark, target, {"products": PRODUCT_SCHEMA})


def publish_catalog(
    raw_products: DataFrame, target: str, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DailyTables:
    """Publish the catalog for every feed date in `raw_products`. To reload one date, pass only its records."""
    tables = open_catalog_tables(raw_products.sparkSession, target)
    with scratch(raw_products.sparkSession):
        catalog, feed_dates = _build_catalog_and_dates(raw_products, allowed_chains)
        tables.replace_days({"products": catalog}, feed_dates)
    return tables


def open_snapshot_tables(spark: SparkSession, target: str) -> DailyTables:
    """Open the daily `stores` and `products` written by `publish_snapshots`. `day()` returns the serving snapshot."""
    return DailyTables(
        spark, target, {"stores": STORE_SCHEMA, "products": PRODUCT_SCHEMA}
    )


def publish_snapshots(
    raw_products: DataFrame,
    raw_stores: DataFrame,
    target: str,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
) -> DailyTables:
    """Publish each day's stores and products atomically, in date order. Readers see the latest day."""
    tables = open_snapshot_tables(raw_products.sparkSession, target)
    with scratch(raw_products.sparkSession):
        catalog, feed_dates = _build_catalog_and_dates(raw_products, allowed_chains)
        output_tables = {
            "stores": daily_stores(raw_stores, allowed_chains),
            "products": catalog,
        }
        tables.replace_days(
            output_tables,
            {
                *feed_dates,
                *(row.feed_date for row in get_feed_dates(raw_stores).collect()),
            },
        )
    return tables


def compute_snapshot_metrics(tables: DailyTables) -> DataFrame:
    """Return the store, product, barcode and orphan counts and the price total for each published snapshot."""
    snapshot = tables.snapshot()
    feed_dates = tables.spark.range(1).select(
        F.explode(F.lit(tables.days()).cast("array<date>")).alias("feed_date")
    )
    store_counts = (
        snapshot["stores"].groupBy("feed_date").agg(F.count("*").alias("stores"))
    )
    product_metrics = (
        with_listed_flag(snapshot["products"], snapshot["stores"], within=["feed_date"])
        .groupBy("feed_date")
        .agg(
            F.count("*").alias("products"),
            F.count_distinct(BARCODE).alias("barcodes"),
            F.count_if(~F.col("listed")).alias("orphans"),
            total(PRICE).alias("price_total"),
        )
    )
    return (
        feed_dates.join(store_counts, "feed_date", "left")
        .join(product_metrics, "feed_date", "left")
        .fillna(0)
    )


def _build_catalog_and_dates(
    raw_products: DataFrame, allowed_chains: Sequence[int]
) -> tuple[DataFrame, list[date]]:
    quarantined_files, feed_dates = find_quarantined_files_and_dates(
        raw_products, allowed_chains
    )
    catalog = cheapest(
        staged_records(raw_products, allowed_chains, quarantined_files),
        within=["feed_date"],
    )
    return catalog.sortWithinPartitions("feed_date", *PRODUCT_KEY), feed_dates
