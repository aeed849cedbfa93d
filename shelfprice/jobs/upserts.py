"""Incremental loads that upsert into the served tables instead of overwriting them. Only incoming keys are written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.catalog import cheapest, get_latest_cheapest
from shelfprice.operators.stores import (
    DELIVERY_ORDER,
    filter_valid_stores,
    deduplicate_stores,
)
from shelfprice.operators.validation import staged_records
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.workspace import scratch
from shelfprice.schemas import PRODUCT_KEY, PRODUCT_SCHEMA, STORE_KEY, STORE_SCHEMA
from shelfprice.sinks.versioned import KeyedTables

# Tables are merge-on-read, so each is compacted once it has more than this many loads.
MAX_UNMERGED_LOADS = 7


def open_store_table(spark: SparkSession, target: str) -> KeyedTables:
    """Open a `stores` table that supports upserts."""
    return KeyedTables(spark, target, {"stores": STORE_SCHEMA}, STORE_KEY)


def seed_stores(table: KeyedTables, stores: DataFrame) -> DataFrame:
    """Seed `table` from a served store table, unless already seeded, and return the seed rows."""
    return table.read_version("stores", table.publish_once({"stores": stores}, "seed"))


def upsert_stores(
    table: KeyedTables, raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> None:
    """Upsert every store that has a valid record in `raw`. Other stores are unchanged."""
    table.publish(
        {
            "stores": deduplicate_stores(
                filter_valid_stores(raw, allowed_chains), DELIVERY_ORDER
            )
        },
        "upsert",
    )
    table.compact(beyond=MAX_UNMERGED_LOADS)


def open_price_table(spark: SparkSession, target: str) -> KeyedTables:
    """Open a `products` table that keeps the row with the latest `last_feed_date` for each key."""
    schemas = {"products": f"{PRODUCT_SCHEMA}, last_feed_date date"}
    return KeyedTables(
        spark, target, schemas, PRODUCT_KEY, precedence=["last_feed_date"]
    )


def seed_prices(table: KeyedTables, products: DataFrame) -> DataFrame:
    """Seed `table` with one undated row per key of `products`, unless already seeded, and return the seed rows."""
    undated = cheapest(products).withColumn("last_feed_date", F.lit(None).cast("date"))
    return table.read_version(
        "products", table.publish_once({"products": undated}, "seed")
    )


def merge_prices(
    table: KeyedTables, raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> None:
    """Upsert the daily loads in `raw`. Other keys are unchanged. Replayed or late data never overwrites a newer day."""
    with scratch(raw.sparkSession):
        latest = get_latest_cheapest(staged_records(raw, allowed_chains))
        table.publish(
            {"products": latest.withColumnRenamed("feed_date", "last_feed_date")},
            "merge",
        )
    table.compact(beyond=MAX_UNMERGED_LOADS)
