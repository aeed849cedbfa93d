"""Build the catalog by deduplicating branch-level records to one price per store and barcode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.validation import (
    validate_records,
    is_storable,
    staged_records,
)
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.schemas import (
    BARCODE,
    BRAND,
    DESCRIPTION,
    PRICE,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    PRODUCT_VALUE_FIELDS,
    STORE_KEY,
)

_BEST_VALUE_COLUMNS = [f"best.{field}" for field in PRODUCT_VALUE_FIELDS]


def cheapest(products: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the cheapest row per store, barcode and any extra grouping columns in `within`.

    Ties are broken by description, then brand, ascending with nulls last. This uses an aggregate rather than
    a window, so a hot key that makes up a third of the feed is reduced to a few rows before the shuffle.
    """
    deduplicated = products.groupBy(*PRODUCT_KEY, *within).agg(
        _cheapest_row().alias("best")
    )
    return deduplicated.select(*within, *STORE_KEY, BARCODE, *_BEST_VALUE_COLUMNS)


def build_sorted_catalog(
    candidates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return `cheapest`, sorted so that each output file and page spans few barcodes per value of `within`.

    A single range shuffle serves both the deduplication and the file layout. It moves every row, so
    `candidates` should be pre-aggregated to a few rows per key.
    """
    sort_columns = [*within, *PRODUCT_KEY]
    return cheapest(
        candidates.repartitionByRange(*sort_columns), within
    ).sortWithinPartitions(*sort_columns)


def get_latest_cheapest(products: DataFrame) -> DataFrame:
    """Keep the cheapest row from the latest `feed_date` per store and barcode. Supports streaming DataFrames."""
    feed_date_desc = -F.unix_date("feed_date")
    deduplicated = products.groupBy(*PRODUCT_KEY).agg(
        _cheapest_row(feed_date_desc, F.col("feed_date")).alias("best")
    )
    return deduplicated.select(
        *STORE_KEY, BARCODE, *_BEST_VALUE_COLUMNS, "best.feed_date"
    )


def build_daily_catalog(
    raw_records: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Build the catalog for each `feed_date` from raw product records."""
    return cheapest(staged_records(raw_records, allowed_chains), within=["feed_date"])


def get_lowest_prices(products: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return only the `price` that `cheapest` would keep.

    Omitting the text columns lets Spark use a hash aggregate instead of a sort aggregate.
    """
    return products.groupBy(*PRODUCT_KEY, *within).agg(F.min(PRICE).alias("price"))


def get_daily_prices(
    raw_records: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Return the `price` of every `build_daily_catalog` row, without the text columns."""
    return get_lowest_prices(
        staged_records(raw_records, allowed_chains), within=["feed_date"]
    )


def preaggregate_files(
    raw_records: DataFrame, allowed_chains: Sequence[int], file_key: Sequence[str]
) -> DataFrame:
    """Validate raw records and pre-aggregate each file for its catalog and report in a single pass.

    Storable records are reduced to the file's cheapest row per store and barcode. The rest are reduced to one
    row per validation result, with a null key. Every row has the `weight` and `row_no` that `summarize_files` needs.
    """
    key_columns = [
        F.when(is_storable(), F.col(name)).alias(name) for name in PRODUCT_KEY
    ]
    validation_columns = ["reject_reason", "unstorable"]
    return (
        validate_records(raw_records, allowed_chains)
        .groupBy(*key_columns, *file_key, *validation_columns)
        .agg(
            F.count("*").alias("weight"),
            F.min("row_no").alias("row_no"),
            _cheapest_row().alias("best"),
        )
        .select(
            *file_key,
            *validation_columns,
            "weight",
            "row_no",
            *STORE_KEY,
            BARCODE,
            *_BEST_VALUE_COLUMNS,
        )
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of a merged price table with its `action`: kept, inserted, updated or confirmed."""
    values = F.struct(*PRODUCT_VALUE_FIELDS)
    joined = after.join(
        before.select(*PRODUCT_KEY, values.alias("earlier")), PRODUCT_KEY, "left"
    )
    action = (
        F.when(F.col("last_feed_date").isNull(), "kept")
        .when(F.col("earlier").isNull(), "inserted")
        .when(values == F.col("earlier"), "confirmed")
        .otherwise("updated")
    )
    return joined.select(*PRODUCT_FIELDS, "last_feed_date", action.alias("action"))


def _cheapest_row(*leading_sort_keys: Column) -> Column:
    return F.min(
        F.struct(*leading_sort_keys, PRICE, DESCRIPTION, F.isnull(BRAND), BRAND)
    )
