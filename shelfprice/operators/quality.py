"""Data quality reports on the raw feed: completeness, consistency and staleness of the served prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import geometric_mean
from shelfprice.operators.offers import demand
from shelfprice.operators.validation import validate_records, with_reject_reason
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import top_n_per_group
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BARCODE,
    CHAIN,
    MEDIAN_TYPE,
    PRICE,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    RECORD_KEY,
    STORE_KEY,
)


def delivery_completeness(
    raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Classify each allowed chain's delivery on every calendar day as missing, unusable, late or ok."""
    # Aggregate to one row per file and chain first, so quarantine status needs no second scan of the feed.
    file_stats = materialize(
        validate_records(raw, allowed_chains)
        .groupBy(
            "source_file",
            "feed_date",
            F.when(F.col(CHAIN).isin(*allowed_chains), F.col(CHAIN)).alias(CHAIN),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("reject_reason").isNull()).alias("valid"),
            F.bool_or("unstorable").alias("unstorable"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    delivered = file_stats.withColumn(
        "quarantined", F.bool_or("unstorable").over(Window.partitionBy("source_file"))
    )
    expected = (
        file_stats.agg(F.sequence(F.min("feed_date"), F.max("feed_date")).alias("days"))
        .select(F.explode("days").alias("feed_date"))
        .withColumn(CHAIN, F.explode(F.lit(list(allowed_chains)).cast("array<bigint>")))
    )
    report = (
        delivered.filter(F.col(CHAIN).isNotNull())
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("feed_date", CHAIN)
        .agg(
            F.zeroifnull(F.sum("records")).alias("records"),
            F.zeroifnull(F.sum(F.when(~F.col("quarantined"), F.col("valid")))).alias(
                "staged"
            ),
            F.count("source_file").alias("files"),
            F.count_if(F.to_date("landed_at") > F.col("feed_date")).alias("late_files"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    status = (
        F.when(F.col("records") == 0, "missing")
        .when(F.col("staged") == 0, "unusable")
        .when(F.col("late_files") > 0, "late")
        .otherwise("ok")
    )
    return report.withColumn("status", status)


def check_store_coverage(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Reconcile each day's store table with that day's prices.

    A store's `status` is ok, no_prices, or undeclared if it has prices but no store record, in which case
    lookups omit its prices. `last_declared` is the latest date so far with a store record usable as a fallback.
    """
    store_day_key = ["feed_date", *STORE_KEY]
    declared = stores.select(*store_day_key, F.col("feed_date").alias("declared"))
    product_counts = prices.groupBy(*store_day_key).agg(F.count("*").alias("products"))
    status = (
        F.when(F.isnull("declared"), "undeclared")
        .when(F.isnull("products"), "no_prices")
        .otherwise("ok")
    )
    return declared.join(product_counts, store_day_key, "full").select(
        *store_day_key,
        F.zeroifnull("products").alias("products"),
        status.alias("status"),
        F.max("declared")
        .over(Window.partitionBy(*STORE_KEY).orderBy("feed_date"))
        .alias("last_declared"),
    )


def measure_staleness(
    served_prices: DataFrame, feed_prices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare each store's served prices with the latest positive prices in the daily `feed_prices`.

    `served` counts the served prices, `compared` those also in the feed, and `outdated` those that differ.
    `requests` counts lookups of outdated barcodes, and `drift` is the geometric mean of feed price / served price.
    """
    latest = (
        feed_prices.filter("price > 0")
        .groupBy(*PRODUCT_KEY)
        .agg(F.max_by("price", "feed_date").alias("latest"))
    )
    compared = lookup_join(served_prices, demand(requests), [BARCODE], "left").join(
        latest, PRODUCT_KEY, "left"
    )
    is_outdated = F.col("latest") != F.col("price")
    return compared.groupBy(*STORE_KEY).agg(
        F.count("*").alias("served"),
        F.count("latest").alias("compared"),
        F.count_if(is_outdated).alias("outdated"),
        F.zeroifnull(F.sum(F.when(is_outdated, F.col("requests")))).alias("requests"),
        geometric_mean(F.col("latest"), F.col("price")).alias("drift"),
    )


def compute_branch_spread(staged: DataFrame) -> DataFrame:
    """Summarize the positive prices of each day, store and barcode where prices differ between branches.

    The exact median is computed from a histogram, so each window partition has one row per distinct price
    rather than one per record.
    """
    group_keys = [*PRODUCT_KEY, "feed_date"]
    records = (
        staged.filter(F.col(PRICE) > 0)
        .select(*RECORD_KEY, *group_keys, PRICE)
        .distinct()
    )
    histogram = records.groupBy(*group_keys, PRICE).count()

    cumulative_window = Window.partitionBy(*group_keys).orderBy(PRICE)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Number of records at or below this price minus the number above it.
    surplus = 2 * F.sum("count").over(cumulative_window) - F.sum("count").over(
        full_window
    )
    lower_median = F.min(F.when(F.col("surplus") >= 0, F.col(PRICE)))
    upper_median = F.min(F.when(F.col("surplus") > 0, F.col(PRICE)))
    spreads = (
        histogram.withColumn("surplus", surplus)
        .groupBy("feed_date", *STORE_KEY, BARCODE)
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("distinct_prices"),
            F.min_by("count", PRICE).alias("at_lowest"),
            F.min(PRICE).alias("min_price"),
            ((lower_median + upper_median) / 2).cast(MEDIAN_TYPE).alias("median_price"),
            F.max(PRICE).alias("max_price"),
        )
    )
    return spreads.filter("distinct_prices >= 2")


def sample_rejects(
    raw: DataFrame,
    size: int = 20,
    seed: int = 0,
    allowed_chains: Sequence[int] = ALLOWED_CHAINS,
) -> DataFrame:
    """Sample `size` rejected records per day and reason, using a seeded hash of the record key for reproducibility."""
    stratum_keys = ["feed_date", "reject_reason"]
    rejects = with_reject_reason(raw, allowed_chains).filter(
        F.col("reject_reason").isNotNull()
    )
    records = materialize(
        rejects.select(*RECORD_KEY, *stratum_keys, *PRODUCT_FIELDS).distinct()
    )
    stratum_sizes = records.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    hashed = records.withColumn("ticket", F.xxhash64(F.lit(seed), *RECORD_KEY))
    sampled = top_n_per_group(hashed, stratum_keys, ["ticket", *RECORD_KEY], size)
    return sampled.join(stratum_sizes, stratum_keys).select(
        *RECORD_KEY, *stratum_keys, "stratum_size", *PRODUCT_FIELDS
    )
