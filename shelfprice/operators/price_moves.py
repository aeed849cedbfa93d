"""Price change analysis on tables with one `price` per `feed_date`, store and barcode.

Window partitions are bounded: they cover either one store and barcode (at most one row per day) or one
barcode's price increases (at most one row per day and allowed chain).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.history import price_history_window
from shelfprice.schemas import BARCODE, CHAIN, PRODUCT_KEY, STORE_KEY

RISE_ROLES = ("followed", "joint", "led", "alone")


def find_bargains(
    prices: DataFrame, days: int = 7, min_discount: float = 0.1
) -> DataFrame:
    """Find prices at least `min_discount` below the same store's minimum price over the preceding `days`."""
    lookback_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("feed_date"))
        .rangeBetween(-days, -1)
    )
    with_recent_low = prices.filter("price > 0").select(
        "feed_date",
        *STORE_KEY,
        BARCODE,
        "price",
        F.min("price").over(lookback_window).alias("recent_low"),
        F.count("*").over(lookback_window).alias("days_seen"),
    )
    price = F.col("price")
    recent_low = F.col("recent_low")
    bargains = with_recent_low.filter(
        recent_low - price >= _multiply_as_decimal(recent_low, min_discount)
    )
    return bargains.withColumn(
        "discount", 1 - price.cast("double") / recent_low.cast("double")
    )


def find_price_jumps(prices: DataFrame, min_change: float = 0.1) -> DataFrame:
    """Find prices whose relative change from the store's previous price is at least `min_change`."""
    old_price = F.col("old_price")
    return _with_previous_price(prices).filter(
        F.abs(F.col("new_price") - old_price)
        >= _multiply_as_decimal(old_price, min_change)
    )


def classify_price_cuts(prices: DataFrame, min_cut: float = 0.1) -> DataFrame:
    """Classify each price cut of at least `min_cut` by the next change, to separate promotions from lasting cuts.

    `outcome` is running if the price has not changed since. Otherwise it is reverted (to the old price or
    above), partly_reverted or cut_again.
    """
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    next_price = F.col("next_price")
    changes = _with_previous_price(prices).filter(new_price != old_price)
    with_next_change = changes.withColumns(
        {
            "ended_on": F.lead("feed_date").over(price_history_window()),
            "next_price": F.lead("new_price").over(price_history_window()),
        }
    )
    outcome = (
        F.when(next_price.isNull(), "running")
        .when(next_price >= old_price, "reverted")
        .when(next_price > new_price, "partly_reverted")
        .otherwise("cut_again")
    )
    cuts = with_next_change.filter(
        old_price - new_price >= _multiply_as_decimal(old_price, min_cut)
    )
    return cuts.withColumn("outcome", outcome).drop("previous_date")


def count_rises_by_role(prices: DataFrame, days: int = 3) -> DataFrame:
    """Count each chain's price increases by their timing relative to other chains' increases for the same barcode.

    A chain has an increase on a given day if any of its stores does. The role is the first that applies:
    `followed` if another chain raised the price up to `days` earlier, `joint` if one did on the same day,
    `led` if one did up to `days` later, and otherwise `alone`.
    """
    rises = (
        _with_previous_price(prices)
        .filter("new_price > old_price")
        .select(BARCODE, CHAIN, "feed_date")
        .distinct()
    )
    barcode_window = Window.partitionBy(BARCODE).orderBy(F.unix_date("feed_date"))

    def has_competitor_rise(start_offset: int, end_offset: int) -> Column:
        frame = barcode_window.rangeBetween(start_offset, end_offset)
        return (F.min(CHAIN).over(frame) != F.col(CHAIN)) | (
            F.max(CHAIN).over(frame) != F.col(CHAIN)
        )

    role = (
        F.when(has_competitor_rise(-days, -1), "followed")
        .when(has_competitor_rise(0, 0), "joint")
        .when(has_competitor_rise(1, days), "led")
        .otherwise("alone")
    )
    role_counts = (F.count_if(F.col("role") == name).alias(name) for name in RISE_ROLES)
    return (
        rises.withColumn("role", role)
        .groupBy(CHAIN)
        .agg(F.count("*").alias("rises"), *role_counts)
    )


def _with_previous_price(prices: DataFrame) -> DataFrame:
    """Return each positive price with the store's previous positive price, or null if there is none."""
    return prices.filter("price > 0").select(
        *STORE_KEY,
        BARCODE,
        "feed_date",
        F.lag("feed_date").over(price_history_window()).alias("previous_date"),
        F.lag("price").over(price_history_window()).alias("old_price"),
        F.col("price").alias("new_price"),
    )


def _multiply_as_decimal(price: Column, fraction: float) -> Column:
    """Multiply using decimal arithmetic, so floating-point error cannot exclude a change exactly at the threshold."""
    return price * F.lit(Decimal(str(fraction)))
