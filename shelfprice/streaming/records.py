"""Streaming jobs over raw product records. Files are never known to be complete here, so none are quarantined."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions.times import floor_time
from shelfprice.operators.catalog import get_latest_cheapest
from shelfprice.operators.price_moves import find_price_jumps
from shelfprice.operators.validation import validate_records, get_storable_records
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.schemas import (
    PRICE,
    PRICE_TYPE,
    PRODUCT_KEY,
    PRODUCT_KEY_SCHEMA,
    PRODUCT_SCHEMA,
)
from shelfprice.sinks.versioned import AppendTables, KeyedTables
from shelfprice.streaming.job import MAX_VERSIONS, UpsertJob
from shelfprice.streaming.revision import IncrementalReportJob


class CurrentPrices(UpsertJob):
    """Maintains the current price per store and barcode: the lowest price on its latest feed date."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        super().__init__(
            KeyedTables(
                spark,
                target,
                {"products": f"{PRODUCT_SCHEMA}, feed_date date"},
                PRODUCT_KEY,
            )
        )
        self.allowed_chains = allowed_chains

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_cheapest(get_storable_records(stream, self.allowed_chains))


class RejectMonitor(IncrementalReportJob):
    """Counts records by landing hour and validation outcome, ignoring duplicate deliveries.

    Seen records are tracked in a bitmap per file, with one bit per row number, stored as 64-bit words.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        key_schema = "window_start timestamp_ntz, outcome string"
        fact_schema = f"{key_schema}, source_file string, word bigint, seen bigint"
        super().__init__(
            spark,
            target,
            ["window_start"],
            fact_schema,
            key_schema,
            report=f"{key_schema}, records bigint, share double",
        )
        self.allowed_chains = allowed_chains

    def day(self) -> Column:
        return F.to_date("window_start")

    def affected_days(self, batch_days: Sequence[date]) -> Sequence[date]:
        return batch_days

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_records(stream, self.allowed_chains).select(
            floor_time(F.col("landed_at"), 60).alias("window_start"),
            F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
            "source_file",
            F.shiftright("row_no", 6).alias("word"),
            F.expr("shiftleft(1L, int(row_no & 63))").alias("seen"),
        )

    def condense(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy("window_start", "outcome", "source_file", "word").agg(
            F.bit_or("seen").alias("seen")
        )

    def report(self, facts: DataFrame) -> DataFrame:
        counts = facts.groupBy("window_start", "outcome").agg(
            F.sum(F.bit_count("seen")).alias("records")
        )
        return counts.withColumn(
            "share",
            F.col("records")
            / F.sum("records").over(Window.partitionBy("window_start")),
        )


class PriceAlerts(IncrementalReportJob):
    """Maintains alerts for daily price changes of at least `min_change`, updating or retracting them as needed."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        min_change: float = 0.1,
        allowed_chains: Sequence[int] = ALLOWED_CHAINS,
    ):
        key_schema = f"{PRODUCT_KEY_SCHEMA}, feed_date date"
        alert_schema = f"{key_schema}, previous_date date, old_price {PRICE_TYPE}, new_price {PRICE_TYPE}"
        super().__init__(
            spark,
            target,
            PRODUCT_KEY,
            facts=f"{key_schema}, price {PRICE_TYPE}",
            key=key_schema,
            report=alert_schema,
        )
        self.min_change = min_change
        self.allowed_chains = allowed_chains
        # Track each listing's first feed date to avoid scanning the history for new listings.
        self.debuts = AppendTables(spark, f"{target}/debuts", {"dates": key_schema})

    def day(self) -> Column:
        return F.col("feed_date")

    def revise(self, new_facts: DataFrame, version: str, label: str) -> None:
        self.debuts.publish_once({"dates": _get_first_feed_dates(new_facts)}, label)
        super().revise(new_facts, version, label)
        self.debuts.compact(
            MAX_VERSIONS,
            lambda tables: {"dates": _get_first_feed_dates(tables["dates"])},
        )

    def reaching_back(
        self, prior_facts: DataFrame, new_facts: DataFrame, since: date
    ) -> DataFrame:
        first_prior_dates = _get_first_feed_dates(prior_facts).withColumnRenamed(
            "feed_date", "known_from"
        )
        first_dates = _get_first_feed_dates(new_facts).join(
            first_prior_dates, PRODUCT_KEY, "left"
        )
        keys_without_prior_price = first_dates.filter(
            "known_from IS NULL OR known_from >= feed_date"
        ).select(*PRODUCT_KEY)
        return keys_without_prior_price.join(
            self.debuts.read("dates").filter(F.col("feed_date") < since),
            PRODUCT_KEY,
            "left_semi",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        priced_records = get_storable_records(stream, self.allowed_chains).filter(
            F.col(PRICE) > 0
        )
        return priced_records.select(
            *PRODUCT_KEY, "feed_date", F.col(PRICE).alias("price")
        )

    def condense(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*PRODUCT_KEY, "feed_date").agg(
            F.min("price").alias("price")
        )

    def report(self, facts: DataFrame) -> DataFrame:
        return find_price_jumps(facts, self.min_change)


def _get_first_feed_dates(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*PRODUCT_KEY).agg(F.min("feed_date").alias("feed_date"))
