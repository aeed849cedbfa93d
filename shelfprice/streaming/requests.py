"""Streaming jobs over barcode requests. Each request is counted once, even if logged late or more than once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import total
from shelfprice.functions.times import floor_time, minutes_interval
from shelfprice.operators.comparison import get_store_prices
from shelfprice.operators.offers import get_cheapest_offers, response_status
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import top_n_per_group
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BANNER, BARCODE, CHAIN, TOTAL_TYPE
from shelfprice.sinks.versioned import AppendTables, KeyedTables
from shelfprice.streaming.deduplication import deduplicate_stream
from shelfprice.streaming.job import MAX_VERSIONS, StreamJob
from shelfprice.streaming.revision import IncrementalReportJob


class BarcodeLookup(StreamJob):
    """Joins each request to its barcode's cheapest offer, using a snapshot of the serving tables taken at startup."""

    def __init__(
        self, spark: SparkSession, target: str, products: DataFrame, stores: DataFrame
    ):
        response_schema = (
            "request_id bigint, codigo_barras string, status int, offers bigint, "
            f"{CHAIN} bigint, {BANNER} bigint, nombre_comercio string, precio_producto string"
        )
        super().__init__(AppendTables(spark, target, {"answers": response_schema}))
        self.offers = materialize(get_cheapest_offers(products, stores))

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("request_id", "codigo_barras"), "request_id"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        responses = lookup_join(
            materialize(batch_df), self.offers, ["codigo_barras"], "left"
        ).fillna({"offers": 0})
        self.tables.publish(
            {
                "answers": responses.withColumn(
                    "status", response_status(F.col("offers"))
                )
            },
            label,
        )

    def result(self) -> DataFrame:
        return self.tables.read("answers")


class TrendingBarcodes(StreamJob):
    """Maintains the `top_n` most requested barcodes per sliding window of `hours` hours, starting every hour.

    Counts only increase, so a window's new top N can be computed from its previous top N and the updated counts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, target: str, hours: int = 6, top_n: int = 10
    ):
        window_schema = "window_start timestamp_ntz"
        schemas = {
            "windows": window_schema,
            "leaders": f"{window_schema}, place int, codigo_barras string, requests bigint",
        }
        super().__init__(KeyedTables(spark, target, schemas, ["window_start"]))
        self.hours = hours
        self.top = top_n

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                stream.select("request_id", "requested_at", "codigo_barras"),
                "request_id",
            )
            .groupBy(
                F.window("requested_at", f"{self.hours} hours", "1 hour"),
                "codigo_barras",
            )
            .agg(F.count("*").alias("requests"))
            .select(
                F.col("window.start").alias("window_start"), "codigo_barras", "requests"
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        updated_counts = materialize(batch_df)
        updated_windows = updated_counts.select("window_start").distinct()
        previous_top = (
            self.result()
            .join(updated_windows, "window_start", "left_semi")
            .drop("place")
        )
        candidates = previous_top.unionByName(updated_counts)
        counts = candidates.groupBy("window_start", "codigo_barras").agg(
            F.max("requests").alias("requests")
        )
        top_barcodes = top_n_per_group(
            counts, ["window_start"], [F.desc("requests"), "codigo_barras"], self.top
        )
        self.tables.publish(
            {"windows": updated_windows, "leaders": top_barcodes}, label
        )
        self.tables.compact(beyond=MAX_VERSIONS)

    def result(self) -> DataFrame:
        return self.tables.read("leaders")


class ShoppingVisits(IncrementalReportJob):
    """Sessionizes each client's scans into visits, split by gaps over `gap_minutes`, and totals their best prices.

    Scans are bucketed into intervals of `gap_minutes`, so all scans in a bucket belong to the same visit.
    Sessionization runs over a client's buckets, at most a few dozen per day, to avoid skew from very active clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        products: DataFrame,
        stores: DataFrame,
        gap_minutes: int = 30,
    ):
        scan_schema = "client_id bigint, request_id bigint, requested_at timestamp_ntz, codigo_barras string"
        key_schema = "client_id bigint, started_at timestamp_ntz"
        metrics_schema = f"ended_at timestamp_ntz, requests bigint, barcodes bigint, priced bigint, best_total {TOTAL_TYPE}"
        super().__init__(
            spark,
            target,
            ["client_id"],
            facts=scan_schema,
            key=key_schema,
            report=f"{key_schema}, {metrics_schema}",
        )
        self.gap_minutes = gap_minutes
        prices_by_barcode = get_store_prices(products, stores).groupBy(
            F.col(BARCODE).alias("codigo_barras")
        )
        self.best_prices = materialize(
            prices_by_barcode.agg(F.min("price").alias("price"))
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("client_id").isNotNull()).drop("logged_at")

    def day(self) -> Column:
        return F.to_date("requested_at")

    def reaching_back(
        self, prior_facts: DataFrame, new_facts: DataFrame, since: date
    ) -> DataFrame:
        is_near_range_start = F.col("requested_at") < F.lit(since).cast(
            "timestamp_ntz"
        ) + minutes_interval(self.gap_minutes)
        return (
            prior_facts.unionByName(new_facts)
            .filter(is_near_range_start)
            .select("client_id")
            .distinct()
        )

    def condense(self, facts: DataFrame) -> DataFrame:
        return facts.distinct()

    def report(self, facts: DataFrame) -> DataFrame:
        bucket_key = ["client_id", "slot"]
        scans = facts.withColumn(
            "slot", floor_time(F.col("requested_at"), self.gap_minutes)
        )
        buckets = scans.groupBy(*bucket_key).agg(
            F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
        )
        client_window = Window.partitionBy("client_id").orderBy("slot")
        is_same_visit = F.col("first") <= F.lag("last").over(
            client_window
        ) + minutes_interval(self.gap_minutes)
        new_visit_start = F.when(is_same_visit, None).otherwise(F.col("first"))
        visit_starts = buckets.select(
            *bucket_key, F.max(new_visit_start).over(client_window).alias("started_at")
        )

        visit_key = ["client_id", "started_at"]
        visit_items = (
            lookup_join(scans, visit_starts, bucket_key)
            .groupBy(*visit_key, "codigo_barras")
            .agg(
                F.count("*").alias("requests"), F.max("requested_at").alias("ended_at")
            )
        )
        return (
            lookup_join(
                materialize(visit_items), self.best_prices, ["codigo_barras"], "left"
            )
            .groupBy(*visit_key)
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("requests").alias("requests"),
                F.count("*").alias("barcodes"),
                F.count("price").alias("priced"),
                total("price").alias("best_total"),
            )
        )
