"""Approximate aggregations using mergeable sketches, for cases where exact results would shuffle every record."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.schemas import BARCODE, CHAIN, PRICE, STORE_KEY

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# Per-task counters are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def barcode_sketches(staged: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of barcodes per day and chain. The default uses 16 KB with about 0.8% error."""
    return staged.groupBy("feed_date", CHAIN).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(BARCODE, precision).alias("sketch"),
    )


def estimate_distinct_barcodes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct barcodes per day and chain, per day, per chain and overall, using only the sketches."""
    merged = sketches.cube("feed_date", CHAIN).agg(
        F.get(
            F.lit(["day_chain", "day", "chain", "total"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("barcodes"),
    )
    return merged.select("grain", "feed_date", CHAIN, "records", "barcodes")


def estimate_price_quantiles(staged: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each store's daily price quantiles to within `rank_error`. The count, min and max are exact."""
    estimates = F.percentile_approx(
        PRICE, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return staged.groupBy("feed_date", *STORE_KEY).agg(
        F.count("*").alias("records"),
        F.min(PRICE).alias("min_price"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max(PRICE).alias("max_price"),
    )


def find_frequent_barcodes(
    requests: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find every barcode with at least a `min_support` fraction of the requests, and none with less than half that.

    Each task keeps a fixed number of counters (Misra-Gries), so only those are shuffled. The estimation
    error is less than a fifth of `min_support`, which leaves a margin on both sides of the cutoff.
    """
    total_rows = requests.count()
    num_counters = math.ceil(20 / min_support)
    summaries = (
        requests.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(
                f"approx_top_k(codigo_barras, {num_counters}, {num_counters})"
            ).alias("top")
        )
    )
    estimates = (
        summaries.select(F.inline("top").alias("codigo_barras", "estimate"))
        .groupBy("codigo_barras")
        .agg(
            F.sum("estimate").alias("estimate"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
    )
    return estimates.filter(F.col("estimate") >= 0.75 * min_support * total_rows)
