"""Impute prices for the barcodes that a store does not list.

The model is ln(price) = barcode level + store effect, fitted with Tukey's median polish to be robust
to outliers such as 100x data entry errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import median_of_sorted
from shelfprice.operators.comparison import find_assortment_gaps
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BANNER,
    BARCODE,
    CHAIN,
    MEDIAN_TYPE,
    PRODUCT_KEY,
    STORE_KEY,
)


def estimate_missing_prices(prices: DataFrame, num_iterations: int = 3) -> DataFrame:
    """Estimate a price for every store and barcode that both appear in the training set, but never together.

    About 20% of the prices are held out from training and returned as `actual_price`.
    `baseline_price` is the barcode's median training price.
    """
    prices = materialize(prices)
    training = prices.filter(~_is_held_out())
    held_out = prices.filter(_is_held_out())
    store_effects = _fit_store_effects(training, num_iterations)

    baseline_price = (
        median_of_sorted(F.sort_array("entries.price"))
        .cast(MEDIAN_TYPE)
        .alias("baseline_price")
    )
    barcode_levels = _estimate_barcode_levels(training, store_effects).select(
        BARCODE, "level", baseline_price, "entries"
    )
    observed_pairs = barcode_levels.select("*", F.inline("entries")).select(
        BARCODE, "level", "baseline_price", *STORE_KEY
    )
    missing_pairs = lookup_join(
        find_assortment_gaps(observed_pairs, store_effects), store_effects, STORE_KEY
    )
    return missing_pairs.join(held_out, PRODUCT_KEY, "left").select(
        *STORE_KEY,
        BARCODE,
        F.col("price").alias("actual_price"),
        "baseline_price",
        F.exp(F.col("level") + F.col("effect")).alias("estimated_price"),
    )


def held_out_errors(estimates: DataFrame) -> DataFrame:
    """Return the median absolute log error on held-out prices, for the model and for the baseline."""

    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.log(prediction_col) - F.log("actual_price")), 0.5
        )

    return estimates.agg(
        F.count("actual_price").alias("tested"),
        median_error("estimated_price").alias("model_error"),
        median_error("baseline_price").alias("baseline_error"),
    )


def _is_held_out() -> Column:
    """Return whether a price is in the test set: about 20% of prices, spread evenly over stores and barcodes."""
    last_char_code = F.ascii(F.right(BARCODE, F.lit(1)))
    return (F.col(CHAIN) % 5 + F.col(BANNER) % 5 + last_char_code) % 5 == 0


def _fit_store_effects(training: DataFrame, num_iterations: int) -> DataFrame:
    """Fit each store's `effect`, starting from zero, by alternately updating barcode levels and store effects."""
    store_effects = (
        training.select(*STORE_KEY).distinct().withColumn("effect", F.lit(0.0))
    )
    for _ in range(num_iterations):
        entries = _estimate_barcode_levels(training, store_effects).select(
            "level", F.size("entries").alias("n"), F.inline("entries")
        )
        # A barcode sold by only one store carries no information about that store's effect.
        residual = F.when(F.col("n") >= 2, F.log("price") - F.col("level"))
        store_effects = materialize(
            entries.groupBy(*STORE_KEY).agg(
                F.zeroifnull(F.percentile_approx(residual, 0.5)).alias("effect")
            )
        )
    return store_effects


def _estimate_barcode_levels(
    training: DataFrame, store_effects: DataFrame
) -> DataFrame:
    """Return each barcode's `entries` (one per store) and `level` (the median log price net of store effects)."""
    entry = F.struct(
        (F.log("price") - F.col("effect")).alias("adjusted"), "price", *STORE_KEY
    )
    with_effects = lookup_join(training, store_effects, STORE_KEY).repartition(BARCODE)
    barcode_entries = with_effects.groupBy(BARCODE).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return barcode_entries.withColumn(
        "level", median_of_sorted(F.col("entries.adjusted"))
    )
