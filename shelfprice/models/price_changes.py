"""Forecast which prices will change in the next load.

The model is a logistic regression on each price's latest movement and on historical change rates at four
levels: store and barcode, barcode, product type, and store.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.text import words
from shelfprice.models.evaluation import area_under_roc
from shelfprice.models.logistic import fit_log_odds, log_odds_to_probability
from shelfprice.operators.history import with_load_calendar
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BARCODE,
    DESCRIPTION,
    PRICE,
    PRICE_TYPE,
    PRODUCT_KEY,
    PRODUCT_KEY_SCHEMA,
    STORE_KEY,
)

_FORECAST_SCHEMA = f"{PRODUCT_KEY_SCHEMA}, price {PRICE_TYPE}, change_probability double, changed boolean"
_GROUP_KEYS_BY_FEATURE = {
    "barcode_odds": [BARCODE],
    "kind_odds": ["kind"],
    "store_odds": STORE_KEY,
}
_FEATURES = ["rose", "fell", "plunged", "own_odds", *_GROUP_KEYS_BY_FEATURE]
# Pseudo-counts (changed, unchanged) used to smooth every change rate.
_SMOOTHING_PRIOR = (1, 5)


def forecast_changes(catalog: DataFrame) -> DataFrame:
    """Use earlier loads to forecast whether each price in the second-to-last load has `changed` in the latest one.

    `catalog` is scanned several times, so it should be a stored table. The result is empty with fewer than three loads.
    """
    latest_dates = [
        row.feed_date
        for row in catalog.select("feed_date")
        .distinct()
        .orderBy(F.desc("feed_date"))
        .take(3)
    ]
    if len(latest_dates) < 3:
        return catalog.sparkSession.createDataFrame([], _FORECAST_SCHEMA)
    target_date, base_date, _ = latest_dates
    feed_date = F.col("feed_date")

    examples = _build_examples(catalog.filter(feed_date < target_date))
    log_odds = fit_log_odds(
        examples.filter(F.col("changes").isNotNull()),
        _FEATURES,
        "changes",
        F.col("barcode_odds"),
    )
    next_prices = catalog.filter(feed_date == target_date).select(
        *PRODUCT_KEY, F.col(PRICE).alias("next_price")
    )
    return (
        examples.filter(feed_date == base_date)
        .join(next_prices, PRODUCT_KEY, "left")
        .select(
            *STORE_KEY,
            BARCODE,
            "price",
            log_odds_to_probability(log_odds).alias("change_probability"),
            (F.col("price") != F.col("next_price")).alias("changed"),
        )
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Return the ROC AUC of a forecast over the prices whose outcome is known."""
    return area_under_roc(
        forecast.filter(F.col("changed").isNotNull()), "change_probability", "changed"
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Compute each catalog row's features and label: whether its price `changes` in the next load, null if unknown."""
    product_window = Window.partitionBy(*PRODUCT_KEY)
    ordered_window = product_window.orderBy("feed_date")
    price = F.col(PRICE)
    previous_price = F.coalesce(F.lag(PRICE).over(ordered_window), PRICE)
    is_in_next_load = F.lead("feed_date").over(ordered_window) == F.col("next_date")
    movements = with_load_calendar(history).select(
        *PRODUCT_KEY,
        "feed_date",
        price.alias("price"),
        F.coalesce(F.get(words(F.col(DESCRIPTION)), 0), F.lit("")).alias("kind"),
        (price > previous_price).alias("rose"),
        (price < previous_price).alias("fell"),
        (price < previous_price * 0.9).alias("plunged"),
        F.when(is_in_next_load, F.lead(PRICE).over(ordered_window) != price)
        .cast("int")
        .alias("changes"),
    )
    product_log_odds = _leave_one_out_log_odds(
        F.sum("changes").over(product_window), F.count("changes").over(product_window)
    )
    movements = materialize(movements.withColumn("own_odds", product_log_odds))
    examples = movements
    for feature_name, group_keys in _GROUP_KEYS_BY_FEATURE.items():
        examples = _with_group_log_odds(examples, movements, group_keys, feature_name)
    return examples


def _with_group_log_odds(
    examples: DataFrame,
    movements: DataFrame,
    group_keys: Sequence[str],
    feature_name: str,
) -> DataFrame:
    group_counts = movements.groupBy(*group_keys).agg(
        F.sum("changes").alias("hits"), F.count("changes").alias("trials")
    )
    with_counts = lookup_join(examples, materialize(group_counts), group_keys)
    return with_counts.select(
        *examples.columns,
        _leave_one_out_log_odds(F.col("hits"), F.col("trials")).alias(feature_name),
    )


def _leave_one_out_log_odds(positives: Column, trials: Column) -> Column:
    """Return a group's smoothed log-odds of a change, excluding the row's own label to avoid target leakage."""
    other_positives = F.zeroifnull(positives) - F.zeroifnull("changes")
    other_trials = trials - F.col("changes").isNotNull().cast("int")
    return F.log(
        (other_positives + _SMOOTHING_PRIOR[0])
        / (other_trials - other_positives + _SMOOTHING_PRIOR[1])
    )
