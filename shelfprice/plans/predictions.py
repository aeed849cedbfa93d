"""Queries that train models on the catalog. Each prediction query writes `predictions` and holdout `metrics`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfprice.models import (
    brands,
    categories,
    evaluation,
    matching,
    missing_prices,
    price_changes,
)
from shelfprice.operators.catalog import build_daily_catalog
from shelfprice.operators.comparison import get_store_prices
from shelfprice.scaling.workspace import materialize, new_shared_path
from shelfprice.sinks.exports import export_parquet
from shelfprice.sources.tables import read_raw_products, read_serving_tables, read_table


def brand_prediction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a brand classifier on descriptions, and predict brands for holdout and unlabeled barcodes."""
    return _export_with_metrics(
        brands.predict_brands(read_table(spark, data_dir, "productos")),
        brands.brand_accuracy,
        target,
    )


def missing_price_estimate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each store's prices for the barcodes it does not list."""
    estimates = missing_prices.estimate_missing_prices(
        get_store_prices(*read_serving_tables(spark, data_dir))
    )
    return _export_with_metrics(estimates, missing_prices.held_out_errors, target)


def cross_chain_matching(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model to match products across chains using text and price features."""
    return _export_with_metrics(
        matching.match_listings(read_table(spark, data_dir, "productos")),
        matching.match_accuracy,
        target,
    )


def price_change_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict which prices are likely to change in the next load."""
    forecast = price_changes.forecast_changes(
        materialize(build_daily_catalog(read_raw_products(spark, data_dir)))
    )
    return _export_with_metrics(forecast, price_changes.forecast_quality, target)


def product_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the barcodes in the serving table into labeled categories by description."""
    return categories.discover_categories(read_table(spark, data_dir, "productos"))


def _export_with_metrics(
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    target: str | None,
) -> DataFrame:
    target = target or new_shared_path(predictions.sparkSession, "model")
    exported_predictions = export_parquet(predictions, f"{target}/predictions")
    evaluation.report(compute_metrics(exported_predictions), f"{target}/metrics")
    return exported_predictions
