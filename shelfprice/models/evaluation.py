"""Train/test splitting, evaluation metrics and metric reporting."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.sinks.exports import export_json

log = logging.getLogger(__name__)


def is_held_out(barcode: Column) -> Column:
    """Return whether a barcode is in the test set: those ending in 0 or 5, about 20% of all barcodes."""
    return barcode.endswith("0") | barcode.endswith("5")


def accuracy(predictions: DataFrame, is_correct: Column) -> DataFrame:
    """Return the row count (`tested`) and the fraction of correct predictions. Null counts as incorrect."""
    return predictions.agg(
        F.count("*").alias("tested"),
        F.try_divide(F.count_if(is_correct), F.count("*")).alias("accuracy"),
    )


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the ROC AUC of a probability column rounded to four decimals, with ties counting as half."""
    positives = F.col("hits").cast("double")
    negatives = F.col("misses")
    histogram = predictions.groupBy(F.round(score_col, 4).alias("score")).agg(
        F.count_if(F.col(label_col)).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    # The unpartitioned window is safe because the histogram has at most 10,001 rows.
    ranked = histogram.withColumn(
        "beaten", F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    )
    auc = F.try_divide(
        F.sum(positives * F.col("beaten")), F.sum(positives) * F.sum(negatives)
    )
    return ranked.agg(
        F.sum(F.col("hits") + negatives).alias("tested"), auc.alias("area_under_roc")
    )


def report(metrics: DataFrame, path: str) -> None:
    """Write a single row of metrics as JSON and log it."""
    log.info(
        "Held-out metrics in %s: %s", path, export_json(metrics, path).first().asDict()
    )
