"""Aggregate and array statistics helpers shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.schemas import TOTAL_TYPE


def total(prices: str | Column) -> Column:
    """Return the exact sum of prices, or 0 if there are none."""
    return F.coalesce(F.sum(prices), F.lit(0)).cast(TOTAL_TYPE)


def geometric_mean(numerator: Column, denominator: Column) -> Column:
    """Return the geometric mean of `numerator / denominator` for positive values, ignoring nulls."""
    return F.exp(F.avg(F.log(numerator.cast("double") / denominator.cast("double"))))


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array: its middle value, or the mean of the middle two."""
    count = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by smallest value."""
    sort_key = F.when(
        F.col(value_col).isNotNull(),
        F.struct(-F.col(weight_col), F.col(value_col).alias("choice")),
    )
    return F.min(sort_key)["choice"]
