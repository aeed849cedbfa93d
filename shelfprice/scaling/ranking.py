"""Skew-resistant ranking and forward fill that avoid processing an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.workspace import materialize

# Up to this rank, Spark applies the window group limit map-side, before the shuffle.
MAP_SIDE_RANK_LIMIT = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int | None,
    name: str = "place",
) -> DataFrame:
    """Return each group's first `limit` rows by `order` (all if None), with a 1-based rank in column `name`."""
    if limit is not None and limit <= MAP_SIDE_RANK_LIMIT:
        ranked = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows(df, keys, order, name)
    return ranked if limit is None else ranked.filter(F.col(name) <= limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order`, for groups of any size.

    Range partitioning splits large groups across partitions. Rows are numbered within each partition,
    then offset by the group's row count in the preceding partitions.
    """
    range_partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *keys, *order
    )
    rows = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    # A struct join key makes the join null-safe.
    rows = rows.withColumn("_part", F.struct(*keys, "_slice"))
    group_window = Window.partitionBy(*(f"_part.{key}" for key in keys)).orderBy(
        "_part._slice"
    )
    preceding_count = F.sum("count").over(group_window) - F.col("count")
    offsets = (
        rows.groupBy("_part").count().select("_part", preceding_count.alias("_offset"))
    )
    numbered = rows.withColumn(
        name, F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    return numbered.join(offsets, "_part").select(
        *df.columns, (F.col(name) + F.col("_offset")).cast("int").alias(name)
    )


def forward_fill(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add column `name` with each key's last non-null `value` up to the current event.

    The first `order` column must be a timestamp. Events are bucketed by key and hour, and only one value
    per bucket is carried forward to later hours, so a hot key is spread across many tasks.
    """
    hour_bucket = F.struct(
        F.struct(*keys).alias("key"), F.to_date(order[0]), F.hour(order[0])
    )
    bucketed = events.withColumns({"_hour": hour_bucket, "_value": value})
    prior_hours_window = (
        Window.partitionBy("_hour.key")
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = (
        bucketed.groupBy("_hour")
        .agg(
            F.max_by(
                "_value", F.when(F.col("_value").isNotNull(), F.struct(*order))
            ).alias("_closing")
        )
        .select(
            "_hour",
            F.last("_closing", ignorenulls=True)
            .over(prior_hours_window)
            .alias("_opening"),
        )
    )
    hour_window = Window.partitionBy("_hour").orderBy(*order)
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    filled_value = F.coalesce(
        F.last("_value", ignorenulls=True).over(running_window), "_opening"
    )
    return bucketed.join(opening_values, "_hour").select(
        *events.columns, filled_value.alias(name)
    )
