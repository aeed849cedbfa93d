"""Match each refresh run to the landed archive it fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.times import local_weekday
from shelfprice.rules import WEEKDAY_FEEDS
from shelfprice.scaling.ranking import forward_fill


def select_feeds(
    runs_df: DataFrame,
    archives_df: DataFrame,
    weekday_feeds: Sequence[str] = WEEKDAY_FEEDS,
) -> DataFrame:
    """Add each run's local `weekday`, that day's `feed`, and the matching archive's `archive_id` and `landed_at`.

    The match is the latest archive for the run's market and feed that landed at or before the run, or null.
    This as-of join unions runs and landings into one timeline, so it scales linearly with both inputs.
    """
    weekday = local_weekday(F.col("run_at"))
    run_events_df = runs_df.withColumns(
        {
            "weekday": weekday,
            "feed": F.get(F.lit(list(weekday_feeds)), weekday),
            "time": F.col("run_at"),
        }
    )
    landing_events_df = archives_df.select(
        "market_id",
        "feed",
        F.col("landed_at").alias("time"),
        F.struct("archive_id", "landed_at").alias("landing"),
    )
    timeline_df = run_events_df.unionByName(landing_events_df, allowMissingColumns=True)
    # Nulls sort first, so a landing precedes a run with the same timestamp.
    order_by = ["time", "run_id", "landing"]
    filled_df = forward_fill(
        timeline_df, ["market_id", "feed"], order_by, F.col("landing"), "fetched"
    )
    return filled_df.filter(F.col("run_id").isNotNull()).select(
        *runs_df.columns, "weekday", "feed", "fetched.*"
    )
