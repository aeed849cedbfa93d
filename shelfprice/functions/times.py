"""Date and time arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.rules import FEED_TIME_ZONE, REFRESH_TIME


def local_weekday(utc_time: Column, zone: str = FEED_TIME_ZONE) -> Column:
    """Return the day of the week in `zone` (Monday = 0, Sunday = 6)."""
    return F.weekday(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time))


def minutes_interval(minutes: int | Column) -> Column:
    """Return an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def floor_time(time: Column, step_minutes: int) -> Column:
    """Round `time` down to a multiple of `step_minutes` since midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return time.cast("date").cast("timestamp_ntz") + minutes_interval(
        minute_of_day - minute_of_day % step_minutes
    )


def serving_day(time: Column) -> Column:
    """Return the date of the latest daily refresh scheduled at or before `time`."""
    hour, minute = REFRESH_TIME
    return (time - minutes_interval(hour * 60 + minute)).cast("date")
