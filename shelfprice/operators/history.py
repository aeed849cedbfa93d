"""Price history, derived from catalogs with one row per `feed_date`, store and barcode.

Windows over catalog rows are partitioned by store and barcode, so each partition has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import geometric_mean
from shelfprice.functions.times import serving_day
from shelfprice.operators.offers import filter_to_listed_stores, response_status
from shelfprice.scaling.joins import lookup_join
from shelfprice.schemas import (
    BARCODE,
    BRAND,
    CHAIN,
    DESCRIPTION,
    PRICE,
    PRICE_TYPE,
    PRODUCT_KEY,
    STORE_KEY,
)


def price_history_window() -> WindowSpec:
    """Return a window partitioned by store and barcode and ordered by `feed_date`."""
    return Window.partitionBy(*PRODUCT_KEY).orderBy("feed_date")


def with_load_calendar(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `load_no`, `previous_date` and `next_date`, based on the distinct feed dates in `df`.

    `df` is scanned twice, so it should be a stored table.
    """
    feed_dates = df.select(*within, "feed_date").distinct()
    date_arrays = feed_dates.groupBy(*within).agg(
        F.sort_array(F.collect_list("feed_date")).alias("days")
    )
    calendar = date_arrays.select(
        "*", F.posexplode("days").alias("load_no", "feed_date")
    ).withColumns(
        {
            "previous_date": F.get("days", F.col("load_no") - 1),
            "next_date": F.get("days", F.col("load_no") + 1),
        }
    )
    # Safe to broadcast: one row per day, or per day and allowed chain, regardless of catalog size.
    return df.join(F.broadcast(calendar.drop("days")), [*within, "feed_date"])


def diff_consecutive_loads(catalog: DataFrame) -> DataFrame:
    """Return the changes between consecutive loads: `added`, `removed`, `repriced` or `retexted`."""
    text_fields = F.struct(DESCRIPTION, BRAND)
    history = with_load_calendar(catalog).withColumns(
        {
            "was_there": F.lag("feed_date")
            .over(price_history_window())
            .eqNullSafe(F.col("previous_date")),
            "stays": F.lead("feed_date")
            .over(price_history_window())
            .eqNullSafe(F.col("next_date")),
            "old_price": F.lag(PRICE).over(price_history_window()),
            "old_texts": F.lag(text_fields).over(price_history_window()),
        }
    )
    change_type = (
        F.when(~F.col("was_there"), "added")
        .when(F.col(PRICE) != F.col("old_price"), "repriced")
        .when(text_fields != F.col("old_texts"), "retexted")
    )

    def build_event(*values: Column) -> Column:
        field_names = ("feed_date", "previous_date", "change", "old_price", "new_price")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, field_names))
        )

    # Each row emits up to two events: a change since the previous load and a removal in the next load.
    feed_date = F.col("feed_date")
    old_price = F.when(F.col("was_there"), F.col("old_price"))
    upsert_event = build_event(
        feed_date, F.col("previous_date"), change_type, old_price, F.col(PRICE)
    )
    removal_type = F.when(~F.col("stays"), "removed")
    removal_event = build_event(
        F.col("next_date"),
        feed_date,
        removal_type,
        F.col(PRICE),
        F.lit(None).cast(PRICE_TYPE),
    )
    events = history.select(
        *PRODUCT_KEY, F.inline(F.array(upsert_event, removal_event))
    ).filter(F.col("change").isNotNull())
    return events.select(
        "feed_date",
        "previous_date",
        *STORE_KEY,
        BARCODE,
        "change",
        "old_price",
        "new_price"
    )


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Merge consecutive loads with the same price into SCD Type 2 intervals. `valid_to` is exclusive, null if current."""
    same_price_window = Window.partitionBy(*PRODUCT_KEY, "price").orderBy("load_no")
    runs = with_load_calendar(prices).withColumn(
        "run", F.col("load_no") - F.row_number().over(same_price_window)
    )
    intervals = runs.groupBy(*PRODUCT_KEY, "price", "run").agg(
        F.min("feed_date").alias("valid_from"),
        F.max_by("next_date", "load_no").alias("valid_to"),
        F.count("*").alias("loads"),
    )
    return intervals.select(
        *STORE_KEY, BARCODE, "valid_from", "valid_to", "price", "loads"
    )


def compute_chained_index(prices: DataFrame) -> DataFrame:
    """Compute each chain's price index (base 100), linking days by the geometric mean of matched price ratios."""
    history = with_load_calendar(prices.filter("price > 0"), within=[CHAIN])
    is_matched = F.lag("feed_date").over(price_history_window()) == F.col(
        "previous_date"
    )
    price = F.col("price")
    old_price = F.col("old_price")
    daily_links = (
        history.withColumn(
            "old_price", F.when(is_matched, F.lag("price").over(price_history_window()))
        )
        .groupBy(CHAIN, "feed_date", "previous_date")
        .agg(
            F.count(old_price).alias("matched"),
            F.count_if(price > old_price).alias("raised"),
            F.count_if(price < old_price).alias("lowered"),
            F.coalesce(geometric_mean(price, old_price), F.lit(1.0)).alias("link"),
        )
    )
    cumulative_growth = F.exp(
        F.sum(F.log("link")).over(Window.partitionBy(CHAIN).orderBy("feed_date"))
    )
    return daily_links.withColumn("price_index", 100 * cumulative_growth)


def answer_as_of(
    requests: DataFrame, prices: DataFrame, stores: DataFrame, load_dates: DataFrame
) -> DataFrame:
    """Answer each barcode request from the daily snapshot in effect at request time.

    The snapshot depends only on the request's day, so the as-of join runs on a calendar table and the
    requests themselves need only equi-joins.
    """
    request_days = requests.select(
        "request_id",
        F.col("codigo_barras").alias(BARCODE),
        serving_day(F.col("requested_at")).alias("day"),
    )
    # Safe to broadcast: the calendar has one row per day.
    dated_requests = request_days.distinct().join(
        F.broadcast(_resolve_as_of_dates(request_days.select("day"), load_dates)), "day"
    )
    price_ranges = (
        filter_to_listed_stores(prices, stores, within=["feed_date"])
        .groupBy("feed_date", BARCODE)
        .agg(
            F.count("*").alias("offers"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )
    return lookup_join(
        dated_requests, price_ranges, ["feed_date", BARCODE], "left"
    ).select(
        "request_id",
        "feed_date",
        response_status(F.col("offers")).alias("status"),
        F.zeroifnull("offers").alias("offers"),
        "lowest_price",
        "highest_price",
    )


def _resolve_as_of_dates(days: DataFrame, load_dates: DataFrame) -> DataFrame:
    """Map each distinct `day` to the latest `feed_date` on or before it, or to null if there is none."""
    dates = days.unionByName(
        load_dates.select("feed_date"), allowMissingColumns=True
    ).distinct()
    calendar = dates.agg(
        F.collect_list("day").alias("days"), F.collect_list("feed_date").alias("loads")
    )
    as_of_date = F.array_max(
        F.filter("loads", lambda load_date: load_date <= F.col("day"))
    )
    return calendar.select("loads", F.explode("days").alias("day")).select(
        "day", as_of_date.alias("feed_date")
    )
