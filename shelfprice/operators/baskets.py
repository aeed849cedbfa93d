"""Store selection for baskets. A basket is the distinct barcodes that one known client scanned on one UTC date.

Stores are ranked by the number of basket items they price (descending), then by total cost, then by
chain and banner.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import total
from shelfprice.operators.comparison import build_price_ladders
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys, get_parallelism
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BANNER, BARCODE, CHAIN, STORE_KEY, TOTAL_TYPE

BASKET = ["client_id", "basket_date"]
# Baskets with at most this many priced items are collected into a single row for planning.
SMALL_BASKET = 5000
# Target number of store prices aggregated per task. A task holds at most one running total per price.
OFFERS_PER_TASK = 250_000


def build_basket_items(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per basket and barcode with its price `ladder`, which is null if no store prices it."""
    scans = requests.filter(F.col("client_id").isNotNull())
    items = scans.select(
        "client_id",
        F.to_date("requested_at").alias("basket_date"),
        F.col("codigo_barras").alias(BARCODE),
    )
    return lookup_join(
        items.distinct(),
        build_price_ladders(prices).select(BARCODE, "ladder"),
        [BARCODE],
        "left",
    )


def find_cheapest_store(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Select the best single store for each basket. `split_total` sums the lowest price of each item it covers.

    Totals per basket and store far outnumber the items. Items are therefore repartitioned by basket up front,
    with the partition count sized from the number of offers, so that the totals are never shuffled.
    """
    items = materialize(build_basket_items(requests, prices))
    offer_count = items.agg(
        F.zeroifnull(F.sum(F.greatest(F.size(f"ladder.{CHAIN}"), F.lit(1))))
    ).first()[0]
    items = items.repartition(
        max(get_parallelism(items.sparkSession), offer_count // OFFERS_PER_TASK + 1),
        *BASKET,
    )
    offers = items.select(
        *BASKET,
        F.get("ladder", 0)["price"].alias("lowest"),
        F.posexplode_outer("ladder"),
    )
    store_totals = offers.groupBy(*BASKET, *(f"col.{name}" for name in STORE_KEY)).agg(
        # Count each item once: under its cheapest store, or under the null store key if it is unpriced.
        F.count_if(F.zeroifnull("pos") == 0).alias("items"),
        F.count("col.price").alias("covered"),
        F.sum("col.price").cast(TOTAL_TYPE).alias("total"),
        F.sum("lowest").cast(TOTAL_TYPE).alias("split_total"),
    )
    sort_key = F.struct(
        -F.col("covered"), "total", *STORE_KEY, "covered", "split_total"
    )
    best_stores = store_totals.groupBy(*BASKET).agg(
        F.sum("items").alias("basket_size"), F.min(sort_key).alias("best")
    )
    best_columns = (
        f"best.{name}" for name in (*STORE_KEY, "covered", "total", "split_total")
    )
    return best_stores.select(*BASKET, "basket_size", *best_columns)


def plan_store_cover(
    requests: DataFrame, prices: DataFrame, small_basket: int = SMALL_BASKET
) -> DataFrame:
    """Plan each basket's stops by greedy set cover, repeatedly picking the best store for the remaining items.

    Large baskets advance one stop per iteration using joins and aggregates, so they are never collected
    into one task. Once at most `small_basket` priced items remain, all further stops are planned in one pass.
    """
    items = materialize(
        build_basket_items(requests, prices).withColumn("stops_made", F.lit(0))
    )
    plans = []
    while True:
        basket_sizes = items.groupBy(*BASKET).agg(F.count("ladder").alias("priced"))
        large_baskets = materialize(basket_sizes.filter(F.col("priced") > small_basket))
        plans.append(
            _plan_small_baskets(lookup_join(items, large_baskets, BASKET, "left_anti"))
        )
        if large_baskets.isEmpty():
            return reduce(DataFrame.unionByName, plans)
        items = lookup_join(items, large_baskets, BASKET, "left_semi")
        stops = materialize(_select_next_stops(items))
        plans.append(stops)
        items_with_stop = lookup_join(
            items, stops.select(*BASKET, F.struct(*STORE_KEY).alias("stop")), BASKET
        )
        is_uncovered = (
            F.col("ladder").isNull()
            | _price_at_store(F.col("ladder"), F.col("stop")).isNull()
        )
        items = materialize(
            items_with_stop.filter(is_uncovered)
            .drop("stop")
            .withColumn("stops_made", F.col("stops_made") + 1)
        )


def _select_next_stops(items: DataFrame) -> DataFrame:
    """Select the next stop for each basket using aggregates, without collecting its items."""
    offers = items.select(*BASKET, F.inline("ladder"))
    store_totals = offers.groupBy(*BASKET, *STORE_KEY).agg(
        F.count("*").alias("bought"), total("price").alias("subtotal")
    )
    best_stops = store_totals.groupBy(*BASKET).agg(
        F.min(F.struct(-F.col("bought"), "subtotal", *STORE_KEY, "bought")).alias(
            "stop"
        )
    )
    basket_sizes = items.groupBy(*BASKET, "stops_made").count()
    return _format_stops(
        best_stops.join(basket_sizes, BASKET),
        F.col("stops_made") + 1,
        F.col("count") - F.col("stop.bought"),
    )


def _plan_small_baskets(items: DataFrame) -> DataFrame:
    """Plan all remaining stops for small baskets by folding over each basket's array of price ladders."""
    baskets = (
        repartition_by_keys(items, *BASKET)
        .groupBy(*BASKET, "stops_made")
        .agg(
            F.collect_list("ladder").alias("ladders"),
            F.count_if(F.col("ladder").isNull()).alias("unpriced"),
        )
    )
    stop_type = f"struct<left: int, subtotal: {TOTAL_TYPE}, {CHAIN}: bigint, {BANNER}: bigint, bought: bigint>"

    def make_state(ladders: Column, stops: Column) -> Column:
        return F.struct(ladders.alias("ladders"), stops.alias("stops"))

    def apply_stop(state: Column, stop: Column) -> Column:
        remaining_ladders = F.filter(
            state["ladders"], lambda ladder: _price_at_store(ladder, stop).isNull()
        )
        return make_state(remaining_ladders, F.array_append(state["stops"], stop))

    def apply_best_stop(state: Column, _: Column) -> Column:
        # A one-element array holding the best stop, or an empty array once no items remain.
        best_stop = F.slice(F.sort_array(_candidate_stops(state["ladders"])), 1, 1)
        return F.aggregate(best_stop, state, apply_stop)

    # Every stop covers at least one item, so one iteration per item is enough.
    plan = F.aggregate(
        "ladders",
        make_state(F.col("ladders"), F.array().cast(f"array<{stop_type}>")),
        apply_best_stop,
    )
    stops = baskets.select(
        *BASKET,
        "stops_made",
        "unpriced",
        F.posexplode(plan["stops"]).alias("index", "stop"),
    )
    return _format_stops(
        stops,
        F.col("stops_made") + F.col("index") + 1,
        F.col("stop.left") + F.col("unpriced"),
    )


def _candidate_stops(ladders: Column) -> Column:
    """Return a stop struct for each store that prices any of the items. The best stop sorts first."""

    def build_stop(store: Column) -> Column:
        def add_item(acc: Column, ladder: Column) -> Column:
            price = _price_at_store(ladder, store)
            subtotal = (acc["subtotal"] + F.zeroifnull(price)).cast(TOTAL_TYPE)
            return F.struct(
                (acc["left"] + price.isNull().cast("int")).alias("left"),
                subtotal.alias("subtotal"),
            )

        def finish(acc: Column) -> Column:
            bought_count = (
                (F.size(ladders) - acc["left"]).cast("bigint").alias("bought")
            )
            key_columns = (store[name].alias(name) for name in STORE_KEY)
            return F.struct(
                acc["left"].alias("left"),
                acc["subtotal"].alias("subtotal"),
                *key_columns,
                bought_count,
            )

        initial_value = F.struct(
            F.lit(0).alias("left"), F.lit(0).cast(TOTAL_TYPE).alias("subtotal")
        )
        return F.aggregate(ladders, initial_value, add_item, finish)

    stores = F.array_distinct(
        F.transform(F.flatten(ladders), lambda offer: offer.dropFields("price"))
    )
    return F.transform(stores, build_stop)


def _price_at_store(ladder: Column, store: Column) -> Column:
    store_offers = F.filter(
        ladder,
        lambda offer: (offer[CHAIN] == store[CHAIN]) & (offer[BANNER] == store[BANNER]),
    )
    return F.get(store_offers, 0)["price"]


def _format_stops(stops: DataFrame, stop_no: Column, remaining: Column) -> DataFrame:
    stop_columns = (f"stop.{name}" for name in (*STORE_KEY, "bought", "subtotal"))
    return stops.select(
        *BASKET, stop_no.alias("stop_no"), *stop_columns, remaining.alias("remaining")
    )
