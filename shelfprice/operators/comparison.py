"""Price comparisons between stores, chains and brands.

Most take the output of `get_store_prices`, which has one row per listed store and barcode. This bounds each
barcode's group by the size of the store table, regardless of how often the barcode was reported.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import geometric_mean, median_of_sorted
from shelfprice.operators.catalog import get_lowest_prices
from shelfprice.operators.offers import filter_to_listed_stores, demand
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.ranking import top_n_per_group
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BARCODE,
    BRAND,
    CHAIN,
    MEDIAN_TYPE,
    PRICE,
    PRICE_TYPE,
    PRODUCT_KEY,
    STORE_KEY,
)


def get_store_prices(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the lowest `price` per listed store and barcode, dropping rows where that minimum is not positive."""
    return get_lowest_prices(filter_to_listed_stores(products, stores)).filter(
        F.col("price") > 0
    )


def build_price_ladders(prices: DataFrame) -> DataFrame:
    """Collect each barcode's store prices into an ascending `ladder` array, with the store count and `median_price`."""
    ladder = F.sort_array(F.collect_list(F.struct("price", *STORE_KEY)))
    ladders = prices.repartition(BARCODE).groupBy(BARCODE).agg(ladder.alias("ladder"))
    return ladders.withColumns(
        {
            "stores": F.size("ladder").cast("bigint"),
            "median_price": median_of_sorted(F.col("ladder.price")).cast(MEDIAN_TYPE),
        }
    )


def find_best_offers(prices: DataFrame) -> DataFrame:
    """Return each barcode's cheapest store, its lowest, second-lowest and highest prices, and the maximum saving."""
    best_offer = F.col("ladder")[0]
    highest_price = F.element_at("ladder", -1)["price"]
    return build_price_ladders(prices).select(
        BARCODE,
        "stores",
        *(best_offer[name].alias(name) for name in STORE_KEY),
        best_offer["price"].alias("best_price"),
        F.get("ladder", 1)["price"].alias("second_price"),
        highest_price.alias("highest_price"),
        (highest_price - best_offer["price"]).cast(PRICE_TYPE).alias("saving"),
    )


def rank_stores(prices: DataFrame) -> DataFrame:
    """Rank stores by how often they are cheapest (including ties), and compare their prices to each barcode's median."""
    multi_store_ladders = build_price_ladders(prices).filter("stores >= 2")
    offers = multi_store_ladders.select(
        F.col("ladder")[0]["price"].alias("lowest"), "median_price", F.inline("ladder")
    )
    cheapest_count = F.count_if(F.col("price") == F.col("lowest"))
    store_metrics = offers.groupBy(*STORE_KEY).agg(
        F.count("*").alias("compared"),
        cheapest_count.alias("cheapest"),
        (cheapest_count / F.count("*")).alias("cheapest_share"),
        geometric_mean(F.col("price"), F.col("median_price")).alias("relative_price"),
    )
    # An unpartitioned window is safe here because there is only one row per store.
    rank = F.rank().over(Window.orderBy(F.desc("cheapest_share")))
    return store_metrics.select(
        *STORE_KEY,
        "compared",
        "cheapest",
        "cheapest_share",
        rank.alias("place"),
        "relative_price",
    )


def find_price_outliers(prices: DataFrame, factor: float = 5) -> DataFrame:
    """Return prices at least `factor` times above or below the median of a barcode priced by three or more stores."""
    offers = (
        build_price_ladders(prices)
        .filter("stores >= 3")
        .select(BARCODE, "median_price", "stores", F.inline("ladder"))
    )
    price = F.col("price")
    median = F.col("median_price")
    multiplier = F.lit(Decimal(str(factor)))
    direction = F.when(price >= median * multiplier, "high").when(
        price * multiplier <= median, "low"
    )
    flagged = offers.select(
        *STORE_KEY,
        BARCODE,
        "price",
        "median_price",
        "stores",
        direction.alias("direction"),
    )
    return flagged.filter(F.col("direction").isNotNull())


def pivot_prices_by_chain(prices: DataFrame, chains: Sequence[int]) -> DataFrame:
    """Pivot each barcode's lowest price into one column per chain, setting `exclusive_to` if only one chain has it."""
    chain = F.col(CHAIN)
    min_prices = [
        F.min(F.when(chain == chain_id, F.col("price"))) for chain_id in chains
    ]
    return (
        prices.filter(chain.isin(*chains))
        .groupBy(BARCODE)
        .agg(
            *(
                price.alias(f"price_{chain_id}")
                for chain_id, price in zip(chains, min_prices)
            ),
            sum(price.isNotNull().cast("int") for price in min_prices).alias("chains"),
            F.when(F.min(chain) == F.max(chain), F.min(chain)).alias("exclusive_to"),
        )
    )


def find_assortment_gaps(assortment: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the `stores` that lack each barcode in `assortment`, with the number of `stores_carrying` it.

    `assortment` has one row per store and barcode. Its other columns are barcode attributes and are preserved.
    Stores are numbered so that gaps can be computed as an array difference per barcode, avoiding a cross join.
    """
    store_count = stores.count()
    numbered_stores = materialize(
        top_n_per_group(
            stores.select(*STORE_KEY), [], STORE_KEY, store_count, "store_no"
        )
    )
    barcode_columns = [name for name in assortment.columns if name not in STORE_KEY]
    by_barcode = repartition_by_keys(
        lookup_join(assortment, numbered_stores, STORE_KEY), BARCODE
    ).groupBy(*barcode_columns)
    missing_stores = F.array_except(F.sequence(F.lit(1), F.lit(store_count)), "present")
    gaps = by_barcode.agg(F.collect_list("store_no").alias("present")).select(
        *barcode_columns,
        F.size("present").cast("bigint").alias("stores_carrying"),
        F.explode(missing_stores).alias("store_no"),
    )
    return lookup_join(gaps, numbered_stores, ["store_no"]).drop("store_no")


def find_unmet_demand(
    products: DataFrame, stores: DataFrame, requests: DataFrame, top: int = 50
) -> DataFrame:
    """For each store, return the `top` most requested barcodes that it lacks and another store carries."""
    assortment = (
        filter_to_listed_stores(products, stores).select(*PRODUCT_KEY).distinct()
    )
    requested_assortment = assortment.join(
        demand(requests).select(BARCODE, "requests"), BARCODE
    )
    ranked = top_n_per_group(
        find_assortment_gaps(requested_assortment, stores),
        STORE_KEY,
        [F.desc("requests"), BARCODE],
        top,
    )
    return ranked.select(*STORE_KEY, "place", BARCODE, "requests", "stores_carrying")


def build_brand_rollup(products: DataFrame) -> DataFrame:
    """Summarize assortment size and positive prices by chain and upper-cased brand, with all subtotals."""
    positive_price = F.when(F.col(PRICE) > 0, F.col(PRICE))
    # The cube expands each input row into four, so pre-aggregate by barcode first.
    barcode_stats = products.groupBy(
        CHAIN, F.upper(F.coalesce(BRAND, F.lit(""))).alias("marca"), BARCODE
    ).agg(
        F.count("*").alias("records"),
        F.min(positive_price).alias("lowest"),
        F.max(positive_price).alias("highest"),
        F.sum(positive_price).alias("amount"),
        F.count(positive_price).alias("priced"),
    )
    totals = barcode_stats.cube(CHAIN, "marca").agg(
        F.get(
            F.lit(["chain_brand", "chain", "brand", "total"]),
            F.grouping_id().cast("int"),
        ).alias("grain"),
        F.sum("records").alias("records"),
        F.count_distinct(BARCODE).alias("barcodes"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        F.try_divide(F.sum("amount").cast("double"), F.sum("priced")).alias(
            "mean_price"
        ),
    )
    return totals.select("grain", *totals.drop("grain").columns)
