"""Barcode lookups that return a product's price at every store.

An *offer* is the cheapest row for a barcode at a store listed in the store table. *Orphans* are product
rows with no matching store; they remain in the price table but are excluded from offers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.display import (
    NamePrefixes,
    format_display_name,
    display_price,
    to_json_with_nulls,
    resolve_store_name,
)
from shelfprice.operators.catalog import cheapest, get_lowest_prices
from shelfprice.rules import (
    NAME_PREFIXES,
    NOT_FOUND_MESSAGE,
    STATUS_FOUND,
    STATUS_NOT_FOUND,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.schemas import (
    BANNER,
    BANNER_NAME,
    BANNER_URL,
    BARCODE,
    BRAND,
    CHAIN,
    DESCRIPTION,
    LEGAL_NAME,
    PRICE,
    STORE_KEY,
)

# Each request is joined to a full document, so requests for a hot barcode are split into small slices to limit skew.
_REQUESTS_PER_SLICE = 10_000


def get_store_display_fields(
    stores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each store's key with the `comercio_nombre` and `comercio_url` shown in lookup results."""
    store_name = resolve_store_name(F.col(BANNER_NAME), F.col(LEGAL_NAME))
    return stores.select(
        *within,
        *STORE_KEY,
        store_name.alias("comercio_nombre"),
        F.col(BANNER_URL).alias("comercio_url"),
    )


def filter_to_listed_stores(
    products: DataFrame, stores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep only the product rows that have a matching store in `stores`."""
    join_keys = [*within, *STORE_KEY]
    return lookup_join(products, stores.select(*join_keys), join_keys, "left_semi")


def with_listed_flag(
    products: DataFrame, stores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add a `listed` flag, which is false for rows with no matching store."""
    join_keys = [*within, *STORE_KEY]
    listed_stores = stores.select(*join_keys, F.lit(True).alias("listed"))
    return lookup_join(products, listed_stores, join_keys, "left").fillna(
        {"listed": False}
    )


def get_catalog_offers(
    catalog: DataFrame, stores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the offers from a table that is already deduplicated by store and barcode."""
    return lookup_join(
        catalog, get_store_display_fields(stores, within), [*within, *STORE_KEY]
    )


def offers(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the offers from a price table that may have multiple rows per store and barcode."""
    return get_catalog_offers(cheapest(products), stores)


def build_offer_rows(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return all `offers` in the flat schema used for lookup results."""
    return offers(products, stores).select(
        F.col(BARCODE).alias("codigo_barras"),
        F.col(DESCRIPTION).alias("descripcion"),
        F.col(BRAND).alias("marca"),
        F.col(PRICE).cast("double").alias("precio_lista"),
        *STORE_KEY,
        "comercio_nombre",
        "comercio_url",
    )


def lookup(products: DataFrame, stores: DataFrame, barcode: str) -> DataFrame:
    """Return the offers for one barcode, ordered by chain and banner."""
    return build_offer_rows(products.filter(F.col(BARCODE) == barcode), stores).orderBy(
        *STORE_KEY
    )


def lookup_requested_barcodes(
    products: DataFrame, stores: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the offers for each distinct requested barcode."""
    return build_offer_rows(_filter_to_requested_barcodes(products, requests), stores)


def documents(
    offers_df: DataFrame,
    within: Sequence[str] = (),
    prefixes: NamePrefixes = NAME_PREFIXES,
) -> DataFrame:
    """Nest offers into one price comparison document per barcode, with at most one entry per listed store.

    Entries are ordered by chain and banner. The product name and brand come from the first entry.
    """
    entry = F.struct(
        F.col(CHAIN).cast("string").alias(CHAIN),
        F.col(BANNER).cast("string").alias(BANNER),
        format_display_name(F.col(CHAIN), F.col("comercio_nombre"), prefixes).alias(
            "nombre_comercio"
        ),
        display_price(F.col(PRICE)).alias("precio_producto"),
    )
    sorted_offers = F.sort_array(
        F.collect_list(F.struct(*STORE_KEY, DESCRIPTION, BRAND, entry.alias("entry")))
    )
    # collect_list gains nothing from partial aggregation, so shuffle the flat rows and collect them once.
    nested = (
        offers_df.repartition(BARCODE, *within)
        .groupBy(BARCODE, *within)
        .agg(sorted_offers.alias("offers"))
    )
    first_offer = F.col("offers")[0]
    return nested.select(
        *within,
        BARCODE,
        first_offer[DESCRIPTION].alias("nombre_producto"),
        F.coalesce(first_offer[BRAND], F.lit("")).alias("marca_producto"),
        F.col("offers.entry").alias("comercios"),
    )


def response_status(offer_count: Column) -> Column:
    """Return the lookup status code for `offer_count`, treating null as zero."""
    return F.when(offer_count > 0, STATUS_FOUND).otherwise(STATUS_NOT_FOUND)


def answer_requests(
    products: DataFrame, stores: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return a status and a JSON `body` for each request: the barcode's document, or a not-found message.

    Each document is built and serialized once, regardless of how many times it was requested.
    """
    matched_documents = documents(
        offers(_filter_to_requested_barcodes(products, requests), stores)
    )
    responses = matched_documents.select(
        F.col(BARCODE).alias("codigo_barras"),
        "nombre_producto",
        F.size("comercios").cast("bigint").alias("offers"),
        to_json_with_nulls(F.struct(*matched_documents.columns)).alias("body"),
    )
    distinct_requests = requests.select("request_id", "codigo_barras").distinct()
    not_found_body = to_json_with_nulls(
        F.struct(
            F.lit(NOT_FOUND_MESSAGE).alias("error"),
            F.col("codigo_barras").alias(BARCODE),
        )
    )
    return lookup_join(
        distinct_requests, responses, ["codigo_barras"], "left", _REQUESTS_PER_SLICE
    ).select(
        "request_id",
        "codigo_barras",
        response_status(F.col("offers")).alias("status"),
        "nombre_producto",
        F.zeroifnull("offers").alias("offers"),
        F.coalesce("body", not_found_body).alias("body"),
    )


def answer_barcode(products: DataFrame, stores: DataFrame, barcode: str) -> DataFrame:
    """Return the `answer_requests` response for a single `barcode`, reading only that barcode's rows."""
    request = (
        products.sparkSession.range(1)
        .toDF("request_id")
        .withColumn("codigo_barras", F.lit(barcode))
    )
    return answer_requests(
        products.filter(F.col(BARCODE) == barcode), stores, request
    ).drop("request_id")


def get_cheapest_offers(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the number of `offers` per `codigo_barras`, with the cheapest offer's store, display name and price."""
    best_offers = (
        get_catalog_offers(get_lowest_prices(products), stores)
        .groupBy(F.col(BARCODE).alias("codigo_barras"))
        .agg(
            F.count("*").alias("offers"),
            F.min(F.struct("price", *STORE_KEY, "comercio_nombre")).alias("best"),
        )
        .select("codigo_barras", "offers", "best.*")
    )
    return best_offers.select(
        "codigo_barras",
        "offers",
        *STORE_KEY,
        format_display_name(F.col(CHAIN), F.col("comercio_nombre")).alias(
            "nombre_comercio"
        ),
        display_price(F.col("price")).alias("precio_producto"),
    )


def demand(requests: DataFrame) -> DataFrame:
    """Return the number of distinct `requests` and the `last_requested_at` for each requested barcode."""
    distinct_requests = requests.select(
        "request_id", "codigo_barras", "requested_at"
    ).distinct()
    return distinct_requests.groupBy(F.col("codigo_barras").alias(BARCODE)).agg(
        F.count("*").alias("requests"), F.max("requested_at").alias("last_requested_at")
    )


def misses(products: DataFrame, stores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requested barcodes with no offer. `cause` is "orphan" if unlisted stores have them, else "unknown"."""
    known_barcodes = (
        with_listed_flag(products, stores)
        .groupBy(BARCODE)
        .agg(F.bool_or("listed").alias("offered"))
    )
    unmatched = (
        demand(requests)
        .join(known_barcodes, BARCODE, "left")
        .filter(~F.col("offered").eqNullSafe(True))
    )
    return unmatched.select(
        BARCODE,
        F.lit(NOT_FOUND_MESSAGE).alias("error"),
        "requests",
        "last_requested_at",
        F.when(F.col("offered").isNull(), "unknown").otherwise("orphan").alias("cause"),
    )


def orphans(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return product rows with no matching store, flagged `sold_elsewhere` if a listed store has the barcode."""
    orphan_rows = lookup_join(
        products, stores.select(*STORE_KEY), STORE_KEY, "left_anti"
    )
    listed_barcodes = (
        filter_to_listed_stores(products, stores)
        .select(BARCODE)
        .distinct()
        .withColumn("sold", F.lit(True))
    )
    flagged = lookup_join(orphan_rows, listed_barcodes, [BARCODE], "left")
    return flagged.select(
        *products.columns, F.col("sold").isNotNull().alias("sold_elsewhere")
    )


def _filter_to_requested_barcodes(
    products: DataFrame, requests: DataFrame
) -> DataFrame:
    barcodes = requests.select(F.col("codigo_barras").alias(BARCODE)).distinct()
    return lookup_join(products, barcodes, [BARCODE], "left_semi")
