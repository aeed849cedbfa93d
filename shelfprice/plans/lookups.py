"""Queries for barcode lookups and description searches."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import offers, search, spelling, word_search
from shelfprice.operators.catalog import build_daily_catalog
from shelfprice.operators.stores import daily_stores
from shelfprice.rules import DEFAULT_SEARCH_LIMIT
from shelfprice.scaling.workspace import new_shared_path
from shelfprice.sinks.exports import export_json
from shelfprice.sources.tables import read_raw_products, read_serving_tables, read_table


def lookup_barcode(
    spark: SparkSession, data_dir: str, barcode: str = "2000000000176"
) -> DataFrame:
    """Return the cheapest offer at each store for the given barcode."""
    return offers.lookup(*read_serving_tables(spark, data_dir), barcode)


def product_store_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers as flat rows, joined with the store name and URL."""
    return offers.build_offer_rows(*read_serving_tables(spark, data_dir))


def product_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a nested price comparison document per barcode as JSON, and return the documents."""
    documents = offers.documents(offers.offers(*read_serving_tables(spark, data_dir)))
    return export_json(documents, target or new_shared_path(spark, "documents"))


def feed_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily price comparison documents end to end from the raw store and product records."""
    catalog = build_daily_catalog(read_raw_products(spark, data_dir))
    stores = daily_stores(read_table(spark, data_dir, "raw_comercios"))
    return offers.documents(
        offers.get_catalog_offers(catalog, stores, within=["feed_date"]),
        within=["feed_date"],
    )


def answer_barcode_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a JSON response for each logged barcode request: the product document or a not-found message."""
    responses = offers.answer_requests(
        *read_serving_tables(spark, data_dir),
        read_table(spark, data_dir, "barcode_requests")
    )
    return export_json(responses, target or new_shared_path(spark, "replies"))


def barcode_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers for all requested barcodes as flat rows."""
    return offers.lookup_requested_barcodes(
        *read_serving_tables(spark, data_dir),
        read_table(spark, data_dir, "barcode_requests")
    )


def barcode_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested barcodes that have no offer, with the request count and cause for each."""
    return offers.misses(
        *read_serving_tables(spark, data_dir),
        read_table(spark, data_dir, "barcode_requests")
    )


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in the serving table that have no matching row in the store table."""
    return offers.orphans(*read_serving_tables(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and availability of each product in the serving table."""
    return search.summarize_prices(read_table(spark, data_dir, "productos"))


def search_description(
    spark: SparkSession,
    data_dir: str,
    term: str = "leche",
    limit: int | None = DEFAULT_SEARCH_LIMIT,
) -> DataFrame:
    """Find the products whose description matches a term, the most widely available first."""
    return search.search(read_table(spark, data_dir, "productos"), term, limit)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each logged search, applying its term, wildcards and limit."""
    return search.answer_searches(*_read_products_and_searches(spark, data_dir))


def search_best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offer and its store among each logged search's results."""
    return search.find_best_offers_per_search(
        *read_serving_tables(spark, data_dir),
        read_table(spark, data_dir, "search_requests")
    )


def search_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged search as a whole-word match, ignoring word order, case and accents."""
    return word_search.search_by_words(*_read_products_and_searches(spark, data_dir))


def search_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections from the catalog vocabulary for search words not found in any description."""
    return spelling.suggest_words(*_read_products_and_searches(spark, data_dir))


def search_miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zero-result search terms and whether looser matching or a larger catalog would help."""
    return word_search.find_search_misses(*_read_products_and_searches(spark, data_dir))


def _read_products_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "productos"), read_table(
        spark, data_dir, "search_requests"
    )
