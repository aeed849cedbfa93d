"""Queries on the articles identified by served barcodes: descriptions, pack sizes, aliases and availability."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import articles, presence, similarity
from shelfprice.operators.offers import offers
from shelfprice.scaling.workspace import new_shared_path
from shelfprice.schemas import BARCODE
from shelfprice.sinks.exports import export_parquet
from shelfprice.sources.tables import read_serving_tables, read_table


def canonical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical description and brand per barcode, and count the variants across chains."""
    return articles.select_canonical_texts(read_table(spark, data_dir, "productos"))


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of served barcodes, and find barcodes that differ only in leading zeros."""
    return articles.audit_barcodes(read_table(spark, data_dir, "productos"))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pack size from each description, and compute the price per kilogram, litre or piece."""
    unit_prices_df = articles.with_unit_prices(read_table(spark, data_dir, "productos"))
    return unit_prices_df.select("id", BARCODE, "unit", "quantity", "unit_price")


def cheaper_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, suggest a cheaper article of the same kind and pack size at the same store."""
    return articles.cheaper_substitutes(offers(*read_serving_tables(spark, data_dir)))


def barcode_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes that identify the same article, linked by dropped leading zeros or shared descriptions."""
    return articles.group_equivalent_barcodes(read_table(spark, data_dir, "productos"))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate descriptions that belong to different barcodes."""
    return similarity.similar_descriptions(read_table(spark, data_dir, "productos"))


def barcode_presence_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of each chain's barcodes, and probe it with every requested barcode."""
    bloom_filters = presence.build_bloom_filters(
        read_table(spark, data_dir, "productos")
    )
    exported_filters = export_parquet(
        bloom_filters, target or new_shared_path(spark, "presence-filters")
    )
    return presence.probe_bloom_filters(
        exported_filters, read_table(spark, data_dir, "barcode_requests")
    )
