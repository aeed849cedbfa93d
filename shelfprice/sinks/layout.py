"""Parquet layouts that speed up price table lookups through partition pruning and data skipping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.schemas import BANNER, BARCODE, CHAIN, PRODUCT_FIELDS, TABLE_SCHEMAS

# A Bloom filter lets readers skip row groups that lack a barcode even when it is within their min/max range.
LOOKUP_WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{BARCODE}": "true",
    "parquet.bloom.filter.max.bytes": str(128 << 10),
}


def write_lookup_table(products: DataFrame, path: str) -> None:
    """Write the serving price table to a new folder, laid out for data skipping on barcode and store lookups.

    Each file contains one barcode range of one chain. Barcode lookups skip files using min/max statistics. Store
    lookups prune partitions by chain and skip pages by banner, since files are sorted by banner.
    """
    range_partitioned = products.repartitionByRange(
        get_parallelism(products.sparkSession), BARCODE, CHAIN
    )
    range_partitioned.sortWithinPartitions(CHAIN, BANNER, BARCODE).write.options(
        **LOOKUP_WRITE_OPTIONS
    ).partitionBy(CHAIN).parquet(path)


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_lookup_table`, adding each row's file path as `data_file`."""
    df = spark.read.schema(TABLE_SCHEMAS["productos"]).parquet(path)
    return df.select(
        "id", *PRODUCT_FIELDS, F.col("_metadata.file_path").alias("data_file")
    )


def filter_by_barcode(products: DataFrame, barcode: str) -> DataFrame:
    """Return the rows for `barcode`, using an exact string match without trimming or padding."""
    return products.filter(F.col(BARCODE) == barcode)


def filter_by_store(products: DataFrame, chain: int, banner: int) -> DataFrame:
    """Return the rows for the store identified by `chain` and `banner`."""
    return products.filter((F.col(CHAIN) == chain) & (F.col(BANNER) == banner))
