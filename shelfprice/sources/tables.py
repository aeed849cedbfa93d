"""Batch and streaming readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only as a glob, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_serving_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the price and store serving tables."""
    return read_table(spark, data_dir, "productos"), read_table(
        spark, data_dir, "comercios"
    )


def read_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product records delivered by the chains."""
    return read_table(spark, data_dir, "raw_productos")
