"""One-off exports. Each writes to a new folder and fails if the path already exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfprice.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA

# Pipe-delimited with a header. Quotes are doubled, backslashes are literal and null is an empty field.
CLEAN_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the output."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as JSON Lines, including null fields, and return a DataFrame that reads the output."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")


def write_clean_csv(
    products: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the six typed product fields as CSV for bulk loading, partitioned by `partition_by`."""
    products.select(*PRODUCT_FIELDS, *partition_by).write.partitionBy(
        *partition_by
    ).csv(path, **CLEAN_CSV_OPTIONS)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_clean_csv` using the product schema."""
    return spark.read.csv(
        path, PRODUCT_SCHEMA, multiLine=True, mode="FAILFAST", **CLEAN_CSV_OPTIONS
    )
