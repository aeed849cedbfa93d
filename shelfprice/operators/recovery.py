"""Measure the data lost to the load rules and identify dropped records that can be recovered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import weighted_mode
from shelfprice.functions.parsing import parse_local_price, trimmed
from shelfprice.operators.catalog import get_daily_prices
from shelfprice.operators.validation import (
    validate_records,
    with_reject_reason,
    is_storable,
    parse_fields,
    quarantined_files,
    staged_records,
    get_storable_records,
)
from shelfprice.rules import ALLOWED_CHAINS
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import (
    BANNER,
    BARCODE,
    CHAIN,
    DESCRIPTION,
    PRICE,
    PRODUCT_KEY,
    RECORD_KEY,
    STORE_KEY,
)


def find_salvageable_rows(
    raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """List the catalog rows that would be `restored` or `cheaper` if only unstorable records were dropped."""
    quarantined = quarantined_files(raw, allowed_chains).withColumn(
        "quarantined", F.lit(True)
    )
    records = lookup_join(
        get_storable_records(raw, allowed_chains), quarantined, ["source_file"], "left"
    )
    lenient_price = F.min(PRICE)
    strict_price = F.min(F.when(F.col("quarantined").isNull(), F.col(PRICE)))
    compared = records.groupBy("feed_date", *STORE_KEY, BARCODE).agg(
        F.when(strict_price.isNull(), "restored")
        .when(lenient_price < strict_price, "cheaper")
        .alias("gain"),
        lenient_price.alias("lenient_price"),
        strict_price.alias("strict_price"),
    )
    return compared.filter(F.col("gain").isNotNull())


def measure_allowlist_impact(
    raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Count the stores, new barcodes and lower prices that each chain outside the allowlist would add."""
    required_cols = [*PRODUCT_KEY, PRICE, DESCRIPTION]
    usable = with_columns_no_pushdown(
        parse_fields(raw), {name: F.col(name) for name in required_cols}
    ).dropna(subset=required_cols)
    listings = materialize(
        usable.groupBy(*PRODUCT_KEY).agg(
            F.count("*").alias("records"), F.min(PRICE).alias("price")
        )
    )

    is_allowed = F.col(CHAIN).isin(*allowed_chains)
    allowed_prices = (
        listings.filter(is_allowed)
        .groupBy(BARCODE)
        .agg(F.min("price").alias("admitted_price"))
    )
    excluded = listings.filter(~is_allowed)
    chain_counts = excluded.groupBy(CHAIN).agg(
        F.sum("records").alias("records"), F.count_distinct(BANNER).alias("stores")
    )
    barcode_counts = (
        lookup_join(
            excluded.groupBy(CHAIN, BARCODE).agg(F.min("price").alias("price")),
            allowed_prices,
            [BARCODE],
            "left",
        )
        .groupBy(CHAIN)
        .agg(
            F.count("*").alias("barcodes"),
            F.count_if(F.col("admitted_price").isNull()).alias("new_barcodes"),
            F.count_if(F.col("price") < F.col("admitted_price")).alias(
                "cheaper_barcodes"
            ),
        )
    )
    return chain_counts.join(barcode_counts, CHAIN)


def recover_barcodes(
    raw: DataFrame, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Impute each missing barcode with the most frequent barcode for the same chain and description."""
    join_keys = [CHAIN, DESCRIPTION]
    missing_barcode = parse_fields(raw.filter(trimmed(F.col(BARCODE)).isNull())).select(
        *RECORD_KEY, *join_keys
    )
    eligible = materialize(missing_barcode.distinct()).filter(
        F.col(CHAIN).isin(*allowed_chains) & F.col(DESCRIPTION).isNotNull()
    )
    barcode_counts = (
        staged_records(raw, allowed_chains).groupBy(*join_keys, BARCODE).count()
    )
    modal_barcodes = barcode_counts.groupBy(*join_keys).agg(
        F.count("*").alias("candidates"),
        weighted_mode(BARCODE, "count").alias(BARCODE),
        F.max("count").alias("evidence"),
    )
    imputed = lookup_join(eligible, modal_barcodes, join_keys, "left").fillna(
        0, ["candidates", "evidence"]
    )
    return imputed.select(*RECORD_KEY, *join_keys, "candidates", BARCODE, "evidence")


def repair_prices(
    raw: DataFrame, max_ratio: int = 2, allowed_chains: Sequence[int] = ALLOWED_CHAINS
) -> DataFrame:
    """Reparse and revalidate records rejected for a price with a peso sign or comma, such as `$99` or `1.234,50`.

    `status` is repaired only if the record would now load. Otherwise `repaired_price` is null and `status` is
    unreadable (the price cannot be parsed), unstorable, or the next validation rule that the record fails.
    A repaired price is `plausible` if it is within a factor of `max_ratio` of the `catalog_price` from the store's
    other branches that day. `plausible` and `catalog_price` are both null if those branches reported no price.
    """
    join_keys = ["feed_date", *STORE_KEY, BARCODE]
    in_local_format = raw.filter(
        F.col(PRICE).contains("$") | F.col(PRICE).contains(",")
    )
    rejected = (
        with_reject_reason(in_local_format, allowed_chains)
        .filter("reject_reason = 'sin_precio'")
        .drop("reject_reason")
    )
    raw_price = trimmed(F.col(PRICE))
    reparsed = with_columns_no_pushdown(
        rejected,
        {"sent_price": raw_price, PRICE: parse_local_price(raw_price).cast("string")},
    )
    status = (
        F.when(F.col(PRICE).isNull(), "unreadable")
        .when(F.col("unstorable"), "unstorable")
        .otherwise(F.coalesce("reject_reason", F.lit("repaired")))
    )
    result_cols = status.alias("status"), F.when(is_storable(), F.col(PRICE)).alias(
        "repaired_price"
    )
    validated = validate_records(reparsed, allowed_chains)
    repaired = materialize(
        validated.select(*RECORD_KEY, *join_keys, "sent_price", *result_cols).distinct()
    )
    catalog = get_daily_prices(raw, allowed_chains).withColumnRenamed(
        "price", "catalog_price"
    )
    price = F.col("repaired_price")
    catalog_price = F.col("catalog_price")
    is_within_ratio = (F.abs(price) <= F.abs(catalog_price) * max_ratio) & (
        F.abs(catalog_price) <= F.abs(price) * max_ratio
    )
    is_plausible = is_within_ratio & (F.signum(price) == F.signum(catalog_price))
    compared = lookup_join(repaired, catalog, join_keys, "left")
    return compared.select(
        *repaired.columns, catalog_price, is_plausible.alias("plausible")
    )
