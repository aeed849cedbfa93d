"""Barcode-level product attributes: canonical text, validation status, pack size and equivalent barcodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import median_of_sorted, weighted_mode
from shelfprice.functions.barcodes import barcode_status, padded, strip_leading_zeros
from shelfprice.functions.parsing import empty_to_null
from shelfprice.functions.text import (
    extract_pack_size,
    parse_pack_size,
    extract_name_words,
    words,
)
from shelfprice.scaling.components import connected_components
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, BRAND, DESCRIPTION, PRICE, PRICE_TYPE, STORE_KEY

_MIN_ABBREVIATION_LENGTH = 4


def select_canonical_texts(products: DataFrame) -> DataFrame:
    """Select the most frequent description and, independently, the most frequent brand for each barcode."""
    variant_counts = products.groupBy(BARCODE, DESCRIPTION, BRAND).count()
    # Each row counts either a description or a brand; the other column is null.
    value_counts = variant_counts.groupingSets(
        [[BARCODE, DESCRIPTION], [BARCODE, BRAND]], BARCODE, DESCRIPTION, BRAND
    ).agg(F.sum("count").alias("tally"))
    description_count = F.when(F.col(DESCRIPTION).isNotNull(), F.col("tally"))
    return value_counts.groupBy(BARCODE).agg(
        F.sum(description_count).alias("records"),
        weighted_mode(DESCRIPTION, "tally").alias("descripcion"),
        F.max(description_count).alias("votes"),
        weighted_mode(BRAND, "tally").alias("marca"),
        F.count(DESCRIPTION).alias("descriptions"),
        F.count(BRAND).alias("brands"),
    )


def audit_barcodes(products: DataFrame) -> DataFrame:
    """Validate each distinct barcode and count its variants (`spellings`) that differ only in leading zeros."""
    barcode = F.col(BARCODE)
    barcode_counts = products.groupBy(BARCODE).agg(F.count("*").alias("records"))
    validated = barcode_counts.withColumns(
        {"status": barcode_status(barcode), "padded": padded(barcode)}
    )
    # A padded value has at most 14 variants. A barcode with no padded value gets its own window partition.
    return validated.withColumn(
        "spellings",
        F.count("*").over(Window.partitionBy(F.coalesce("padded", barcode))),
    )


def with_unit_prices(products: DataFrame) -> DataFrame:
    """Add the `unit` and `quantity` of the last pack size in each description, and the derived `unit_price`."""
    extracted = with_columns_no_pushdown(
        products, {"size": extract_pack_size(F.col(DESCRIPTION))}
    )
    parsed = with_columns_no_pushdown(
        extracted, {"size": parse_pack_size(F.col("size"))}
    ).select(*products.columns, "size.*")
    return parsed.withColumn(
        "unit_price", F.try_divide(F.col(PRICE).cast("double"), "quantity")
    )


def cheaper_substitutes(offers: DataFrame, factor: int = 5) -> DataFrame:
    """For each offer, find the cheapest product with the same `kind`, pack size and store, if it costs less.

    `kind` is the sorted words of the description, excluding the size and the brand. A price is treated as a
    data error, and never recommended, if it is at least `factor` times below the offer's price, or at least
    `factor` times above or below the median of a barcode priced by three or more stores. Offers with such an
    outlier price, or without a kind, a size or a positive price, are excluded.
    """
    group_key = [*STORE_KEY, "kind", "unit", "quantity"]
    price = F.col("price")
    items = materialize(
        _get_comparable_offers(offers, factor).select(*group_key, BARCODE, "price")
    ).dropna(subset=group_key)
    price_levels = items.groupBy(*group_key, "price").agg(F.min(BARCODE).alias(BARCODE))
    # Scan each group's distinct prices in descending order. A price becomes a candidate below `price * factor`.
    scan_rows = price_levels.withColumn("is_candidate", F.explode(F.lit([False, True])))
    is_candidate = F.col("is_candidate")
    price_desc_window = Window.partitionBy(*group_key).orderBy(
        F.when(is_candidate, price * factor).otherwise(price).desc(), is_candidate
    )
    cheapest = F.min(F.when(is_candidate, F.struct("price", BARCODE))).over(
        price_desc_window
    )
    substitutes = scan_rows.withColumn("cheapest", cheapest).filter(
        ~is_candidate & (F.col("cheapest.price") < price)
    )
    return lookup_join(items, substitutes.drop(BARCODE), [*group_key, "price"]).select(
        *STORE_KEY,
        BARCODE,
        "kind",
        "price",
        F.col("cheapest")[BARCODE].alias("substitute"),
        F.col("cheapest.price").alias("substitute_price"),
        (price - F.col("cheapest.price")).cast(PRICE_TYPE).alias("saving"),
    )


def group_equivalent_barcodes(products: DataFrame, max_shared: int = 10) -> DataFrame:
    """Group barcodes that identify the same product, using connected components.

    Two barcodes are linked if they differ only in leading zeros, or share a description used by at most
    `max_shared` barcodes. More common descriptions are treated as placeholders. Each barcode gets an edge
    only to the smallest matching barcode, which yields the same components as linking all pairs.
    """
    descriptions = materialize(products.select(BARCODE, DESCRIPTION).distinct())
    barcodes = descriptions.select(BARCODE).distinct()
    description_edges = _link_to_min_barcode(descriptions, DESCRIPTION, max_shared)
    number_edges = _link_to_min_barcode(
        barcodes.withColumn("number", strip_leading_zeros(F.col(BARCODE))), "number"
    )
    components = connected_components(description_edges.union(number_edges)).toDF(
        BARCODE, "group_id"
    )

    grouped = barcodes.join(components, BARCODE, "left").withColumn(
        "group_id", F.coalesce("group_id", BARCODE)
    )
    with_counts = lookup_join(
        grouped, components.groupBy("group_id").count(), ["group_id"], "left"
    )
    return with_counts.select(
        BARCODE, "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def _get_comparable_offers(offers: DataFrame, factor: int) -> DataFrame:
    """Return offers with a positive, non-outlier `price`, adding `kind` and pack size.

    Expects at most one offer per store and barcode.
    """
    price = F.col(PRICE)
    sorted_prices = F.col("ladder")
    barcode_window = Window.partitionBy(BARCODE)
    enriched = offers.filter(price > 0).withColumns(
        {
            "ladder": F.sort_array(F.collect_list(price).over(barcode_window)),
            "brands": F.array_join(F.collect_set(BRAND).over(barcode_window), " "),
        }
    )
    is_outlier = (F.size(sorted_prices) >= 3) & (
        (price >= median_of_sorted(sorted_prices) * factor)
        | (price * factor <= median_of_sorted(sorted_prices))
    )
    valid_offers = with_columns_no_pushdown(
        enriched.filter(~is_outlier).drop("ladder"), {"brands": words(F.col("brands"))}
    )

    def is_non_brand_word(word: Column) -> Column:
        may_be_abbreviation = F.length(word) >= _MIN_ABBREVIATION_LENGTH
        return ~F.exists(
            "brands",
            lambda brand: (brand == word)
            | (may_be_abbreviation & brand.startswith(word)),
        )

    non_brand_words = F.sort_array(
        F.array_distinct(
            F.filter(extract_name_words(F.col(DESCRIPTION)), is_non_brand_word)
        )
    )
    return with_unit_prices(valid_offers).withColumns(
        {"kind": empty_to_null(F.array_join(non_brand_words, " ")), "price": price}
    )


def _link_to_min_barcode(
    barcodes: DataFrame, join_key: str, max_shared: int | None = None
) -> DataFrame:
    groups = barcodes.groupBy(join_key).agg(
        F.count("*").alias("sharing"), F.min(BARCODE).alias("smallest")
    )
    group_size = F.col("sharing")
    eligible_groups = groups.filter(
        group_size > 1 if max_shared is None else group_size.between(2, max_shared)
    )
    return lookup_join(barcodes, eligible_groups, [join_key]).select(
        BARCODE, "smallest"
    )
