"""Per-chain Bloom filters for skipping lookups of barcodes that a chain does not stock.

Each is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a barcode sets a few bits within one
64-bit word. Words are table rows, so a filter of any size is built with an aggregate and probed with an
equi-join, and never has to fit on a single node. It uses two bytes per barcode and has a false positive
rate of about 1 in 250.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.ranking import top_n_per_group
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, CHAIN

_BITS_PER_BARCODE = 6
_WORDS_PER_PAGE = 64
_BARCODES_PER_PAGE = 4 * _WORDS_PER_PAGE


def build_bloom_filters(products: DataFrame) -> DataFrame:
    """Build a Bloom filter for each chain, stored as numbered pages of 64 `words`."""
    chain_barcodes = products.select(CHAIN, BARCODE).distinct()
    page_counts = materialize(
        chain_barcodes.groupBy(CHAIN).agg(
            F.ceil(F.count("*") / _BARCODES_PER_PAGE).alias("pages")
        )
    )
    positions = _with_bloom_position(
        lookup_join(chain_barcodes, page_counts, [CHAIN]), F.col(BARCODE)
    )
    words = positions.groupBy(CHAIN, "pages", "page", "slot").agg(
        F.bit_or("mask").alias("word")
    )
    words_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "word")))
    pages = words.groupBy(CHAIN, "pages", "page").agg(words_by_slot.alias("words"))
    slots = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
    return pages.withColumn(
        "words", F.transform(slots, lambda slot: F.zeroifnull(F.col("words")[slot]))
    )


def probe_bloom_filters(filters: DataFrame, requests: DataFrame) -> DataFrame:
    """Test every requested barcode against every chain's filter. `may_stock` has no false negatives."""
    chains = filters.select(CHAIN, "pages").distinct()
    chain_count = chains.count()
    numbered_chains = top_n_per_group(chains, [], [CHAIN], chain_count, "chain_no")
    chain_numbers = F.explode(F.sequence(F.lit(1), F.lit(chain_count))).alias(
        "chain_no"
    )
    probes = (
        requests.select("codigo_barras")
        .distinct()
        .select("codigo_barras", chain_numbers)
    )
    positions = _with_bloom_position(
        lookup_join(probes, numbered_chains, ["chain_no"]), F.col("codigo_barras")
    )
    words = materialize(
        filters.select(CHAIN, "page", F.posexplode("words").alias("slot", "word"))
    )
    may_stock = F.zeroifnull("word").bitwiseAND(F.col("mask")) == F.col("mask")
    probe_results = lookup_join(positions, words, [CHAIN, "page", "slot"], "left")
    return probe_results.select("codigo_barras", CHAIN, may_stock.alias("may_stock"))


def _with_bloom_position(df: DataFrame, barcode: Column) -> DataFrame:
    """Add the `page` and `slot` of the barcode's word, and its bit `mask`. `df` must have the page count in `pages`."""
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.xxhash64(barcode, F.lit(hash_index)), 64).cast("int"),
        )
        for hash_index in range(_BITS_PER_BARCODE)
    )
    return df.withColumns(
        {
            "page": F.pmod(F.xxhash64(barcode, F.lit("page")), F.col("pages")),
            "slot": F.pmod(F.xxhash64(barcode, F.lit("slot")), _WORDS_PER_PAGE).cast(
                "int"
            ),
            "mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        }
    )
