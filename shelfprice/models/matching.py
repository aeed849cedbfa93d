"""Match products across chains by text and price, for when barcodes are unreliable.

Each description variant of a listing (a "spelling" in column names) gets blocking keys that combine its pack size
with parts of its text. Its candidates are all variants from other chains that share one of these keys, regardless
of price, or that have the same pack size and contain its rarest stem. A logistic regression, which uses barcodes
only as labels, then selects the best candidate across all keys.

Candidate pairs far outnumber variants, so pairs are never materialized or shuffled. Instead, variants are grouped
by pack size and key hash bucket (a lane), and each lane is hash-partitioned into strips. Each pair of strips forms
a tile of bounded size, and every candidate pair is generated exactly once. A tile returns only its training example
counts and, in a second pass, the best candidate for each held-out variant.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.barcodes import strip_leading_zeros
from shelfprice.functions.text import (
    extract_pack_size,
    parse_pack_size,
    extract_name_words,
    words,
)
from shelfprice.models.evaluation import accuracy, is_held_out
from shelfprice.models.logistic import fit_weights
from shelfprice.models.match_tiles import (
    FEATURES,
    STEM_LENGTH,
    find_best_matches,
    counted_examples,
    listed_pairs,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import (
    repartition_by_keys,
    with_columns_no_pushdown,
)
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, BRAND, CHAIN, DESCRIPTION, PRICE

# Approximate maximum number of variants per strip. Each tile combines two strips.
_TILE_SIDE = 100_000
# Target number of pairs per tile. Lanes with hot keys are split into more strips to stay near it.
_PAIRS_PER_TILE = 16_000_000
# Pair counts are estimated from a 1-in-N sample of variants. A poor estimate only causes skewed tile sizes.
_ESTIMATED_FROM = 16
_USUAL_KEYS_PER_SPELLING = 9

_LANE = ["pack", "lane"]
_TILE = [*_LANE, "low_strip", "high_strip"]
_EXAMPLES = ", ".join(
    [*(f"{name} double" for name in FEATURES), "is_match boolean", "pairs bigint"]
)
_CHOICES = (
    f"{CHAIN} bigint, {BARCODE} string, "
    "score double, likeness bigint, other_spelling bigint, match_comercio bigint, match_producto string"
)
_UNTRAINED = 0.0, {"coverage": 1.0, "same_size": 1.0}


def match_listings(products: DataFrame) -> DataFrame:
    """Return the most likely match among other chains' listings for each held-out chain and barcode."""
    variants = materialize(_build_description_variants(products))
    members, stems = _build_tiles(variants)
    barcode = F.col(BARCODE)

    training = members.filter(~is_held_out(barcode)).withColumn(
        BARCODE, strip_leading_zeros(barcode)
    )
    examples = _apply_per_tile(
        training.drop("spelling"), stems, counted_examples, _EXAMPLES
    )
    model = (
        fit_weights(examples, list(FEATURES), "is_match", copies="pairs") or _UNTRAINED
    )

    scoring_input = members.withColumn("seeks", is_held_out(barcode).eqNullSafe(True))
    tile_matches = _apply_per_tile(
        scoring_input,
        stems,
        lambda tile, tile_stems: find_best_matches(tile, tile_stems, *model),
        _CHOICES,
    )
    # Break ties between candidates with similar stems by preferring the fewest differing whole words.
    ranking_key = F.struct(
        "score", "likeness", "other_spelling", "match_comercio", "match_producto"
    )
    best_matches = tile_matches.groupBy(CHAIN, BARCODE).agg(
        F.max(ranking_key).alias("best")
    )
    matched = _get_held_out_listings(variants).join(
        best_matches.hint("merge"), [CHAIN, BARCODE], "left"
    )
    return matched.select(
        CHAIN, BARCODE, "has_match", "best.match_comercio", "best.match_producto"
    )


def match_accuracy(matches: DataFrame) -> DataFrame:
    """Return the matching accuracy over held-out listings that have a true match."""
    return accuracy(
        matches.filter("has_match"),
        _is_same_article(F.col(BARCODE), F.col("match_producto")),
    )


def _is_same_article(barcode: Column, other_barcode: Column) -> Column:
    return strip_leading_zeros(barcode) == strip_leading_zeros(other_barcode)


def _get_held_out_listings(variants: DataFrame) -> DataFrame:
    """Return held-out listings, flagging those another chain also sells. Its barcode has the same suffix or is empty."""
    listings = variants.select(
        CHAIN, BARCODE, strip_leading_zeros(F.col(BARCODE)).alias("number")
    ).distinct()
    articles = listings.groupBy("number").agg(
        (F.min(CHAIN) != F.max(CHAIN)).alias("has_match")
    )
    return lookup_join(
        listings.filter(is_held_out(F.col(BARCODE))),
        articles,
        ["number"],
        may_broadcast=False,
    )


def _build_description_variants(products: DataFrame) -> DataFrame:
    """Compute words, brand, pack size, minimum log price and blocking keys per chain, barcode and description."""
    variant_key = [CHAIN, BARCODE, DESCRIPTION]
    deduplicated = products.groupBy(*variant_key).agg(
        F.min(F.log(PRICE)).alias("log_price"), F.min(BRAND).alias(BRAND)
    )
    text_columns = {
        "words": extract_name_words(F.col(DESCRIPTION)),
        "size": extract_pack_size(F.col(DESCRIPTION)),
    }
    variants = with_columns_no_pushdown(
        repartition_by_keys(deduplicated, *variant_key), text_columns
    ).select(
        F.xxhash64(*variant_key).alias("spelling"),
        CHAIN,
        BARCODE,
        "log_price",
        F.array_distinct("words").alias("words"),
        F.array_distinct(
            F.transform("words", lambda word: F.left(word, F.lit(STEM_LENGTH)))
        ).alias("stems"),
        F.array_join(words(F.col(BRAND)), " ").alias("brand"),
        parse_pack_size(F.col("size")).alias("size"),
    )
    return variants.withColumns(
        {"pack": F.xxhash64("size"), "keys": _text_blocking_keys()}
    )


def _text_blocking_keys() -> Column:
    first_stem = F.get("stems", 0)
    long_stems = F.sort_array(
        F.filter("stems", lambda stem: F.length(stem) == STEM_LENGTH)
    )

    def sorted_prefixes(length: int) -> Column:
        return F.sort_array(
            F.transform("words", lambda word: F.left(word, F.lit(length)))
        )

    # Each key tolerates a different variation: short filler words, heavy abbreviation, rewording or word order.
    key_parts = (
        [long_stems],
        [first_stem, sorted_prefixes(1)],
        [first_stem, "brand"],
        [sorted_prefixes(3)],
    )
    return F.array_distinct(
        F.array(*(F.xxhash64("size", *parts) for parts in key_parts))
    )


def _stem_blocking_key(stem: Column) -> Column:
    return F.xxhash64(F.lit(True), "size", stem)


def _list_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Return all candidate pairs, for inspection. Matching itself aggregates them within each tile instead."""
    return _apply_per_tile(
        *_build_tiles(variants),
        listed_pairs,
        "own_spelling bigint, other_spelling bigint",
    )


def _apply_per_tile(
    members: DataFrame,
    stems: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    members, stems = (
        repartition_by_keys(df, *_TILE).groupBy(*_TILE) for df in (members, stems)
    )
    return members.cogroup(stems).applyInArrow(func, schema)


def _build_tiles(variants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each tile's member variants and their stems shared across chains, with global counts in `members`."""

    def explode_stems(df: DataFrame) -> DataFrame:
        return df.withColumn("stem", F.explode("stems")).withColumn(
            "key", _stem_blocking_key(F.col("stem"))
        )

    def replicate_to_tiles(df: DataFrame, *columns: str | Column) -> DataFrame:
        """Replicate each row to every tile that pairs its strip with a strip of the same lane."""
        replicated = df.withColumn(
            "opposite", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
        )
        tile_columns = {
            "low_strip": F.least("strip", "opposite"),
            "high_strip": F.greatest("strip", "opposite"),
        }
        return replicated.withColumns(tile_columns).select(*_TILE, *columns)

    with_strips = _assign_strips(variants)
    is_shared = (F.min(CHAIN) != F.max(CHAIN)).alias("is_shared")
    shared_stems = (
        explode_stems(variants)
        .groupBy("key")
        .agg(F.count("*").alias("members"), is_shared)
        .filter("is_shared")
    )
    strip_stems = (
        explode_stems(with_strips)
        .select(*_LANE, "strips", "strip", "stem", "key")
        .distinct()
    )
    stems = materialize(
        lookup_join(
            strip_stems, shared_stems.drop("is_shared"), ["key"], may_broadcast=False
        )
    )
    stem_count = F.greatest(F.size("stems"), F.lit(1))
    derived_columns = {
        "stem_count": stem_count,
        "has_size": F.isnotnull("size"),
        "seeks": F.lit(True),
    }
    member_columns = (
        "lanes",
        "strip",
        "spelling",
        CHAIN,
        BARCODE,
        "log_price",
        "words",
        "brand",
        "keys",
        *derived_columns,
    )
    return replicate_to_tiles(
        with_strips.withColumns(derived_columns), *member_columns
    ), replicate_to_tiles(stems, "stem", "key", "members")


def _assign_strips(variants: DataFrame) -> DataFrame:
    """Assign each variant a `strip` (out of `strips`) in every `lane` of its pack size that one of its keys maps to.

    A variant is replicated once per strip in its lane. To limit replication, the keys of a very common pack size
    are hashed into multiple `lanes`, which needs at most one copy of a variant per key.
    """
    count, num_lanes = F.col("count"), F.col("lanes")
    skewed_packs = (
        variants.groupBy("pack")
        .count()
        .filter(count > _USUAL_KEYS_PER_SPELLING * _TILE_SIDE)
    )
    skewed_packs = skewed_packs.select(
        "pack", F.ceil(2 * _USUAL_KEYS_PER_SPELLING * count / _TILE_SIDE).alias("lanes")
    )
    variants = lookup_join(
        variants, materialize(skewed_packs), ["pack"], "left"
    ).fillna({"lanes": 1})
    key_lanes = F.transform(
        F.flatten(
            F.array_compact(F.array("keys", F.transform("stems", _stem_blocking_key)))
        ),
        _hash_bucket,
    )
    with_lanes = variants.withColumn(
        "lane",
        F.explode(
            F.when(num_lanes > 1, F.array_distinct(key_lanes)).otherwise(F.lit([0]))
        ),
    )

    sample = variants.filter(F.xxhash64("spelling") % _ESTIMATED_FROM == 0).withColumn(
        "key", F.explode("keys")
    )
    key_counts = sample.groupBy(
        "pack", _hash_bucket(F.col("key")).alias("lane"), "key"
    ).count()
    pair_estimates = key_counts.select(
        *_LANE, (count * (count - 1) * _ESTIMATED_FROM**2).alias("pairs")
    )
    lane_stats = (
        with_lanes.groupBy(*_LANE)
        .count()
        .unionByName(pair_estimates, allowMissingColumns=True)
    )
    num_strips = F.ceil(
        F.greatest(F.sum(count) / _TILE_SIDE, F.sqrt(F.sum("pairs") / _PAIRS_PER_TILE))
    )
    split_lanes = materialize(
        lane_stats.groupBy(*_LANE).agg(num_strips.alias("strips")).filter("strips > 1")
    )
    with_strip_counts = lookup_join(with_lanes, split_lanes, _LANE, "left").fillna(
        {"strips": 1}
    )
    return with_strip_counts.withColumn("strip", F.pmod("spelling", "strips"))


def _hash_bucket(key: Column) -> Column:
    return F.pmod(key, "lanes")
