"""Find near-duplicate descriptions under different barcodes, using the Jaccard similarity of their word sets.

The similarity join is exact, but compares only descriptions that share a *signature* (a blocking key).
Any two similar descriptions are guaranteed to share one.

- A short description has at most two words that a similar one lacks. Its signatures are the subsets left by
  deleting that many words or fewer, so every signature match is a true match, however common the words are.
- A long description has too many such subsets. Its signatures are its k + 1 rarest words, where k is the number
  that a similar one may lack. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).

Broadcast joins are disabled here. Every table grows with the catalog, and pairs repeat their text, so
a table that is small on disk can be far too large for memory.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import word_set
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import keeps_only_result, materialize
from shelfprice.schemas import BARCODE, DESCRIPTION

_MAX_MISSING_WORDS = 2
# Signature joins can have a high fan-out, so hot keys are split into smaller slices than usual.
_ROWS_PER_SLICE = 500

_shuffle_join = partial(lookup_join, may_broadcast=False)


def similar_descriptions(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of descriptions that have a similarity of at least `threshold` and share no barcode."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    min_similarity = F.lit(Decimal(str(threshold)))
    description_barcodes = materialize(products.select(DESCRIPTION, BARCODE).distinct())
    descriptions = description_barcodes.groupBy(DESCRIPTION).agg(
        F.min(BARCODE).alias("owner"), F.count("*").alias("barcodes")
    )
    derived_cols = {
        "text_id": F.monotonically_increasing_id(),
        "words": word_set(F.col(DESCRIPTION)),
    }
    texts = materialize(
        repartition_by_keys(descriptions, DESCRIPTION).withColumns(derived_cols)
    ).withColumn("size", F.size("words"))

    non_empty = texts.filter("size > 0")
    pairs = _generate_candidate_pairs(
        _build_deletion_signatures(non_empty, min_similarity).union(
            _build_rare_word_signatures(non_empty, min_similarity)
        ),
        min_similarity,
    )
    details = texts.select("text_id", F.struct("barcodes", DESCRIPTION, "words"))
    for side in ("a", "b"):
        pairs = _shuffle_join(pairs, details.toDF(f"id_{side}", side), [f"id_{side}"])
    intersection_size = F.size(F.array_intersect("a.words", "b.words"))
    union_size = F.size("a.words") + F.size("b.words") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size >= union_size * min_similarity
    ).select(
        F.least("a", "b")[DESCRIPTION].alias("rarer"),
        F.greatest("a", "b")[DESCRIPTION].alias("commoner"),
        (intersection_size / union_size).alias("similarity"),
    )
    return _drop_pairs_sharing_barcode(
        materialize(similar_pairs), description_barcodes
    ).select(
        F.least("rarer", "commoner").alias("description_a"),
        F.greatest("rarer", "commoner").alias("description_b"),
        "similarity",
    )


def _allowed_missing_words(size: Column, least: Column) -> Column:
    """Return how many of a description's words another can lack and still reach the minimum similarity `least`."""
    return (size - F.ceil(size * least)).cast("int")


def _build_deletion_signatures(texts: DataFrame, least: Column) -> DataFrame:
    """Build signatures for short descriptions by hashing each remaining word subset with both sides' deletion counts.

    `side` is 1 for the description with more deleted words, -1 for its match, and 0 if the counts are equal.
    """
    size = F.col("size")
    max_deletions = _allowed_missing_words(F.col("size"), least)
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    # Index 0 is a sentinel for no deletion. A subset's hash is the full set's hash with the deleted words XORed out.
    hashed = texts.filter(max_deletions <= _MAX_MISSING_WORDS).withColumn(
        "hashes", F.array_prepend(hashes, F.lit(0).cast("bigint"))
    )
    hashed = hashed.withColumn(
        "whole",
        F.aggregate(
            "hashes", F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        ),
    )

    def explode_range(upper_bound: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.greatest(upper_bound, F.lit(0))))

    deletions = (
        hashed.withColumn("first", explode_range(F.when(max_deletions >= 1, size)))
        .withColumn(
            "second", explode_range(F.when(max_deletions >= 2, F.col("first") - 1))
        )
        .withColumn("partner_lost", explode_range(F.lit(_MAX_MISSING_WORDS)))
    )
    first_index = F.col("first")
    second_index = F.col("second")
    other_num_deleted = F.col("partner_lost")
    num_deleted = (first_index > 0).cast("int") + (second_index > 0).cast("int")
    subset_hash = (
        F.col("whole")
        .bitwiseXOR(F.get("hashes", first_index))
        .bitwiseXOR(F.get("hashes", second_index))
    )
    return deletions.filter(
        size - num_deleted >= (size + other_num_deleted) * least
    ).select(
        "text_id",
        "owner",
        "size",
        F.xxhash64(
            subset_hash,
            F.least(num_deleted, other_num_deleted),
            F.greatest(num_deleted, other_num_deleted),
        ).alias("signature"),
        F.signum(num_deleted - other_num_deleted).cast("int").alias("side"),
    )


def _build_rare_word_signatures(texts: DataFrame, least: Column) -> DataFrame:
    """Build prefix-filter signatures from the rarest words of descriptions that are long or could match a long one."""
    max_match_size = F.floor(F.col("size") / least)
    tokens = texts.filter(
        _allowed_missing_words(max_match_size, least) > _MAX_MISSING_WORDS
    ).withColumn("word", F.explode("words"))
    tokens = tokens.select("text_id", "owner", "size", F.xxhash64("word").alias("word"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    with_frequency = _shuffle_join(tokens, tokens.groupBy("word").count(), ["word"])
    grouped = with_frequency.groupBy("text_id", "owner", "size")
    prefixes = grouped.agg(
        F.slice(
            rarest_first, 1, _allowed_missing_words(F.col("size"), least) + 1
        ).alias("rarest")
    )
    return prefixes.select(
        "text_id",
        "owner",
        "size",
        F.explode("rarest").alias("signature"),
        F.lit(0).alias("side"),
    )


@keeps_only_result
def _drop_unmatched_signatures(signatures: DataFrame) -> DataFrame:
    """Drop signatures that cannot produce a pair. This removes most signatures before the self-join."""
    signatures = materialize(signatures)
    has_match = (F.count("*") > 1) & (F.min("side") == -F.max("side"))
    matched = (
        signatures.groupBy("signature").agg(has_match.alias("is_met")).filter("is_met")
    )
    return _shuffle_join(
        signatures, matched.select("signature"), ["signature"], "left_semi"
    )


@keeps_only_result
def _generate_candidate_pairs(signatures: DataFrame, least: Column) -> DataFrame:
    """Pair descriptions of similar size that share a signature and have opposite `side` values.

    Descriptions are joined to distinct `owner` values (a description's smallest barcode) before being expanded
    to pairs, so the many description variants of one barcode are never paired with each other.
    """
    signatures = _drop_unmatched_signatures(signatures)
    probe_key = F.xxhash64("signature", -F.col("side"))
    index_key = F.xxhash64("signature", "side")
    probes = signatures.select(probe_key, "owner", "size", "text_id").toDF(
        "signature", "owner_a", "size_a", "id_a"
    )
    index = signatures.select(index_key, "owner", "size", "text_id").toDF(
        "signature", "owner_b", "size_b", "id_b"
    )
    join_keys = ["signature", "owner_b", "size_b"]
    matched = _shuffle_join(
        probes,
        index.select(*join_keys).distinct(),
        ["signature"],
        rows_per_slice=_ROWS_PER_SLICE,
    )
    has_similar_size = (
        F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least
    )
    matched = matched.filter((F.col("owner_a") < F.col("owner_b")) & has_similar_size)
    pairs = _shuffle_join(matched, index, join_keys, rows_per_slice=_ROWS_PER_SLICE)
    return pairs.select("id_a", "id_b").distinct()


def _drop_pairs_sharing_barcode(
    pairs: DataFrame, description_barcodes: DataFrame
) -> DataFrame:
    """Drop pairs whose descriptions share a barcode, joining first on the description with fewer barcodes."""
    pair_barcodes = _shuffle_join(
        pairs.select("rarer", "commoner"),
        description_barcodes.toDF("rarer", BARCODE),
        ["rarer"],
    )
    shared = pair_barcodes.join(
        description_barcodes.toDF("commoner", BARCODE).hint("merge"),
        ["commoner", BARCODE],
        "left_semi",
    )
    return pairs.join(
        shared.select("rarer", "commoner").distinct().hint("merge"),
        ["rarer", "commoner"],
        "left_anti",
    )
