"""Spelling suggestions for search words, using blocking keys to avoid an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import word_set
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, DESCRIPTION

MIN_SUGGESTED_LENGTH = 4
MAX_EDITS = 2
# Maximum length of a misspelled word matched by deletion keys, whose number grows quadratically with length.
_SHORT_WORD_LENGTH = 14


def suggest_words(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Suggest the nearest catalog word within edit distance two for each out-of-vocabulary search word.

    Ties are broken by the highest `barcodes` count, then lexicographically.
    """
    descriptions = repartition_by_keys(
        products.select(BARCODE, DESCRIPTION).distinct(), BARCODE, DESCRIPTION
    )
    vocabulary = materialize(
        _count_words(descriptions, DESCRIPTION, BARCODE).toDF("suggestion", "barcodes")
    )
    search_words = _count_words(requests, "termino", "search_id").toDF(
        "word", "searches"
    )
    eligible_words = search_words.filter(F.length("word") >= MIN_SUGGESTED_LENGTH)
    unknown_words = materialize(
        eligible_words.join(
            vocabulary, F.col("word") == F.col("suggestion"), "left_anti"
        )
    )

    probes = materialize(
        _build_blocking_keys(unknown_words.select("word"), "word", slack=0).distinct()
    )
    index = _build_blocking_keys(
        repartition_by_keys(vocabulary, "suggestion"), "suggestion", slack=MAX_EDITS
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    pairs = lookup_join(index, probes, ["key"]).withColumn(
        "distance", F.levenshtein("word", "suggestion", MAX_EDITS)
    )
    sort_key = F.struct("distance", -F.col("barcodes"), "suggestion", "barcodes")
    best_matches = (
        pairs.filter("distance >= 0").groupBy("word").agg(F.min(sort_key).alias("best"))
    )
    return unknown_words.join(best_matches, "word", "left").select(
        "word", "searches", "best.suggestion", "best.distance", "best.barcodes"
    )


def _count_words(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Count the distinct `id_col` values for each word in `text_col`."""
    tokens = df.select(F.explode(word_set(F.col(text_col))).alias("word"), id_col)
    return tokens.groupBy("word").agg(F.count_distinct(id_col))


def _build_blocking_keys(df: DataFrame, word_col: str, slack: int) -> DataFrame:
    """Build blocking keys such that a probe (`slack` 0) shares one with every indexed word within two edits."""
    length = F.length(word_col)
    deletion_keys = _build_deletion_keys(
        df.filter(length <= _SHORT_WORD_LENGTH + slack), F.col(word_col)
    )
    return deletion_keys.union(
        _build_segment_keys(
            df.filter(length > _SHORT_WORD_LENGTH - slack), F.col(word_col), slack
        )
    )


def _build_deletion_keys(df: DataFrame, word: Column) -> DataFrame:
    """Hash every variant of a word with up to two characters deleted. Words within two edits share a variant."""

    def delete_char(text: Column, position: Column) -> Column:
        return F.when(position == 0, text).otherwise(
            F.overlay(text, F.lit(""), position, 1)
        )

    positions = df.withColumn("later", F.explode(F.sequence(F.lit(0), F.length(word))))
    position_pairs = positions.withColumn(
        "earlier",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
    )
    return position_pairs.select(
        *df.columns,
        F.xxhash64(
            delete_char(delete_char(word, F.col("later")), F.col("earlier"))
        ).alias("key")
    )


def _build_segment_keys(df: DataFrame, word: Column, slack: int) -> DataFrame:
    """Hash three segments of each word, allowing length and position to vary by up to `slack`.

    Two edits leave at least one of a probe's segments intact, so a matching word contains it at a nearby position.
    """
    offsets = F.sequence(F.lit(-slack), F.lit(slack))
    segment_positions = (
        df.withColumn("growth", F.explode(offsets))
        .withColumn("shift", F.explode(offsets))
        .withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
    )
    probe_length = F.length(word) + F.col("growth")
    segment_length = F.floor(probe_length / (MAX_EDITS + 1)).cast("int")
    segment = F.substring(
        word, F.col("third") * segment_length + F.col("shift") + 1, segment_length
    )
    return segment_positions.select(
        *df.columns, F.xxhash64(segment, probe_length, "third").alias("key")
    )
