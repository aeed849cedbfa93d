"""Join wildcard terms to texts without a cross join.

A *fragment* is a run of literal, non-space characters in a term. A text can match only if every
fragment is a substring of one of its words. Each term is therefore joined to the words containing its
rarest fragment, and then to the texts containing those words. Only these candidates are tested against
the full pattern. Every step is an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.wildcards import (
    extract_literal_text,
    matches,
    wildcard_to_regex,
)
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import materialize

# N-gram sizes used to index words. A fragment is looked up by the largest size that fits within its length.
_NGRAM_SIZES = (1, 2, 4, 8)


def build_term_probes(terms: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """Return a materialized probe table with one row per term and candidate word. `terms` must be distinct.

    Words come from the `text` column of `rows`. The probes can be reused for any subset of those rows.
    """
    terms = terms.withColumns(
        {
            "literal": extract_literal_text(F.col("termino")),
            "regex": wildcard_to_regex(F.col("termino")),
        }
    )
    fragment_array = F.array_remove(F.array_distinct(F.split("literal", " ")), "")
    fragments = terms.select(
        "termino", F.explode_outer(fragment_array).alias("fragment")
    ).fillna({"fragment": ""})
    vocabulary = _explode_words(rows, text).groupBy("word").count()
    fragment_words = materialize(
        _find_words_containing(fragments.select("fragment").distinct(), vocabulary)
    )

    frequencies = fragment_words.groupBy("fragment").agg(
        F.sum("count").alias("frequency")
    )
    # A fragment found in no word has a null frequency. Nulls sort first, so its term gets no candidate words.
    rarest_fragments = (
        lookup_join(fragments, frequencies, ["fragment"], "left")
        .groupBy("termino")
        .agg(F.min(F.struct("frequency", "fragment"))["fragment"].alias("fragment"))
    )
    return materialize(
        lookup_join(
            fragment_words.drop("count"),
            terms.join(rarest_fragments, "termino"),
            ["fragment"],
        )
    )


def join_terms(rows: DataFrame, text: str, probes: DataFrame) -> DataFrame:
    """Join `rows` to the terms matching their `text` column, returning one row per match with the term's columns."""
    candidates = lookup_join(_explode_words(rows, text), probes, ["word"])
    is_first_match = F.col("word") == _first_word_containing(
        F.col(text), F.col("fragment")
    )
    matched_df = candidates.filter(
        is_first_match & matches(F.col(text), F.col("literal"), F.col("regex"))
    )
    return matched_df.drop("word", "fragment", "literal", "regex")


def _explode_words(rows: DataFrame, text: str) -> DataFrame:
    """Explode each row into its distinct words, plus an empty string as the join key for terms without fragments."""
    return rows.withColumn(
        "word", F.explode(F.array_union(F.split(text, " "), F.lit([""])))
    )


def _find_words_containing(fragments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pair each fragment with the words that contain it, using an equi-join on character n-grams."""
    ngram_sizes = F.lit(list(_NGRAM_SIZES))
    key_length = F.array_max(
        F.filter(
            ngram_sizes, lambda size: size <= F.greatest(F.length("fragment"), F.lit(1))
        )
    )
    keyed_fragments = fragments.withColumn("gram", F.left("fragment", key_length))
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length("word") - F.col("width") + 1, F.lit(1))
    )
    ngrams = (
        repartition_by_keys(vocabulary, "word")
        .withColumn("width", F.explode(ngram_sizes))
        .withColumn("start", F.explode(start_positions))
        .select(
            "word",
            "count",
            F.substring("word", F.col("start"), F.col("width")).alias("gram"),
        )
    )
    matched_df = lookup_join(ngrams, keyed_fragments, ["gram"]).filter(
        F.col("word").contains(F.col("fragment"))
    )
    return matched_df.select("fragment", "word", "count").distinct()


def _first_word_containing(text: Column, fragment: Column) -> Column:
    """Return the first word of `text` containing `fragment`. Filtering on it deduplicates matches without a shuffle."""
    position = F.instr(text, fragment)
    head = F.substring_index(F.left(text, position - 1), " ", -1)
    tail = F.substring_index(F.substr(text, position), " ", 1)
    return F.when(fragment == "", "").otherwise(F.concat(head, tail))
