"""Derive browsable product categories by clustering descriptions, since the feed provides none.

Descriptions tend to start with the product type, followed by flavours and brands. Head words can therefore be
inferred from the catalog itself: they come first in most descriptions that contain them. Every word in every
description of a barcode is scored, and barcodes with the same top-scoring word form a category.
A head word that is almost always followed by one of a few modifiers is split into phrases, e.g. `crema` into
`crema de leche` and `crema corporal`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import weighted_mode
from shelfprice.functions.text import extract_name_words, words
from shelfprice.operators.articles import select_canonical_texts
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.ranking import number_rows
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, BRAND, DESCRIPTION

UNCATEGORIZED = "sin categoria"

# The n-th word of a row scores this value divided by n. Integer scores keep the sums deterministic.
_POSITION_SCORE_SCALE = 60
# Matches the first word and its modifier, including any one- or two-character words between them.
_LEADING_PHRASE_PATTERN = r"^\w++(?: \w{1,2}\b)*+ \w++"
# Minimum barcode count and category share of a frequent phrase, and minimum combined share to split a category.
_USUAL_BARCODES = 5
_USUAL_SHARE = 0.2
_COVERED_SHARE = 0.8


def discover_categories(products: DataFrame) -> DataFrame:
    """Assign a category to every barcode. The number of categories is determined by the data.

    Category IDs start at 1, in descending order of size. ID 0 is reserved for barcodes with no description words.
    """
    variants = repartition_by_keys(
        products.groupBy(BARCODE, DESCRIPTION, BRAND).count(), BARCODE, DESCRIPTION
    )
    variants = materialize(
        variants.select(
            BARCODE,
            BRAND,
            "count",
            extract_name_words(F.col(DESCRIPTION)).alias("words"),
        )
    )
    categories = _refine_with_leading_phrases(
        materialize(_assign_head_words(variants)), variants
    )
    articles = (
        select_canonical_texts(products)
        .select(BARCODE, "descripcion")
        .join(categories, BARCODE, "left")
    )
    categorized = materialize(articles.fillna({"category": UNCATEGORIZED}))
    category_sizes = categorized.groupBy("category").agg(
        F.count("*").alias("category_size")
    )
    is_uncategorized = F.col("category") == UNCATEGORIZED
    ranked_categories = number_rows(
        category_sizes,
        [],
        [is_uncategorized, F.desc("category_size"), "category"],
        "place",
    )
    category_id = (
        F.when(is_uncategorized, 0).otherwise(F.col("place")).alias("category_id")
    )
    return lookup_join(categorized, ranked_categories, ["category"]).select(
        BARCODE, "descripcion", category_id, "category", "category_size"
    )


def _assign_head_words(variants: DataFrame) -> DataFrame:
    """Pick a word as each barcode's `category`, scored by its position and how often it comes first catalog-wide."""
    tokens = variants.select(
        BARCODE, "count", F.posexplode("words").alias("place", "word")
    )
    position_score = F.sum(
        F.col("count") * F.ceil(_POSITION_SCORE_SCALE / (F.col("place") + 1))
    ).alias("points")
    word_stats = materialize(
        tokens.groupBy(BARCODE, "word").agg(
            position_score, F.bool_or(F.col("place") == 0).alias("leads")
        )
    )
    # Add 1 to the denominator so that a one-off misspelling does not score as a certain head word.
    leading_rates = word_stats.groupBy("word").agg(
        (F.count_if("leads") / (F.count("*") + 1)).alias("leading")
    )
    word_scores = lookup_join(word_stats, leading_rates, ["word"]).withColumn(
        "votes", F.col("points") * F.col("leading")
    )
    return word_scores.groupBy(BARCODE).agg(
        weighted_mode("word", "votes").alias("category")
    )


def _refine_with_leading_phrases(
    categories: DataFrame, variants: DataFrame
) -> DataFrame:
    """Split a `category` by leading phrase when a few frequent phrases, none ending in a brand, cover most of it."""
    phrase = F.col("opening")
    with_phrases = variants.withColumn(
        "opening",
        F.regexp_extract(F.array_join("words", " "), _LEADING_PHRASE_PATTERN, 0),
    )
    ends_in_brand = F.array_contains(
        words(F.coalesce(BRAND, F.lit(""))), F.substring_index(phrase, " ", -1)
    )
    phrase_stats = with_phrases.groupBy(BARCODE, phrase).agg(
        F.sum("count").alias("votes"), F.bool_or(ends_in_brand).alias("branded")
    )
    is_candidate = (F.substring_index(phrase, " ", 1) == F.col("category")) & ~F.col(
        "branded"
    )
    candidates = materialize(
        phrase_stats.join(categories, BARCODE).filter(is_candidate)
    )

    category_sizes = categories.groupBy("category").agg(F.count("*").alias("size"))
    phrase_counts = lookup_join(
        candidates.groupBy("category", phrase).count(), category_sizes, ["category"]
    )
    frequent_phrases = phrase_counts.filter(
        F.col("count")
        >= F.greatest(F.lit(_USUAL_BARCODES), _USUAL_SHARE * F.col("size"))
    )
    with_coverage = frequent_phrases.withColumn(
        "covered", F.sum("count").over(Window.partitionBy("category")) / F.col("size")
    )
    accepted_phrases = with_coverage.filter(F.col("covered") >= _COVERED_SHARE).select(
        phrase
    )
    accepted_candidates = lookup_join(
        candidates, accepted_phrases, ["opening"], "left_semi"
    )
    top_phrases = accepted_candidates.groupBy(BARCODE).agg(
        weighted_mode("opening", "votes").alias("opening")
    )
    return categories.join(top_phrases, BARCODE, "left").select(
        BARCODE, F.coalesce(phrase, "category").alias("category")
    )
