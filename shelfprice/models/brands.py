"""Predict brands from descriptions, to impute them for products that have no brand at any chain.

Each unigram or bigram in a description (the `clue` column) maps to the brand it most often co-occurs
with. A barcode is assigned the brand with the highest total n-gram weight. The model is a table with one
row per n-gram, so both training and prediction are aggregations and joins that scale to any number of brands.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.aggregates import weighted_mode
from shelfprice.functions.text import extract_name_words
from shelfprice.models.evaluation import accuracy, is_held_out
from shelfprice.operators.articles import select_canonical_texts
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import (
    repartition_by_keys,
    with_columns_no_pushdown,
)
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, DESCRIPTION

# Chains abbreviate by truncating words, but rarely to fewer letters than this.
_MIN_ABBREVIATION_LENGTH = 4


def predict_brands(products: DataFrame) -> DataFrame:
    """Predict the uppercase brand for held-out barcodes (`subset` is `test`) and those with no brand (`unlabelled`)."""
    brand = F.upper("marca")
    subset = (
        F.when(brand.isNull(), "unlabelled")
        .when(is_held_out(F.col(BARCODE)), "test")
        .otherwise("train")
    )
    labels = materialize(
        select_canonical_texts(products).select(
            BARCODE, subset.alias("subset"), brand.alias("actual_brand")
        )
    )
    train_df = labels.filter("subset = 'train'")
    inference_df = labels.filter("subset <> 'train'")

    descriptions = repartition_by_keys(
        products.select(BARCODE, DESCRIPTION).distinct(), BARCODE, DESCRIPTION
    )
    tokenized = with_columns_no_pushdown(
        descriptions, {"words": extract_name_words(F.col(DESCRIPTION))}
    )
    ngrams = materialize(
        tokenized.select(
            BARCODE, F.explode(_extract_ngrams(F.col("words"))).alias("clue")
        ).distinct()
    )

    labelled_ngrams = lookup_join(ngrams, train_df, [BARCODE]).select(
        "clue", "actual_brand"
    )
    model = materialize(
        _top_brand_per_ngram(labelled_ngrams.union(_brand_name_pseudocounts(train_df)))
    )
    predictions = (
        lookup_join(
            lookup_join(ngrams, inference_df, [BARCODE], "left_semi"), model, ["clue"]
        )
        .groupBy(BARCODE, "brand")
        .agg(F.sum("strength").alias("strength"))
        .groupBy(BARCODE)
        .agg(weighted_mode("brand", "strength").alias("predicted_brand"))
    )
    return inference_df.join(predictions, BARCODE, "left")


def brand_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over all held-out barcodes, including those whose brand is absent from the training set."""
    return accuracy(
        predictions.filter("subset = 'test'"),
        F.col("predicted_brand") == F.col("actual_brand"),
    )


def _extract_ngrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    return F.array_union(words, F.array_compact(bigrams))


def _brand_name_pseudocounts(train_df: DataFrame) -> DataFrame:
    """Emit two pseudocounts for each brand's name and each of its prefixes, since descriptions often include them."""
    name = F.array_join(extract_name_words(F.col("actual_brand")), " ")
    brands = train_df.select("actual_brand").distinct().withColumn("name", name)
    lengths = F.sequence(
        F.least(F.length("name"), F.lit(_MIN_ABBREVIATION_LENGTH)), F.length("name")
    )
    prefixes = brands.withColumn("length", F.explode(F.concat(lengths, lengths)))
    return prefixes.select(F.left("name", "length").alias("clue"), "actual_brand")


def _top_brand_per_ngram(labelled_ngrams: DataFrame) -> DataFrame:
    """Return each n-gram's most frequent brand, with that brand's smoothed share to the fourth power as `strength`."""
    smoothed_share = F.max("count") / (F.sum("count") + 1)
    # Cast to decimal so that the sum of strengths does not depend on row order.
    strength = (smoothed_share**4).cast("decimal(13,12)")
    counts = labelled_ngrams.groupBy("clue", "actual_brand").count()
    return counts.groupBy("clue").agg(
        weighted_mode("actual_brand", "count").alias("brand"),
        strength.alias("strength"),
    )
