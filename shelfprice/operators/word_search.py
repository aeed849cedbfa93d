"""Whole-word search that ignores word order, case and accents, plus diagnostics for wildcard search misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import fold_case_and_accents, word_set
from shelfprice.operators.search import (
    get_distinct_searches,
    get_distinct_terms,
    join_results_to_searches,
    rank_results,
    search_by_terms,
)
from shelfprice.operators.term_join import join_terms, build_term_probes
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, DESCRIPTION, PRICE, STORE_KEY


def search_by_words(products: DataFrame, requests: DataFrame) -> DataFrame:
    """For each logged search, return the barcodes whose description has all its words, by descending store count."""
    searches = get_distinct_searches(requests).withColumn(
        "termino", _normalize_term(F.col("termino"))
    )
    postings = _build_inverted_index(products)
    listings = materialize(
        products.groupBy(DESCRIPTION, BARCODE, *STORE_KEY).agg(
            F.min(PRICE).alias("price")
        )
    )
    store_counts = materialize(
        listings.groupBy(BARCODE).agg(F.count_distinct(*STORE_KEY).alias("stores"))
    )

    def find_matches(barcodes: DataFrame, keyed_terms: DataFrame, _: int) -> DataFrame:
        candidate_listings = listings
        candidate_postings = postings
        if barcodes is not store_counts:
            candidate_listings = materialize(
                lookup_join(listings, barcodes, [BARCODE], "left_semi")
            )
            candidate_postings = materialize(
                postings.join(
                    candidate_listings.select(DESCRIPTION).distinct(),
                    DESCRIPTION,
                    "left_semi",
                )
            )
        return (
            lookup_join(
                candidate_listings,
                materialize(
                    _find_matching_descriptions(candidate_postings, keyed_terms)
                ),
                [DESCRIPTION],
            )
            .groupBy(F.col(BARCODE).alias("codigo_barras"), "termino", "limite")
            .agg(
                F.min(DESCRIPTION).alias("descripcion"),
                F.count_distinct(*STORE_KEY).alias("stores"),
                F.min("price").alias("min_price"),
            )
        )

    terms = _with_rarest_word(get_distinct_terms(searches), postings)
    results = rank_results(
        terms, store_counts, "stores", find_matches, [F.desc("stores"), "codigo_barras"]
    )
    return join_results_to_searches(searches, results).select(
        "search_id", "result_no", "codigo_barras", "descripcion", "stores", "min_price"
    )


def find_search_misses(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the logged terms with no wildcard search results, with their `searches` count and `cause`.

    The cause is `spelling` if the pattern matches when case and accents are ignored or, failing that, if its
    words match with different spacing or order. `descriptions` counts those matches. The other causes are
    `no_words`, `unknown_word` (a word appears in no description and is reported in that column) and
    `words_apart` (no single description contains all the words).
    """
    search_counts = (
        get_distinct_searches(requests)
        .dropna(subset="termino")
        .groupBy("termino")
        .agg(F.count("*").alias("searches"))
    )
    matched_terms = search_by_terms(
        products, search_counts.withColumn("limite", F.lit(1))
    )
    unmatched_terms = materialize(
        search_counts.join(matched_terms, "termino", "left_anti")
    )
    unmatched_terms = unmatched_terms.withColumns(
        {
            "wording": _normalize_term(F.col("termino")),
            "pattern": fold_case_and_accents(F.col("termino")),
        }
    )

    normalized_texts = materialize(
        products.select(DESCRIPTION)
        .distinct()
        .select(fold_case_and_accents(F.col(DESCRIPTION)).alias("text"))
    )
    probes = build_term_probes(
        unmatched_terms.select(F.col("pattern").alias("termino")).distinct(),
        normalized_texts,
        "text",
    )
    pattern_match_counts = (
        join_terms(repartition_by_keys(normalized_texts, "text"), "text", probes)
        .groupBy("termino")
        .count()
        .toDF("pattern", "matches")
    )

    postings = _build_inverted_index(products)
    keyed_terms = _with_rarest_word(
        unmatched_terms.select(F.col("wording").alias("termino")).distinct(), postings
    )
    word_match_counts = (
        _find_matching_descriptions(postings, keyed_terms)
        .groupBy("termino")
        .agg(F.count("*").alias("descriptions"))
    )
    term_stats = keyed_terms.join(
        word_match_counts, "termino", "left"
    ).withColumnRenamed("termino", "wording")

    cause = (
        F.when(F.col("matches").isNotNull(), "spelling")
        .when(F.col("wording") == "", "no_words")
        .when(F.col("frequency").isNull(), "unknown_word")
        .when(F.col("descriptions").isNull(), "words_apart")
        .otherwise("spelling")
    )
    return lookup_join(
        lookup_join(unmatched_terms, pattern_match_counts, ["pattern"], "left"),
        term_stats,
        ["wording"],
    ).select(
        "termino",
        "searches",
        cause.alias("cause"),
        F.when(cause == "unknown_word", F.col("word")).alias("unknown_word"),
        F.coalesce("matches", "descriptions", F.lit(0)).alias("descriptions"),
    )


def _normalize_term(term: Column) -> Column:
    """Normalize a term to its sorted, distinct words, so that equivalent terms compare equal."""
    return F.array_join(word_set(term), " ")


def _build_inverted_index(products: DataFrame) -> DataFrame:
    """Return one row per distinct description and `word`, with the description's full word set in `words`."""
    descriptions = repartition_by_keys(
        products.select(DESCRIPTION).distinct(), DESCRIPTION
    )
    tokenized_df = materialize(
        descriptions.withColumn("words", word_set(F.col(DESCRIPTION)))
    )
    return tokenized_df.withColumn("word", F.explode("words"))


def _with_rarest_word(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Add each term's rarest `word` and its document `frequency`, which is null if no description contains it."""
    frequencies = postings.groupBy("word").agg(F.count("*").alias("frequency"))
    term_words = lookup_join(
        terms.withColumn("word", F.explode(F.split("termino", " "))),
        frequencies,
        ["word"],
        "left",
    )
    rarest_words = term_words.groupBy(*terms.columns).agg(
        F.min(F.struct("frequency", "word")).alias("rarest")
    )
    return materialize(rarest_words.select(*terms.columns, "rarest.*"))


def _find_matching_descriptions(
    postings: DataFrame, keyed_terms: DataFrame
) -> DataFrame:
    """Pair each term with the descriptions containing all its words, using its rarest word as the join key."""
    missing_words = F.array_except(F.split("termino", " "), "words")
    return (
        lookup_join(postings, keyed_terms, ["word"])
        .filter(F.size(missing_words) == 0)
        .drop("word", "words", "frequency")
    )
