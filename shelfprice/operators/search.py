"""Wildcard search over product descriptions, for a single term or an entire search log.

Each result is a distinct barcode, description and brand with its price range, ranked by descending
availability. Products are not checked against the store table, so results can include orphan records.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.wildcards import (
    extract_literal_text,
    matches,
    wildcard_to_regex,
)
from shelfprice.operators.comparison import get_store_prices
from shelfprice.operators.offers import get_store_display_fields
from shelfprice.operators.term_join import join_terms, build_term_probes
from shelfprice.rules import DEFAULT_SEARCH_LIMIT
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import repartition_by_keys
from shelfprice.scaling.ranking import MAP_SIDE_RANK_LIMIT, top_n_per_group
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, BRAND, DESCRIPTION, PRICE, STORE_KEY

RESULT_COLUMNS = [
    "codigo_barras",
    "descripcion",
    "marca",
    "precio_minimo",
    "precio_maximo",
    "cantidad_comercios",
]

# Terms are matched first against these top fractions of the catalog by availability, if they have enough rows.
TIER_SHARES = (0.001, 0.03)
SMALLEST_TIER = 5_000

# Each search fans out to a page of results, so searches for a popular term are split into small slices to limit skew.
_SEARCHES_PER_SLICE = 10_000


def summarize_prices(products: DataFrame) -> DataFrame:
    """Return the price range and row count per barcode, description and brand. A min or max of zero becomes null."""
    return products.groupBy(
        F.col(BARCODE).alias("codigo_barras"),
        F.col(DESCRIPTION).alias("descripcion"),
        F.col(BRAND).alias("marca"),
    ).agg(
        F.nullifzero(F.min(PRICE)).cast("double").alias("precio_minimo"),
        F.nullifzero(F.max(PRICE)).cast("double").alias("precio_maximo"),
        F.count("*").alias("cantidad_comercios"),
    )


def search(
    products: DataFrame, term: str, limit: int | None = DEFAULT_SEARCH_LIMIT
) -> DataFrame:
    """Return the top `limit` results for one term, or all if None. Matching is case- and accent-sensitive."""
    matched = products.filter(
        matches(
            F.col(DESCRIPTION),
            extract_literal_text(F.lit(term)),
            wildcard_to_regex(F.lit(term)),
        )
    )
    ranked = top_n_per_group(
        summarize_prices(matched), [], _availability_order(), limit, "result_no"
    )
    return ranked.select("result_no", *RESULT_COLUMNS).orderBy("result_no")


def answer_searches(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the results for each logged search's term and limit. Each distinct term is evaluated once."""
    searches = get_distinct_searches(requests)
    results = join_results_to_searches(searches, search_by_terms(products, searches))
    return results.select("search_id", "result_no", *RESULT_COLUMNS)


def find_best_offers_per_search(
    products: DataFrame, stores: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find the cheapest store price among the barcodes that each logged search returns."""
    searches = get_distinct_searches(requests)
    query_keys = ["termino", "limite"]
    barcodes = (
        _build_result_pages(searches, search_by_terms(products, searches))
        .groupBy(*query_keys, "codigo_barras")
        .count()
    )

    prices = get_store_prices(products, stores).withColumnRenamed(
        BARCODE, "codigo_barras"
    )
    cheapest_offers = (
        lookup_join(prices, get_store_display_fields(stores), STORE_KEY)
        .groupBy("codigo_barras")
        .agg(
            F.min(
                F.struct("price", "codigo_barras", *STORE_KEY, "comercio_nombre")
            ).alias("offer")
        )
    )
    query_offers = (
        lookup_join(barcodes, cheapest_offers, ["codigo_barras"], "left")
        .groupBy(*query_keys)
        .agg(
            F.sum("count").alias("results"),
            F.count("offer").alias("priced_barcodes"),
            F.min("offer").alias("offer"),
        )
    )
    return lookup_join(searches, query_offers, query_keys, "left").select(
        "search_id",
        F.zeroifnull("results").alias("results"),
        F.zeroifnull("priced_barcodes").alias("priced_barcodes"),
        *(
            f"offer.{name}"
            for name in ("codigo_barras", *STORE_KEY, "price", "comercio_nombre")
        ),
    )


def get_distinct_searches(requests: DataFrame) -> DataFrame:
    """Deduplicate logged searches, filling a null `limite` with the default limit."""
    return (
        requests.select("search_id", "termino", "limite")
        .fillna({"limite": DEFAULT_SEARCH_LIMIT})
        .distinct()
    )


def get_distinct_terms(searches: DataFrame) -> DataFrame:
    """Materialize the distinct non-null terms that have a positive limit, each with its maximum `limite`."""
    valid_searches = searches.filter(
        F.col("termino").isNotNull() & (F.col("limite") > 0)
    )
    return materialize(
        valid_searches.groupBy("termino").agg(F.max("limite").alias("limite"))
    )


def search_by_terms(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ranked results for each distinct term, up to its maximum limit."""
    summary = materialize(summarize_prices(products))
    probes = build_term_probes(get_distinct_terms(searches), summary, "descripcion")
    is_wildcard_only = F.col("literal") == ""

    def find_matches(
        candidates: DataFrame, pending_probes: DataFrame, limit: int
    ) -> DataFrame:
        matched = join_terms(
            repartition_by_keys(candidates, "codigo_barras", "descripcion"),
            "descripcion",
            pending_probes.filter(~is_wildcard_only),
        )
        if pending_probes.filter(is_wildcard_only).isEmpty():
            return matched
        # Wildcard-only terms constrain only the length, so their results must be among the top rows of each length.
        with_length = candidates.withColumn("length", F.length("descripcion"))
        top_per_length = top_n_per_group(
            with_length, ["length"], _availability_order(), limit
        ).select(*candidates.columns)
        return matched.unionByName(
            join_terms(
                top_per_length, "descripcion", pending_probes.filter(is_wildcard_only)
            )
        )

    return rank_results(
        probes, summary, "cantidad_comercios", find_matches, _availability_order()
    )


def rank_results(
    terms: DataFrame,
    catalog: DataFrame,
    availability_col: str,
    find_matches: Callable[[DataFrame, DataFrame, int], DataFrame],
    order: Sequence[str | Column],
) -> DataFrame:
    """Rank the output of `find_matches` by `order` for each `termino`, keeping up to `limite` rows.

    `find_matches` takes a subset of `catalog`, a subset of `terms` and the maximum limit among those terms.
    Results must rank by `availability_col` first, and its value must not exceed that of the source catalog row.

    A broad term matches much of the catalog, but its top results are all among the most widely available
    products. Those tiers are searched first, and only terms still short of their limit move on to the rest.
    Terms with a very large limit are ranked separately, so that all others are pruned before the shuffle.
    """
    exceeds_map_side_limit = F.col("limite") > MAP_SIDE_RANK_LIMIT
    max_limits = dict(
        terms.groupBy(exceeds_map_side_limit).agg(F.max("limite")).collect()
    ) or {False: 0}

    def rank_matches(candidates: DataFrame, pending_terms: DataFrame) -> DataFrame:
        ranked_dfs = [
            top_n_per_group(
                find_matches(
                    candidates,
                    pending_terms.filter(exceeds_map_side_limit == is_large),
                    limit,
                ),
                ["termino"],
                order,
                limit,
                "result_no",
            )
            for is_large, limit in max_limits.items()
        ]
        return materialize(
            reduce(DataFrame.unionByName, ranked_dfs).filter(
                F.col("result_no") <= F.col("limite")
            )
        )

    results = []
    for min_availability in _compute_tier_thresholds(catalog, availability_col):
        in_tier = F.col(availability_col) >= min_availability
        tier_results = rank_matches(catalog.filter(in_tier), terms)
        completed_terms = tier_results.filter(
            in_tier & (F.col("result_no") == F.col("limite"))
        ).select("termino")
        results.append(
            lookup_join(tier_results, completed_terms, ["termino"], "left_semi")
        )
        terms = materialize(
            lookup_join(terms, completed_terms, ["termino"], "left_anti")
        )
    results.append(rank_matches(catalog, terms))
    return reduce(DataFrame.unionByName, results).drop("limite")


def join_results_to_searches(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Join each search to the `results` for its term whose `result_no` is within the search's limit."""
    return lookup_join(
        searches,
        _build_result_pages(searches, results),
        ["termino", "limite"],
        rows_per_slice=_SEARCHES_PER_SLICE,
    )


def _build_result_pages(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Truncate each term's results to each requested limit, so one very large limit does not slow other searches."""
    queries = searches.select("termino", "limite").distinct()
    return lookup_join(results, queries, ["termino"]).filter(
        F.col("result_no") <= F.col("limite")
    )


def _availability_order() -> list[Column]:
    return [
        F.desc("cantidad_comercios"),
        F.asc("codigo_barras"),
        F.asc("descripcion"),
        F.asc_nulls_last("marca"),
    ]


def _compute_tier_thresholds(catalog: DataFrame, availability_col: str) -> list[float]:
    """Return the minimum availability for each tier, in descending order."""
    row_count = catalog.count()
    quantiles = [
        1 - fraction
        for fraction in TIER_SHARES
        if fraction * row_count >= SMALLEST_TIER
    ]
    if not quantiles:
        return []
    return sorted(
        set(catalog.approxQuantile(availability_col, quantiles, min(TIER_SHARES) / 2)),
        reverse=True,
    )
