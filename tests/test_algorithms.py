"""Compare optimized operators with naive quadratic or single-task implementations on small random inputs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from shelfprice.models.price_levels import estimate_price_levels
from shelfprice.operators import (
    baskets,
    search,
    similarity,
    spelling,
    store_pairs,
    word_search,
)
from shelfprice.operators.comparison import get_store_prices
from shelfprice.plans import comparisons, lookups, lookups_sql
from shelfprice.plans.shared_sql import STORE_PRICES_CTE
from shelfprice.scaling import ranking
from shelfprice.sources.tables import read_serving_tables, read_table
from tests.support.builders import june_datetime, served_products, table
from tests.support.frames import (
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)

PRICE_SCHEMA = "id_comercio bigint, id_bandera bigint, id_producto string, price double"


def load_prices(data_dir):
    return run_sql(data_dir, f"WITH {STORE_PRICES_CTE} SELECT * FROM prices")[1]


def reference_greedy_stops(data_dir):
    store_prices = defaultdict(dict)
    basket_items = defaultdict(set)
    for chain, banner, barcode, price in load_prices(data_dir):
        store_prices[chain, banner][barcode] = price
    for request in read_table_rows(data_dir, "barcode_requests"):
        if request["client_id"] is not None:
            basket_items[request["client_id"], request["requested_at"].date()].add(
                request["codigo_barras"]
            )
    for basket_key, remaining in basket_items.items():
        for stop_no in range(1, len(store_prices) + 1):
            candidates = [
                (store, [prices[code] for code in remaining if code in prices])
                for store, prices in store_prices.items()
            ]
            store, item_prices = min(
                candidates,
                key=lambda candidate: (
                    -len(candidate[1]),
                    sum(candidate[1]),
                    candidate[0],
                ),
            )
            remaining = remaining.difference(store_prices[store])
            if item_prices:
                yield *basket_key, stop_no, *store, len(item_prices), sum(
                    item_prices
                ), len(remaining)


def test_basket_cover_matches_greedy_set_cover(spark, data_dir):
    assert_same_rows(
        comparisons.basket_store_cover(spark, data_dir),
        reference_greedy_stops(data_dir),
    )


@pytest.mark.parametrize("small_basket", [0, 8])
def test_large_baskets_match_greedy_set_cover(spark, awkward_dir, small_basket):
    requests = read_table(spark, awkward_dir, "barcode_requests")
    prices = get_store_prices(*read_serving_tables(spark, awkward_dir))
    assert_same_rows(
        baskets.plan_store_cover(requests, prices, small_basket),
        reference_greedy_stops(awkward_dir),
    )


def test_baskets_are_partitioned_by_offer_count_without_shuffling_partial_aggregates(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "OFFERS_PER_TASK", 100, raising=False)
    request_rows = [
        (i, june_datetime(1), june_datetime(1), i // 3, str(i % 3)) for i in range(120)
    ]
    prices = [
        (9, banner, str(code), 20.0 - banner)
        for banner in range(10)
        for code in range(3)
    ]
    requests = table(spark, "barcode_requests", request_rows)
    cheapest_df = baskets.find_cheapest_store(
        requests, spark.createDataFrame(prices, PRICE_SCHEMA)
    )
    assert_same_rows(
        cheapest_df.drop("basket_date"),
        [(client, 3, 9, 9, 3, 33, 33) for client in range(40)],
    )
    assert cheapest_df.rdd.getNumPartitions() >= 120 * 10 / 100
    assert not any(
        "hashpartitioning" in line and "id_bandera" in line
        for line in get_query_plan(cheapest_df).splitlines()
    )


def fit_store_effects(prices):
    """Fit store fixed effects by least squares on the full design matrix, demeaned within each barcode."""
    by_barcode = defaultdict(list)
    for chain, banner, barcode, price in prices:
        by_barcode[barcode].append(((chain, banner), np.log(float(price))))
    groups = [group for group in by_barcode.values() if len(group) > 1]
    stores = sorted({store for group in groups for store, _ in group})
    blocks = [
        np.array(
            [
                [*(store == other for other in stores), log_price]
                for store, log_price in group
            ]
        )
        for group in groups
    ]
    demeaned = np.vstack([block - block.mean(axis=0) for block in blocks])
    effects = np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1], rcond=1e-10)[0]
    counts = np.vstack(blocks).sum(axis=0)
    return [
        (*store, count, np.exp(effect))
        for store, count, effect in zip(stores, counts, effects)
    ]


def test_price_levels_match_least_squares_fit(spark, data_dir):
    assert_same_rows(
        comparisons.store_price_levels(spark, data_dir),
        fit_store_effects(load_prices(data_dir)),
    )


@pytest.mark.parametrize("dense_limit", [0, 100], ids=["iterative", "dense"])
def test_price_levels_handle_disconnected_and_sparsely_connected_stores(
    spark, dense_limit
):
    rng = random.Random(8)
    banner_groups = [(1, 2)] * 40 + [
        (2, 3),
        (3, 4),
        (1, 2, 3),
        (7, 8),
        (7, 8),
        (9,),
        (1,),
    ]
    prices = [
        (9, banner, str(code), rng.uniform(1, 50))
        for code, banners in enumerate(banner_groups)
        for banner in banners
    ]
    levels = estimate_price_levels(
        spark.createDataFrame(prices, PRICE_SCHEMA), dense_limit
    )
    assert_same_rows(levels, fit_store_effects(prices))


def test_pair_totals_are_independent_of_matrix_size(spark, awkward_dir, monkeypatch):
    expected = to_sorted_rows(comparisons.store_pair_comparison(spark, awkward_dir))
    monkeypatch.setattr(store_pairs, "_MATRIX_CELLS", 20)
    assert_same_rows(comparisons.store_pair_comparison(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["answer_search_requests", "search_by_words"])
def test_tiering_by_availability_preserves_search_results(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(search, "TIER_SHARES", (0.05, 0.4))
    monkeypatch.setattr(search, "SMALLEST_TIER", 1)
    expected = run_sql(data_dir, getattr(lookups_sql, name.upper()))[1]
    assert_same_rows(getattr(lookups, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "answer", [search.answer_searches, word_search.search_by_words]
)
def test_large_limit_keeps_pre_shuffle_top_k_for_other_terms(
    spark, monkeypatch, answer
):
    fully_ranked_terms = set()
    number_rows = ranking.number_rows

    def spy_number_rows(df, keys, *args):
        fully_ranked_terms.update(
            row.termino for row in df.collect() if keys == ["termino"]
        )
        return number_rows(df, keys, *args)

    monkeypatch.setattr(ranking, "number_rows", spy_number_rows)
    products = served_products(
        spark, [(9, 1, f"{n:02}", 5, "leche" if n < 40 else "yerba") for n in range(43)]
    )
    request_rows = [
        (1, june_datetime(1), june_datetime(1), "leche", 2),
        (2, june_datetime(1), june_datetime(1), "yerba", 10**9),
    ]
    searches = table(spark, "search_requests", request_rows)
    results = to_sorted_rows(
        answer(products, searches).select("search_id", "codigo_barras")
    )
    assert results == [(1, "00"), (1, "01"), (2, "40"), (2, "41"), (2, "42")]
    assert fully_ranked_terms == {"yerba"}


def test_wildcard_only_terms_join_only_top_rows_per_description_length(
    spark, monkeypatch
):
    pair_counts, join_terms = [], search.join_terms

    def spy_join_terms(df, text, probes):
        pair_counts.append(df.count() * probes.count())
        return join_terms(df, text, probes)

    monkeypatch.setattr(search, "join_terms", spy_join_terms)
    products = served_products(
        spark, [(9, 1, f"{n:03}", 5, "te" if n < 300 else "mate") for n in range(600)]
    )
    searches = table(
        spark,
        "search_requests",
        [
            (1, june_datetime(1), june_datetime(1), "%", 2),
            (2, june_datetime(1), june_datetime(1), "_%__", 1),
        ],
    )
    results = to_sorted_rows(
        search.answer_searches(products, searches).select("search_id", "codigo_barras")
    )
    assert results == [(1, "000"), (1, "001"), (2, "300")]
    assert sum(pair_counts) == 8


def apply_random_edits(rng, items, alphabet, num_edits):
    items = list(items)
    for _ in range(num_edits):
        index = rng.randrange(len(items) + 1)
        items[index : index + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return items


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_descriptions_matches_brute_force_jaccard_across_lengths(
    spark, threshold
):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(80)]
    bases = [rng.sample(vocabulary, size) for size in [*range(22), 40]]
    texts = [
        " ".join(apply_random_edits(rng, base, vocabulary, rng.randrange(6)))
        for base in bases
        for _ in range(12)
    ]
    rows = [
        (9, 1, str(rng.randrange(25)), 1, text)
        for text in texts + rng.sample(texts, 60)
    ]
    barcodes = {
        text: {row[2] for row in rows if row[4] == text} for text in texts if text
    }
    expected = []
    for a, b in combinations(sorted(barcodes), 2):
        token_sets = set(a.split()), set(b.split())
        jaccard = Fraction(
            len(set.intersection(*token_sets)), len(set.union(*token_sets))
        )
        if jaccard >= Fraction(str(threshold)) and not barcodes[a] & barcodes[b]:
            expected.append((a, b, float(jaccard)))
    assert_same_rows(
        similarity.similar_descriptions(served_products(spark, rows), threshold),
        expected,
    )


def test_similar_descriptions_avoids_broadcast_even_for_small_files(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_query_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    # Synthetic data: long descriptions that differ by one word, so their pairs compress to very small files.
    prefix = " ".join(f"w{i}" for i in range(199))
    rows = [(9, 1, str(i), 1, f"{prefix} lote{i}") for i in range(30)]
    pairs_df = similarity.similar_descriptions(served_products(spark, rows))
    assert_same_rows(
        pairs_df,
        [
            (*pair, 199 / 201)
            for pair in combinations(sorted(row[4] for row in rows), 2)
        ],
    )
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_query_plan(pairs_df)]
    )


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_suggestions_match_brute_force_edit_distance_across_lengths(spark):
    rng = random.Random(7)
    vocabulary = sorted(
        {
            "".join(rng.choices("abc", k=size))
            for size in [*range(2, 22), 60]
            for _ in range(3)
        }
    )
    search_terms = {
        "".join(apply_random_edits(rng, word, "abcd", rng.randint(1, 4)))
        for word in vocabulary
        for _ in range(8)
    }
    expected = []
    for word in (
        word for word in search_terms if len(word) >= 4 and word not in vocabulary
    ):
        distance, nearest = min(
            (edit_distance(word, candidate), candidate) for candidate in vocabulary
        )
        expected.append(
            (word, 1, nearest, distance, 1)
            if distance <= 2
            else (word, 1, None, None, None)
        )
    products = served_products(spark, [(9, 1, "7", 1, word) for word in vocabulary])
    request_rows = [
        (i, june_datetime(1), june_datetime(1), word, 0)
        for i, word in enumerate(search_terms)
    ]
    requests = table(spark, "search_requests", request_rows)
    assert_same_rows(spelling.suggest_words(products, requests), expected)
