"""Tests that models are accurate on held-out data and that held-out data does not leak into training."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import accumulate, product
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfprice.models import (
    brands,
    categories,
    matching,
    missing_prices,
    price_changes,
)
from shelfprice.models.evaluation import is_held_out
from shelfprice.operators.catalog import build_daily_catalog
from shelfprice.operators.comparison import get_store_prices
from shelfprice.plans import articles_sql, loading_sql, predictions
from shelfprice.plans.shared_sql import STORE_PRICES_CTE
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import BARCODE, BRAND, CHAIN, DESCRIPTION, PRICE
from shelfprice.sources.tables import read_serving_tables, read_table
from tests.support.builders import make_raw_rows, served_products, table
from tests.support.frames import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)


def read_metrics(spark, target):
    return spark.read.json(f"{target}/metrics").first()


def replace_where(df, column, condition, value):
    return df.withColumn(
        column,
        F.when(condition, value)
        .otherwise(F.col(column))
        .cast(df.schema[column].dataType),
    )


def test_brand_prediction(spark, data_dir, sample_dir, target):
    labels = {
        row[0]: row[4] and row[4].upper()
        for row in run_sql(data_dir, articles_sql.CANONICAL_PRODUCTS)[1]
    }
    to_predict = {
        barcode: label
        for barcode, label in labels.items()
        if label is None or barcode.endswith(("0", "5"))
    }
    training_labels = {
        label for barcode, label in labels.items() if barcode not in to_predict
    }
    rows = predictions.brand_prediction(spark, data_dir, target).collect()
    expected = [
        (barcode, "unlabelled" if label is None else "test", label)
        for barcode, label in to_predict.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_brand for row in rows} <= training_labels | {None}
    accuracy = mean(
        row.predicted_brand == row.actual_brand for row in rows if row.subset == "test"
    )
    assert read_metrics(spark, target).accuracy == pytest.approx(accuracy)
    assert data_dir != sample_dir or accuracy >= 0.85


def test_held_out_brands_do_not_leak_into_training(spark, awkward_dir):
    products_df = read_table(spark, awkward_dir, "productos")
    relabeled_df = replace_where(
        products_df,
        BRAND,
        is_held_out(F.col(BARCODE)) & F.col(BRAND).isNotNull(),
        "OTRA",
    )
    assert_same_rows(
        *(
            brands.predict_brands(df).drop("actual_brand")
            for df in (products_df, relabeled_df)
        )
    )


def test_missing_prices(spark, data_dir, sample_dir, target):
    held_out, training = {}, defaultdict(dict)
    for chain, banner, barcode, price in run_sql(
        data_dir, f"WITH {STORE_PRICES_CTE} SELECT * FROM prices"
    )[1]:
        if (chain + banner + ord(barcode[-1:] or "\0")) % 5 == 0:
            held_out[chain, banner, barcode] = price
        else:
            training[barcode][chain, banner] = price
    stores = {store for store_prices in training.values() for store in store_prices}
    expected = [
        (
            *store,
            barcode,
            held_out.get((*store, barcode)),
            median(store_prices.values()),
        )
        for barcode, store_prices in training.items()
        for store in stores - store_prices.keys()
    ]
    rows = predictions.missing_price_estimate(spark, data_dir, target).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 < row.estimated_price < math.inf for row in rows)

    def median_abs_log_error(column):
        return median(
            abs(math.log(float(row[column]) / float(row.actual_price)))
            for row in rows
            if row.actual_price
        )

    if data_dir == sample_dir:
        assert median_abs_log_error("estimated_price") <= 0.7 * median_abs_log_error(
            "baseline_price"
        )
        assert read_metrics(spark, target).model_error == pytest.approx(
            median_abs_log_error("estimated_price"), rel=0.01
        )


def test_held_out_prices_do_not_leak_into_training(spark, awkward_dir):
    prices_df = get_store_prices(*read_serving_tables(spark, awkward_dir))
    altered_df = replace_where(
        prices_df,
        "price",
        F.expr("(id_comercio + id_bandera + ascii(right(id_producto, 1))) % 5 = 0"),
        7,
    )
    assert_same_rows(
        *(
            missing_prices.estimate_missing_prices(df).drop("actual_price")
            for df in (prices_df, altered_df)
        )
    )


def test_cross_chain_matching(spark, data_dir, sample_dir, target):
    listings = {
        (row[CHAIN], row[BARCODE]) for row in read_table_rows(data_dir, "productos")
    }
    chains_by_barcode = defaultdict(set)
    for chain, barcode in listings:
        chains_by_barcode[barcode.lstrip("0")].add(chain)
    held_out = [
        (chain, barcode) for chain, barcode in listings if barcode.endswith(("0", "5"))
    ]
    rows = predictions.cross_chain_matching(spark, data_dir, target).collect()
    expected = [
        (chain, barcode, len(chains_by_barcode[barcode.lstrip("0")]) > 1)
        for chain, barcode in held_out
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    matched_rows = [row for row in rows if row.match_comercio is not None]
    assert all(
        row[3:] in listings and row.match_comercio != row.id_comercio
        for row in matched_rows
    )
    correct_count = sum(
        row.id_producto.lstrip("0") == row.match_producto.lstrip("0")
        for row in matched_rows
    )
    accuracy = correct_count / sum(row.has_match for row in rows)
    assert read_metrics(spark, target).accuracy == pytest.approx(accuracy)
    assert data_dir != sample_dir or accuracy >= 0.85


def test_matching_uses_description_instead_of_barcode(spark):
    rows = [
        (9, 1, "10", 100, "yerba mate suave 1 kg"),
        (10, 1, "10", 900, "jabón blanco 200 g"),
        (10, 1, "77", 104, "YERBA MATE SUA X1KG"),
    ]
    assert to_sorted_rows(matching.match_listings(served_products(spark, rows)))[0] == (
        9,
        "10",
        True,
        10,
        "77",
    )


def test_matching_distinguishes_flavours_with_same_brand_size_and_price(spark):
    flavours = [
        "frutilla",
        "frutal",
        "frambuesa",
        "frutos",
        "fresa",
        "fruta",
        "frio",
        "fresco",
    ]
    rows = [
        (chain, 1, f"{i}0", 100, f"yogur Tambo {flavour} 200 g", "Tambo")
        for chain in (9, 10)
        for i, flavour in enumerate(flavours, 1)
    ]
    matches = matching.match_listings(served_products(spark, rows)).collect()
    assert len(matches) == 16 and all(
        row.match_producto == row.id_producto for row in matches
    )


@pytest.mark.parametrize("brand", ["Tambo", None])
def test_matching_distinguishes_flavours_when_one_chain_adds_a_word(spark, brand):
    flavours = [
        "frutilla",
        "frutal",
        "frambuesa",
        "frutos",
        "fresa",
        "fruta",
        "frio",
        "fresco",
    ]
    rows = [
        (
            chain,
            1,
            f"{i}0",
            100,
            f"yogur Tambo {extra_word}{flavour} 200 g",
            listed_brand,
        )
        for chain, extra_word, listed_brand in ((9, "", "Tambo"), (10, "sabor ", brand))
        for i, flavour in enumerate(flavours, 1)
    ]
    matches = matching.match_listings(served_products(spark, rows)).collect()
    assert (
        len(matches)
        == sum(row.match_producto == row.id_producto for row in matches)
        == 16
    )


def test_tiling_generates_all_pairs_for_hot_key_regardless_of_price(spark, monkeypatch):
    monkeypatch.setattr(matching, "_TILE_SIDE", 7, raising=False)
    rows = [
        (chain, 1, str(n), 100 + n % 4 * 50, "yogur Tambo 200 g")
        for chain in (9, 10, 12)
        for n in range(20)
    ]
    variants_df = materialize(
        matching._build_description_variants(served_products(spark, rows))
    )
    assert matching._list_candidate_pairs(variants_df).count() == 60 * 40


def test_matching_does_not_materialize_candidate_pairs(spark, monkeypatch):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_record_count(writer, path):
        original_write(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_count)
    rows = [
        (chain, 1, str(n), 100, f"yogur Tambo s{n} 200 g", "Tambo")
        for chain in (9, 10)
        for n in range(1, 101)
    ]
    matches = matching.match_listings(served_products(spark, rows)).collect()
    assert (
        len(matches)
        == sum(row.match_producto == row.id_producto for row in matches)
        == 40
    )
    assert max(written_row_counts) <= len(rows)


def reference_candidates(variants):
    rows_by_key = defaultdict(list)
    for row in variants:
        for key in row["keys"] + row.stem_keys:
            rows_by_key[key].append(row)
    for row in variants:
        cross_chain_keys = [
            key
            for key in row.stem_keys
            if len({other[CHAIN] for other in rows_by_key[key]}) > 1
        ]
        blocking_keys = (
            row["keys"]
            + sorted(cross_chain_keys, key=lambda key: (len(rows_by_key[key]), key))[:1]
        )
        candidates = {
            other.spelling: other
            for key in blocking_keys
            for other in rows_by_key[key]
            if other[CHAIN] != row[CHAIN]
        }
        yield from ((row, other) for other in candidates.values())


def reference_features(left, right):
    def count_unmatched(words, other_words):
        return min(
            4,
            sum(
                not any(a.startswith(b) or b.startswith(a) for b in other_words)
                for a in words
            ),
        )

    left_only = set(left.words) - set(right.words)
    right_only = set(right.words) - set(left.words)
    both_have_brand, both_have_price = (
        None not in (left[name], right[name]) for name in ("brand", "log_price")
    )
    return {
        "coverage": len(set(left.stems) & set(right.stems))
        / max(len(left.stems), len(right.stems), 1),
        "strays": math.sqrt(
            count_unmatched(left_only, right_only)
            + count_unmatched(right_only, left_only)
        ),
        "same_size": left.size is not None and left.size == right.size,
        "same_brand": both_have_brand and left.brand == right.brand,
        "other_brand": both_have_brand and left.brand != right.brand,
        "price_gap": 4
        * (min(abs(left.log_price - right.log_price), 0.5) if both_have_price else 0.5),
    }


@pytest.mark.parametrize("tile_side", [1000, 30, 8], ids=["whole", "strips", "lanes"])
def test_tiling_counts_and_ranks_each_candidate_exactly_once(
    spark, monkeypatch, tile_side
):
    rng = random.Random(4)
    vocabulary = [
        "yog",
        "yogur",
        "yogurt",
        "fru",
        "fruta",
        "frutal",
        "de",
        "d",
        *(f"w{n}" for n in range(30)),
    ]
    rows = []
    for _ in range(240):
        word_count = rng.choice([0, 1, 2, 3, 3, 4, 8, 30])
        description = " ".join(
            rng.sample(vocabulary[: word_count + 8], word_count)
        ) + rng.choice(["", " 200 g", " 200 g", " 1 l"])
        barcode = f"{rng.randrange(1, 30):0{rng.choice([2, 3])}}"
        price = rng.choice([0, 100, 100, 110, 900])
        rows.append(
            (
                rng.choice([9, 10, 12]),
                1,
                barcode,
                price,
                description,
                rng.choice([None, "", "Tambo", "Vaca"]),
            )
        )
    weights = dict(zip(matching.FEATURES, [3.0, -1.0, 0.5, 1.0, -1.0, -2.0]))
    actual_counts = Counter()

    def fake_fit_weights(pair_counts_df, *_, **__):
        for *bucket, pair_count in pair_counts_df.collect():
            actual_counts[tuple(bucket)] += pair_count
        return 0.0, weights

    monkeypatch.setattr(matching, "_TILE_SIDE", tile_side)
    monkeypatch.setattr(matching, "fit_weights", fake_fit_weights)
    matches = matching.match_listings(served_products(spark, rows)).dropna().collect()

    variants = matching._build_description_variants(served_products(spark, rows))
    variants = variants.withColumn(
        "stem_keys", F.transform("stems", matching._stem_blocking_key)
    ).collect()
    expected_counts = Counter()
    candidates_by_listing = defaultdict(list)
    for left, right in reference_candidates(variants):
        features = reference_features(left, right)
        if left[BARCODE].endswith(("0", "5")):
            *_, score = accumulate(
                features[name] * weight for name, weight in weights.items()
            )
            word_similarity = -len(set(left.words) ^ set(right.words))
            candidates_by_listing[left[CHAIN], left[BARCODE]].append(
                (score, word_similarity, right.spelling, right[CHAIN], right[BARCODE])
            )
        elif not right[BARCODE].endswith(("0", "5")):
            bucket = (math.floor(value * 10 + 0.5) / 10 for value in features.values())
            expected_counts[*bucket, int(left[BARCODE]) == int(right[BARCODE])] += 1
    assert actual_counts == expected_counts
    assert {row[:2]: row[3:] for row in matches} == {
        listing: max(candidates)[3:]
        for listing, candidates in candidates_by_listing.items()
    }


def test_price_change_forecast(spark, data_dir, sample_dir, target):
    prices_by_day = defaultdict(dict)
    for day, *key, price, _, _ in run_sql(data_dir, loading_sql.DAILY_CATALOG)[1]:
        prices_by_day[day][tuple(key)] = price
    base_prices, latest_prices = (
        prices_by_day[day] for day in sorted(prices_by_day)[-2:]
    )
    forecast_df = predictions.price_change_forecast(spark, data_dir, target)
    expected = [
        (*key, price, latest_prices[key] != price if key in latest_prices else None)
        for key, price in base_prices.items()
    ]
    assert_same_rows(forecast_df.drop("change_probability"), expected)

    rows = forecast_df.collect()
    assert all(0 <= row.change_probability <= 1 for row in rows)
    changed_scores, unchanged_scores = (
        [row.change_probability for row in rows if row.changed is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(changed_scores, unchanged_scores)).mean() + 1) / 2
    assert read_metrics(spark, target).area_under_roc == pytest.approx(auc, abs=0.005)
    assert data_dir != sample_dir or auc >= 0.65


def test_target_date_prices_do_not_leak_into_training(spark, awkward_dir):
    catalog_df = materialize(
        build_daily_catalog(read_table(spark, awkward_dir, "raw_productos"))
    )
    altered_df = replace_where(
        catalog_df,
        PRICE,
        F.col("feed_date") == catalog_df.agg(F.max("feed_date")).first()[0],
        7,
    )
    original_forecast, altered_forecast = (
        to_sorted_rows(price_changes.forecast_changes(df).drop("changed"))
        for df in (catalog_df, altered_df)
    )
    assert original_forecast == altered_forecast


@pytest.mark.parametrize(("days", "rows"), [(2, 0), (3, 1)])
def test_forecast_requires_three_daily_loads(spark, days, rows):
    records = [
        row
        for day in range(1, days + 1)
        for row in make_raw_rows(str(day), day, ["9|1|7|5|a"])
    ]
    raw_df = table(spark, "raw_productos", records)
    assert (
        price_changes.forecast_changes(materialize(build_daily_catalog(raw_df))).count()
        == rows
    )


def test_categories_cover_every_barcode_and_group_by_product_type(
    spark, data_dir, sample_dir
):
    rows = predictions.product_category_discovery(spark, data_dir).collect()
    barcodes = {row[BARCODE] for row in read_table_rows(data_dir, "productos")}
    assert sorted(row.id_producto for row in rows) == sorted(barcodes)
    category_sizes = Counter(row.category_id for row in rows)
    assert all(
        row.category and row.category_size == category_sizes[row.category_id]
        for row in rows
    )
    if data_dir == sample_dir:
        category_counts_by_type = defaultdict(Counter)
        for row in rows:
            first_word = unicodedata.normalize(
                "NFD", row.descripcion.split()[0].lower()
            )
            category_counts_by_type[first_word.encode("ascii", "ignore").decode()][
                row.category_id
            ] += 1
        assert sum(
            max(counts.values()) for counts in category_counts_by_type.values()
        ) >= 0.9 * len(rows)
        assert max(category_sizes.values()) <= 0.25 * len(rows)
        for category_id, size in category_sizes.items():
            assert (
                max(counts[category_id] for counts in category_counts_by_type.values())
                >= 0.8 * size - 1
            )
        bleach_ids, oats_ids, lettuce_ids = (
            category_counts_by_type[product_type].keys()
            for product_type in ("lavandina", "avena", "lechuga")
        )
        assert bleach_ids and not (
            bleach_ids & oats_ids or bleach_ids & lettuce_ids or oats_ids & lettuce_ids
        )


def test_discovers_one_category_per_product_type(spark):
    product_types = ["té", *map("".join, product("bcdfghjklmnprst", repeat=3))]
    rows = [
        (9, 1, f"{product_type} {n}", 5, f"{product_type} marca{n} suave 1 kg")
        for product_type in product_types
        for n in range(3)
    ]
    categorized_rows = categories.discover_categories(
        served_products(spark, rows)
    ).collect()
    assert (
        len({row.category_id for row in categorized_rows}) == len(product_types) > 3000
    )
    assert all(
        row.category == row.id_producto.split()[0].replace("é", "e")
        for row in categorized_rows
    )


def test_category_uses_all_descriptions_of_a_barcode(spark):
    descriptions = {1: "lehce", 2: "lehce", 3: "leche entera", 4: "LECHE ENT"}
    rows = [(9, banner, "7", 5, text) for banner, text in descriptions.items()] + [
        (9, 1, "8", 5, "leche descremada")
    ]
    categories_df = categories.discover_categories(served_products(spark, rows))
    assert to_sorted_rows(categories_df.drop("id_producto")) == [
        ("leche descremada", 1, "leche", 2),
        ("lehce", 1, "leche", 2),
    ]


def test_ambiguous_head_word_is_split_into_categories_by_modifier(spark):
    descriptions = (
        ["Crema de Leche 200 g"] * 6
        + ["CREMA CORPORAL aloe"] * 5
        + ["soda Norte 2 l", "soda Sureña 2 l"] * 6
    )
    descriptions += ["leche chocolatada"] * 5 + [f"leche sabor{i}" for i in range(7)]
    products_df = served_products(
        spark, [(9, 1, str(i), 5, text) for i, text in enumerate(descriptions)]
    )
    branded_df = products_df.withColumn(
        BRAND, F.nullif(F.regexp_extract(DESCRIPTION, r"soda (\S+)", 1), F.lit(""))
    )
    categories_df = (
        categories.discover_categories(branded_df)
        .select("category", "category_size")
        .distinct()
    )
    assert to_sorted_rows(categories_df) == [
        ("crema corporal", 5),
        ("crema de leche", 6),
        ("leche", 12),
        ("soda", 12),
    ]


def test_descriptions_without_words_stay_uncategorized(spark):
    categories_df = categories.discover_categories(
        served_products(spark, [(9, 1, "1", 5, "???"), (9, 1, "2", 5, "")])
    )
    assert to_sorted_rows(
        categories_df.select("category_id", "category").distinct()
    ) == [(0, categories.UNCATEGORIZED)]
