"""Check that sketches, probabilistic filters and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from shelfprice.operators.quality import sample_rejects
from shelfprice.operators.sketches import QUANTILES, find_frequent_barcodes
from shelfprice.plans import articles, quality
from shelfprice.plans.shared_sql import VALIDATED_RECORDS_CTE, STAGED_RECORDS_CTE
from shelfprice.schemas import PRODUCT_FIELDS
from tests.support.builders import make_raw_rows, table
from tests.support.frames import to_sorted_rows, run_sql, read_table_rows


def staged(data_dir, columns):
    return run_sql(data_dir, f"WITH {STAGED_RECORDS_CTE} SELECT {columns} FROM staged")[
        1
    ]


def test_distinct_barcode_estimates_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for day, chain, barcode in staged(data_dir, "feed_date, id_comercio, id_producto"):
        for key in (
            ("day_chain", day, chain),
            ("day", day, None),
            ("chain", None, chain),
            ("total", None, None),
        ):
            groups[key].append(barcode)
    estimates = quality.approx_distinct_barcodes(spark, data_dir).collect()
    assert to_sorted_rows(row[:4] for row in estimates) == to_sorted_rows(
        (*key, len(barcodes)) for key, barcodes in groups.items()
    )
    for row in estimates:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row.barcodes - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for *key, price in sorted(
        staged(data_dir, "feed_date, id_comercio, id_bandera, productos_precio_lista")
    ):
        groups[tuple(key)].append(price)
    estimates = quality.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == list(groups)
    for row in estimates:
        prices = groups[row[:3]]
        assert (row.records, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in prices
            assert bisect_left(prices, row[name]) <= (quantile + 0.005) * len(prices)
            assert bisect_right(prices, row[name]) >= (quantile - 0.005) * len(prices)


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.codigo_barras: row.estimate for row in rows}
    assert {row.total_rows for row in rows} == {total}
    assert {
        barcode for barcode, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for barcode, estimate in estimates.items():
        assert (
            exact_counts[barcode]
            >= 0.001 * total
            >= abs(estimate - exact_counts[barcode])
        )


def test_frequent_barcodes(spark, data_dir):
    counts = Counter(
        row["codigo_barras"] for row in read_table_rows(data_dir, "barcode_requests")
    )
    assert_frequency_estimates(
        quality.approx_frequent_barcodes(spark, data_dir).collect(), counts
    )


def test_frequent_barcodes_when_cardinality_exceeds_sketch_capacity(spark):
    barcode_expr = (
        "CASE WHEN id % 500 < 2 THEN id % 500 WHEN id % 1100 = 7 THEN 7 ELSE id END"
    )
    requests = spark.range(200_000).selectExpr(
        f"string({barcode_expr}) AS codigo_barras"
    )
    assert_frequency_estimates(
        find_frequent_barcodes(requests).collect(),
        Counter(row[0] for row in requests.collect()),
    )


def test_presence_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, target
):
    stocked = {
        (row["id_producto"], row["id_comercio"])
        for row in read_table_rows(data_dir, "productos")
    }
    barcode_counts = Counter(chain for _, chain in stocked)
    requested = {
        row["codigo_barras"] for row in read_table_rows(data_dir, "barcode_requests")
    }
    results = articles.barcode_presence_filter(spark, data_dir, target).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (barcode, chain) for barcode in requested for chain in barcode_counts
    )
    assert all(row.may_stock for row in results if row[:2] in stocked)
    false_positive_flags = [row.may_stock for row in results if row[:2] not in stocked]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5

    pages = spark.read.parquet(target).collect()
    for chain, barcode_count in barcode_counts.items():
        assert (
            sum(
                8 * (3 + len(page.words)) for page in pages if page.id_comercio == chain
            )
            <= 3 * barcode_count + 1024
        )


def test_sample_has_expected_stratum_sizes_and_preserves_raw_fields(spark, data_dir):
    statement = f"""WITH {VALIDATED_RECORDS_CTE}
        SELECT DISTINCT source_file, row_no, feed_date, reject_reason FROM checked WHERE reject_reason IS NOT NULL"""
    rejects = set(run_sql(data_dir, statement)[1])
    stratum_sizes = Counter(row[2:] for row in rejects)
    raw_records = {
        (row["source_file"], row["row_no"]): row
        for row in read_table_rows(data_dir, "raw_productos")
    }
    sample = quality.reject_audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[2:4] for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        assert row[:4] in rejects and row.stratum_size == stratum_sizes[row[2:4]]
        assert all(
            row[field] == raw_records[row[:2]][field] for field in PRODUCT_FIELDS
        )


def test_sample_is_deterministic_per_seed_and_ignores_duplicates(spark):
    rows = make_raw_rows("often", 1, ["footer"] * 500) * 5 + make_raw_rows(
        "once", 1, ["footer"] * 500
    )

    def draw_sample(rows, seed):
        return to_sorted_rows(
            sample_rejects(table(spark, "raw_productos", rows), size=200, seed=seed)
        )

    sample = draw_sample(rows, 1)
    assert sample == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
    assert 75 <= sum(row[0] == "once" for row in sample) <= 125
    assert 75 <= sum(row[1] <= 250 for row in sample) <= 125
