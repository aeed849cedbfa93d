"""End-to-end query tests with hand-computed results, covering boundaries, gaps, even-count medians and ties."""

from datetime import date
from decimal import Decimal

import pytest

from shelfprice.plans.registry import all_queries
from tests.support.awkward_tables import write_table
from tests.support.builders import june_datetime, make_raw_rows
from tests.support.frames import assert_same_rows

STORES = [
    (chain, banner, "Legal", "Name", None)
    for chain, banner in [(9, 1), (9, 2), (10, 1), (12, 1)]
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def day(day_of_month):
    return date(2025, 6, day_of_month)


def feed(lines_by_day, width=6):
    return [
        row
        for day_of_month, lines in lines_by_day.items()
        for row in make_raw_rows(f"day {day_of_month}", day_of_month, lines, width)
    ]


def products(*rows):
    return [
        (row_id, *row[:3], Decimal(row[3]), (*row, "text")[4], None)
        for row_id, row in enumerate(rows)
    ]


def make_scan_rows(*rows):
    return [
        (request_id, timestamp, timestamp, client_id, barcode)
        for request_id, (timestamp, client_id, barcode) in enumerate(rows)
    ]


def test_as_of_lookup_switches_snapshot_at_exactly_13_10(run):
    prices = feed({1: ["9|1|7|10|a", "9|2|7|0|a"], 3: ["9|1|7|12|a", "9|2|7|13|a"]})
    stores = feed({1: ["9|1|N", "9|2|N"], 3: ["9|1|N"], 4: ["9|1|N"]}, width=5)
    timestamps = [
        june_datetime(1, 13, 9, 59),
        june_datetime(1, 13, 10),
        june_datetime(3, 13, 9, 59),
        june_datetime(3, 13, 10),
        june_datetime(4, 13, 10),
    ]
    requests = make_scan_rows(*((timestamp, 1, "7") for timestamp in timestamps))
    assert_same_rows(
        run(
            "lookup_as_of",
            raw_productos=prices,
            raw_comercios=stores,
            barcode_requests=requests * 2,
        ),
        [
            (0, None, 404, 0, None, None),
            (1, day(1), 200, 2, 0, 10),
            (2, day(1), 200, 2, 0, 10),
            (3, day(3), 200, 1, 12, 12),
            (4, day(4), 404, 0, None, None),
        ],
    )


def test_snapshot_diff_compares_with_previous_load_across_date_gap(run):
    previous_lines = [
        "9|1|same|5|a",
        "9|1|gone|5|a",
        "9|1|dearer|5|a",
        "9|1|branded|5|a",
    ]
    current_lines = [
        "9|1|same|5|a",
        "9|1|same|6|b",
        "9|1|new|7|a",
        "9|1|dearer|6|b",
        "9|1|branded|5|a|M",
    ]
    changes = [
        ("branded", "retexted", 5, 5),
        ("dearer", "repriced", 5, 6),
        ("gone", "removed", 5, None),
    ]
    expected = [
        (day(4), day(1), 9, 1, *change)
        for change in [*changes, ("new", "added", None, 7)]
    ]
    assert_same_rows(
        run("snapshot_diff", raw_productos=feed({1: previous_lines, 4: current_lines})),
        expected,
    )


def test_price_interval_closes_on_missing_product_but_not_on_date_gap(run):
    raw_rows = feed(
        {
            1: ["9|1|7|5|a"],
            3: ["9|1|7|5|b"],
            4: ["9|1|8|0|a"],
            5: ["9|1|7|5|a"],
            6: ["9|1|7|6|a"],
        }
    )
    assert_same_rows(
        run("price_history_intervals", raw_productos=raw_rows),
        [
            (9, 1, "7", day(1), day(4), 5, 2),
            (9, 1, "7", day(5), day(6), 5, 1),
            (9, 1, "7", day(6), None, 6, 1),
            (9, 1, "8", day(4), day(5), 0, 1),
        ],
    )


def test_price_index_chains_geometric_means_of_matched_prices(run):
    lines_by_day = {
        1: ["9|1|a|10|x", "9|1|b|10|x", "9|1|free|5|x"],
        3: ["9|1|a|80|x", "9|1|b|5|x", "9|1|free|0|x"],
        4: ["9|1|c|8|x"],
        5: ["9|1|c|2|x"],
    }
    assert_same_rows(
        run("daily_price_index", raw_productos=feed(lines_by_day)),
        [
            (9, day(1), None, 0, 0, 0, 1.0, 100.0),
            (9, day(3), day(1), 2, 1, 1, 2.0, 200.0),
            (9, day(4), day(3), 0, 0, 0, 1.0, 200.0),
            (9, day(5), day(4), 1, 0, 1, 0.25, 50.0),
        ],
    )


def test_store_ranking_gives_ties_equal_rank_and_interpolates_median(run):
    tied_prices = [(9, 1, "a", 10), (9, 2, "a", 10), (10, 1, "a", 30), (12, 1, "a", 80)]
    rows = products(
        *tied_prices,
        (15, 1, "a", 1),
        (9, 1, "alone", 5),
        (9, 2, "alone", 0),
        (9, 2, "alone", 9),
    )
    assert_same_rows(
        run("store_price_ranking", productos=rows, comercios=STORES),
        [
            (9, 1, 1, 1, 1.0, 1, 0.5),
            (9, 2, 1, 1, 1.0, 1, 0.5),
            (10, 1, 1, 0, 0.0, 3, 1.5),
            (12, 1, 1, 0, 0.0, 3, 4.0),
        ],
    )


def test_basket_selects_store_by_coverage_then_cost_then_lowest_id(run):
    rows = products(
        (10, 1, "a", 4),
        (10, 1, "b", 6),
        (9, 2, "a", 5),
        (9, 2, "b", 5),
        (12, 1, "a", 1),
    )
    basket = [
        (june_datetime(1, 23, 59, 59), 1, barcode)
        for barcode in ("a", "a", "b", "unknown")
    ]
    requests = make_scan_rows(
        *basket, (june_datetime(2), 1, "unknown"), (june_datetime(2), None, "a")
    )
    assert_same_rows(
        run(
            "basket_cheapest_store",
            productos=rows,
            comercios=STORES,
            barcode_requests=requests,
        ),
        [(1, day(1), 3, 9, 2, 2, 10, 6), (1, day(2), 1, None, None, 0, None, None)],
    )


def test_branch_median_is_row_weighted_and_ignores_duplicate_records(run):
    rows = feed(
        {
            1: [f"9|1|7|{price}|a" for price in (10, 10, "10.01", 50, 0)]
            + ["9|1|8|3|a", "9|1|8|3|a"]
        }
    )
    assert_same_rows(
        run("branch_price_spread", raw_productos=[*rows, rows[3]]),
        [(day(1), 9, 1, "7", 4, 3, 2, 10, Decimal("10.005"), 50)],
    )


def test_delivery_completeness_reports_every_chain_and_calendar_day(run):
    rows = feed(
        {1: ["9|1|7|5|a", "9|1|7||a", "10|1|7||a", "2|1|7|5|a"], 3: ["12|1|7|5|a"]}
    )
    rows.append(("late", 1, day(3), june_datetime(4), "12", "1", "7", "5", "a", None))
    missing_values = 0, 0, 0, 0, None, "missing"
    expected = {
        (day(day_of_month), chain): missing_values
        for day_of_month in (1, 2, 3)
        for chain in (9, 10, 12, 15)
    }
    expected[day(1), 9] = 2, 1, 1, 0, june_datetime(1, 12), "ok"
    expected[day(1), 10] = 1, 0, 1, 0, june_datetime(1, 12), "unusable"
    expected[day(3), 12] = 2, 2, 2, 1, june_datetime(4), "late"
    assert_same_rows(
        run("delivery_completeness", raw_productos=rows),
        [key + values for key, values in expected.items()],
    )


def test_word_search_counts_only_stores_with_matching_description(run):
    rows = products(
        (9, 1, "2", 7, "Café molido"),
        (9, 2, "2", 0, "MOLIDO, CAFE"),
        (9, 1, "10", 5, "cafe molido"),
        (9, 2, "10", 1, "cafetera molido"),
        (10, 1, "10", 1, "cafe"),
        (9, 1, "9", 5, "cafe molido"),
    )
    search_params = [("molido CAFÉ", 2), ("caf%", None), ("cafe", 0), ("--", 5)]
    searches = [
        (request_id, june_datetime(1), june_datetime(1), *params)
        for request_id, params in enumerate(search_params)
    ]
    assert_same_rows(
        run("search_by_words", productos=rows, search_requests=searches * 2),
        [(0, 1, "2", "Café molido", 2, 0), (0, 2, "10", "cafe molido", 1, 5)],
    )


def test_staleness_is_measured_against_latest_positive_price(run):
    served_rows = products(
        (9, 1, "moved", 10), (9, 1, "steady", 10), (9, 1, "unfed", 10)
    )
    raw_rows = feed(
        {
            1: ["9|1|moved|20|a", "9|1|steady|10|a"],
            2: ["9|1|moved|40|a", "9|1|steady|0|a"],
        }
    )
    requests = make_scan_rows(
        (june_datetime(2), 1, "moved"),
        (june_datetime(2), 2, "moved"),
        (june_datetime(2), 1, "steady"),
    )
    tables = {
        "productos": served_rows,
        "comercios": STORES,
        "raw_productos": raw_rows,
        "barcode_requests": requests,
    }
    assert_same_rows(run("served_price_staleness", **tables), [(9, 1, 3, 2, 1, 2, 2.0)])


def test_duplicate_deliveries_resolve_original_by_earliest_arrival_then_lowest_id(run):
    deliveries = [(1, 5, b"same"), (2, 3, b"same"), (3, 3, b"same"), (4, 1, b"else")]
    archives = [
        (archive_id, 1, "lunes", june_datetime(day_of_month), content)
        for archive_id, day_of_month, content in deliveries
    ]
    assert_same_rows(
        run(
            "repeated_deliveries",
            feed_archives=archives,
            feed_files=[(1, "productos.csv", june_datetime(1), b"same")],
        ),
        [
            ("archive", 1, june_datetime(5), 4, 2, june_datetime(3)),
            ("archive", 3, june_datetime(3), 4, 2, june_datetime(3)),
        ],
    )
