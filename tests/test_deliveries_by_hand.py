"""Compare queries on archives and uploaded files with the pure-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shelfprice.plans import deliveries, deliveries_sql, streams
from shelfprice.rules import REJECT_REASONS
from shelfprice.schemas import PRODUCT_FIELDS
from tests.support import by_hand
from tests.support.frames import assert_same_rows, run_sql, read_table_rows


@pytest.fixture(scope="module")
def archives(data_dir):
    return [by_hand.Archive(row) for row in read_table_rows(data_dir, "feed_archives")]


def uploads(data_dir, file_name):
    """Return the ID and content of each upload named `file_name`, ordered by landing time."""
    rows = sorted(
        read_table_rows(data_dir, "feed_files"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    )
    return [
        (row["file_id"], row["content"])
        for row in rows
        if row["file_path"].split("/")[-1] == file_name
    ]


def group_by_market(archives):
    by_market = defaultdict(list)
    for archive in sorted(
        archives, key=lambda archive: (archive.landed_at, archive.id)
    ):
        if archive.readable:
            by_market[archive.market].append(archive)
    return by_market.values()


def test_archive_manifest(spark, data_dir, archives):
    expected = [
        (a.id, path, len(a.files[path]), a.folder, *a.roles[path])
        for a in archives
        for path in a.files
    ]
    expected += [
        (a.id, "", None, None, None, "unreadable") for a in archives if not a.readable
    ]
    assert_same_rows(deliveries.archive_manifest(spark, data_dir), expected)


def test_inner_zip_status(spark, data_dir, archives):
    expected = [
        (
            archive.id,
            path,
            *archive.product_csvs[path][:2],
            *archive.store_csvs[path][:2],
        )
        for archive in archives
        for path in archive.store_csvs
    ]
    assert_same_rows(deliveries.inner_zip_status(spark, data_dir), expected)


def test_archive_product_scan(spark, data_dir, archives):
    expected = [
        (archive.id, path, row_no, *record)
        for archive in archives
        for path, (_, _, content) in archive.product_csvs.items()
        for row_no, record in enumerate(by_hand.product_records(content), 1)
    ]
    assert_same_rows(deliveries.archive_product_scan(spark, data_dir), expected)


def test_archive_store_scan(spark, data_dir, archives):
    expected = [
        (archive.id, path, row_no, *record)
        for archive in archives
        for path, (_, _, content) in archive.store_csvs.items()
        for row_no, record in enumerate(by_hand.store_records(content), 1)
    ]
    assert_same_rows(deliveries.archive_store_scan(spark, data_dir), expected)


def test_archive_file_report(spark, data_dir, archives):
    expected = []
    for archive in archives:
        for (path, (status, _, content)), load in zip(
            archive.product_csvs.items(), archive.loads
        ):
            counts = (
                len(by_hand.product_records(content)),
                len(load.staged),
                load.rejected,
            )
            expected.append(
                (archive.id, path, status, load.status == "quarantined", *counts)
            )
    report = deliveries.archive_file_report(spark, data_dir).collect()
    columns = [
        "archive_id",
        "member",
        "products_status",
        "quarantined",
        "records",
        "loaded",
        "rejected",
    ]
    assert_same_rows([[row[name] for name in columns] for row in report], expected)
    assert all(
        row.records == row.valid + sum(row[reason] for reason in REJECT_REASONS)
        for row in report
    )


def test_ingest_archives(spark, data_dir, archives):
    expected = [
        (archive.id, *row) for archive in archives for row in archive.products.values()
    ]
    assert_same_rows(deliveries.ingest_archives(spark, data_dir), expected)


def test_ingest_archive_stores(spark, data_dir, archives, target):
    expected = [
        (archive.id, *row) for archive in archives for row in archive.stores.values()
    ]
    assert_same_rows(
        deliveries.ingest_archive_stores(spark, data_dir, target), expected
    )
    expected_problems = [
        (archive.id, path, status)
        for archive in archives
        for path, (status, _, _) in archive.store_csvs.items()
        if status != "ok"
    ]
    assert_same_rows(spark.read.parquet(f"{target}/problems"), expected_problems)


def test_import_summary(spark, data_dir, archives):
    def summarize(archive):
        role_counts = Counter(role for _, role in archive.roles.values())
        csv_count = sum(
            path is not None for _, path, _ in archive.product_csvs.values()
        )
        row_counts = sum(len(load.staged) for load in archive.loads), sum(
            load.rejected for load in archive.loads
        )
        output_counts = len(archive.stores), len(archive.products)
        return (
            archive.id,
            archive.readable,
            role_counts["selected"],
            role_counts["skipped"],
            csv_count,
            *row_counts,
            *output_counts,
        )

    assert_same_rows(
        deliveries.import_summary(spark, data_dir), map(summarize, archives)
    )


def test_archive_change_counts(spark, data_dir, archives):
    def count_changes(old, new):
        common_keys = old.products.keys() & new.products.keys()
        unchanged = sum(
            old.products[key][3] == new.products[key][3] for key in common_keys
        )
        change_counts = (
            len(new.products) - len(common_keys),
            len(old.products) - len(common_keys),
            len(common_keys) - unchanged,
        )
        return (
            new.id,
            new.market,
            old.id,
            *change_counts,
            unchanged,
            not any(change_counts),
        )

    expected = [
        count_changes(old, new)
        for group in group_by_market(archives)
        for old, new in pairwise(group)
    ]
    assert_same_rows(deliveries.archive_change_counts(spark, data_dir), expected)


def test_scheduled_refresh(spark, data_dir, archives):
    archive_by_run = {
        row[0]: row[3]
        for row in run_sql(data_dir, deliveries_sql.WEEKDAY_FEED_SELECT)[1]
    }
    readable = {
        a.id: (a.id, len(a.stores), len(a.products)) for a in archives if a.readable
    }
    snapshots = defaultdict(lambda: (None, 0, 0))
    expected = []
    for run in sorted(
        read_table_rows(data_dir, "refresh_runs"),
        key=lambda run: (run["run_at"], run["run_id"]),
    ):
        market = run["market_id"]
        archive_id = archive_by_run[run["run_id"]]
        snapshots[market] = readable.get(archive_id, snapshots[market])
        outcome = (
            "loaded"
            if archive_id in readable
            else "no_archive" if archive_id is None else "unreadable"
        )
        expected.append(
            (
                run["run_id"],
                market,
                archive_id,
                outcome,
                int(outcome != "loaded"),
                *snapshots[market],
            )
        )
    assert_same_rows(deliveries.scheduled_refresh(spark, data_dir), expected)


def test_snapshot_refresh_stream(spark, data_dir, archives):
    def recency_key(archive):
        return (
            archive.folder or archive.landed_at.date().isoformat(),
            archive.landed_at,
            archive.id,
        )

    latest_archives = [
        max(group, key=recency_key) for group in group_by_market(archives)
    ]
    expected = [
        (archive.market, archive.id, *row)
        for archive in latest_archives
        for row in archive.products.values()
    ]
    assert_same_rows(streams.snapshot_refresh_stream(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "name", "read"),
    [
        (deliveries.product_csv_scan, "productos.csv", by_hand.product_records),
        (deliveries.store_csv_scan, "comercio.csv", by_hand.store_records),
    ],
)
def test_csv_scans(spark, data_dir, query, name, read):
    files = uploads(data_dir, name)
    expected = [
        (file_id, row_no, *record)
        for file_id, content in files
        for row_no, record in enumerate(read(content), 1)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_csv_header_audit(spark, data_dir):
    files_by_header = defaultdict(list)
    for file_id, content in sorted(uploads(data_dir, "productos.csv")):
        header, _ = by_hand.split_csv(content) or ([], [])
        if header:
            files_by_header["|".join(header)].append((file_id, header))
    expected = []
    for header_line, files in files_by_header.items():
        file_id, header = files[0]
        chain_column = by_hand.find_chain_column(header)
        missing = [name for name in PRODUCT_FIELDS[1:] if name not in header]
        is_complete = bool(chain_column) and set(missing) <= {"productos_marca"}
        expected.append(
            (header_line, len(files), file_id, chain_column, missing, is_complete)
        )
    assert_same_rows(deliveries.csv_header_audit(spark, data_dir), expected)


def test_load_product_files(spark, data_dir):
    expected = []
    for file_id, content in uploads(data_dir, "productos.csv"):
        load = by_hand.load_product_file(content)
        totals = len({row[3] for row in load.staged}), sum(
            row[4] for row in load.staged
        )
        expected.append(
            (file_id, load.status, len(load.staged), load.rejected, *totals)
        )
    assert_same_rows(deliveries.load_product_files(spark, data_dir), expected)


def test_stream_stage_files(spark, data_dir):
    files = uploads(data_dir, "productos.csv")
    expected = [
        (file_id, *row)
        for file_id, content in files
        for row in by_hand.load_product_file(content).staged
    ]
    assert_same_rows(streams.stream_stage_files(spark, data_dir), expected)


def test_stream_store_files(spark, data_dir):
    stores, upsert_counts = {}, Counter()
    for file_id, content in uploads(data_dir, "comercio.csv"):
        for row in by_hand.load_valid_stores(content):
            upsert_counts[row[:2]] += 1
            stores[row[:2]] = (*row, file_id, upsert_counts[row[:2]])
    assert_same_rows(streams.stream_store_files(spark, data_dir), stores.values())


def test_serve_uploaded_files(spark, data_dir):
    store_files = uploads(data_dir, "comercio.csv")
    stores = {
        row[:2]: row
        for _, content in store_files
        for row in by_hand.load_valid_stores(content)
    }
    staged = defaultdict(list)
    for _, content in uploads(data_dir, "productos.csv"):
        for row in by_hand.load_product_file(content).staged:
            staged[row[1:4]].append(row[1:])
    expected = []
    for key, rows in staged.items():
        cheapest = min(rows, key=lambda row: (*row[3:5], row[5] is None, row[5] or ""))
        *_, legal_name, name, url = stores.get(key[:2], [None] * 3)
        expected.append(
            (*cheapest, len(rows), key[:2] in stores, name or legal_name, url)
        )
    assert_same_rows(deliveries.serve_uploaded_files(spark, data_dir), expected)


def test_downloaded_zip_to_documents(spark, data_dir, archives):
    failure_counts = Counter(
        archive.market for archive in archives if not archive.readable
    )
    expected = {}
    for *_, latest in group_by_market(archives):
        for chain, banner, barcode, price, description, brand in map(
            latest.products.get, sorted(latest.products)
        ):
            if store := latest.stores.get((chain, banner)):
                name = store[3] or store[2]
                display_name = (
                    f"Carrefour {name}"
                    if chain == 10 and name in ("Express", "Market")
                    else name
                )
                header = (
                    latest.market,
                    latest.id,
                    failure_counts[latest.market],
                    barcode,
                    description,
                    brand or "",
                )
                document = expected.setdefault((latest.market, barcode), (*header, []))
                document[-1].append(
                    (str(chain), str(banner), display_name, f"${round(price)}")
                )
    assert_same_rows(
        deliveries.downloaded_zip_to_documents(spark, data_dir), expected.values()
    )
