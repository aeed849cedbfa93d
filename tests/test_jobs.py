"""Tests for batch jobs and the CLI, covering repeated, late and failed loads of small synthetic feeds."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from shelfprice.cli import main
from shelfprice.jobs import daily, staging, upserts
from shelfprice.jobs.ingest import ingest, open_ingested_tables, read_ingested
from shelfprice.jobs.refresh import refresh_market, open_served_tables
from shelfprice.jobs.uploads import serve_files
from shelfprice.plans.registry import all_queries
from shelfprice.scaling.workspace import get_shared_folder
from shelfprice.sinks.database import URL_SETTING, Database
from tests.support.awkward_tables import write_table
from tests.support.builders import (
    PRODUCT_HEADER,
    STORE_HEADER,
    make_chain_zip,
    make_daily_archive,
    june_datetime,
    make_raw_rows,
    table,
    make_zip,
)
from tests.support.frames import get_query_plan, to_sorted_rows

PRICE_COLUMNS = ("id_producto", "productos_precio_lista")


@pytest.fixture
def raw_products(spark):
    return lambda day, *lines: table(
        spark, "raw_productos", make_raw_rows(f"products {day}", day, lines)
    )


@pytest.fixture
def raw_stores(spark):
    return lambda day, *lines: table(
        spark, "raw_comercios", make_raw_rows(f"stores {day}", day, lines, width=5)
    )


def test_ingest_reports_errors_and_loads_valid_data(spark, tmp_path, target):
    members = {
        "2025-06-01/a_comercio-lista-9.zip": make_chain_zip(
            ["9|1|7|5|a|", "9|1|7|4|b|", "9|1||4|c|"], ["9|1|N|n|"]
        ),
        "2025-06-01/a_comercio-lista-10.zip": make_chain_zip(
            ["10|1|7|5|a|", "10|1|8|1e9|a|"], ["10|1|D|d|"]
        ),
        "2025-06-01/a_comercio-lista-12.zip": b"deliberately not a ZIP",
        "2025-06-01/a_comercio-lista-2.zip": make_chain_zip(["2|1|7|3|a|"]),
    }
    (tmp_path / "good.zip").write_bytes(make_zip(members))
    (tmp_path / "empty.zip").write_bytes(b"")
    paths = [str(tmp_path / "good.zip"), str(tmp_path / "empty.zip")]
    files_before = set(os.listdir(get_shared_folder(spark)))

    summary_df = ingest(spark, paths, target)
    assert to_sorted_rows(summary_df.drop("archive_id", "path")) == [
        (None, False, 0, 0, 0, 0, 0, 0, 0),
        ("2025-06-01", True, 3, 1, 2, 2, 1, 2, 1),
    ]
    tables = open_ingested_tables(spark, target)
    zip_status_df = tables.read("inner_zips").select(
        "products_status", "quarantined", "sin_id_producto"
    )
    assert to_sorted_rows(zip_status_df) == [
        ("corrupt", False, 0),
        ("ok", False, 1),
        ("ok", True, 0),
    ]
    assert "EqualTo(id_producto,7)" in get_query_plan(
        tables.read("products").filter("id_producto = '7'")
    )
    assert set(os.listdir(get_shared_folder(spark))) == files_before

    assert main(["ingest", paths[0], "--target", target, "--chains", "2"]) == 0
    assert to_sorted_rows(tables.read("products").drop("archive_id")) == [
        (2, 1, "7", 3, "a", None)
    ]
    assert tables.read("stores").count() == 0


def test_reingesting_unreadable_archive_preserves_existing_rows(
    spark, tmp_path, target
):
    archive_path = tmp_path / "feed.zip"
    for content in (
        make_daily_archive("2025-06-01", ["9|1|7|5|a|"]),
        b"<html>a made-up error page</html>",
    ):
        archive_path.write_bytes(content)
        summary_df = ingest(spark, [str(archive_path)], target)
    assert not summary_df.first().readable
    products_df, _ = read_ingested(spark, target)
    assert to_sorted_rows(products_df.select(*PRICE_COLUMNS)) == [("7", 5)]


@pytest.mark.parametrize("source", ["--ingested", "--served"])
def test_lookup_exits_with_usage_error_when_tables_are_missing(
    spark, target, capsys, source
):
    with pytest.raises(SystemExit, match="2"):
        main(["lookup", "7", source, target])
    assert target in capsys.readouterr().err


def test_ingest_without_quarantine_rejects_only_invalid_records(
    spark, tmp_path, target
):
    (tmp_path / "feed.zip").write_bytes(
        make_daily_archive("2025-06-01", ["9|1|7|5|a|", "9|1|8|1e9|a|", "9|1||5|a|"])
    )
    summary_df = ingest(spark, [str(tmp_path / "feed.zip")], target, quarantine=False)
    assert to_sorted_rows(
        summary_df.select("rows_staged", "rows_rejected", "products")
    ) == [(1, 2, 1)]
    products_df, _ = read_ingested(spark, target)
    assert to_sorted_rows(products_df.select(*PRICE_COLUMNS)) == [("7", 5)]


def test_database_lookup_returns_latest_archive_after_publish(
    spark, tmp_path, target, setting, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(
        make_daily_archive("2025-06-02", ["9|1|7|12|yerba|"])
    )
    (tmp_path / "in" / "b.zip").write_bytes(
        make_daily_archive("2025-06-01", ["9|1|7|10|yerba|"])
    )
    setting(URL_SETTING, Database.embedded(spark, str(tmp_path / "database")).url)
    assert main(["ingest", str(tmp_path / "in"), "--target", target]) == 0
    assert main(["publish", "--ingested", target]) == 0
    capsys.readouterr()
    assert main(["lookup", "7", "--database"]) == 0
    assert (
        json.loads(capsys.readouterr().out)["comercios"][0]["precio_producto"] == "$12"
    )


def test_failed_refresh_keeps_serving_previous_data(spark, tmp_path, target):
    rows = [
        (
            1,
            5,
            "domingo",
            june_datetime(1, 11),
            make_daily_archive("2025-06-01", ["9|1|7|10|a|", "9|1|8|10|b|"]),
        ),
        (2, 5, "martes", june_datetime(3, 11), b"<html>a made-up error page</html>"),
        (
            3,
            5,
            "miercoles",
            june_datetime(4, 11),
            make_daily_archive("2025-06-04", ["9|1|7|12|a|"]),
        ),
    ]
    archives_df = table(spark, "feed_archives", rows)
    served_tables = open_served_tables(spark, target)
    assert refresh_market(archives_df, 5, june_datetime(2, 13, 10), target) == 0
    assert refresh_market(archives_df, 5, june_datetime(3, 13, 10), target) == 1
    assert to_sorted_rows(served_tables.read("products").select(*PRICE_COLUMNS)) == [
        ("7", 10),
        ("8", 10),
    ]

    write_table(tmp_path / "feed_archives.parquet", "feed_archives", rows)
    assert (
        main(
            [
                "refresh",
                str(tmp_path),
                "--market",
                "5",
                "--at",
                "2025-06-05T10:10-03:00",
                "--target",
                target,
            ]
        )
        == 0
    )
    assert to_sorted_rows(served_tables.read("products").select(*PRICE_COLUMNS)) == [
        ("7", 12)
    ]
    runs_df = spark.read.parquet(f"{target}/run_log/runs").select(
        "archive_id", "served_archive_id", "served_products"
    )
    assert to_sorted_rows(runs_df) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def test_refresh_reloads_same_zip_path_on_each_run(spark, tmp_path, target, capsys):
    def refresh_and_lookup(content):
        archive_path.write_bytes(content)
        exit_code = main(["refresh", str(archive_path), "--target", target])
        assert (
            main(["lookup", "7", "--served", target]) == 0
            and archive_path.read_bytes() == content
        )
        return (
            exit_code,
            json.loads(capsys.readouterr().out)["comercios"][0]["precio_producto"],
        )

    archive_path = tmp_path / "today.zip"
    files_before = set(os.listdir(get_shared_folder(spark)))
    assert main(["refresh", str(archive_path), "--target", target]) == 1
    assert refresh_and_lookup(make_daily_archive("2025-06-02", ["9|1|7|12|a|"])) == (
        0,
        "$12",
    )
    assert refresh_and_lookup(b"") == (1, "$12")
    assert refresh_and_lookup(make_daily_archive("2025-06-01", ["9|1|7|10|a|"])) == (
        0,
        "$10",
    )
    assert set(os.listdir(get_shared_folder(spark))) == files_before


def test_load_serve_and_lookup_csv_uploads(spark, tmp_path, target, capsys):
    files = {
        "early/productos.csv": [PRODUCT_HEADER, "9|1|7|10|yerba|"],
        "late/productos.csv": [
            PRODUCT_HEADER,
            "9|1|7|12|yerba|",
            "9|2|8|5|sin tienda|",
        ],
        "late/new/comercio.csv": [STORE_HEADER, "9|1|Nueve SA|Nuevo|"],
        "late/old/comercio.csv": [STORE_HEADER, "9|1|Nueve SA|Viejo|"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    os.utime(tmp_path / "late/old/comercio.csv", (1e9, 1e9))
    staging_dir = str(tmp_path / "staging")
    assert main(["load", str(tmp_path / "early"), "--target", staging_dir]) == 0
    with pytest.raises(ValueError, match="tables of another job"):
        open_served_tables(spark, staging_dir).write({})
    assert (
        main(
            [
                "serve",
                str(tmp_path / "late"),
                "--target",
                target,
                "--staging",
                staging_dir,
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert main(["lookup", "7", "--served", target]) == 0
    (offer,) = json.loads(capsys.readouterr().out)["comercios"]
    assert (offer["nombre_comercio"], offer["precio_producto"]) == ("Nuevo", "$10")
    tables = staging.open_upload_staging(spark, staging_dir)
    assert (tables.read("staging").count(), tables.read("files").count()) == (0, 2)
    rerun_df = serve_files(spark, [str(tmp_path / "late")], target)
    assert to_sorted_rows(rerun_df.select(*PRICE_COLUMNS, "staged", "listed")) == [
        ("7", 12, 1, True),
        ("8", 5, 1, False),
    ]


def test_load_writes_cleaned_csv_and_skips_failed_uploads(spark, tmp_path, target):
    for file_id, lines in {
        1: [" 9|01|7 |1.005| a |", "9|1||1|a|"],
        2: ["9|1|8|1|a|", "9|1|8|inf|a|"],
    }.items():
        partition_dir = tmp_path / "in" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "productos.csv").write_text(
            "\n".join([PRODUCT_HEADER, *lines])
        )
    assert main(["load", str(tmp_path / "in"), "--target", target]) == 0
    (cleaned_csv,) = Path(target).rglob("*.csv")
    assert (cleaned_csv.parent.name, cleaned_csv.read_text()) == (
        "file_id=1",
        f"{PRODUCT_HEADER}\n9|1|7|1.01|a|\n",
    )
    assert to_sorted_rows(
        staging.open_upload_staging(spark, target)
        .read("staging")
        .select("file_id", "row_no")
    ) == [(1, 1)]


def test_staging_appends_to_existing_records(raw_products, target):
    staging.stage_records(raw_products(1, "9|1|7|5|a"), target)
    tables = staging.stage_records(raw_products(2, "9|1|7|6|a", "9|1|7|6|a"), target)
    assert to_sorted_rows(tables.read("staging").select(*PRICE_COLUMNS)) == [
        ("7", 5),
        ("7", 6),
        ("7", 6),
    ]


def test_reload_overwrites_only_matching_date_partition(raw_products, target):
    daily.publish_catalog(
        raw_products(1, "9|1|7|5|a").union(raw_products(2, "9|1|7|6|a", "9|1|8|6|a")),
        target,
    )
    tables = daily.publish_catalog(raw_products(2, "9|1|7|9|a"), target)
    assert to_sorted_rows(tables.read("products").select(*PRICE_COLUMNS)) == [
        ("7", 5),
        ("7", 9),
    ]


def test_read_returns_latest_complete_snapshot(raw_products, raw_stores, target):
    def read_latest_snapshot():
        snapshot = tables.day()
        return to_sorted_rows(
            snapshot["products"].select(*PRICE_COLUMNS)
        ), to_sorted_rows(snapshot["stores"].select("id_bandera"))

    first_load = raw_products(1, "9|1|7|5|a"), raw_stores(1, "9|1|N|n|")
    tables = daily.publish_snapshots(*first_load, target)
    daily.publish_snapshots(
        raw_products(2, "9|2|8|6|a"), raw_stores(2, "9|2|N|n|"), target
    )
    daily.publish_snapshots(*first_load, target)
    assert read_latest_snapshot() == ([("8", 6)], [(2,)])

    daily.publish_snapshots(raw_products(3, "footer"), raw_stores(3), target)
    assert read_latest_snapshot() == ([], [])
    assert to_sorted_rows(daily.compute_snapshot_metrics(tables))[-1] == (
        date(2025, 6, 3),
        0,
        0,
        0,
        0,
        0,
    )


def test_store_upsert_is_idempotent(spark, raw_stores, target):
    store_table = upserts.open_store_table(spark, target)
    upserts.upsert_stores(store_table, raw_stores(1, "9|1|A|a|u", "9|2|B|b|u"))
    for _ in range(2):
        upserts.upsert_stores(store_table, raw_stores(2, "9|1|X|x|x", "9|1| C |"))
        assert to_sorted_rows(store_table.read("stores")) == [
            (9, 1, " C ", "", None),
            (9, 2, "B", "b", "u"),
        ]


def test_reseeding_does_not_overwrite_upserted_stores(spark, raw_stores, target):
    store_table = upserts.open_store_table(spark, target)
    seed_df = table(spark, "comercios", [(9, 1, "old", "old", None)])
    upserts.seed_stores(store_table, seed_df)
    upserts.upsert_stores(store_table, raw_stores(1, "9|1|new|new|"))
    assert to_sorted_rows(upserts.seed_stores(store_table, seed_df)) == to_sorted_rows(
        seed_df
    )
    assert to_sorted_rows(store_table.read("stores")) == [(9, 1, "new", "new", "")]


@pytest.mark.parametrize("unmerged_loads", [1, 7], ids=["compacted", "merged_on_read"])
def test_late_and_replayed_merges_do_not_overwrite_newer_prices(
    spark, raw_products, target, monkeypatch, unmerged_loads
):
    monkeypatch.setattr(upserts, "MAX_UNMERGED_LOADS", unmerged_loads)
    price_table = upserts.open_price_table(spark, target)
    newer_df = raw_products(2, "9|1|7|9|a")
    older_df = raw_products(1, "9|1|7|5|a", "9|1|8|5|a")
    for batch_df in (older_df, newer_df, older_df):
        upserts.merge_prices(price_table, batch_df)
    assert to_sorted_rows(price_table.read("products").select(*PRICE_COLUMNS)) == [
        ("7", 9),
        ("8", 5),
    ]


def test_watch_serves_latest_archive_for_lookup_and_search(
    spark, tmp_path, target, capsys
):
    landing_dir = tmp_path / "landing area" / "market_id=3"
    landing_dir.mkdir(parents=True)
    (landing_dir / "b.zip").write_bytes(
        make_daily_archive("2025-06-01", ["9|1|7|10|yerba vieja|"])
    )
    (landing_dir / "a.zip").write_bytes(
        make_daily_archive("2025-06-02", ["9|1|7|12|yerba nueva|"])
    )
    assert main(["watch", str(landing_dir.parent), "--target", target]) == 0

    served_args = ["--served", target, "--market", "3"]
    assert main(["lookup", "7", *served_args]) == 0
    assert (
        json.loads(capsys.readouterr().out)["comercios"][0]["precio_producto"] == "$12"
    )
    assert main(["lookup", "8", *served_args]) == 1
    assert main(["search", "y_rba", "--no-limit", *served_args]) == 0
    assert "yerba nueva" in capsys.readouterr().out


def test_query_command_runs_query_by_name(spark, awkward_dir, target):
    assert main(["query", "barcode_audit", awkward_dir, "--output", target]) == 0
    assert spark.read.parquet(target).filter("status = 'valid'").count() == 3


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
