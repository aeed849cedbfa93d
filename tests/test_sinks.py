"""Tests for versioned tables, exports, lookup outputs and the database sink."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfprice.plans import lookups, lookups_sql
from shelfprice.sinks.database import Database
from shelfprice.sinks.exports import read_clean_csv, write_clean_csv
from shelfprice.sinks.versioned import AppendTables, DailyTables, KeyedTables
from tests.support import by_hand
from tests.support.builders import PRODUCT_HEADER, served_products, table
from tests.support.frames import (
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
    run_sql,
    read_table_rows,
)

PAIRS = "k int, v int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, PAIRS)


def with_failing_column(df, column="v"):
    return df.withColumn(column, F.raise_error("stopped on purpose").cast("int"))


def test_tables_are_empty_until_first_commit(spark, target, pairs):
    tables = AppendTables(spark, target, {"a": PAIRS})
    version = tables.write({"a": pairs((1, 1))})
    assert (tables.read("a").columns, tables.read("a").count()) == (["k", "v"], 0)
    tables.commit(version, "first")
    tables.publish({"a": pairs((1, 1), (2, 2))})
    assert to_sorted_rows(tables.read("a")) == [(1, 1), (1, 1), (2, 2)]
    assert (tables.version_of("first"), tables.version_of("other")) == (version, None)


def test_failed_write_leaves_tables_and_files_unchanged(spark, target, pairs):
    tables = AppendTables(spark, target, {"a": PAIRS, "b": PAIRS})
    tables.publish({"a": pairs((1, 1)), "b": pairs((1, 2))})
    files_before = set(Path(target).rglob("*.parquet"))
    with pytest.raises(Exception, match="stopped on purpose"):
        tables.publish(
            {"a": pairs((3, 3)), "b": with_failing_column(pairs((3, 3)).coalesce(1))}
        )
    assert [to_sorted_rows(df) for df in tables.snapshot().values()] == [
        [(1, 1)],
        [(1, 2)],
    ]
    assert set(Path(target).rglob("*.parquet")) == files_before


def test_keyed_commit_replaces_or_deletes_all_rows_per_key(spark, target, pairs):
    tables = KeyedTables(spark, target, {"keys": "k int", "rows": PAIRS}, ["k"])
    tables.publish(
        {
            "keys": pairs((1, 0), (2, 0), (3, 0)),
            "rows": pairs((1, 10), (1, 11), (2, 20), (3, 30)),
        }
    )
    previous_df = tables.read("rows")
    tables.publish({"keys": pairs((1, 0), (2, 0)), "rows": pairs((1, 12))})
    assert to_sorted_rows(tables.read("rows")) == [(1, 12), (3, 30)]
    assert previous_df.count() == 4

    tables.compact()
    assert len({Path(file).parent for file in tables.read("rows").inputFiles()}) == 1
    tables.publish({"keys": pairs((2, 0)), "rows": pairs((2, 21))})
    assert to_sorted_rows(tables.read("rows")) == [(1, 12), (2, 21), (3, 30)]


def test_precedence_overrides_commit_order(spark, target, pairs):
    tables = KeyedTables(spark, target, {"rows": PAIRS}, ["k"], precedence=["v"])
    tables.publish({"rows": pairs((1, 5), (2, None), (3, 1))})
    tables.publish({"rows": pairs((1, 4), (2, 0), (3, None))})
    assert to_sorted_rows(tables.read("rows")) == [(1, 5), (2, 0), (3, 1)]


def test_daily_tables_overwrite_and_prune_by_date_partition(spark, target):
    def overwrite_days(rows, days):
        tables.replace_days(
            {"rows": spark.createDataFrame(rows, "feed_date date, v int")}, days
        )

    june_1, june_2, june_3 = (date(2025, 6, day) for day in (1, 2, 3))
    tables = DailyTables(spark, target, {"rows": "v int"})
    assert tables.day()["rows"].count() == 0
    overwrite_days([(june_1, 1), (june_2, 2), (june_3, 3)], [june_1, june_2, june_3])
    overwrite_days([(june_1, 10)], [june_1])
    overwrite_days([], [june_2])
    assert to_sorted_rows(tables.read("rows")) == [(june_1, 10), (june_3, 3)]
    assert to_sorted_rows(tables.day()["rows"]) == [(june_3, 3)]
    (partition_filters,) = [
        line
        for line in get_query_plan(tables.day(june_1)["rows"]).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2025-06-01" in partition_filters


def test_clean_csv_round_trips_with_spark_and_reference_parser(spark, target):
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        "|",
        "\n",
        "\r",
        "\\",
        "\\N",
        "#",
        " ",
        "\x01",
        "a",
        "🧉",
        "\ufeff",
        ",",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)]
    rows = [
        (9, -1, rng.choice(texts), "-0.5", text, rng.choice([None, text]))
        for text in texts
    ]
    products_df = served_products(spark, rows).drop("id")
    write_clean_csv(products_df, target)
    assert_same_rows(read_clean_csv(spark, target), products_df)

    def to_normalized_text(value):
        return (
            None
            if value is None
            else str(value).replace("\r\n", "\n").replace("\r", "\n")
        )

    contents = [file.read_bytes() for file in Path(target).glob("*.csv")]
    assert all(
        content.startswith(f"{PRODUCT_HEADER}\n".encode()) for content in contents
    )
    records = [
        record for content in contents for record in by_hand.product_records(content)
    ]
    assert_same_rows(
        records,
        [[to_normalized_text(value) for value in row] for row in products_df.collect()],
    )


def test_responses_and_exports_contain_documents_with_explicit_nulls(
    spark, data_dir, target
):
    columns, rows = run_sql(data_dir, lookups_sql.PRODUCT_DOCUMENTS)
    documents = {row[0]: dict(zip(columns, row)) for row in rows}
    barcode_by_request_id = {
        row["request_id"]: row["codigo_barras"]
        for row in read_table_rows(data_dir, "barcode_requests")
    }
    responses = lookups.answer_barcode_requests(spark, data_dir).collect()
    assert sorted(response[:2] for response in responses) == sorted(
        barcode_by_request_id.items()
    )
    for _, barcode, *summary, body in responses:
        if document := documents.get(barcode):
            expected = [
                200,
                document["nombre_producto"],
                len(document["comercios"]),
                document,
            ]
        else:
            expected = [
                404,
                None,
                0,
                {"error": "Producto no encontrado", "id_producto": barcode},
            ]
        assert [*summary, json.loads(body)] == expected

    lookups.product_documents(spark, data_dir, target)
    exported_documents = [
        json.loads(line)
        for file in Path(target).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert {
        document["id_producto"]: document for document in exported_documents
    } == documents


def test_database_replace_is_atomic(spark, target, pairs):
    database = Database.embedded(spark, target)
    texts_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, " 🧉\0 "), (4, "x" * 40_000)], "k int, text string"
    )
    database.replace({"pairs": pairs((1, 1), (2, 2)), "texts": texts_df.limit(1)})
    database.replace({"pairs": pairs((3, 3)), "texts": texts_df})
    with pytest.raises(Exception, match="stopped on purpose"):
        database.replace(
            {"texts": texts_df.limit(1), "pairs": with_failing_column(pairs((4, 4)))}
        )
    assert to_sorted_rows(database.read("pairs")) == [(3, 3)]
    assert_same_rows(database.read("texts", split_by="k"), texts_df)
    table_names_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert to_sorted_rows(table_names_df) == [("PAIRS",), ("TEXTS",)]


@pytest.fixture
def served(spark):
    """Return products and stores, with two products matching a store and one orphan.

    The barcodes differ only in trailing whitespace.
    """
    products_df = served_products(
        spark, [(9, 1, "7", 5, "a"), (9, 1, "7 ", 6, "b"), (9, 2, "7", 7, "c", "M")]
    )
    return products_df, table(spark, "comercios", [(9, 1, "Nueve SA", "Uno", None)])


@pytest.fixture
def hand_made(spark, target):
    """Return a database with a foreign key and tables whose column order and types differ from the Spark schemas."""
    database = Database.embedded(spark, target)
    database._transact(
        [
            """CREATE TABLE comercios (
                id_bandera INT NOT NULL, id_comercio INT NOT NULL, comercio_bandera_url VARCHAR(99),
                comercio_bandera_nombre VARCHAR(99), comercio_razon_social VARCHAR(99),
                PRIMARY KEY (id_comercio, id_bandera))""",
            """CREATE TABLE productos (
                productos_marca VARCHAR(99), productos_descripcion VARCHAR(99), id_producto VARCHAR(99), id INT,
                id_bandera INT, id_comercio INT, productos_precio_lista DECIMAL(10, 2), nota VARCHAR(9),
                CONSTRAINT de_comercio FOREIGN KEY (id_comercio, id_bandera) REFERENCES comercios ON DELETE CASCADE)""",
        ]
    )
    return database


def test_non_derby_database_restores_foreign_key_as_not_valid(hand_made, monkeypatch):
    hand_made._transact(
        [
            'CREATE TABLE new_stores ("id_comercio" INT)',
            'CREATE TABLE new_products ("id" INT)',
        ]
    )
    monkeypatch.setattr(Database, "_is_derby", False)
    assert hand_made._takeover(
        {"comercios": "new_stores", "productos": "new_products"}
    ) == [
        'ALTER TABLE productos DROP CONSTRAINT "DE_COMERCIO"',
        "DELETE FROM comercios",
        'INSERT INTO comercios ("ID_COMERCIO") SELECT "id_comercio" FROM new_stores',
        "DELETE FROM productos",
        'INSERT INTO productos ("ID") SELECT "id" FROM new_products',
        'ALTER TABLE productos ADD CONSTRAINT "DE_COMERCIO" FOREIGN KEY ("ID_COMERCIO", "ID_BANDERA") '
        'REFERENCES comercios ("ID_COMERCIO", "ID_BANDERA") ON UPDATE NO ACTION ON DELETE CASCADE NOT VALID',
    ]


def test_has_table_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="No suitable driver"):
        Database(spark, "jdbc:made-up:nowhere").has_table("productos")
