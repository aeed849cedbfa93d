"""End-to-end tests on a small synthetic feed, from CSV to lookup and search, with hand-computed expected results."""

import json

import pytest

from shelfprice.operators import offers, search
from shelfprice.operators.catalog import cheapest
from shelfprice.operators.stores import filter_valid_stores, deduplicate_stores
from shelfprice.operators.validation import (
    build_file_report,
    unpivot_reject_counts,
    staged_records,
)
from shelfprice.scaling.workspace import materialize
from shelfprice.sources.csv_files import (
    read_csv_blocks,
    parse_product_records,
    store_records,
)
from tests.support.builders import PRODUCT_HEADER, STORE_HEADER
from tests.support.frames import to_sorted_rows

STORES_CSV = f"""{STORE_HEADER}
9|1|Nueve SA|Old name|http://old.example
9|1|Nueve SA|Nueve|http://new.example
10|1|Diez SA|Express|
10|2|Diez SA|Market|
10|3|Diez SA|express|
12|1|Doce SA|Doce|
15|1|Quince SA||
15|2|Quince SA|Market|
2|1|Dos SA|Not allowed|
9||Nueve SA|No banner|
9|x|Nueve SA|Bad banner|
footer text
"""

PRODUCTS_CSV = f'''{PRODUCT_HEADER}|note
9|1|2000000000008|1300|bizcocho caro|OTRA|dearer repeat
9|1|2000000000008|1200|bizcocho de grasa 200 gr|TRIGAL|
12|1|2000000000008|1250|BIZCOCHO GRASA|TRIGAL|same barcode, other text
10|1|2000000000008|1180|bizcocho de grasa 200 gr|TRIGAL|
10|2| 0012 |100.50| leche 1L ||padding, leading zeros, empty brand
10|3|0012|101.50|leche 1L||
15|1|0012|1.005|leche 1L||stored as 1.01
15|2|0012|0|leche 1L||zero is valid
9|7|0099|1e3|"leche ""A|B"""|X|orphan, quoting, exponent
9|1||10|no barcode|X|
x|1|1|10|bad chain|X|
2||1||||the first broken rule counts
9||1|10|no banner|X|
9|1.0|1|10|bad banner|X|
9|1|1|12,50|decimal comma|X|
9|1|1||no price|X|
9|1|1|10|   |X|blank description
footer text
'''


@pytest.fixture(
    scope="module",
    params=[("utf-8", "\n"), ("utf-8-sig", "\r\n")],
    ids=["plain", "bom_and_crlf"],
)
def raw(spark, request):
    encoding, line_ending = request.param

    def to_csv_blocks(text):
        content = text.replace("\n", line_ending).encode(encoding)
        return read_csv_blocks(
            spark.createDataFrame(
                [("feed", content)], "source_file string, content binary"
            )
        )

    key_cols = ["source_file"]
    return materialize(
        parse_product_records(to_csv_blocks(PRODUCTS_CSV), key_cols)
    ), materialize(store_records(to_csv_blocks(STORES_CSV), key_cols))


@pytest.fixture(scope="module")
def served(raw):
    products_df, stores_df = raw
    return materialize(cheapest(staged_records(products_df))), materialize(
        deduplicate_stores(filter_valid_stores(stores_df), ["row_no"])
    )


def get_barcode_response(served_tables, barcode):
    row = offers.answer_barcode(*served_tables, barcode).first()
    return row.status, json.loads(row.body)


def test_valid_and_rejected_counts_reconcile_with_total(raw):
    counts = unpivot_reject_counts(build_file_report(raw[0])).collect()
    assert {(row.records, row.valid) for row in counts} == {(18, 9)}
    assert {row.reason: row.rejected for row in counts} == {
        "sin_id_producto": 2,
        "otros": 1,
        "id_comercio_no_permitido": 1,
        "sin_id_bandera": 2,
        "sin_precio": 2,
        "sin_descripcion": 1,
    }


def test_tables_are_deduplicated_and_retain_orphan_products(served):
    products_df, stores_df = served
    assert (products_df.count(), stores_df.count()) == (8, 7)
    assert to_sorted_rows(offers.orphans(*served)) == [
        (9, 7, "0099", 1000, 'leche "A|B"', "X", False)
    ]


def test_document_lists_stores_in_numeric_order(served):
    status, document = get_barcode_response(served, "2000000000008")
    assert status == 200
    assert document == {
        "id_producto": "2000000000008",
        "nombre_producto": "bizcocho de grasa 200 gr",
        "marca_producto": "TRIGAL",
        "comercios": [
            dict(
                id_comercio="9",
                id_bandera="1",
                nombre_comercio="Nueve",
                precio_producto="$1200",
            ),
            dict(
                id_comercio="10",
                id_bandera="1",
                nombre_comercio="Carrefour Express",
                precio_producto="$1180",
            ),
            dict(
                id_comercio="12",
                id_bandera="1",
                nombre_comercio="Doce",
                precio_producto="$1250",
            ),
        ],
    }


def test_document_formats_store_names_and_prices(served):
    _, document = get_barcode_response(served, "0012")
    assert document["marca_producto"] == ""
    store_prices = [
        (entry["nombre_comercio"], entry["precio_producto"])
        for entry in document["comercios"]
    ]
    assert store_prices == [
        ("Carrefour Market", "$100"),
        ("express", "$102"),
        ("Quince SA", "$1"),
        ("Market", "$0"),
    ]


@pytest.mark.parametrize("barcode", ["0099", "12", " 0012"])
def test_orphan_and_inexact_barcodes_return_404(served, barcode):
    assert get_barcode_response(served, barcode) == (
        404,
        {"error": "Producto no encontrado", "id_producto": barcode},
    )


MILK = ("0012", None, 101.5, 4)
ORPHAN = ("0099", 1000.0, 1000.0, 1)
BISCUIT = ("2000000000008", 1180.0, 1200.0, 2)
LOUD_BISCUIT = ("2000000000008", 1250.0, 1250.0, 1)


@pytest.mark.parametrize(
    ("term", "limit", "expected"),
    [
        ("leche", 20, [MILK, ORPHAN]),
        ("leche", 1, [MILK]),
        ("leche", 0, []),
        ("bizcocho", 20, [BISCUIT]),
        ("l_che%1L", 20, [MILK]),
        ("", None, [MILK, BISCUIT, ORPHAN, LOUD_BISCUIT]),
    ],
)
def test_search(served, term, limit, expected):
    results = (
        search.search(served[0], term, limit).drop("descripcion", "marca").collect()
    )
    assert results == [(rank, *row) for rank, row in enumerate(expected, 1)]
