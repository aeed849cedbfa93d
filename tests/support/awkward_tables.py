"""Generate a small edge-case dataset with many ties, nulls, duplicates, boundary values and corrupt files.

All data is synthetic, and the corrupt files and malformed text are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelfprice.schemas import PRODUCT_FIELDS, STORE_FIELDS, TABLE_SCHEMAS
from tests.support.builders import make_zip_with_bad_checksum, make_zip

START_TIME = datetime(2025, 6, 1)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

LONG_TEXT = " ".join(f"lote{number}" for number in range(40))
BARCODES = [
    "2000000000176",
    "02000000000176",
    "2000000000177",
    "96385074",
    "0012",
    "12",
    "15",
    "20",
    "35",
    "int-7",
]
EDGE_CASE_BARCODES = [
    "",
    " 12",
    "0",
    "000",
    "ñ",
    "\uffe0",
    "😀",
    "1" * 15,
    "12\n",
    "\u0661\u0662",
]
DESCRIPTIONS = [
    # Spelling variants of the same product.
    *(
        "leche entera 1 L",
        "LECHE ENTERA X1LT",
        "Leche  entera, 1 l",
        "leche entera fresca 1 l",
        "dulce de leche 400gr",
    ),
    *("azúcar 1,5 kg", "azúcar 1.5 KG", "leche leche lechera"),
    # Ambiguous or malformed pack sizes.
    *("té 6 u. x 0 g", "agua 2 l 500 cc", "1.2.3 kg", "3 gas"),
    # Special characters in CSV, wildcard patterns or regular expressions.
    *(
        '"DON" SATUR',
        "a|b",
        'say ""x""',
        "c\\tapa",
        "100%",
        "0% grasa",
        "a_b",
        "line\nbreak",
        "cr\rhere",
        "cr\r\nlf",
    ),
    *("\\", "mate 🧉 1 un", "(x)[y].*", "5 lé"),
    # Long near-duplicates.
    *(LONG_TEXT, f"{LONG_TEXT} extra", " ".join(LONG_TEXT.split()[:32])),
]
BRANDS = [None, None, "", "Ñu", "ñu", "ÑU ", "Straße", "A", "a", "😀", "￠"]
SEARCH_TERMS = [
    # Wildcards and escapes.
    *(
        None,
        "",
        " ",
        "%",
        "_",
        "__",
        "%%",
        "\\",
        "100\\",
        "\\\\",
        "\\%",
        "\\_",
        "0\\%",
        "\\leche",
    ),
    *(
        "leche",
        "leche",
        "LECHE",
        "l_che%1",
        "e%e%e",
        "e e",
        "  ",
        "🧉",
        "e _ 1",
        "🧉_1",
        "line_break",
        "line%k",
    ),
    *("(x)[y].*", "x)%].", "e", "lechera"),
    # Word order, accents and typos.
    *(
        "entera leche",
        "azucar",
        "AZÚCAR",
        "lehce",
        "enterra",
        "lote3",
        "lote399",
        "zzzzzz",
        "lote1 lote2",
    ),
    *("a|b", '"DON"'),
]
CHAIN_ZIP_NAMES = [
    "a_comercio-lista-9.zip",
    "b_comercio-lista-9.zip",
    "comercio-x-010.zip",
    "ñ_comercio-lista-12_comercio-lista-2.zip",
]
IGNORED_ZIP_NAMES = [
    "comercio-lista-2.zip",
    "comercio-lista-9.ZIP",
    "sub/comercio-lista-9.zip",
    f"comercio-a-{'9' * 20}.zip",
    "other.zip",
]
EDGE_CASE_NUMBERS = [
    "1.005",
    "15e-2",
    "12,50",
    "nan",
    ".5",
    "5.",
    "1.5f",
    "0x1p3",
    "1e-400",
]
# Maps each raw field to (typical values, edge-case values).
RAW_VALUES = {
    "id_comercio": (
        ["9", "9", "10", "12", "2"],
        [
            None,
            "",
            "+9",
            "09",
            " 15\u3000",
            "9.0",
            "x",
            "9" * 25,
            "1_0",
            "\u0669",
            "\x009",
            "-9",
        ],
    ),
    "id_bandera": (
        ["1", "2", "10"],
        [None, " ", "-1", "0", "+01", "1.0", "2147483647", "0" * 30 + "2", "\u200b1"],
    ),
    "id_producto": (
        BARCODES[:7],
        [None, "", "\u00a0", " 12\x1f", "\ufeff12", "~", "😀"],
    ),
    "productos_precio_lista": (
        ["100", "100.00", "90", "110", "99.99", "100.50"],
        [None, "", "0", "-3.2", *EDGE_CASE_NUMBERS, "99999999.994", "\t7\x85"],
    ),
    "productos_descripcion": (
        DESCRIPTIONS[:3],
        [None, "", " \u2003", "\x01x\x02", *DESCRIPTIONS],
    ),
    "productos_marca": (BRANDS, [" ", "#", '"', "\\N"]),
    "comercio_razon_social": (["Nueve SA", "Express"], [None, "", " x "]),
    "comercio_bandera_nombre": (
        ["Express", "Market", ""],
        [None, "  ", "Market ", "a\x00"],
    ),
    "comercio_bandera_url": (["http://a.example", "http://b.example"], [None, ""]),
}
# (index in PRODUCT_FIELDS, value) pairs that cause a file to be quarantined.
UNSTORABLE_VALUES = [
    (1, "2147483648"),
    (3, "-INF"),
    (3, "1e999"),
    (3, "99999999.995"),
    (3, "1E8"),
    (2, "\0"),
    (4, "a\0"),
    (5, "\0"),
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    tables = {
        "productos": _generate_products(rng),
        "comercios": _generate_stores(rng),
        "raw_productos": _generate_raw_table(
            rng, PRODUCT_FIELDS, days=[0, 1, 2, 4, 5, 9, 12], files=45
        ),
        "raw_comercios": _generate_raw_table(
            rng, STORE_FIELDS, days=[0, 1, 3, 4, 9], files=8
        ),
        "barcode_requests": _generate_barcode_requests(rng),
        "search_requests": _generate_search_requests(rng),
        "feed_files": _generate_uploads(rng),
        "feed_archives": _generate_archives(rng),
        "refresh_runs": [
            (run_id, rng.randint(1, 4), _random_timestamp(rng, 180, 40))
            for run_id in range(60)
        ],
    }
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)


def write_table(path, table_name, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _random_timestamp(rng, step_minutes, num_steps):
    return START_TIME + timedelta(minutes=step_minutes * rng.randrange(num_steps))


def _shuffle_with_duplicates(rng, rows):
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 8)


def _generate_products(rng):
    prices = [
        "100",
        "100",
        "100.50",
        "101.50",
        "99.99",
        "20",
        "500",
        "1200.50",
        "0",
        "-0.40",
        "-3.20",
        "99999999.99",
    ]
    barcodes = (
        BARCODES + EDGE_CASE_BARCODES + [str(number) for number in range(700, 730)]
    )
    descriptions_by_barcode = {
        barcode: rng.sample(DESCRIPTIONS, rng.choice([1, 1, 2])) for barcode in barcodes
    }
    rows = []
    for row_id in range(500):
        barcode = BARCODES[0] if row_id % 3 == 0 else rng.choice(barcodes)
        price = Decimal(rng.choice(prices[:8] if row_id % 5 else prices))
        description = (
            "VARIOS"
            if row_id % 16 == 0
            else rng.choice(descriptions_by_barcode[barcode])
        )
        store_key = rng.choice([9, 10, 12, 2]), rng.choice([-1, 2, 10])
        rows.append(
            (row_id, *store_key, barcode, price, description, rng.choice(BRANDS))
        )
    return [*rows, (999, 77, 1, "orphan", Decimal(5), "", None)]


def _generate_stores(rng):
    store_keys = [
        (9, -1),
        (9, 2),
        (9, 10),
        (10, -1),
        (10, 2),
        (10, 10),
        (12, 2),
        (2, 2),
        (15, 1),
    ]
    banner_names = [
        "Express",
        "  ",
        None,
        "",
        "Market",
        "Market ",
        "Doce",
        "Dos",
        "Sin productos",
    ]
    return [
        (
            chain,
            banner,
            "Express" if chain == 10 else None,
            name,
            rng.choice([None, "", "u"]),
        )
        for (chain, banner), name in zip(store_keys, banner_names)
    ]


def _generate_records(rng, fields, count):
    records = [
        [rng.choice(RAW_VALUES[field][rng.random() < 0.15]) for field in fields]
        for _ in range(count)
    ]
    if fields == PRODUCT_FIELDS and records and rng.random() < 0.3:
        field_index, value = rng.choice(UNSTORABLE_VALUES)
        rng.choice(records)[field_index] = value
    return records


def _generate_raw_table(rng, fields, days, files):
    rows = []
    for file_no in range(files):
        day_offset = rng.choice(days)
        file_metadata = (
            date(2025, 6, 1 + day_offset),
            _random_timestamp(rng, 570, 4) + timedelta(days=day_offset),
        )
        records = _generate_records(rng, fields, rng.choice([1, 10, 25, 140]))
        rows += [
            (f"file {file_no}", row_no, *file_metadata, *record)
            for row_no, record in enumerate(records, 1)
        ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_barcode_requests(rng):
    barcodes = (
        BARCODES * 2
        + EDGE_CASE_BARCODES
        + ["orphan", "unknown", *map(str, range(700, 725))]
    )
    rows = []
    for request_id in range(700):
        event_time = _random_timestamp(rng, 10, 50) + timedelta(
            hours=rng.choice([10, 20, 60, 84])
        )
        event_time += timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        client_id = rng.choice([None, 1, 1, 1, *range(2, 9)])
        rows.append(
            (
                request_id,
                event_time,
                event_time + timedelta(days=request_id % 3),
                client_id,
                rng.choice(barcodes),
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_search_requests(rng):
    limits = [None] * len(SEARCH_TERMS) + rng.choices(
        [-1, 0, 1, 3, 2_000_000_000], k=len(SEARCH_TERMS)
    )
    return _shuffle_with_duplicates(
        rng,
        [
            (request_id, START_TIME, START_TIME, *search)
            for request_id, search in enumerate(zip(SEARCH_TERMS * 2, limits))
        ],
    )


def _generate_csv_file(rng, fields):
    def format_field(value):
        value = value or ""
        needs_quotes = any(char in value for char in "|\r\n") or rng.random() < 0.05
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    column_order = rng.sample(range(len(fields)), len(fields) - (rng.random() < 0.15))
    column_order += rng.sample(column_order, rng.random() < 0.2)
    chain_header = rng.choice(
        [fields[0]] * 8
        + [" ID_Comercio", "\ufeffid_comercio", "x_id _comercio", "cadena"]
    )
    lines = [
        "|".join(
            format_field([chain_header, *fields[1:]][index]) for index in column_order
        )
    ]
    for record in _generate_records(rng, fields, rng.choice([0, 3, 12, 30])):
        values = [format_field(record[index]) for index in column_order] + ["extra"]
        lines.append(
            "|".join(values[: rng.choice([len(column_order)] * 12 + [0, 1, 3, 99])])
        )
    trailer = rng.choice(["", "\n", "\n\n \nfooter", '\n9|1|"never\nclosed\n', '\n""'])
    text = (
        rng.choice([""] * 8 + ["\ufeff"] * 4 + ["\n"])
        + rng.choice(["\n", "\r\n", "\r"]).join(lines)
        + trailer
    )
    return rng.choice([text.encode()] * 12 + [b"", text.encode() + b"\xf1"])


def _generate_uploads(rng):
    filenames = rng.choices(
        ["productos.csv"] * 4 + ["comercio.csv"] * 3 + ["Productos.csv"], k=90
    )
    rows = []
    for file_id, filename in enumerate(filenames, -3):
        fields = STORE_FIELDS if filename == "comercio.csv" else PRODUCT_FIELDS
        rows.append(
            (
                file_id,
                rng.choice(["", "in/a b/"]) + filename,
                _random_timestamp(rng, 60, 3),
                _generate_csv_file(rng, fields),
            )
        )
    return rows


def _generate_inner_zip(rng):
    files = {}
    for filename, fields in (
        ("productos.csv", PRODUCT_FIELDS),
        ("comercio.csv", STORE_FIELDS),
    ):
        for prefix in rng.sample(
            ["", "", "b/", "Z/", "a/b/", "old_"], rng.choice([1, 1, 2])
        ):
            files[prefix + filename] = _generate_csv_file(rng, fields)
    return rng.choice(
        [make_zip(files)] * 9
        + [make_zip(files)[:-30], make_zip_with_bad_checksum(files), b""]
    )


def _generate_archive(rng):
    folder = rng.choice(
        ["2025-06-01/", "2025-06-02/", "2025-06-02/", "2025-13-45/", "", "datos/"]
    )
    members = [
        (folder + name, _generate_inner_zip(rng))
        for name in rng.choices(CHAIN_ZIP_NAMES, k=4) + rng.sample(IGNORED_ZIP_NAMES, 2)
    ]
    members += rng.choice(
        [
            [],
            [],
            [],
            [("2025-06-03/", "")],
            [("2025-05-01/notes.txt", "x")],
            [("2026-01-01", "x")],
        ]
    )
    return rng.choice(
        [make_zip(members)] * 10
        + [make_zip(members)[:200], make_zip_with_bad_checksum(dict(members))]
    )


def _generate_archives(rng):
    empty_or_invalid_archives = [
        b"",
        b"<html>busy</html>",
        make_zip({}),
        make_zip({"2025-06-09/": ""}),
    ]
    contents = empty_or_invalid_archives + [_generate_archive(rng) for _ in range(32)]
    feeds = ["domingo", "lunes", "martes", "martes", "miercoles", "sabado"]
    rows = [
        (
            archive_id,
            rng.randint(1, 6),
            rng.choice(feeds),
            _random_timestamp(rng, 180, 24),
            content,
        )
        for archive_id, content in enumerate(contents)
    ]
    duplicates = [(100 + archive_id, *rest) for archive_id, *rest in rows[4:7]]
    return rows + duplicates
