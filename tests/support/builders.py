"""Builders for small synthetic feed files, archives and tables used in tests."""

import io
import warnings
import zipfile
from datetime import date, datetime
from decimal import Decimal

from shelfprice.schemas import PRODUCT_FIELDS, STORE_FIELDS, TABLE_SCHEMAS

PRODUCT_HEADER = "|".join(PRODUCT_FIELDS)
STORE_HEADER = "|".join(STORE_FIELDS)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP bytes for `members`, a dict or a list of (path, content) pairs that may contain duplicate paths."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for path, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(path, content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(members):
    """Return a ZIP with a valid central directory and an extra, unused member that fails its CRC check."""
    return make_zip({**members, "extra.txt": "intact"}, zipfile.ZIP_STORED).replace(
        b"intact", b"broken"
    )


def make_chain_zip(products=(), stores=()):
    files = {
        "productos.csv": [PRODUCT_HEADER, *products],
        "comercio.csv": [STORE_HEADER, *stores],
    }
    return make_zip({filename: "\n".join(lines) for filename, lines in files.items()})


def make_daily_archive(day, products=(), stores=("9|1|Nueve SA|Uno|",)):
    return make_zip({f"{day}/a_comercio-lista-9.zip": make_chain_zip(products, stores)})


def june_datetime(day, hour=0, minute=0, second=0):
    return datetime(2025, 6, day, hour, minute, second)


def make_raw_rows(source_file, day, lines, width=6):
    """Return raw table rows for pipe-delimited `lines`, timestamped at noon on the given day of June 2025."""
    padded_records = ([*line.split("|"), *[None] * width][:width] for line in lines)
    file_metadata = date(2025, 6, day), june_datetime(day, 12)
    return [
        (source_file, row_no, *file_metadata, *fields)
        for row_no, fields in enumerate(padded_records, 1)
    ]


def table(spark, table_name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def served_products(spark, rows):
    """Return a `productos` DataFrame from (chain, banner, barcode, price, description) rows with an optional brand."""
    product_rows = [
        (row_id, *row[:3], Decimal(str(row[3])), *(*row[4:], None)[:2])
        for row_id, row in enumerate(rows)
    ]
    return table(spark, "productos", product_rows)
