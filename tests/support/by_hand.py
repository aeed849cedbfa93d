"""Pure-Python reference implementation of file and archive ingestion, used to verify the Spark results."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from shelfprice.schemas import PRODUCT_FIELDS, STORE_FIELDS

ALLOWED_CHAINS = {9, 10, 12, 15}


def split_csv(content):
    """Return a file's header and non-empty records, or None if it is not UTF-8."""
    try:
        text = content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    header, *records = list(
        csv.reader(io.StringIO(text, newline=None), delimiter="|")
    ) or [[]]
    return header, [record for record in records if record]


def find_chain_column(header):
    return next(
        (
            name
            for name in header
            if "id_comercio" in re.sub("[ \ufeff]", "", name.lower())
        ),
        None,
    )


def product_records(content):
    header, records = split_csv(content) or ([], [])
    columns = [find_chain_column(header), *PRODUCT_FIELDS[1:]]
    return [
        [_record_to_dict(header, record).get(name) or None for name in columns]
        for record in records
        if columns[0]
    ]


def store_records(content):
    header, records = split_csv(content) or ([], [])
    return [
        [_record_to_dict(header, record).get(name, "") for name in STORE_FIELDS]
        for record in records
    ]


def load_valid_stores(content):
    parsed = [
        (_parse_integer(chain), _parse_integer(banner), *texts)
        for chain, banner, *texts in store_records(content)
    ]
    return [
        row
        for row in parsed
        if row[0] in ALLOWED_CHAINS
        and row[1] is not None
        and _is_storable(row[1], 0, row[2:])
    ]


@dataclass
class ProductFile:
    status: str
    staged: list
    rejected: int = 0


def load_product_file(content):
    """Return a product file's load status, staged rows and reject count. Each staged row starts with its row number."""
    parsed = split_csv(content)
    if parsed is None or not find_chain_column(parsed[0]):
        return ProductFile("no_chain_column" if parsed else "bad_encoding", [])
    records, staged = product_records(content), []
    for row_no, record in enumerate(records, 1):
        barcode, description, brand = (
            (record[index] or "").strip() or None for index in (2, 4, 5)
        )
        chain = _parse_integer(record[0])
        banner = _parse_integer(record[1])
        price = _parse_price(record[3])
        if chain in ALLOWED_CHAINS and None not in (
            barcode,
            banner,
            price,
            description,
        ):
            if not _is_storable(banner, price, (barcode, description, brand)):
                return ProductFile("quarantined", [])
            staged.append((row_no, chain, banner, barcode, price, description, brand))
    return ProductFile(
        "loaded" if staged else "no_valid_rows", staged, len(records) - len(staged)
    )


class Archive:
    """The extracted files, stores and deduplicated products for one row of the archive table."""

    def __init__(self, row):
        self.id = row["archive_id"]
        self.market = row["market_id"]
        self.landed_at = row["landed_at"]
        entries = _unzip(row["content"])
        self.readable = entries is not None
        dated_folders = [
            path[:10]
            for path in entries or ()
            if re.match(r"\d{4}-\d\d-\d\d/", path, re.ASCII)
        ]
        self.folder = max(dated_folders, default=None)
        self.files = {
            path: content
            for path, content in (entries or {}).items()
            if not path.endswith("/")
        }
        self.roles = {path: self._role(path) for path in self.files}
        selected = sorted(
            path for path, (_, role) in self.roles.items() if role == "selected"
        )
        self.product_csvs = {
            path: _find_csv(self.files[path], "productos.csv") for path in selected
        }
        self.store_csvs = {
            path: _find_csv(self.files[path], "comercio.csv") for path in selected
        }

        self.loads = [
            load_product_file(content) for _, _, content in self.product_csvs.values()
        ]
        self.stores = {
            row[:2]: row
            for _, _, content in self.store_csvs.values()
            for row in load_valid_stores(content)
        }
        staged = [row[1:] for load in self.loads for row in load.staged]
        by_price_desc = sorted(
            staged,
            key=lambda row: (*row[3:5], row[5] is None, row[5] or ""),
            reverse=True,
        )
        self.products = {row[:3]: row for row in by_price_desc}

    def _role(self, path):
        parent, _, name = path.rpartition("/")
        if parent != (self.folder or "") or not name.endswith(".zip"):
            return None, "ignored"
        chain_ids = [
            int(digits) for digits in re.findall("comercio-[a-z]+-([0-9]+)", name)
        ]
        chain = chain_ids[0] if chain_ids and chain_ids[0] < 2**63 else None
        return chain, "selected" if chain in ALLOWED_CHAINS else "skipped"


def _record_to_dict(header, record):
    return dict(zip(header, record + [None] * len(header)))


def _parse_integer(text):
    return (
        int(text.strip()) if re.fullmatch("[+-]?[0-9]+", (text or "").strip()) else None
    )


def _parse_price(text):
    text = (text or "").strip()
    if not re.fullmatch(
        r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
        text,
        re.ASCII | re.IGNORECASE,
    ):
        return None
    return Decimal(repr(max(-1e9, min(float(text), 1e9)))).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def _is_storable(banner, price, texts):
    return (
        -(2**31) <= banner < 2**31
        and abs(price) < 10**8
        and not any("\0" in (text or "") for text in texts)
    )


def _unzip(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {info.filename: archive.read(info) for info in archive.infolist()}
    except (zipfile.BadZipFile, ValueError):
        return None


def _find_csv(content, name):
    """Return the status, path and content of a CSV file in an inner ZIP. The content is empty if unreadable."""
    files = _unzip(content)
    if files is None:
        return "corrupt", None, b""
    for _, path in sorted(
        (len(path.split("/")), path) for path in files if path.split("/")[-1] == name
    ):
        return (
            ("ok", path, files[path])
            if split_csv(files[path])
            else ("bad_encoding", path, b"")
        )
    return "missing", None, b""
