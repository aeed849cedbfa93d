"""Column names and table schemas.

Feed columns keep the Spanish names that the chains publish. A *store* is identified by a chain
and one of its banners (store brands). Barcodes are strings to preserve leading zeros. Timestamps
are timezone-naive and in UTC.
"""

from collections.abc import Iterable

CHAIN = "id_comercio"
BANNER = "id_bandera"
BARCODE = "id_producto"
PRICE = "productos_precio_lista"
DESCRIPTION = "productos_descripcion"
BRAND = "productos_marca"
LEGAL_NAME = "comercio_razon_social"
BANNER_NAME = "comercio_bandera_nombre"
BANNER_URL = "comercio_bandera_url"

STORE_KEY = [CHAIN, BANNER]
STORE_TEXT_FIELDS = [LEGAL_NAME, BANNER_NAME, BANNER_URL]
STORE_FIELDS = [*STORE_KEY, *STORE_TEXT_FIELDS]
# The barcode comes first so that Spark can resolve most sort comparisons on the first key alone.
PRODUCT_KEY = [BARCODE, *STORE_KEY]
PRODUCT_VALUE_FIELDS = [PRICE, DESCRIPTION, BRAND]
PRODUCT_FIELDS = [*STORE_KEY, BARCODE, *PRODUCT_VALUE_FIELDS]
# Deduplication key: raw rows that match on these columns are duplicates of the same record.
RECORD_KEY = ["source_file", "row_no"]

PRICE_TYPE = "decimal(10,2)"
MEDIAN_TYPE = "decimal(11,3)"
TOTAL_TYPE = "decimal(20,2)"

STORE_SCHEMA = f"{CHAIN} bigint, {BANNER} bigint, {LEGAL_NAME} string, {BANNER_NAME} string, {BANNER_URL} string"
PRODUCT_KEY_SCHEMA = f"{CHAIN} bigint, {BANNER} bigint, {BARCODE} string"
PRODUCT_SCHEMA = (
    f"{PRODUCT_KEY_SCHEMA}, {PRICE} {PRICE_TYPE}, {DESCRIPTION} string, {BRAND} string"
)

_LINEAGE_SCHEMA = (
    "source_file string, row_no bigint, feed_date date, landed_at timestamp_ntz"
)
_LOG_TIMESTAMPS_SCHEMA = "requested_at timestamp_ntz, logged_at timestamp_ntz"

TABLE_SCHEMAS = {
    "feed_archives": "archive_id bigint, market_id bigint, feed string, landed_at timestamp_ntz, content binary",
    "feed_files": "file_id bigint, file_path string, landed_at timestamp_ntz, content binary",
    "refresh_runs": "run_id bigint, market_id bigint, run_at timestamp_ntz",
    "raw_productos": ", ".join(
        [_LINEAGE_SCHEMA, *(f"{name} string" for name in PRODUCT_FIELDS)]
    ),
    "raw_comercios": ", ".join(
        [_LINEAGE_SCHEMA, *(f"{name} string" for name in STORE_FIELDS)]
    ),
    "productos": f"id bigint, {PRODUCT_SCHEMA}",
    "comercios": STORE_SCHEMA,
    "barcode_requests": f"request_id bigint, {_LOG_TIMESTAMPS_SCHEMA}, client_id bigint, codigo_barras string",
    "search_requests": f"search_id bigint, {_LOG_TIMESTAMPS_SCHEMA}, termino string, limite int",
}


def build_count_schema(names: Iterable[str]) -> str:
    """Return a DDL schema string with one bigint count column per name."""
    return ", ".join(f"{name} bigint" for name in names)
