"""Shared DuckDB common table expressions (CTEs) used to build the reference SQL statements.

The statements are written for clarity, not speed. They expect each table to be registered as a view of the same name.
"""


def _trim_to_null(column: str) -> str:
    whitespace_pattern = r"[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\pZ]+"
    return f"nullif(regexp_replace({column}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'), '')"


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER)::BIGINT END"


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases a string expression and strips its accents."""
    return f"lower(strip_accents(replace({expr}, chr(0), chr(1))))"


def tokenize_text(expr: str) -> str:
    """Return SQL that splits a string expression into distinct lowercase, unaccented tokens."""
    return f"list_distinct(regexp_extract_all({normalize_text(expr)}, '[a-z0-9]+'))"


_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRODUCT_KEY = "id_comercio, id_bandera, id_producto"
PRODUCT_FIELDS = (
    f"{PRODUCT_KEY}, productos_precio_lista, productos_descripcion, productos_marca"
)
CHEAPEST_FIRST_ORDER = (
    "productos_precio_lista, productos_descripcion, productos_marca NULLS LAST"
)
STORE_TEXT_FIELDS = (
    "comercio_razon_social, comercio_bandera_nombre, comercio_bandera_url"
)
STORE_NAME = "coalesce(nullif(comercio_bandera_nombre, ''), comercio_razon_social)"
DISPLAY_NAME = f"""
    CASE WHEN id_comercio = 10 AND {STORE_NAME} IN ('Express', 'Market') THEN 'Carrefour ' ELSE '' END
    || {STORE_NAME}"""
DISPLAY_PRICE = "'$' || printf('%.0f', productos_precio_lista::DOUBLE)::BIGINT"

VALIDATED_RECORDS_CTE = f"""
stripped AS (
    SELECT source_file, row_no, feed_date, landed_at,
           {_trim_to_null("id_comercio")} AS chain_text,
           {_trim_to_null("id_bandera")} AS banner_text,
           {_trim_to_null("id_producto")} AS id_producto,
           {_trim_to_null("productos_precio_lista")} AS price_text,
           {_trim_to_null("productos_descripcion")} AS productos_descripcion,
           {_trim_to_null("productos_marca")} AS productos_marca
    FROM raw_productos),
typed AS (
    SELECT *, {_parse_integer("chain_text")} AS id_comercio, {_parse_integer("banner_text")} AS id_bandera,
           CASE WHEN NOT regexp_full_match(price_text, '{_NUMBER_PATTERN}') THEN NULL
                WHEN abs(try_cast(price_text AS DOUBLE)) < 0.001 THEN 0
                ELSE try_cast(try_cast(price_text AS DOUBLE)::VARCHAR AS DECIMAL(10, 2))
           END::DECIMAL(10, 2) AS productos_precio_lista,
           CASE WHEN id_producto IS NULL THEN 'sin_id_producto'
                WHEN regexp_full_match(chain_text, '[+-]?[0-9]+') IS NOT TRUE THEN 'otros'
                WHEN (try_cast(chain_text AS INTEGER) IN (9, 10, 12, 15)) IS NOT TRUE THEN 'id_comercio_no_permitido'
                WHEN regexp_full_match(banner_text, '[+-]?[0-9]+') IS NOT TRUE THEN 'sin_id_bandera'
                WHEN regexp_full_match(price_text, '{_NUMBER_PATTERN}|[+-]?(?i:inf|infinity)') IS NOT TRUE THEN 'sin_precio'
                WHEN productos_descripcion IS NULL THEN 'sin_descripcion'
           END AS reject_reason
    FROM stripped),
checked AS MATERIALIZED (
    SELECT *, reject_reason IS NULL AND (
               id_bandera IS NULL OR productos_precio_lista IS NULL
               OR contains(concat(id_producto, productos_descripcion, productos_marca), chr(0))) AS unstorable
    FROM typed)"""

STAGED_RECORDS_CTE = f"""{VALIDATED_RECORDS_CTE},
staged AS (
    SELECT * FROM checked
    WHERE reject_reason IS NULL AND source_file NOT IN (SELECT source_file FROM checked WHERE unstorable))"""

DAILY_PRODUCTS_CTE = f"""{STAGED_RECORDS_CTE},
daily_products AS (
    SELECT feed_date, {PRODUCT_FIELDS} FROM staged
    QUALIFY row_number() OVER (PARTITION BY feed_date, {PRODUCT_KEY} ORDER BY {CHEAPEST_FIRST_ORDER}) = 1)"""

DAILY_STORES_CTE = f"""
store_records AS (
    SELECT * REPLACE ({_parse_integer(_trim_to_null("id_comercio"))} AS id_comercio,
                      {_parse_integer(_trim_to_null("id_bandera"))} AS id_bandera)
    FROM raw_comercios),
daily_stores AS (
    SELECT feed_date, id_comercio, id_bandera, {STORE_TEXT_FIELDS} FROM store_records
    WHERE id_comercio IN (9, 10, 12, 15) AND id_bandera IS NOT NULL AND NOT contains(concat({STORE_TEXT_FIELDS}), chr(0))
    QUALIFY row_number() OVER (
        PARTITION BY feed_date, id_comercio, id_bandera ORDER BY landed_at DESC, source_file DESC, row_no DESC) = 1)"""

LOAD_DATES_CTE = "load_dates AS (SELECT feed_date FROM raw_productos UNION SELECT feed_date FROM raw_comercios)"

OFFERS_CTE = f"""
offers AS (
    SELECT * FROM productos JOIN comercios USING (id_comercio, id_bandera)
    QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEY} ORDER BY {CHEAPEST_FIRST_ORDER}) = 1)"""

STORE_PRICES_CTE = f"""
prices AS (
    SELECT {PRODUCT_KEY}, min(productos_precio_lista) AS price
    FROM productos JOIN comercios USING (id_comercio, id_bandera)
    GROUP BY ALL HAVING price > 0)"""
