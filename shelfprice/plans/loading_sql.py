"""Reference SQL for the data loading queries."""

from shelfprice.plans.shared_sql import (
    CHEAPEST_FIRST_ORDER,
    VALIDATED_RECORDS_CTE,
    DAILY_PRODUCTS_CTE,
    DAILY_STORES_CTE,
    LOAD_DATES_CTE,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    STAGED_RECORDS_CTE,
    STORE_TEXT_FIELDS,
)

PARSE_PRODUCT_FIELDS = f"WITH {VALIDATED_RECORDS_CTE} SELECT source_file, row_no, {PRODUCT_FIELDS} FROM checked"

CLASSIFY_PRODUCT_ROWS = f"WITH {VALIDATED_RECORDS_CTE} SELECT source_file, row_no, reject_reason FROM checked"

FILE_QUARANTINE = f"""
WITH {VALIDATED_RECORDS_CTE}
SELECT source_file, count(*) AS records, count(*) FILTER (checked.unstorable) AS unstorable,
       min(row_no) FILTER (checked.unstorable) AS first_unstorable_row, bool_or(checked.unstorable) AS quarantined,
       CASE WHEN quarantined THEN 0 ELSE records - count(reject_reason) END AS loaded,
       CASE WHEN quarantined THEN 0 ELSE count(reject_reason) END AS rejected
FROM checked GROUP BY source_file"""

REJECT_COUNTS = f"""
WITH {VALIDATED_RECORDS_CTE},
tried AS (
    SELECT *, unnest(['sin_id_producto', 'otros', 'id_comercio_no_permitido',
                      'sin_id_bandera', 'sin_precio', 'sin_descripcion']) AS reason
    FROM checked)
SELECT source_file, reason, count(*) FILTER (reject_reason = reason) AS rejected,
       count(*) AS records, count(*) FILTER (reject_reason IS NULL) AS valid
FROM tried GROUP BY source_file, reason"""

STAGE_PRODUCTS = f"WITH {STAGED_RECORDS_CTE} SELECT source_file, row_no, feed_date, {PRODUCT_FIELDS} FROM staged"

CLEAN_CSV_EXPORT = f"WITH {STAGED_RECORDS_CTE} SELECT {PRODUCT_FIELDS}, count(*) AS copies FROM staged GROUP BY ALL"

DAILY_CATALOG = f"WITH {DAILY_PRODUCTS_CTE} SELECT * FROM daily_products"

CHEAPEST_PER_PRODUCT = f"""
SELECT {PRODUCT_FIELDS} FROM productos
QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEY} ORDER BY {CHEAPEST_FIRST_ORDER}) = 1"""

SNAPSHOT_REPLACE = f"""
WITH {DAILY_PRODUCTS_CTE}, {DAILY_STORES_CTE}, {LOAD_DATES_CTE}
SELECT d.feed_date, (SELECT count(*) FROM daily_stores s WHERE s.feed_date = d.feed_date) AS stores,
       count(id_producto) AS products, count(DISTINCT id_producto) AS barcodes,
       count(id_producto) FILTER (s.feed_date IS NULL) AS orphans,
       coalesce(sum(productos_precio_lista), 0)::DECIMAL(20, 2) AS price_total
FROM load_dates d
LEFT JOIN daily_products p ON p.feed_date = d.feed_date
LEFT JOIN daily_stores s ON s.feed_date = p.feed_date AND s.id_comercio = p.id_comercio AND s.id_bandera = p.id_bandera
GROUP BY d.feed_date"""

STORE_UPSERT = f"""
WITH {DAILY_STORES_CTE},
upserted AS (
    SELECT id_comercio, id_bandera, {STORE_TEXT_FIELDS} FROM (FROM daily_stores UNION ALL BY NAME FROM comercios)
    QUALIFY row_number() OVER (PARTITION BY id_comercio, id_bandera ORDER BY feed_date DESC NULLS LAST) = 1),
earlier AS (SELECT id_comercio, id_bandera, [{STORE_TEXT_FIELDS}] AS texts FROM comercios)
SELECT upserted.*,
       CASE WHEN texts IS NULL THEN 'inserted' WHEN texts IS DISTINCT FROM [{STORE_TEXT_FIELDS}] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM upserted LEFT JOIN earlier USING (id_comercio, id_bandera)"""

CATALOG_MERGE = f"""
WITH {DAILY_PRODUCTS_CTE},
seed AS (
    SELECT {PRODUCT_FIELDS} FROM productos
    QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEY} ORDER BY {CHEAPEST_FIRST_ORDER}) = 1),
merged AS (
    SELECT {PRODUCT_FIELDS}, feed_date AS last_feed_date FROM (FROM daily_products UNION ALL BY NAME FROM seed)
    QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date DESC NULLS LAST) = 1)
SELECT m.*,
       CASE WHEN last_feed_date IS NULL THEN 'kept' WHEN s.id_producto IS NULL THEN 'inserted'
            WHEN m.productos_precio_lista = s.productos_precio_lista
                 AND m.productos_descripcion = s.productos_descripcion
                 AND m.productos_marca IS NOT DISTINCT FROM s.productos_marca THEN 'confirmed'
            ELSE 'updated' END AS action
FROM merged m LEFT JOIN seed s USING ({PRODUCT_KEY})"""

DATABASE_PUBLISH = """
SELECT id_comercio, id_bandera, comercios.id_comercio IS NOT NULL AS listed, comercio_bandera_nombre,
       count(id) AS products, count(DISTINCT id_producto) AS barcodes,
       count(id) - count(productos_marca) AS null_brands,
       coalesce(sum(productos_precio_lista), 0)::DECIMAL(20, 2) AS price_total,
       coalesce(sum(length(productos_descripcion)), 0)::BIGINT AS description_chars
FROM comercios FULL JOIN productos USING (id_comercio, id_bandera) GROUP BY 1, 2, 3, 4"""
