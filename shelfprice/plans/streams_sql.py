"""Reference SQL for the final results of the `streams` queries that require no archive extraction."""

from shelfprice.plans.shared_sql import (
    CHEAPEST_FIRST_ORDER,
    VALIDATED_RECORDS_CTE,
    DISPLAY_NAME,
    DISPLAY_PRICE,
    OFFERS_CTE,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    STORE_PRICES_CTE,
)

STREAM_CURRENT_PRICES = f"""
WITH {VALIDATED_RECORDS_CTE}
SELECT {PRODUCT_FIELDS}, feed_date FROM checked WHERE reject_reason IS NULL AND NOT unstorable
QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date DESC, {CHEAPEST_FIRST_ORDER}) = 1"""

STREAM_REJECT_MONITOR = f"""
WITH {VALIDATED_RECORDS_CTE},
counts AS (
    SELECT date_trunc('hour', landed_at) AS window_start, coalesce(reject_reason, 'valid') AS outcome,
           count(DISTINCT (source_file, row_no)) AS records
    FROM checked GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY window_start) AS "share" FROM counts"""

STREAM_PRICE_CHANGES = f"""
WITH {VALIDATED_RECORDS_CTE},
prices AS (
    SELECT {PRODUCT_KEY}, feed_date, min(productos_precio_lista) AS price FROM checked
    WHERE reject_reason IS NULL AND NOT unstorable AND productos_precio_lista > 0 GROUP BY ALL)
SELECT {PRODUCT_KEY}, feed_date, lag(feed_date) OVER days AS previous_date,
       lag(price) OVER days AS old_price, price AS new_price
FROM prices WINDOW days AS (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date)
QUALIFY 10 * abs(new_price - old_price) >= old_price"""

STREAM_BARCODE_ANSWERS = f"""
WITH {OFFERS_CTE},
best AS (
    SELECT id_producto AS codigo_barras, count(*) OVER (PARTITION BY id_producto) AS offer_count,
           id_comercio, id_bandera, {DISPLAY_NAME} AS nombre_comercio, {DISPLAY_PRICE} AS precio_producto
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY productos_precio_lista, id_comercio, id_bandera) = 1)
SELECT DISTINCT request_id, codigo_barras, CASE WHEN offer_count > 0 THEN 200 ELSE 404 END AS status,
       coalesce(offer_count, 0) AS offers, id_comercio, id_bandera, nombre_comercio, precio_producto
FROM barcode_requests LEFT JOIN best USING (codigo_barras)"""

STREAM_TRENDING_BARCODES = """
WITH windowed AS (
    SELECT *, date_trunc('hour', requested_at) - to_hours(unnest(range(6))) AS window_start FROM barcode_requests),
counts AS (SELECT window_start, codigo_barras, count(DISTINCT request_id) AS requests FROM windowed GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, codigo_barras)::INTEGER AS place,
       codigo_barras, requests
FROM counts QUALIFY place <= 10"""

STREAM_SESSION_BASKETS = f"""
WITH {STORE_PRICES_CTE},
scans AS (
    SELECT *, requested_at <= lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at)
                              + INTERVAL 30 MINUTE AS continues
    FROM (SELECT DISTINCT * FROM barcode_requests WHERE client_id IS NOT NULL)),
visits AS (
    SELECT *, max(requested_at) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY client_id ORDER BY requested_at) AS started_at
    FROM scans),
items AS (
    SELECT client_id, started_at, max(requested_at) AS last_scan, count(*) AS scan_count,
           (SELECT min(price) FROM prices WHERE id_producto = codigo_barras) AS best_price
    FROM visits GROUP BY client_id, started_at, codigo_barras)
SELECT client_id, started_at, max(last_scan) AS ended_at, sum(scan_count)::BIGINT AS requests, count(*) AS barcodes,
       count(best_price) AS priced, coalesce(sum(best_price), 0)::DECIMAL(20, 2) AS best_total
FROM items GROUP BY client_id, started_at"""
