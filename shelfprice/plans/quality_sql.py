"""Reference SQL for the exact (non-approximate) `quality` queries."""

from shelfprice.plans.shared_sql import (
    VALIDATED_RECORDS_CTE,
    DAILY_PRODUCTS_CTE,
    DAILY_STORES_CTE,
    PRODUCT_KEY,
    STAGED_RECORDS_CTE,
    STORE_PRICES_CTE,
)

QUARANTINE_SALVAGE = f"""
WITH {DAILY_PRODUCTS_CTE},
lenient AS (
    SELECT feed_date, {PRODUCT_KEY}, min(productos_precio_lista) AS lenient_price
    FROM checked WHERE reject_reason IS NULL AND NOT unstorable GROUP BY ALL)
SELECT feed_date, {PRODUCT_KEY}, CASE WHEN productos_precio_lista IS NULL THEN 'restored' ELSE 'cheaper' END AS gain,
       lenient_price, productos_precio_lista AS strict_price
FROM lenient LEFT JOIN daily_products USING (feed_date, {PRODUCT_KEY})
WHERE lenient_price IS DISTINCT FROM productos_precio_lista"""

DELIVERY_COMPLETENESS = f"""
WITH {STAGED_RECORDS_CTE},
days AS (SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)) AS midnight FROM checked),
expected AS (SELECT midnight::DATE AS feed_date, unnest([9, 10, 12, 15]::BIGINT[]) AS id_comercio FROM days),
kept AS (SELECT feed_date, id_comercio, count(*) AS kept_rows FROM staged GROUP BY ALL)
SELECT feed_date, id_comercio, count(row_no) AS records, coalesce(min(kept_rows), 0) AS staged,
       count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) FILTER (landed_at::DATE > feed_date) AS late_files,
       max(landed_at) AS last_landed_at,
       CASE WHEN records = 0 THEN 'missing' WHEN staged = 0 THEN 'unusable' WHEN late_files > 0 THEN 'late'
            ELSE 'ok' END AS status
FROM expected LEFT JOIN checked USING (feed_date, id_comercio) LEFT JOIN kept USING (feed_date, id_comercio)
GROUP BY feed_date, id_comercio"""

ALLOWLIST_IMPACT = f"""
WITH {VALIDATED_RECORDS_CTE},
usable AS (
    SELECT *, min(productos_precio_lista) FILTER (id_comercio IN (9, 10, 12, 15))
              OVER (PARTITION BY id_producto) AS admitted_price
    FROM checked
    WHERE id_comercio IS NOT NULL AND id_bandera IS NOT NULL AND id_producto IS NOT NULL
          AND productos_precio_lista IS NOT NULL AND productos_descripcion IS NOT NULL)
SELECT id_comercio, count(*) AS records, count(DISTINCT id_bandera) AS stores, count(DISTINCT id_producto) AS barcodes,
       count(DISTINCT id_producto) FILTER (admitted_price IS NULL) AS new_barcodes,
       count(DISTINCT id_producto) FILTER (productos_precio_lista < admitted_price) AS cheaper_barcodes
FROM usable WHERE id_comercio NOT IN (9, 10, 12, 15) GROUP BY id_comercio"""

BARCODE_RECOVERY = f"""
WITH {STAGED_RECORDS_CTE},
lost AS (
    SELECT DISTINCT source_file, row_no, id_comercio, productos_descripcion FROM checked
    WHERE id_producto IS NULL AND id_comercio IN (9, 10, 12, 15) AND productos_descripcion IS NOT NULL),
tallies AS (
    SELECT id_comercio, productos_descripcion, id_producto AS barcode, count(*) AS votes FROM staged GROUP BY ALL)
SELECT lost.*, count(barcode) AS candidates, first(barcode ORDER BY votes DESC, barcode) AS id_producto,
       coalesce(max(votes), 0) AS evidence
FROM lost LEFT JOIN tallies USING (id_comercio, productos_descripcion) GROUP BY ALL"""

REJECTED_PRICE_REPAIR = rf"""
WITH {DAILY_PRODUCTS_CTE},
reread AS (
    SELECT *, replace(replace(price_text, '$', ''), ' ', '') AS amount,
           try_cast(CASE WHEN regexp_full_match(price_text, '([+-]\$ ?|\$ ?[+-]?)\d+\.\d\d?') THEN amount
                         WHEN regexp_full_match(
                             price_text, '([+-]\$ ?|(\$ ?)?[+-]?)(\d+|\d\d?\d?(\.\d\d\d)+)(,\d\d?)?')
                         THEN replace(replace(amount, '.', ''), ',', '.')
                    END AS DECIMAL(10, 2)) AS price
    FROM checked WHERE reject_reason = 'sin_precio' AND regexp_matches(price_text, '[$,]')),
repaired AS (
    SELECT DISTINCT source_file, row_no, feed_date, {PRODUCT_KEY}, price_text AS sent_price,
           CASE WHEN price IS NULL THEN 'unreadable' WHEN productos_descripcion IS NULL THEN 'sin_descripcion'
                WHEN id_bandera IS NULL OR contains(concat(id_producto, productos_descripcion, productos_marca), chr(0))
                THEN 'unstorable' ELSE 'repaired' END AS status,
           CASE WHEN status = 'repaired' THEN price END AS repaired_price
    FROM reread)
SELECT repaired.*, productos_precio_lista AS catalog_price,
       repaired_price BETWEEN least(catalog_price * 0.5, catalog_price * 2)
                          AND greatest(catalog_price * 0.5, catalog_price * 2) AS plausible
FROM repaired LEFT JOIN daily_products USING (feed_date, {PRODUCT_KEY})"""

STORE_FEED_COVERAGE = f"""
WITH {DAILY_PRODUCTS_CTE}, {DAILY_STORES_CTE},
seen AS (
    SELECT feed_date, id_comercio, id_bandera, count(id_producto) AS products
    FROM daily_stores FULL JOIN daily_products USING (feed_date, id_comercio, id_bandera) GROUP BY ALL),
dated AS (
    SELECT *, (SELECT max(d.feed_date) FROM daily_stores d
               WHERE d.id_comercio = s.id_comercio AND d.id_bandera = s.id_bandera AND d.feed_date <= s.feed_date
              ) AS last_declared
    FROM seen s)
SELECT feed_date, id_comercio, id_bandera, products,
       CASE WHEN last_declared IS DISTINCT FROM feed_date THEN 'undeclared' WHEN products = 0 THEN 'no_prices'
            ELSE 'ok' END AS status,
       last_declared
FROM dated"""

SERVED_PRICE_STALENESS = f"""
WITH {DAILY_PRODUCTS_CTE}, {STORE_PRICES_CTE},
feed AS (
    SELECT {PRODUCT_KEY}, last(productos_precio_lista ORDER BY feed_date) AS latest
    FROM daily_products WHERE productos_precio_lista > 0 GROUP BY ALL),
demand AS (SELECT codigo_barras AS id_producto, count(DISTINCT request_id) AS asked FROM barcode_requests GROUP BY ALL)
SELECT id_comercio, id_bandera, count(*) AS served, count(latest) AS compared,
       count(*) FILTER (latest <> price) AS outdated,
       coalesce(sum(asked) FILTER (latest <> price), 0)::BIGINT AS requests,
       exp(avg(ln(latest::DOUBLE / price::DOUBLE))) AS drift
FROM prices LEFT JOIN feed USING ({PRODUCT_KEY}) LEFT JOIN demand USING (id_producto) GROUP BY ALL"""

BRANCH_PRICE_SPREAD = f"""
WITH {STAGED_RECORDS_CTE},
reported AS (
    SELECT DISTINCT source_file, row_no, feed_date, {PRODUCT_KEY}, productos_precio_lista AS price,
           min(productos_precio_lista) OVER (PARTITION BY feed_date, {PRODUCT_KEY}) AS lowest
    FROM staged WHERE productos_precio_lista > 0)
SELECT feed_date, {PRODUCT_KEY}, count(*) AS records, count(DISTINCT price) AS distinct_prices,
       count(*) FILTER (price = lowest) AS at_lowest, min(price) AS min_price,
       median(price::DECIMAL(18, 3))::DECIMAL(11, 3) AS median_price, max(price) AS max_price
FROM reported GROUP BY ALL HAVING distinct_prices >= 2"""
