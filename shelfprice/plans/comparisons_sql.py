"""Reference SQL for the non-iterative queries in `comparisons`."""

from shelfprice.plans.shared_sql import PRODUCT_KEY, STORE_PRICES_CTE

_MARKET_CTE = f"""{STORE_PRICES_CTE},
market AS (
    SELECT id_producto, count(*) AS stores, min(price) AS lowest, max(price) AS highest,
           median(price::DECIMAL(18, 3))::DECIMAL(11, 3) AS median_price, list(price ORDER BY price)[2] AS second_price
    FROM prices GROUP BY id_producto)"""

BEST_OFFER_PER_BARCODE = f"""
WITH {_MARKET_CTE}
SELECT id_producto, stores, id_comercio, id_bandera, price AS best_price, second_price, highest AS highest_price,
       (highest - price)::DECIMAL(10, 2) AS saving
FROM prices JOIN market USING (id_producto)
QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY price, id_comercio, id_bandera) = 1"""

STORE_PRICE_RANKING = f"""
WITH {_MARKET_CTE}
SELECT id_comercio, id_bandera, count(*) AS compared, count(*) FILTER (price = lowest) AS cheapest,
       cheapest / compared AS cheapest_share, rank() OVER (ORDER BY cheapest_share DESC)::INTEGER AS place,
       exp(avg(ln(price::DOUBLE / median_price::DOUBLE))) AS relative_price
FROM prices JOIN market USING (id_producto) WHERE stores >= 2 GROUP BY id_comercio, id_bandera"""

STORE_PAIR_COMPARISON = f"""
WITH {STORE_PRICES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY id_comercio, id_bandera) AS range_size FROM prices)
SELECT a.id_comercio AS id_comercio_a, a.id_bandera AS id_bandera_a,
       b.id_comercio AS id_comercio_b, b.id_bandera AS id_bandera_b, count(*) AS shared,
       count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (a.price > b.price) AS b_cheaper,
       count(*) FILTER (a.price = b.price) AS same_price,
       count(*) / (min(a.range_size + b.range_size) - count(*)) AS overlap,
       exp(avg(ln(a.price::DOUBLE / b.price::DOUBLE))) AS price_ratio
FROM sized a JOIN sized b USING (id_producto)
WHERE (a.id_comercio, a.id_bandera) < (b.id_comercio, b.id_bandera) GROUP BY 1, 2, 3, 4"""

CHAIN_PRICE_MATRIX = f"""
WITH {STORE_PRICES_CTE}
SELECT id_producto, min(price) FILTER (id_comercio = 9) AS price_9, min(price) FILTER (id_comercio = 10) AS price_10,
       min(price) FILTER (id_comercio = 12) AS price_12, min(price) FILTER (id_comercio = 15) AS price_15,
       count(DISTINCT id_comercio)::INTEGER AS chains, CASE WHEN chains = 1 THEN min(id_comercio) END AS exclusive_to
FROM prices WHERE id_comercio IN (9, 10, 12, 15) GROUP BY id_producto"""

PRICE_OUTLIERS = f"""
WITH {_MARKET_CTE}
SELECT {PRODUCT_KEY}, price, median_price, stores,
       CASE WHEN price >= 5 * median_price THEN 'high' WHEN 5 * price <= median_price THEN 'low' END AS direction
FROM prices JOIN market USING (id_producto) WHERE stores >= 3 AND direction IS NOT NULL"""

BRAND_PRICE_ROLLUP = """
WITH branded AS (
    SELECT id_comercio, id_producto, upper(replace(coalesce(productos_marca, ''), 'ß', 'ss')) AS marca,
           CASE WHEN productos_precio_lista > 0 THEN productos_precio_lista END AS price
    FROM productos)
SELECT ['chain_brand', 'chain', 'brand', 'total'][grouping(id_comercio, marca) + 1] AS grain, id_comercio, marca,
       count(*) AS records, count(DISTINCT id_producto) AS barcodes,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM branded GROUP BY CUBE (id_comercio, marca)"""

STORE_UNMET_DEMAND = """
WITH wanted AS (
    SELECT id_producto, list(DISTINCT [id_comercio, id_bandera]) AS carriers,
           (SELECT count(DISTINCT request_id) FROM barcode_requests WHERE codigo_barras = id_producto) AS requests
    FROM productos JOIN comercios USING (id_comercio, id_bandera) GROUP BY id_producto)
SELECT id_comercio, id_bandera,
       row_number() OVER (PARTITION BY id_comercio, id_bandera ORDER BY requests DESC, id_producto)::INTEGER AS place,
       id_producto, requests, len(carriers) AS stores_carrying
FROM comercios JOIN wanted ON requests > 0 AND NOT list_contains(carriers, [id_comercio, id_bandera])
QUALIFY place <= 50"""

BASKET_CHEAPEST_STORE = f"""
WITH {_MARKET_CTE},
items AS (
    SELECT DISTINCT client_id, requested_at::DATE AS basket_date, codigo_barras AS id_producto
    FROM barcode_requests WHERE client_id IS NOT NULL),
best AS (
    SELECT client_id, basket_date, id_comercio, id_bandera, count(*) AS covered,
           sum(price)::DECIMAL(20, 2) AS total, sum(lowest)::DECIMAL(20, 2) AS split_total
    FROM items JOIN prices USING (id_producto) JOIN market USING (id_producto) GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY client_id, basket_date ORDER BY covered DESC, total, id_comercio, id_bandera) = 1)
SELECT client_id, basket_date, basket_size, id_comercio, id_bandera, coalesce(covered, 0) AS covered, total, split_total
FROM (SELECT client_id, basket_date, count(*) AS basket_size FROM items GROUP BY ALL)
LEFT JOIN best USING (client_id, basket_date)"""
