"""Reference SQL for the `history` queries."""

from shelfprice.plans.shared_sql import (
    DAILY_PRODUCTS_CTE,
    DAILY_STORES_CTE,
    LOAD_DATES_CTE,
    PRODUCT_KEY,
)

_DAILY_PRICES_CTE = f"""{DAILY_PRODUCTS_CTE},
prices AS (SELECT *, productos_precio_lista AS price FROM daily_products)"""

_CALENDAR_CTE = """
calendar AS (
    SELECT feed_date, lag(feed_date) OVER days AS previous_date, lead(feed_date) OVER days AS next_date
    FROM (SELECT DISTINCT feed_date FROM prices) WINDOW days AS (ORDER BY feed_date))"""

SNAPSHOT_DIFF = f"""
WITH {_DAILY_PRICES_CTE}, {_CALENDAR_CTE},
earlier AS (SELECT prices.* REPLACE (next_date AS feed_date) FROM prices JOIN calendar USING (feed_date))
SELECT feed_date, previous_date, {PRODUCT_KEY},
       CASE WHEN a.price IS NULL THEN 'added' WHEN b.price IS NULL THEN 'removed'
            WHEN a.price <> b.price THEN 'repriced'
            WHEN a.productos_descripcion <> b.productos_descripcion
                 OR a.productos_marca IS DISTINCT FROM b.productos_marca THEN 'retexted' END AS change,
       a.price AS old_price, b.price AS new_price
FROM earlier a FULL JOIN prices b USING (feed_date, {PRODUCT_KEY}) JOIN calendar USING (feed_date)
WHERE previous_date IS NOT NULL AND change IS NOT NULL"""

PRICE_HISTORY_INTERVALS = f"""
WITH {_DAILY_PRICES_CTE}, {_CALENDAR_CTE},
steps AS (
    SELECT *, lag(feed_date) OVER days = previous_date AND lag(price) OVER days = price AS continues
    FROM prices JOIN calendar USING (feed_date) WINDOW days AS (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date)),
runs AS (
    SELECT *, max(feed_date) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date) AS valid_from
    FROM steps)
SELECT {PRODUCT_KEY}, valid_from, last(next_date ORDER BY feed_date) AS valid_to, price, count(*) AS loads
FROM runs GROUP BY ALL"""

DAILY_PRICE_INDEX = f"""
WITH {_DAILY_PRICES_CTE},
positive AS (FROM prices WHERE price > 0),
calendar AS (
    SELECT *, lag(feed_date) OVER (PARTITION BY id_comercio ORDER BY feed_date) AS previous_date
    FROM (SELECT DISTINCT id_comercio, feed_date FROM positive)),
earlier AS (SELECT {PRODUCT_KEY}, feed_date AS previous_date, price AS old_price FROM positive),
links AS (
    SELECT id_comercio, feed_date, previous_date, count(old_price) AS "matched",
           count(*) FILTER (price > old_price) AS raised, count(*) FILTER (price < old_price) AS lowered,
           coalesce(exp(avg(ln(price::DOUBLE / old_price::DOUBLE))), 1) AS link
    FROM positive JOIN calendar USING (id_comercio, feed_date) LEFT JOIN earlier USING ({PRODUCT_KEY}, previous_date)
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY id_comercio ORDER BY feed_date) AS price_index FROM links"""

PRICE_VS_RECENT_LOW = f"""
WITH {_DAILY_PRICES_CTE}
SELECT today.feed_date, {PRODUCT_KEY}, today.price, min(earlier.price) AS recent_low, count(*) AS days_seen,
       1 - today.price::DOUBLE / recent_low::DOUBLE AS discount
FROM prices today JOIN prices earlier USING ({PRODUCT_KEY})
WHERE today.price > 0 AND earlier.price > 0 AND today.feed_date - earlier.feed_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4, 5 HAVING today.price <= 0.9 * recent_low"""

_PRICE_STEPS_CTE = f"""{_DAILY_PRICES_CTE},
steps AS (
    SELECT {PRODUCT_KEY}, feed_date, lag(price) OVER (PARTITION BY {PRODUCT_KEY} ORDER BY feed_date) AS old_price,
           price AS new_price
    FROM prices WHERE price > 0)"""

PRICE_CUT_OUTCOMES = f"""
WITH {_PRICE_STEPS_CTE}
SELECT cut.*, later.feed_date AS ended_on, later.new_price AS next_price,
       CASE WHEN next_price IS NULL THEN 'running' WHEN next_price >= cut.old_price THEN 'reverted'
            WHEN next_price > cut.new_price THEN 'partly_reverted' ELSE 'cut_again' END AS outcome
FROM steps cut LEFT JOIN steps later
    ON later.id_comercio = cut.id_comercio AND later.id_bandera = cut.id_bandera AND later.id_producto = cut.id_producto
    AND later.feed_date > cut.feed_date AND later.new_price <> cut.new_price
WHERE cut.new_price <= 0.9 * cut.old_price
QUALIFY row_number() OVER (
    PARTITION BY cut.id_comercio, cut.id_bandera, cut.id_producto, cut.feed_date ORDER BY later.feed_date) = 1"""

PRICE_RISE_LEADERS = f"""
WITH {_PRICE_STEPS_CTE},
rises AS (SELECT DISTINCT id_comercio, id_producto, feed_date FROM steps WHERE new_price > old_price),
roles AS (
    SELECT own.id_comercio, own.id_producto, own.feed_date, sign(min(rival.feed_date - own.feed_date)) AS earliest
    FROM rises own LEFT JOIN rises rival
        ON rival.id_producto = own.id_producto AND rival.id_comercio <> own.id_comercio
        AND abs(rival.feed_date - own.feed_date) <= 3
    GROUP BY ALL)
SELECT id_comercio, count(*) AS rises, count(*) FILTER (earliest < 0) AS followed,
       count(*) FILTER (earliest = 0) AS joint, count(*) FILTER (earliest > 0) AS led,
       count(*) FILTER (earliest IS NULL) AS alone
FROM roles GROUP BY id_comercio"""

LOOKUP_AS_OF = f"""
WITH {_DAILY_PRICES_CTE}, {DAILY_STORES_CTE}, {LOAD_DATES_CTE},
asked AS (
    SELECT DISTINCT request_id, codigo_barras AS id_producto,
           (SELECT max(d.feed_date) FROM load_dates d WHERE d.feed_date + TIME '13:10' <= requested_at) AS feed_date
    FROM barcode_requests),
offered AS (FROM prices JOIN daily_stores USING (feed_date, id_comercio, id_bandera))
SELECT request_id, feed_date, CASE WHEN count(price) > 0 THEN 200 ELSE 404 END AS status, count(price) AS offers,
       min(price) AS lowest_price, max(price) AS highest_price
FROM asked LEFT JOIN offered USING (feed_date, id_producto) GROUP BY request_id, feed_date"""
