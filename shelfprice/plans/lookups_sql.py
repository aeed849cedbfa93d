"""Reference SQL for the `lookups` queries, using their default parameters."""

from shelfprice.plans.shared_sql import (
    DAILY_PRODUCTS_CTE,
    DAILY_STORES_CTE,
    DISPLAY_NAME,
    DISPLAY_PRICE,
    OFFERS_CTE,
    STORE_NAME,
    STORE_PRICES_CTE,
    normalize_text,
    tokenize_text,
)

PRODUCT_STORE_JOIN = f"""
WITH {OFFERS_CTE}
SELECT id_producto AS codigo_barras, productos_descripcion AS descripcion, productos_marca AS marca,
       productos_precio_lista::DOUBLE AS precio_lista, id_comercio, id_bandera,
       {STORE_NAME} AS comercio_nombre, comercio_bandera_url AS comercio_url
FROM offers"""

_DOCUMENT = f"""
    id_producto,
    first(productos_descripcion ORDER BY id_comercio, id_bandera) AS nombre_producto,
    first(coalesce(productos_marca, '') ORDER BY id_comercio, id_bandera) AS marca_producto,
    list(struct_pack(id_comercio := id_comercio::VARCHAR, id_bandera := id_bandera::VARCHAR,
                     nombre_comercio := {DISPLAY_NAME}, precio_producto := {DISPLAY_PRICE})
         ORDER BY id_comercio, id_bandera) AS comercios"""

_MOST_AVAILABLE_FIRST = (
    "cantidad_comercios DESC, codigo_barras, descripcion, marca NULLS LAST"
)

LOOKUP_BARCODE = f"{PRODUCT_STORE_JOIN} WHERE id_producto = '2000000000176' ORDER BY id_comercio, id_bandera"

BARCODE_BATCH_LOOKUP = f"{PRODUCT_STORE_JOIN} WHERE id_producto IN (SELECT r.codigo_barras FROM barcode_requests r)"

PRODUCT_DOCUMENTS = (
    f"WITH {OFFERS_CTE} SELECT {_DOCUMENT} FROM offers GROUP BY id_producto"
)

FEED_TO_DOCUMENTS = f"""
WITH {DAILY_PRODUCTS_CTE}, {DAILY_STORES_CTE}
SELECT feed_date, {_DOCUMENT}
FROM daily_products JOIN daily_stores USING (feed_date, id_comercio, id_bandera) GROUP BY feed_date, id_producto"""

BARCODE_NOT_FOUND = f"""
WITH {OFFERS_CTE}
SELECT codigo_barras AS id_producto, 'Producto no encontrado' AS error,
       count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at,
       CASE WHEN codigo_barras IN (SELECT p.id_producto FROM productos p) THEN 'orphan' ELSE 'unknown' END AS cause
FROM barcode_requests WHERE codigo_barras NOT IN (SELECT o.id_producto FROM offers o) GROUP BY codigo_barras"""

ORPHAN_PRODUCTS = f"""
WITH {OFFERS_CTE}
SELECT *, id_producto IN (SELECT id_producto FROM offers) AS sold_elsewhere
FROM productos ANTI JOIN comercios USING (id_comercio, id_bandera)"""

PRICE_SUMMARY = """
SELECT id_producto AS codigo_barras, productos_descripcion AS descripcion, productos_marca AS marca,
       nullif(min(productos_precio_lista), 0)::DOUBLE AS precio_minimo,
       nullif(max(productos_precio_lista), 0)::DOUBLE AS precio_maximo, count(*) AS cantidad_comercios
FROM productos GROUP BY ALL"""

SEARCH_DESCRIPTION = f"""
SELECT row_number() OVER (ORDER BY {_MOST_AVAILABLE_FIRST})::INTEGER AS result_no, *
FROM ({PRICE_SUMMARY}) WHERE descripcion LIKE '%leche%' ORDER BY result_no LIMIT 20"""

ANSWER_SEARCH_REQUESTS = rf"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY {_MOST_AVAILABLE_FIRST})::INTEGER AS result_no,
       summary.*
FROM (SELECT DISTINCT * FROM search_requests)
JOIN ({PRICE_SUMMARY}) summary ON descripcion LIKE ('%' || termino || '%') ESCAPE '\'
QUALIFY result_no <= coalesce(limite, 20)"""

SEARCH_BEST_OFFERS = f"""
WITH {STORE_PRICES_CTE},
answers AS MATERIALIZED ({ANSWER_SEARCH_REQUESTS}),
best AS (
    SELECT search_id, count(DISTINCT codigo_barras) OVER (PARTITION BY search_id) AS priced_barcodes,
           codigo_barras, id_comercio, id_bandera, price, {STORE_NAME} AS comercio_nombre
    FROM answers JOIN prices ON codigo_barras = id_producto JOIN comercios USING (id_comercio, id_bandera)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY price, codigo_barras, id_comercio, id_bandera) = 1)
SELECT search_id, (SELECT count(*) FROM answers WHERE answers.search_id = s.search_id) AS results,
       coalesce(priced_barcodes, 0) AS priced_barcodes, codigo_barras, id_comercio, id_bandera, price, comercio_nombre
FROM (SELECT DISTINCT search_id FROM search_requests) s LEFT JOIN best USING (search_id)"""

SEARCH_BY_WORDS = f"""
WITH searches AS (SELECT *, {tokenize_text("termino")} AS wanted FROM (SELECT DISTINCT * FROM search_requests)),
described AS MATERIALIZED (SELECT *, {tokenize_text("productos_descripcion")} AS words FROM productos),
found AS (
    SELECT search_id, limite, id_producto AS codigo_barras, min(productos_descripcion) AS descripcion,
           count(DISTINCT (id_comercio, id_bandera)) AS stores, min(productos_precio_lista) AS min_price
    FROM searches JOIN described ON len(wanted) > 0 AND list_has_all(words, wanted) GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY stores DESC, codigo_barras)::INTEGER AS result_no,
       codigo_barras, descripcion, stores, min_price
FROM found QUALIFY result_no <= coalesce(limite, 20)"""

SEARCH_TERM_SUGGESTIONS = f"""
WITH vocabulary AS (
    SELECT suggestion, count(DISTINCT id_producto) AS barcodes
    FROM (SELECT id_producto, unnest({tokenize_text("productos_descripcion")}) AS suggestion FROM productos) GROUP BY ALL),
unmatched AS (
    SELECT word, count(DISTINCT search_id) AS searches
    FROM (SELECT search_id, unnest({tokenize_text("termino")}) AS word FROM search_requests)
    WHERE length(word) >= 4 AND word NOT IN (SELECT suggestion FROM vocabulary) GROUP BY ALL)
SELECT word, searches, suggestion, levenshtein(word, suggestion)::INTEGER AS distance, barcodes
FROM unmatched LEFT JOIN vocabulary ON levenshtein(word, suggestion) <= 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, barcodes DESC, suggestion) = 1"""

SEARCH_MISS_CAUSES = rf"""
WITH described AS MATERIALIZED (
    SELECT *, {tokenize_text("description")} AS words, {normalize_text("description")} AS plain
    FROM (SELECT DISTINCT productos_descripcion AS description FROM productos)),
terms AS MATERIALIZED (
    SELECT termino, count(DISTINCT search_id) AS searches, {tokenize_text("termino")} AS wanted
    FROM search_requests WHERE termino IS NOT NULL GROUP BY termino),
answered AS (SELECT DISTINCT termino FROM terms JOIN described ON description LIKE ('%' || termino || '%') ESCAPE '\'),
retried AS (
    SELECT termino, count(*) AS matches
    FROM (SELECT termino, '%' || {normalize_text("termino")} || '%' AS pattern FROM terms ANTI JOIN answered USING (termino))
    JOIN described ON plain LIKE pattern ESCAPE '\' GROUP BY termino),
rescued AS (
    SELECT termino, count(*) AS found FROM terms JOIN described ON len(wanted) > 0 AND list_has_all(words, wanted)
    GROUP BY termino),
strange AS (
    SELECT termino, min(word) AS unknown_word FROM (SELECT termino, unnest(wanted) AS word FROM terms)
    WHERE word NOT IN (SELECT unnest(words) FROM described) GROUP BY termino)
SELECT termino, searches,
       CASE WHEN matches IS NOT NULL THEN 'spelling' WHEN len(wanted) = 0 THEN 'no_words'
            WHEN unknown_word IS NOT NULL THEN 'unknown_word' WHEN found IS NULL THEN 'words_apart'
            ELSE 'spelling' END AS cause,
       CASE WHEN matches IS NULL THEN unknown_word END AS unknown_word, coalesce(matches, found, 0) AS descriptions
FROM terms ANTI JOIN answered USING (termino) LEFT JOIN retried USING (termino)
LEFT JOIN rescued USING (termino) LEFT JOIN strange USING (termino)"""
