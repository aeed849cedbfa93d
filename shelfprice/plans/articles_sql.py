"""Reference SQL for the exact (non-approximate) queries in `articles`."""

from shelfprice.plans.shared_sql import OFFERS_CTE, tokenize_text

CANONICAL_PRODUCTS = """
WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY id_producto, productos_descripcion) AS for_description,
           count(productos_marca) OVER (PARTITION BY id_producto, productos_marca) AS for_brand
    FROM productos)
SELECT id_producto, count(*) AS records,
       first(productos_descripcion ORDER BY for_description DESC, productos_descripcion) AS descripcion,
       max(for_description) AS votes, first(productos_marca ORDER BY for_brand DESC, productos_marca) AS marca,
       count(DISTINCT productos_descripcion) AS descriptions, count(DISTINCT productos_marca) AS brands
FROM voted GROUP BY id_producto"""

BARCODE_AUDIT = """
WITH audited AS (
    SELECT id_producto, count(*) AS records,
           CASE WHEN NOT regexp_full_match(id_producto, '[0-9]+') THEN 'not_digits'
                WHEN length(id_producto) NOT IN (8, 12, 13, 14) THEN 'bad_length'
                WHEN list_sum([(ascii(reverse(id_producto)[place + 1]) - 48) * (1 + 2 * (place % 2))
                               FOR place IN range(length(id_producto))]) % 10 <> 0 THEN 'bad_check_digit'
                ELSE 'valid' END AS status,
           CASE WHEN regexp_full_match(id_producto, '[0-9]{1,14}') THEN lpad(id_producto, 14, '0') END AS padded
    FROM productos GROUP BY id_producto)
SELECT *, greatest(count(padded) OVER (PARTITION BY padded), 1) AS spellings FROM audited"""

# DuckDB regexes do not support lookahead, so this consumes the character after the unit.
# That is safe because the consumed character cannot start another pack size.
_PACK_SIZE_PATTERN = r"([0-9]+(?:[.,][0-9]+)?) ?([kK][gG]|[gG][rR]?|[lL][tT]?|[mM][lL]|[cC]{2}|[uU][nN]?)(?:[^\pL\p{Nd}]|$)"

UNIT_PRICES = f"""
WITH sizes AS (
    SELECT *, lower(regexp_extract_all(productos_descripcion, '{_PACK_SIZE_PATTERN}', 2)[-1]) AS written,
           nullif(replace(regexp_extract_all(productos_descripcion, '{_PACK_SIZE_PATTERN}', 1)[-1], ',', '.')::DOUBLE, 0) AS amount
    FROM productos)
SELECT id, id_producto,
       CASE WHEN amount IS NULL THEN NULL WHEN written IN ('kg', 'gr', 'g') THEN 'kg'
            WHEN written IN ('un', 'u') THEN 'un' ELSE 'l' END AS unit,
       amount / CASE WHEN written IN ('gr', 'g', 'ml', 'cc') THEN 1000 ELSE 1 END AS quantity,
       productos_precio_lista::DOUBLE / quantity AS unit_price
FROM sizes"""

CHEAPER_SUBSTITUTES = f"""
WITH {OFFERS_CTE},
compared AS (
    SELECT *, productos_precio_lista AS price, count(*) OVER barcode AS stores,
           median(productos_precio_lista::DECIMAL(11, 3)) OVER barcode AS usual,
           coalesce(string_agg(productos_marca, ' ') OVER barcode, '') AS brands,
           regexp_replace(productos_descripcion, '{_PACK_SIZE_PATTERN}', ' ', 'g') AS name
    FROM offers JOIN ({UNIT_PRICES}) USING (id, id_producto) WHERE productos_precio_lista > 0
    WINDOW barcode AS (PARTITION BY id_producto)),
worded AS (
    SELECT *, {tokenize_text("name")} AS words, ' ' || array_to_string({tokenize_text("brands")} || ['x'], ' ') AS brand_words
    FROM compared WHERE stores < 3 OR (price < 5 * usual AND usual < 5 * price)),
items AS MATERIALIZED (
    SELECT *, array_to_string(list_sort([
               word FOR word IN words
               IF NOT contains(brand_words || ' ', ' ' || word || CASE WHEN length(word) < 4 THEN ' ' ELSE '' END)
           ]), ' ') AS kind
    FROM worded)
SELECT id_comercio, id_bandera, own.id_producto, kind, own.price, other.id_producto AS substitute,
       other.price AS substitute_price, (own.price - other.price)::DECIMAL(10, 2) AS saving
FROM items own JOIN items other USING (id_comercio, id_bandera, kind, unit, quantity)
WHERE kind <> '' AND other.price < own.price AND own.price < 5 * other.price
QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY other.price, other.id_producto) = 1"""

BARCODE_IDENTITY_GROUPS = """
WITH RECURSIVE traits AS (
    SELECT DISTINCT id_producto, 'number ' || ltrim(id_producto, '0') AS trait FROM productos
    UNION
    SELECT id_producto, 'text ' || productos_descripcion FROM productos
    QUALIFY count(DISTINCT id_producto) OVER (PARTITION BY productos_descripcion) <= 10),
links AS (SELECT DISTINCT a.id_producto, b.id_producto AS linked FROM traits a JOIN traits b USING (trait)),
reached (id_producto, origin) AS (
    SELECT id_producto, id_producto FROM traits
    UNION
    SELECT linked, origin FROM reached JOIN links USING (id_producto) WHERE origin < linked)
SELECT id_producto, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id_producto"""

SIMILAR_DESCRIPTIONS = f"""
WITH texts AS MATERIALIZED (
    SELECT productos_descripcion AS description, {tokenize_text("productos_descripcion")} AS words,
           list(DISTINCT id_producto) AS barcodes, row_number() OVER (ORDER BY productos_descripcion) AS text_no
    FROM productos GROUP BY productos_descripcion),
uses AS (SELECT text_no, len(words) AS size, unnest(words) AS word FROM texts),
pairs AS (
    SELECT a.text_no AS a_no, b.text_no AS b_no, count(*) AS shared, min(a.size + b.size) - count(*) AS either
    FROM uses a JOIN uses b USING (word) WHERE a.text_no < b.text_no GROUP BY ALL HAVING 5 * shared >= 4 * either)
SELECT a.description AS description_a, b.description AS description_b, shared / either AS similarity
FROM pairs JOIN texts a ON a.text_no = a_no JOIN texts b ON b.text_no = b_no
WHERE NOT list_has_any(a.barcodes, b.barcodes)"""
