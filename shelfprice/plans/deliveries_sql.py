"""Reference SQL for the queries in `deliveries` that do not require unpacking files."""

WEEKDAY_FEED_SELECT = """
WITH runs AS (
    SELECT *, (isodow(timezone('America/Argentina/Buenos_Aires', timezone('UTC', run_at))) - 1)::INTEGER AS weekday,
           ['domingo', 'martes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado'][weekday + 1] AS feed
    FROM refresh_runs)
SELECT run_id, weekday, runs.feed, archive_id, landed_at
FROM runs LEFT JOIN feed_archives a ON a.market_id = runs.market_id AND a.feed = runs.feed AND landed_at <= run_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC, archive_id DESC) = 1"""

REPEATED_DELIVERIES = """
WITH deliveries AS (
    SELECT 'archive' AS kind, archive_id AS delivery_id, landed_at, content FROM feed_archives
    UNION ALL
    SELECT 'file', file_id, landed_at, content FROM feed_files)
SELECT kind, delivery_id, landed_at, octet_length(content) AS size_bytes,
       first_value(delivery_id) OVER copies AS original_id, first_value(landed_at) OVER copies AS original_landed_at
FROM deliveries WINDOW copies AS (PARTITION BY kind, content ORDER BY landed_at, delivery_id)
QUALIFY delivery_id <> original_id"""
