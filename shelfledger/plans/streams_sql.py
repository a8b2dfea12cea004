"""DuckDB SQL for the expected contents of the streaming output tables once all input is processed."""

from shelfledger.plans.catalog_sql import CATALOG_WITH_NEW_URLS, DEACTIVATIONS
from shelfledger.plans.shared_sql import (
    DAILY_CLOSES,
    PART_NUMBER,
    SERIES_KEYS,
    USABLE_PRICES,
    UTC_DAY,
)

PRICE_DROP_ALERTS = f"""
SELECT {SERIES_KEYS}, day, lag(day) OVER w AS previous_day, lag(price) OVER w AS old_price, price AS new_price
FROM ({DAILY_CLOSES}) JOIN products USING (product_id)
WHERE active AND type = 'competitor'
WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY day)
QUALIFY new_price <= 0.9 * old_price
"""

CATEGORY_DAILY = f"""
SELECT {UTC_DAY} AS day, retailer, currency, category, count(*) AS n_observations,
    count(*) FILTER (NOT in_stock) AS n_out, min(price) AS low_price, max(price) AS high_price,
    CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
FROM (SELECT DISTINCT * EXCLUDE (id) FROM ({USABLE_PRICES})) JOIN products USING (product_id)
GROUP BY ALL
"""

ERROR_RATES = """
WITH placed AS (
    SELECT status, to_timestamp((epoch_us(fetched_at) // 300_000_000 - unnest([0, 1, 2])) * 300) AS window_start
    FROM (SELECT DISTINCT * FROM responses)
)
SELECT window_start, count(*) AS n_responses, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
    count(*) FILTER (status IN (403, 429)) AS n_blocked, count(*) FILTER (status IS NULL) AS n_timeouts,
    n_failed / n_responses AS failure_rate, failure_rate > 0.5 AS alarm
FROM placed GROUP BY window_start
"""

FAILURE_INCIDENTS = """
WITH failures AS (
    SELECT *, fetched_at >= lag(fetched_at) OVER (PARTITION BY part_number ORDER BY fetched_at) + INTERVAL 30 HOUR
        AS opens
    FROM (SELECT DISTINCT * FROM responses)
    WHERE part_number IS NOT NULL AND status IS DISTINCT FROM 200
)
SELECT part_number, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
    count(*) FILTER (status = 404) AS n_not_found
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY part_number ORDER BY fetched_at) AS n FROM failures)
GROUP BY part_number, n
"""

EDITED_CATALOG = f"""
SELECT product_id, id, brand, product, category, type, url, d.active, created_at
FROM ({CATALOG_WITH_NEW_URLS}) JOIN ({DEACTIVATIONS}) d USING (product_id)
"""

URL_FIX_CHECKS = f"""
SELECT edit_id, product_id, e.part_number, response_id,
    CASE WHEN e.part_number IS NULL THEN 'no_part_number' WHEN response_id IS NULL THEN 'not_fetched'
        WHEN status = 200 THEN 'works' ELSE 'fails' END AS verdict
FROM (SELECT *, {PART_NUMBER} AS part_number FROM product_edits WHERE edit_kind = 'set_url') e
LEFT JOIN responses r
    ON r.part_number = e.part_number AND fetched_at BETWEEN edited_at AND edited_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY fetched_at, response_id) = 1
"""
