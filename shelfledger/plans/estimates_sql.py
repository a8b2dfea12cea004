"""DuckDB SQL for the exact parts of the estimation queries: their expected rows and the ground truth for evaluation."""

from shelfledger.plans.shared_sql import (
    DAILY_CLOSES,
    MEDIAN_PRICE,
    NEWEST_FIRST,
    SERIES_KEYS,
    USABLE_PRICES,
    UTC_DAY,
)

LAST_GBP_PRICES = f"""
SELECT product_id, first(price {NEWEST_FIRST}) AS price
FROM ({USABLE_PRICES}) SEMI JOIN (SELECT * FROM products WHERE active) USING (product_id)
WHERE currency = 'GBP'
GROUP BY product_id
"""

FORECAST_DAYS = f"""
WITH closes AS ({DAILY_CLOSES}), wanted AS (
    SELECT {SERIES_KEYS}, DATE '2025-04-14' + CAST(unnest(range(14)) AS INTEGER) AS ahead, arg_max(price, day) AS last_price
    FROM closes WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13'
    GROUP BY {SERIES_KEYS}
)
SELECT {SERIES_KEYS}, day, last_price, price AS actual
FROM (SELECT *, ahead AS day FROM wanted) LEFT JOIN closes USING ({SERIES_KEYS}, day)
"""

STOCKOUT_OUTCOMES = f"""
WITH states AS (
    SELECT product_id, retailer, {UTC_DAY} AS day, first(in_stock {NEWEST_FIRST}) AS state
    FROM prices WHERE in_stock IS NOT NULL AND day BETWEEN DATE '2025-04-17' AND DATE '2025-04-30'
    GROUP BY ALL
)
SELECT product_id, retailer, bool_or(NOT state) FILTER (day >= DATE '2025-04-24') AS ran_out
FROM states
GROUP BY ALL
HAVING arg_max(state, day) FILTER (day < DATE '2025-04-24')
"""

PRICING_STYLES = f"""
SELECT {SERIES_KEYS}, count(*) FILTER (price <> previous) / (count(*) - 1) AS change_rate,
    count(*) FILTER (price <= 0.9 * typical) / count(*) AS low_share
FROM (
    SELECT *, lag(price) OVER (w ORDER BY day) AS previous, {MEDIAN_PRICE} OVER w AS typical
    FROM ({DAILY_CLOSES}) WINDOW w AS (PARTITION BY {SERIES_KEYS})
)
GROUP BY {SERIES_KEYS}
HAVING count(*) >= 30
"""

TRACKED_PRODUCTS = f"""
WITH dated AS (SELECT *, {UTC_DAY} AS seen_on FROM prices)
SELECT retailer, day, count(*) AS n_rows, count(DISTINCT product_id) AS approx_products,
    count(DISTINCT product_id) FILTER (NOT in_stock) AS approx_products_out
FROM (SELECT DISTINCT retailer, seen_on AS day FROM dated) JOIN dated USING (retailer)
WHERE seen_on BETWEEN day - 29 AND day
GROUP BY retailer, day
"""
