"""DuckDB SQL equivalents of the price log queries."""

from shelfledger.plans.shared_sql import (
    HISTORY_START,
    MEDIAN_PRICE,
    NEWEST_FIRST,
    SERIES_KEYS,
    UTC_DAY,
    UTC_MONTH,
)

_CONTROL_TOTALS = """
count(*) AS n_rows, count(DISTINCT product_id) AS n_products, CAST(sum(price) AS DECIMAL(28, 2)) AS price_sum
"""

STORED_LOG_TOTALS = f"""
SELECT retailer, {UTC_DAY} AS day, {_CONTROL_TOTALS}, max(id) AS max_id
FROM prices SEMI JOIN products USING (product_id)
GROUP BY ALL
"""

LATEST_PRICES = f"""
SELECT product_id, brand, product, category, type, price, currency, in_stock, scraped_at, url
FROM (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY product_id {NEWEST_FIRST}) = 1)
JOIN products USING (product_id)
WHERE active
"""

PRICE_HISTORY = f"""
SELECT product_id, brand, product, category, type, price, currency, in_stock, {UTC_DAY} AS date, scraped_at
FROM prices JOIN products USING (product_id)
WHERE scraped_at > {HISTORY_START}
"""

EXPORTED_HISTORY_POINTS = f"""
WITH points AS (
    SELECT *, {UTC_DAY} AS day FROM prices WHERE scraped_at > {HISTORY_START}
    QUALIFY row_number() OVER (PARTITION BY product_id, retailer, day {NEWEST_FIRST}) = 1
)
SELECT product_id, retailer, product, category,
    CAST(row_number() OVER (PARTITION BY product_id, retailer ORDER BY day) AS INTEGER) AS position,
    day, price, currency, in_stock
FROM points JOIN products USING (product_id)
"""

MISSING_PRODUCTS = f"""
WITH priced AS (
    SELECT product_id, max(scraped_at) AS last_priced_at,
        CAST(DATE '2025-04-30' - max({UTC_DAY}) AS INTEGER) AS days_stale
    FROM prices WHERE retailer = 'Varnwick' AND {UTC_DAY} <= DATE '2025-04-30'
    GROUP BY product_id
)
SELECT product_id, product, last_priced_at, days_stale
FROM products LEFT JOIN priced USING (product_id)
WHERE active AND days_stale IS DISTINCT FROM 0
"""

RUN_COVERAGE = f"""
WITH dated AS (
    SELECT *, {UTC_DAY} AS day FROM prices WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-04-30'
), calendar AS (
    SELECT retailer, CAST(unnest(generate_series(min(day), DATE '2025-04-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM dated GROUP BY retailer
), counted AS (
    SELECT retailer, day, count(id) AS n_rows, count(DISTINCT product_id) AS n_products
    FROM calendar LEFT JOIN dated USING (retailer, day) GROUP BY ALL
)
SELECT *, coalesce(max(n_products) OVER week_before, 0) AS usual,
    CASE WHEN n_products = 0 THEN 'empty' WHEN 2 * n_products < usual THEN 'partial' ELSE 'full' END AS verdict
FROM counted
WINDOW week_before AS (PARTITION BY retailer ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

PRICE_OUTLIERS = f"""
SELECT id, {SERIES_KEYS}, scraped_at, price, median_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * median_price THEN 'too_high'
        WHEN 5 * price < median_price THEN 'too_low' END AS reason
FROM prices
LEFT JOIN (SELECT {SERIES_KEYS}, {MEDIAN_PRICE} AS median_price FROM prices WHERE price > 0 GROUP BY ALL)
    USING ({SERIES_KEYS})
WHERE reason IS NOT NULL
"""

REMOVED_DUPLICATES = f"""
SELECT id, product_id, scraped_at, min(id) OVER (PARTITION BY {SERIES_KEYS}, price, in_stock, scraped_at) AS kept_id
FROM prices WHERE scraped_at IS NOT NULL
QUALIFY id <> kept_id
"""

ARCHIVE_TOTALS = f"""
SELECT if(scraped_at <= {HISTORY_START} AND age_rank > 1, 'archive', 'live') AS tier,
    {UTC_MONTH} AS month, {_CONTROL_TOTALS}
FROM (SELECT *, row_number() OVER (PARTITION BY product_id {NEWEST_FIRST}) AS age_rank FROM prices)
GROUP BY ALL
"""
