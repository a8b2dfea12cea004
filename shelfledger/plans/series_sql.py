"""DuckDB SQL equivalents of the price and stock time series queries."""

from shelfledger.plans.shared_sql import (
    DAILY_CLOSES,
    NEWEST_FIRST,
    SERIES_KEYS,
    USABLE_PRICES,
    UTC_DAY,
    UTC_WEEK,
)

_VALID_STOCK_ROWS = (
    "SELECT * FROM prices WHERE scraped_at IS NOT NULL AND in_stock IS NOT NULL"
)

PRICE_CHANGES = f"""
SELECT id, {SERIES_KEYS}, scraped_at, lag(scraped_at) OVER w AS previous_at, lag(price) OVER w AS old_price,
    price AS new_price, CAST(price AS DOUBLE) / old_price AS ratio
FROM ({USABLE_PRICES})
WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY scraped_at, id)
QUALIFY price <> old_price
"""

PRICE_INTERVALS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY scraped_at, id)
        - row_number() OVER (PARTITION BY {SERIES_KEYS}, price, in_stock ORDER BY scraped_at, id) AS stretch
    FROM prices WHERE scraped_at IS NOT NULL
)
SELECT first(id ORDER BY scraped_at, id) AS first_id, {SERIES_KEYS}, price, in_stock, min(scraped_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY {SERIES_KEYS} ORDER BY valid_from, first_id) AS valid_to,
    max(scraped_at) AS last_seen_at, count(*) AS n_rows
FROM numbered
GROUP BY {SERIES_KEYS}, price, in_stock, stretch
"""

DAILY_PRICE_GRID = f"""
WITH closes AS ({DAILY_CLOSES}), calendar AS (
    SELECT {SERIES_KEYS}, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM closes GROUP BY {SERIES_KEYS}
)
SELECT calendar.*, price, CAST(calendar.day - closes.day AS INTEGER) AS age_days
FROM calendar ASOF JOIN closes USING ({SERIES_KEYS}, day)
WHERE age_days <= 7
"""

WEEKLY_PRICE_BARS = f"""
WITH timed AS (
    SELECT *, {UTC_WEEK} AS week,
        coalesce(
            lead(epoch_us(scraped_at)) OVER (PARTITION BY {SERIES_KEYS}, week ORDER BY scraped_at, id),
            epoch_us(CAST(week + 7 AS TIMESTAMP))
        ) - epoch_us(scraped_at) AS held
    FROM ({USABLE_PRICES})
)
SELECT {SERIES_KEYS}, week, first(price ORDER BY scraped_at, id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY scraped_at, id) AS close_price,
    sum(CAST(price * 100 AS HUGEINT) * held) / (sum(held) * 100) AS weighted_price, count(*) AS n_rows
FROM timed
GROUP BY {SERIES_KEYS}, week
"""

PRICES_AT_MONTH_ENDS = f"""
WITH instants AS (SELECT make_timestamptz(2025, unnest([2, 3, 4, 5]), 1, 0, 0, 0, 'UTC') AS as_of), standing AS (
    SELECT * FROM instants JOIN prices ON scraped_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, product_id, retailer {NEWEST_FIRST}) = 1
)
SELECT as_of, product_id, retailer, brand, type, price, currency, in_stock, scraped_at
FROM standing JOIN products USING (product_id)
"""

ROLLING_PRICE_STATS = f"""
SELECT {SERIES_KEYS}, day, price, count(*) OVER w AS n_days, min(price) OVER w AS low_price,
    max(price) OVER w AS high_price, sum(CAST(price * 100 AS BIGINT)) OVER w / (n_days * 100) AS mean_price,
    coalesce(price < min(price) OVER earlier, false) AS is_new_low
FROM ({DAILY_CLOSES})
WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY day RANGE BETWEEN 29 PRECEDING AND CURRENT ROW),
    earlier AS (PARTITION BY {SERIES_KEYS} ORDER BY day RANGE BETWEEN 29 PRECEDING AND 1 PRECEDING)
"""

INFERRED_MARKDOWNS = f"""
WITH closes AS ({DAILY_CLOSES}), tallies AS (
    SELECT {SERIES_KEYS}, today.day, today.price, earlier.price AS regular_price, count(*) AS n
    FROM closes today JOIN closes earlier USING ({SERIES_KEYS})
    WHERE today.day - earlier.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT {SERIES_KEYS}, day, price, regular_price, 1 - CAST(price AS DOUBLE) / regular_price AS depth
FROM tallies
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, day ORDER BY n DESC, regular_price DESC) = 1
    AND sum(n) OVER (PARTITION BY {SERIES_KEYS}, day) >= 7 AND price <= 0.9 * regular_price
"""

PRICE_TRENDS = f"""
SELECT {SERIES_KEYS}, count(*) AS n_days, exp(30 * regr_slope(y, x)) AS monthly_factor,
    exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS trend_price
FROM (SELECT *, day - DATE '2025-01-31' AS x, ln(price) AS y FROM ({DAILY_CLOSES}))
WHERE day BETWEEN DATE '2025-01-31' AND DATE '2025-04-30'
GROUP BY {SERIES_KEYS}
HAVING n_days >= 14
"""

STOCKOUT_SPELLS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (in_stock) OVER w AS n_in_stock_before, lead(scraped_at) OVER w AS next_at
    FROM ({_VALID_STOCK_ROWS})
    WINDOW w AS (PARTITION BY product_id, retailer ORDER BY scraped_at, id)
)
SELECT first(id ORDER BY scraped_at, id) AS first_id, product_id, retailer, min(scraped_at) AS started_at,
    max(scraped_at) AS last_out_at, last(next_at ORDER BY scraped_at, id) AS restocked_at,
    count(*) AS n_rows, n_in_stock_before > 0 AS seen_start
FROM numbered WHERE NOT in_stock
GROUP BY product_id, retailer, n_in_stock_before
"""

RESTOCK_SURVIVAL = f"""
WITH counted AS (
    SELECT retailer,
        date_diff('day', timezone('UTC', started_at), timezone('UTC', coalesce(restocked_at, last_out_at))) AS days,
        count(*) AS n, count(restocked_at) AS n_restocked
    FROM ({STOCKOUT_SPELLS}) WHERE seen_start GROUP BY ALL
), at_risk AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY retailer ORDER BY days DESC) AS BIGINT) AS n_at_risk FROM counted
)
SELECT retailer, CAST(days AS INTEGER) AS duration_days, n_at_risk, n_restocked, n - n_restocked AS n_open,
    product(1 - n_restocked / n_at_risk) OVER (PARTITION BY retailer ORDER BY days) AS still_out
FROM at_risk
"""

WEEKLY_AVAILABILITY = f"""
WITH states AS (
    SELECT *, {UTC_WEEK} AS week FROM ({_VALID_STOCK_ROWS})
    QUALIFY row_number() OVER (PARTITION BY product_id, retailer, {UTC_DAY} {NEWEST_FIRST}) = 1
)
SELECT retailer, brand, type, week, count(*) AS n_product_days,
    count(*) FILTER (in_stock) / count(*) AS availability, count(DISTINCT product_id) AS n_products,
    count(DISTINCT product_id) FILTER (NOT in_stock) AS n_products_out
FROM states JOIN products USING (product_id)
GROUP BY ALL
"""

ASSORTMENT_CHANGES = f"""
WITH listed AS (
    SELECT product_id, retailer, type, list(DISTINCT {UTC_WEEK}) AS weeks
    FROM prices JOIN products USING (product_id) WHERE scraped_at IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT *, CAST(unnest(generate_series(DATE '2024-12-30', DATE '2025-04-28', INTERVAL 7 DAY)) AS DATE) AS week
    FROM listed
), flags AS (
    SELECT *, week IN weeks AS is_listed, week - 7 IN weeks AS was_listed, list_min(weeks) < week AS is_known
    FROM calendar
)
SELECT retailer, type, week, count(*) FILTER (is_listed) AS n_listed,
    count(*) FILTER (is_listed AND NOT is_known) AS n_new,
    count(*) FILTER (is_listed AND is_known AND NOT was_listed) AS n_returned,
    count(*) FILTER (was_listed AND NOT is_listed) AS n_dropped
FROM flags WHERE is_listed OR was_listed
GROUP BY ALL
"""
