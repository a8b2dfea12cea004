"""DuckDB SQL equivalents of the market comparison queries."""

from shelfledger.plans.price_log_sql import LATEST_PRICES
from shelfledger.plans.shared_sql import (
    DAILY_CLOSES,
    HISTORY_START,
    MEDIAN_PRICE,
    PACK_SIZE,
    SERIES_KEYS,
    USABLE_PRICES,
    UTC_MONTH,
    WEEKLY_CLOSES,
)

_WEEK_ON_WEEK = f"""
WITH weekly AS ({WEEKLY_CLOSES})
SELECT *, CAST(price AS DOUBLE) / old_price AS ratio
FROM weekly
LEFT JOIN (SELECT {SERIES_KEYS}, week + 7 AS week, price AS old_price FROM weekly) USING ({SERIES_KEYS}, week)
JOIN products USING (product_id)
"""

TOP_PRICE_MOVERS = f"""
SELECT week, category, if(price < old_price, 'cut', 'rise') AS direction,
    CAST(row_number() OVER (
        PARTITION BY week, category, direction
        ORDER BY sign(old_price - price) * CAST(price * 100 AS HUGEINT) * 100_000_000_000_000_000
            // CAST(old_price * 100 AS HUGEINT), {SERIES_KEYS}
    ) AS INTEGER) AS position,
    {SERIES_KEYS}, old_price, price AS new_price, ratio
FROM ({_WEEK_ON_WEEK})
WHERE active AND price <> old_price
QUALIFY position <= 10
"""

CATEGORY_PRICE_INDEX = f"""
WITH links AS (
    SELECT category, currency, week, count(matched) AS n_matched, coalesce(geomean(matched), 1) AS link
    FROM (SELECT *, if(price <= 5 * old_price AND old_price <= 5 * price, ratio, NULL) AS matched
        FROM ({_WEEK_ON_WEEK}))
    GROUP BY category, currency, week
)
SELECT *, 100 * product(link) OVER (PARTITION BY category, currency ORDER BY week) AS price_index FROM links
"""

PRICE_ROLLUP = f"""
SELECT currency,
    CASE grouping(category, type, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category_type' WHEN 3 THEN 'category'
        WHEN 5 THEN 'type' ELSE 'total' END AS level,
    category, type, brand, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
    min(price) AS low_price, max(price) AS high_price, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
    {MEDIAN_PRICE} AS median_price
FROM prices JOIN products USING (product_id)
WHERE scraped_at > {HISTORY_START} AND price > 0
GROUP BY currency, GROUPING SETS ((category, type, brand), (category, type), (category), (type), ())
"""

PRICE_QUANTILES = f"""
SELECT category, currency, {UTC_MONTH} AS month, count(*) AS n_rows,
    quantile_disc(price, 0.1) AS p10, quantile_disc(price, 0.5) AS p50,
    quantile_disc(price, 0.9) AS p90, quantile_disc(price, 0.99) AS p99
FROM ({USABLE_PRICES}) JOIN products USING (product_id)
GROUP BY ALL
"""

FREQUENT_PRICE_POINTS = """
SELECT retailer, currency, price, count(*) AS approx_rows,
    CAST(sum(count(*)) OVER (PARTITION BY retailer, currency) AS BIGINT) AS n_total
FROM prices
GROUP BY retailer, currency, price
QUALIFY approx_rows * 100 >= n_total
"""

UNIT_PRICES = f"""
WITH packs AS (
    SELECT *, {PACK_SIZE.format(text="product")} AS pack FROM ({LATEST_PRICES})
)
SELECT product_id, price, currency,
    nullif(
        coalesce(TRY_CAST(pack.times AS DOUBLE), 1)
        * CAST(TRY_CAST(pack.size AS DECIMAL(24, 6)) * if(pack.measure IN ('l', 'kg'), 1000, 1) AS DOUBLE),
        0
    ) AS quantity,
    CASE WHEN quantity IS NOT NULL THEN if(pack.measure IN ('ml', 'l'), 'ml', 'g') END AS unit,
    100 * price / quantity AS unit_price
FROM packs
"""

CATEGORY_PRICE_RANK = f"""
SELECT product_id, category, currency, type, price, count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY price) AS price_rank, cume_dist() OVER (peers ORDER BY price) AS share_at_or_below,
    count(*) FILTER (type = 'competitor' AND in_stock IS NOT FALSE)
        OVER (peers ORDER BY price RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS n_cheaper_rivals
FROM ({LATEST_PRICES}) WHERE price > 0
WINDOW peers AS (PARTITION BY category, currency)
"""

NEAREST_PRICED_RIVALS = f"""
WITH latest AS (SELECT * FROM ({LATEST_PRICES}) WHERE price > 0)
SELECT o.product_id, category, currency, o.price,
    first(r.product_id ORDER BY r.price DESC, r.product_id) FILTER (r.price <= o.price) AS below_id,
    max(r.price) FILTER (r.price <= o.price) AS below_price,
    first(r.product_id ORDER BY r.price, r.product_id) FILTER (r.price > o.price) AS above_id,
    min(r.price) FILTER (r.price > o.price) AS above_price
FROM latest o LEFT JOIN (SELECT * FROM latest WHERE type = 'competitor') r USING (category, currency)
WHERE o.type = 'own'
GROUP BY o.product_id, category, currency, o.price
"""

OWN_VS_COMPETITOR = f"""
SELECT retailer, currency, category, day,
    count(*) FILTER (type = 'own') AS n_own, count(*) FILTER (type = 'competitor') AS n_competitor,
    {MEDIAN_PRICE} FILTER (type = 'own') AS own_median,
    {MEDIAN_PRICE} FILTER (type = 'competitor') AS competitor_median,
    CAST(100 * own_median AS DOUBLE) / competitor_median AS price_index
FROM ({DAILY_CLOSES}) JOIN products USING (product_id)
WHERE type IN ('own', 'competitor')
GROUP BY retailer, currency, category, day
"""

BRAND_PRICE_CORRELATION = f"""
WITH levels AS (
    SELECT category, type, brand, day, avg(CAST(price AS DOUBLE) / typical) AS level
    FROM (SELECT *, {MEDIAN_PRICE} OVER (PARTITION BY {SERIES_KEYS}) AS typical FROM ({DAILY_CLOSES}))
    JOIN products USING (product_id)
    WHERE price BETWEEN 0.2 * typical AND 5 * typical
    GROUP BY ALL
)
SELECT category, o.brand AS own_brand, r.brand AS rival_brand, count(*) AS n_days,
    if(abs(corr(o.level, r.level)) < 1e-9, 0, corr(o.level, r.level)) AS correlation
FROM levels o JOIN levels r USING (category, day)
WHERE o.type = 'own' AND r.type = 'competitor'
GROUP BY category, o.brand, r.brand
HAVING n_days >= 30 AND max(o.level) - min(o.level) > 0.001 AND max(r.level) - min(r.level) > 0.001
"""

RETAILER_PRICE_SPREAD = f"""
SELECT product_id, currency, day, count(*) AS n_retailers, min(price) AS low_price, max(price) AS high_price,
    high_price - low_price AS spread, first(retailer ORDER BY price, retailer) AS cheapest_retailer
FROM ({DAILY_CLOSES}) WHERE in_stock IS NOT FALSE
GROUP BY product_id, currency, day
HAVING n_retailers >= 2
"""

RETAILER_BASKET_INDEX = f"""
WITH closes AS ({DAILY_CLOSES})
SELECT a.retailer AS retailer_a, b.retailer AS retailer_b, currency,
    CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_matches,
    count(DISTINCT product_id) AS n_products, count(*) FILTER (a.price < b.price) AS n_a_cheaper,
    count(*) FILTER (b.price < a.price) AS n_b_cheaper, exp(avg(ln(a.price) - ln(b.price))) AS price_ratio
FROM closes a JOIN closes b USING (product_id, currency, day)
WHERE a.retailer < b.retailer
GROUP BY ALL
"""

PRICE_FOLLOW_LAGS = f"""
WITH closes AS ({DAILY_CLOSES}), moves AS (
    SELECT {SERIES_KEYS}, day, if(price < lag(price) OVER w, 'cut', 'rise') AS direction
    FROM closes WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY day)
    QUALIFY price <> lag(price) OVER w
), paired AS (
    SELECT m.retailer AS leader, f.retailer AS follower, m.direction, (
        SELECT min(a.day) FROM moves a
        WHERE a.product_id = f.product_id AND a.retailer = f.retailer AND a.currency = f.currency
            AND a.direction = m.direction AND a.day BETWEEN m.day + 1 AND m.day + 7
    ) - m.day AS lag_days
    FROM moves m JOIN (SELECT DISTINCT {SERIES_KEYS} FROM closes) f USING (product_id, currency)
    WHERE m.retailer <> f.retailer
)
SELECT leader, follower, direction, count(*) AS n_moves, count(lag_days) AS n_followed,
    avg(lag_days) AS mean_lag_days
FROM paired GROUP BY ALL
"""
