"""DuckDB SQL equivalents of the pending batch queries."""

from shelfledger.plans.catalog_sql import CONFORMED_PRODUCTS
from shelfledger.plans.shared_sql import NEXT_PRICE_ID, SERIES_KEYS, USABLE_PRICES

CONFORMED_PRICES = """
SELECT row_id, batch_id,
    if('product_id' IN omitted, NULL, product_id) AS product_id,
    if('retailer' IN omitted, 'Varnwick', retailer) AS retailer,
    if(abs(amount) < 999999.995, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(8, 2)), NULL) AS price,
    if('currency' IN omitted, 'GBP', currency) AS currency,
    if('in_stock' IN omitted, true, in_stock) AS in_stock,
    if('scraped_at' IN omitted, sent_at, scraped_at) AS scraped_at,
    coalesce(abs(amount) >= 999999.995, false) AS overflow
FROM (SELECT *, if('price' IN omitted, NULL, price) AS amount FROM pending_prices)
"""

CONSTRAINT_VIOLATIONS = f"""
WITH new_products AS ({CONFORMED_PRODUCTS}), new_prices AS ({CONFORMED_PRICES}), checks AS (
    SELECT 'pending_products' AS source, batch_id, rule, column_name, is_broken
    FROM (SELECT *, count(product_id) OVER (PARTITION BY batch_id, product_id) AS n FROM new_products),
        LATERAL (VALUES
            ('not_null', 'product_id', product_id IS NULL),
            ('not_null', 'brand', brand IS NULL),
            ('not_null', 'product', product IS NULL),
            ('not_null', 'category', category IS NULL),
            ('not_null', 'type', type IS NULL),
            ('unique', 'product_id', n > 1)
        ) rules (rule, column_name, is_broken)
    UNION ALL
    SELECT 'pending_prices', batch_id, rule, column_name, is_broken
    FROM (SELECT new_prices.*, id FROM new_prices LEFT JOIN products USING (product_id)),
        LATERAL (VALUES
            ('not_null', 'product_id', product_id IS NULL),
            ('not_null', 'retailer', retailer IS NULL),
            ('not_null', 'price', price IS NULL AND NOT overflow),
            ('not_null', 'currency', currency IS NULL),
            ('range', 'price', overflow),
            ('foreign_key', 'product_id', product_id IS NOT NULL AND id IS NULL)
        ) rules (rule, column_name, is_broken)
)
SELECT source, batch_id, rule, column_name, count(*) AS n_rows FROM checks WHERE is_broken GROUP BY ALL
"""

ORPHAN_PRICES = """
SELECT source, product_id, count(*) AS n_rows, min(id) AS first_id, max(scraped_at) AS last_scraped_at
FROM (
    SELECT 'prices' AS source, id, product_id, scraped_at FROM prices
    UNION ALL SELECT 'pending_prices', row_id, product_id, scraped_at FROM pending_prices
) ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
"""

ASSIGNED_IDS = f"SELECT row_id, batch_id, {NEXT_PRICE_ID} OVER (ORDER BY batch_id, row_id) AS id FROM pending_prices"

INCOMING_PRICE_CHECK = f"""
WITH stored AS (
    SELECT * FROM ({USABLE_PRICES})
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, scraped_at ORDER BY id DESC) = 1
)
SELECT row_id, i.price, s.id AS stored_id, s.price AS stored_price,
    CASE WHEN i.price IS NULL OR s.price IS NULL THEN 'unknown'
        WHEN i.price > 3 * s.price OR s.price > 3 * i.price THEN 'jump'
        WHEN i.price <> s.price THEN 'changed' ELSE 'same' END AS verdict
FROM ({CONFORMED_PRICES}) i ASOF LEFT JOIN stored s USING ({SERIES_KEYS}, scraped_at)
"""

_ACCEPTED_PRICES = f"""
SELECT * FROM ({CONFORMED_PRICES})
WHERE batch_id NOT IN (SELECT batch_id FROM ({CONSTRAINT_VIOLATIONS}) WHERE source = 'pending_prices')
"""

APPENDED_PRICES = f"""
SELECT row_id, {NEXT_PRICE_ID} OVER (ORDER BY row_id) AS id,
    product_id, retailer, price, currency, in_stock, scraped_at
FROM ({_ACCEPTED_PRICES})
"""

REFRESHED_LISTING_PRICES = f"""
SELECT product_id, retailer, price, currency, in_stock, scraped_at,
    CASE WHEN row_id IS NULL THEN 'kept'
        WHEN count(id) OVER (PARTITION BY product_id, retailer) > 0 THEN 'replaced'
        ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM prices UNION ALL BY NAME ({_ACCEPTED_PRICES}))
WHERE scraped_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, retailer ORDER BY scraped_at DESC, row_id DESC NULLS LAST, id DESC
) = 1
"""
