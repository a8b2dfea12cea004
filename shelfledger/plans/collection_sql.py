"""DuckDB SQL equivalents of the collection queries."""

from shelfledger.plans.catalog_sql import SEEDED_CATALOG, WORDS
from shelfledger.plans.price_log_sql import LATEST_PRICES
from shelfledger.plans.shared_sql import NEXT_PRICE_ID, PACK_SIZE, PART_NUMBER

_ENTRIES = """
SELECT *, json_extract(document, '$.catalogEntryView[0]') AS entry,
    CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error' WHEN document IS NULL THEN 'bad_json'
        WHEN len(json_keys(entry)) > 0 THEN 'ok' ELSE 'no_entry' END AS state
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document FROM responses)
"""

RESPONSE_ENTRIES = f"""
SELECT response_id, state,
    CAST(if(state = 'ok', json_array_length(document, '$.catalogEntryView'), NULL) AS INTEGER) AS n_entries,
    if(state = 'ok' AND json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS entry_name,
    CAST(if(state = 'ok', coalesce(json_array_length(entry, '$.price'), 0), NULL) AS INTEGER) AS n_prices
FROM ({_ENTRIES})
"""

OFFER_PRICES = rf"""
WITH entries AS (SELECT * FROM ({_ENTRIES}) WHERE state = 'ok'), elements AS (
    SELECT response_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT response_id, json_extract(entry, '$.price[*]') AS elements FROM entries)
), amounts AS (
    SELECT *, element ->> '$.usage' AS usage, regexp_replace(element ->> '$.value', '^\s+|\s+$', '', 'g') AS text,
        TRY_CAST(text AS DOUBLE) AS amount
    FROM elements
), chosen AS (
    SELECT response_id,
        arg_max(amount, place) FILTER (usage = 'Offer') AS offer,
        arg_max(amount, place) FILTER (usage = 'Display' AND amount > 0) AS display
    FROM amounts
    WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(amount)
        AND (amount <> 0 OR json_type(element, '$.value') = 'VARCHAR')
    GROUP BY response_id
)
SELECT response_id, offer, display,
    coalesce(CAST(json_extract(entry, '$.buyable') AS VARCHAR) = '"true"', true) AS in_stock
FROM entries LEFT JOIN chosen USING (response_id)
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY run_ts) AS n_in_run FROM ({_ENTRIES}) WHERE state = 'ok'
), members AS (
    SELECT run_ts, n_in_run, unnest(json_keys(entry)) AS member, unnest(json_type(entry, '$.*')) AS kind
    FROM entries
), counted AS (
    SELECT run_ts, member,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS n_responses, count(*) / max(n_in_run) AS share
    FROM members GROUP BY ALL
)
SELECT *, run_ts = min(run_ts) OVER w AS is_new,
    run_ts = max(run_ts) OVER w AND run_ts < max(run_ts) OVER () AS is_gone
FROM counted
WINDOW w AS (PARTITION BY member, json_type)
"""

RESPONSE_LOOKUP = f"""
SELECT run_ts, product_id, part_number, count(DISTINCT response_id) AS n_answers,
    max(response_id) AS response_id, last(status ORDER BY response_id) AS status
FROM (SELECT DISTINCT run_ts FROM responses)
JOIN (SELECT product_id, active, {PART_NUMBER} AS part_number FROM products) ON active
LEFT JOIN responses USING (run_ts, part_number)
GROUP BY run_ts, product_id, part_number
"""

_ATTEMPTS = f"""
SELECT *, if(offer <> 0 AND display > offer, display, NULL) AS was_price,
    TRY_CAST(round_even((1 - offer / was_price) * 100, 0) AS BIGINT) AS discount_pct,
    CASE WHEN part_number IS NULL THEN 'no_part_number' WHEN in_stock IS NULL THEN 'no_data'
        WHEN offer IS NULL THEN 'no_price' END AS reason
FROM ({RESPONSE_LOOKUP})
JOIN products USING (product_id)
LEFT JOIN ({OFFER_PRICES}) USING (response_id)
"""

_PRICED = f"SELECT * FROM ({_ATTEMPTS}) WHERE offer IS NOT NULL"

PRICE_OBSERVATIONS = f"""
SELECT product_id, 'Varnwick' AS retailer, offer AS price, 'GBP' AS currency, in_stock, run_ts AS scraped_at
FROM ({_PRICED})
"""

DRY_RUN_SUMMARY = f"""
SELECT run_ts, strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M UTC') AS label,
    count(product_id) AS n_products, count(offer) AS n_priced, n_products - n_priced AS n_missing,
    if(n_products = 0, 'no_products', 'dry_run') AS outcome,
    CASE WHEN n_products = 0 THEN 'no_products' WHEN n_priced = 0 THEN 'no_prices'
        WHEN max(abs(offer)) >= 999999.995 THEN 'refused' ELSE 'inserted' END AS real_outcome
FROM (SELECT DISTINCT run_ts FROM responses) LEFT JOIN ({_ATTEMPTS}) USING (run_ts)
GROUP BY run_ts
"""

RUN_SUMMARY = f"SELECT run_ts, n_products, n_priced, n_missing FROM ({DRY_RUN_SUMMARY})"

COLLECTION_REJECTS = f"""
SELECT run_ts, product_id, product, part_number, reason FROM ({_ATTEMPTS}) WHERE offer IS NULL
"""

MISSED_PRODUCTS = f"SELECT run_ts, product_id, product FROM ({COLLECTION_REJECTS})"

MISSING_NAMES = f"""
SELECT run_ts, line_no, count(*) AS n_names, string_agg(product, ', ' ORDER BY product) AS names
FROM (
    SELECT *, (row_number() OVER (PARTITION BY run_ts ORDER BY product) - 1) // 100 + 1 AS line_no
    FROM ({COLLECTION_REJECTS})
)
GROUP BY run_ts, line_no
"""

FAILING_PRODUCTS = f"""
WITH counted AS (
    SELECT *, max(run_ts) FILTER (offer IS NOT NULL) OVER (PARTITION BY product_id) AS last_priced_run
    FROM ({_ATTEMPTS})
    QUALIFY count(offer) OVER (PARTITION BY run_ts) > 0
)
SELECT product_id, count(*) AS streak, min(run_ts) AS failing_since, arg_max(reason, run_ts) AS reason,
    last_priced_run
FROM counted
WHERE last_priced_run IS NULL OR run_ts > last_priced_run
GROUP BY product_id, last_priced_run
HAVING streak >= 3
"""

STOCK_STATUS = f"""
SELECT product_id, max(run_ts) AS last_run_ts, arg_max(in_stock, run_ts) AS in_stock,
    count(run_ts) AS n_runs, count(*) FILTER (NOT in_stock) AS n_out
FROM (SELECT product_id FROM products WHERE active)
LEFT JOIN (SELECT * FROM ({_ATTEMPTS}) WHERE in_stock IS NOT NULL) USING (product_id)
GROUP BY product_id
"""

PRICE_REPORT = f"""
SELECT run_ts, product_id, in_stock, concat(
    '  ✓ ', product, ': £', CAST(CAST(offer AS VARCHAR) AS DECIMAL(38, 2)),
    ' (was £' || CAST(CAST(was_price AS VARCHAR) AS DECIMAL(38, 2)) || concat(', -', discount_pct, '%)'),
    if(in_stock, ' ✓', ' [OOS]')
) AS line
FROM ({_PRICED})
"""

PROMOTIONS = f"""
SELECT run_ts, product_id, offer, was_price, discount_pct FROM ({_PRICED}) WHERE was_price IS NOT NULL
"""

PROMOTION_SPELLS = f"""
SELECT product_id, min(run_ts) AS first_run, max(run_ts) AS last_run, ended_run, count(*) AS n_runs,
    min(offer) AS low_offer, max(discount_pct) AS max_discount_pct
FROM (
    SELECT *, min(run_ts) FILTER (was_price IS NULL) OVER (PARTITION BY product_id ORDER BY run_ts DESC)
        AS ended_run
    FROM ({_PRICED})
)
WHERE was_price IS NOT NULL
GROUP BY product_id, ended_run
"""

PROMOTION_SHARE = f"""
SELECT run_ts, category, type, count(*) AS n_priced, count(was_price) AS n_promoted,
    count(was_price) FILTER (NOT in_stock) AS n_promoted_out, n_promoted / n_priced AS promoted_share,
    avg(discount_pct) AS mean_discount_pct
FROM ({_PRICED})
GROUP BY run_ts, category, type
"""

WAS_PRICE_AUDIT = f"""
SELECT run_ts, claim.product_id, was_price, count(id) AS n_rows, min(price) AS low_price, max(price) AS high_price,
    CASE WHEN n_rows = 0 THEN 'no_history' WHEN was_price > high_price THEN 'never_charged'
        WHEN was_price > low_price THEN 'recently_lower' ELSE 'supported' END AS verdict
FROM ({PROMOTIONS}) claim
LEFT JOIN (SELECT * FROM prices WHERE retailer = 'Varnwick' AND currency = 'GBP' AND price > 0) charged
    ON charged.product_id = claim.product_id AND scraped_at >= run_ts - INTERVAL 720 HOUR AND scraped_at < run_ts
GROUP BY run_ts, claim.product_id, was_price
"""

PAGE_PRICES = r"""
WITH visible AS (
    SELECT DISTINCT fetch_id, if(status = 200, regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'), NULL) AS html
    FROM product_pages
), parts AS (
    SELECT fetch_id,
        regexp_extract(html, '(?i:<meta\b[^>]*\sproperty)\s*=\s*["'']?product:price:amount\b[^>]*>') AS price_tag,
        regexp_extract(html, '(?i:<meta\b[^>]*\sproperty)\s*=\s*["'']?product:availability\b[^>]*>') AS stock_tag,
        [
            script FOR script IN regexp_extract_all(html, '(?is)<script[^>]*application/ld\+json[^>]*>(.*?)</script', 1)
            IF json_extract_string(if(json_valid(script), script, NULL), '$."@type"') = 'Product'
        ][1] AS product
    FROM visible
), amounts AS (
    SELECT *, coalesce(json_extract(product, '$.offers[0]'), json_extract(product, '$.offers')) AS offer,
        regexp_extract(price_tag, '(?i)\scontent\s*=\s*["'']?([0-9]{1,6}(\.[0-9]{1,2})?)["''>]', 1) AS in_meta,
        regexp_extract(offer ->> '$.price', '^[0-9]{1,6}(\.[0-9]{1,2})?$') AS in_json
    FROM parts
)
SELECT fetch_id, CASE WHEN in_meta <> '' THEN 'meta' WHEN in_json <> '' THEN 'json_ld' ELSE 'none' END AS source,
    TRY_CAST(if(source = 'meta', in_meta, in_json) AS DECIMAL(8, 2)) AS price,
    CASE source
        WHEN 'meta' THEN NOT regexp_matches(stock_tag, '(?i:content)\s*=\s*["'']out of stock["'']')
        WHEN 'json_ld' THEN coalesce(offer ->> '$.availability', '') NOT LIKE '%OutOfStock'
    END AS in_stock
FROM amounts
"""

TWO_PASS_PRICES = f"""
WITH last_pages AS (
    SELECT run_ts, retailer, product_id, rendered, max(fetch_id) AS fetch_id
    FROM product_pages JOIN products USING (product_id) WHERE active GROUP BY ALL
)
SELECT run_ts, retailer, product_id,
    CASE WHEN price IS NULL THEN 'none' WHEN rendered THEN 'rendered' ELSE 'plain' END AS pass_used,
    if(price IS NULL, NULL, fetch_id) AS fetch_id, price, in_stock
FROM last_pages JOIN ({PAGE_PRICES}) USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY run_ts, retailer, product_id ORDER BY price IS NULL, rendered) = 1
"""

COLLECTED_PRICES = f"""
SELECT product_id, scraped_at, {NEXT_PRICE_ID} OVER (ORDER BY scraped_at, product_id) AS id, retailer,
    CAST(CAST(price AS VARCHAR) AS DECIMAL(8, 2)) AS price, currency, in_stock
FROM (SELECT * FROM ({PRICE_OBSERVATIONS}) QUALIFY max(abs(price)) OVER (PARTITION BY scraped_at) < 999999.995)
"""

CAUGHT_UP_PRICES = f"""
WITH early AS (
    WITH responses AS (SELECT * FROM main.responses WHERE fetched_at < run_ts + INTERVAL 1 HOUR)
    SELECT scraped_at AS run_ts, product_id, price, in_stock FROM ({COLLECTED_PRICES})
), complete AS (
    SELECT *, TRY_CAST(CAST(offer AS VARCHAR) AS DECIMAL(8, 2)) AS price,
        max(abs(offer)) OVER (PARTITION BY run_ts) >= 999999.995 AS is_refused
    FROM ({_ATTEMPTS})
)
SELECT run_ts, product_id,
    CASE WHEN e.price = c.price AND e.in_stock = c.in_stock THEN 'kept' WHEN e.price IS NOT NULL THEN 'conflict'
        WHEN offer IS NULL THEN 'missed' WHEN is_refused THEN 'refused' ELSE 'added' END AS outcome,
    if(outcome = 'added', c.price, e.price) AS price, if(outcome = 'added', c.in_stock, e.in_stock) AS in_stock
FROM complete c LEFT JOIN early e USING (run_ts, product_id)
"""

RUN_REPORT = f"""
WITH runs AS ({DRY_RUN_SUMMARY}), lines(run_ts, part, place, section, product_id, line) AS (
    SELECT run_ts, 1, 0, 'header', NULL, label FROM runs
    UNION ALL SELECT run_ts, 2, 0, 'product', product_id, line FROM ({PRICE_REPORT})
    UNION ALL SELECT run_ts, 2, 0, 'product', product_id, '  ⚠ ' || product || ': ' || CASE reason
        WHEN 'no_part_number' THEN 'no part number in URL' WHEN 'no_price' THEN 'no price in API response'
        ELSE 'API returned no data (PN: ' || part_number || ')' END
    FROM ({COLLECTION_REJECTS})
    UNION ALL SELECT run_ts, 3, 0, 'outcome', NULL, real_outcome FROM runs
    UNION ALL SELECT run_ts, 4, line_no, 'missing', NULL, 'Missing prices for: ' || names FROM ({MISSING_NAMES})
    UNION ALL SELECT run_ts, 5, 0, 'total', NULL, concat('Done. ', n_priced, '/', n_products, ' products scraped.')
    FROM runs WHERE n_products > 0
)
SELECT run_ts, row_number() OVER (PARTITION BY run_ts ORDER BY part, place, product_id) AS line_no,
    section, product_id, line
FROM lines
"""

_EXACT_PACK = f"""[struct_pack(
    is_liquid := pack.measure IN ('ml', 'l'),
    quantity := coalesce(TRY_CAST(pack.times AS INTEGER), 1) * TRY_CAST(pack.size AS DECIMAL(24, 6))
        * if(pack.measure IN ('l', 'kg'), 1000, 1)
) FOR pack IN [{PACK_SIZE}]][1]"""

PRODUCT_MATCH_AUDIT = f"""
WITH listed AS (
    SELECT part_number, arg_max(entry_name, response_id) AS listed_name
    FROM ({RESPONSE_ENTRIES}) JOIN responses USING (response_id)
    GROUP BY part_number
), compared AS (
    SELECT *, {WORDS.format(text="product")} AS ours, {WORDS.format(text="listed_name")} AS theirs,
        {_EXACT_PACK.format(text="product")} AS our_pack, {_EXACT_PACK.format(text="listed_name")} AS their_pack
    FROM (SELECT product_id, product, {PART_NUMBER} AS part_number FROM ({SEEDED_CATALOG}) WHERE active)
    LEFT JOIN listed USING (part_number)
)
SELECT product_id, product, part_number, listed_name,
    if(len(ours) > 0 AND len(theirs) > 0, len(list_intersect(ours, theirs)) / list_unique(ours || theirs), NULL)
        AS similarity,
    CASE WHEN similarity IS NULL THEN 'unchecked' WHEN similarity < 0.5 THEN 'other_item'
        WHEN our_pack.quantity > 0 AND their_pack.quantity > 0 AND our_pack <> their_pack THEN 'other_pack'
        ELSE 'match' END AS verdict
FROM compared
"""

MULTI_RETAILER_SUMMARY = f"""
WITH runs AS (
    SELECT 'api' AS source, 'Varnwick' AS retailer, run_ts, real_outcome = 'refused' AS is_refused,
        count(price) AS n_stored, sum(price) AS total
    FROM ({DRY_RUN_SUMMARY}) LEFT JOIN ({COLLECTED_PRICES}) ON scraped_at = run_ts GROUP BY run_ts, real_outcome
    UNION ALL
    SELECT 'pages', retailer, run_ts, false, count(price), sum(price)
    FROM (SELECT DISTINCT retailer, run_ts FROM product_pages)
    LEFT JOIN ({TWO_PASS_PRICES}) USING (retailer, run_ts) GROUP BY retailer, run_ts
)
SELECT source, retailer, run_ts, n_stored, n_products - n_stored AS n_missing,
    CAST(coalesce(total, 0) AS DECIMAL(28, 2)) AS price_sum,
    CASE WHEN n_products = 0 THEN 'no_products' WHEN is_refused THEN 'refused'
        WHEN n_stored = 0 THEN 'no_prices' ELSE 'inserted' END AS outcome
FROM (SELECT *, (SELECT count(*) FROM products WHERE active) AS n_products FROM runs)
"""

LATEST_PRICES_AFTER_NIGHT = f"""
WITH seeded AS ({SEEDED_CATALOG}),
    products AS (SELECT * FROM seeded),
    extended AS (SELECT * FROM prices UNION ALL BY NAME ({COLLECTED_PRICES})),
    prices AS (SELECT * FROM extended)
{LATEST_PRICES}
"""
