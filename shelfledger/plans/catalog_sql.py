"""DuckDB SQL equivalents of the catalogue queries."""

from shelfledger.plans.shared_sql import PART_NUMBER

_ATTRIBUTES = "brand, product, category, type, url"

ACTIVE_PRODUCTS = "SELECT * FROM products WHERE active"

PART_NUMBERS = f"""
SELECT *, count(part_number) OVER (PARTITION BY part_number) AS n_sharing
FROM (SELECT product_id, active, {PART_NUMBER} AS part_number FROM products)
"""

_CSV_RECORDS = r"""
SELECT file_id, records[1] AS header, records[2:] AS records
FROM (
    SELECT file_id, [
        [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR record IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS records
    FROM catalog_files
)
WHERE list_has_all(records[1], ['product_id', 'brand', 'product', 'category', 'url'])
"""

CATALOG_CSV_SCAN = f"""
SELECT file_id,
    coalesce(cells[list_position(header, 'product_id')], '') AS product_id,
    coalesce(cells[list_position(header, 'brand')], '') AS brand,
    coalesce(cells[list_position(header, 'product')], '') AS product,
    coalesce(cells[list_position(header, 'category')], '') AS category,
    CASE WHEN 'type' IN header THEN coalesce(cells[list_position(header, 'type')], '') END AS type,
    coalesce(cells[list_position(header, 'url')], '') AS url
FROM (SELECT file_id, header, unnest(records) AS cells FROM ({_CSV_RECORDS}))
"""

_TRIM_PATTERN = r"^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$"

CATALOG_CLEAN = f"""
SELECT * REPLACE (coalesce(type, 'own') AS type, nullif(url, '') AS url)
FROM (
    SELECT file_id, regexp_replace(COLUMNS(* EXCLUDE (file_id)), '{_TRIM_PATTERN}', '', 'g')
    FROM ({CATALOG_CSV_SCAN})
)
WHERE product_id <> ''
"""

_SEEDED_ROWS = f"""
WITH cleaned AS ({CATALOG_CLEAN})
SELECT cleaned.*, received_at
FROM cleaned JOIN catalog_files USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM cleaned GROUP BY file_id, product_id HAVING count(*) > 1)
"""

SEED_PREVIEW = f"""
WITH counts AS (
    SELECT file_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_keys,
        count(*) FILTER (p.id IS NULL) AS n_new,
        count(p.id) FILTER (
            (c.brand, c.product, c.category, c.type, c.url)
            IS DISTINCT FROM (p.brand, p.product, p.category, p.type, p.url)
        ) AS n_changed,
        count(*) FILTER (NOT p.active) AS n_inactive
    FROM ({CATALOG_CLEAN}) c LEFT JOIN products p USING (product_id)
    GROUP BY file_id
)
SELECT file_id,
    CASE WHEN file_id NOT IN (SELECT file_id FROM ({_CSV_RECORDS})) THEN 'bad_header'
        WHEN n_keys < n_rows THEN 'repeated_key' ELSE 'accepted' END AS outcome,
    coalesce(n_rows, 0) AS n_rows,
    if(n_keys = n_rows, n_new, 0) AS n_new,
    if(n_keys = n_rows, n_changed, 0) AS n_changed,
    if(n_keys = n_rows, n_inactive, 0) AS n_inactive
FROM catalog_files LEFT JOIN counts USING (file_id)
"""

_EXISTING_OR_NEW_ID = """
coalesce(
    p.id,
    (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (PARTITION BY p.id ORDER BY product_id)
)
"""

SEEDED_CATALOG = f"""
WITH seeded AS (
    SELECT *, min(received_at) OVER (PARTITION BY product_id) AS first_at
    FROM ({_SEEDED_ROWS})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT product_id, {_EXISTING_OR_NEW_ID} AS id,
    coalesce(s.brand, p.brand) AS brand,
    coalesce(s.product, p.product) AS product,
    coalesce(s.category, p.category) AS category,
    coalesce(s.type, p.type) AS type,
    if(s.file_id IS NULL, p.url, s.url) AS url,
    coalesce(p.active, true) AS active,
    if(p.id IS NULL, s.first_at, p.created_at) AS created_at
FROM products p FULL JOIN seeded s USING (product_id)
"""

CATALOG_HISTORY = f"""
WITH states AS (
    SELECT product_id, {_ATTRIBUTES} FROM products UNION ALL BY NAME ({_SEEDED_ROWS})
), openings AS (
    SELECT * FROM states
    QUALIFY ({_ATTRIBUTES}) IS DISTINCT FROM
        lag(({_ATTRIBUTES})) OVER (PARTITION BY product_id ORDER BY received_at NULLS FIRST, file_id)
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, {_ATTRIBUTES},
    received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST, file_id)
"""

CONFORMED_PRODUCTS = """
SELECT row_id, batch_id, sent_at, coalesce(omitted, []) AS omitted,
    if('product_id' IN omitted, NULL, product_id) AS product_id,
    if('brand' IN omitted, 'Ulmorra', brand) AS brand,
    if('product' IN omitted, NULL, product) AS product,
    if('category' IN omitted, 'Skincare', category) AS category,
    if('type' IN omitted, 'own', type) AS type,
    if('url' IN omitted, NULL, url) AS url
FROM pending_products
"""

UPSERTED_CATALOG = f"""
WITH conformed AS ({CONFORMED_PRODUCTS}), refused AS (
    SELECT batch_id FROM conformed WHERE (product_id || brand || product || category || type) IS NULL
    UNION SELECT batch_id FROM conformed GROUP BY batch_id, product_id HAVING count(*) > 1
), sent AS (
    SELECT product_id, first(sent_at ORDER BY row_id) AS first_at,
        last(brand ORDER BY row_id) FILTER (NOT list_contains(omitted, 'brand')) AS brand,
        last(product ORDER BY row_id) AS product,
        last(category ORDER BY row_id) FILTER (NOT list_contains(omitted, 'category')) AS category,
        last(type ORDER BY row_id) FILTER (NOT list_contains(omitted, 'type')) AS type,
        last([url] ORDER BY row_id) FILTER (NOT list_contains(omitted, 'url')) AS url
    FROM conformed ANTI JOIN refused USING (batch_id)
    GROUP BY product_id
)
SELECT product_id, {_EXISTING_OR_NEW_ID} AS id,
    coalesce(s.brand, p.brand, 'Ulmorra') AS brand,
    coalesce(s.product, p.product) AS product,
    coalesce(s.category, p.category, 'Skincare') AS category,
    coalesce(s.type, p.type, 'own') AS type,
    if(s.url IS NULL, p.url, s.url[1]) AS url,
    coalesce(p.active, true) AS active,
    if(p.id IS NULL, s.first_at, p.created_at) AS created_at
FROM products p FULL JOIN sent s USING (product_id)
"""

CATALOG_WITH_NEW_URLS = """
WITH edits AS (
    SELECT * FROM product_edits WHERE edit_kind = 'set_url'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT product_id, id, brand, product, category, type, if(edit_id IS NULL, p.url, e.url) AS url,
    active, created_at, edit_id IS NOT NULL AND e.url IS DISTINCT FROM p.url AS changed
FROM products p LEFT JOIN edits e USING (product_id)
"""

DEACTIVATIONS = """
WITH stopped AS (SELECT DISTINCT product_id, true AS hit FROM product_edits WHERE edit_kind = 'deactivate')
SELECT product_id, p.active AND hit IS NULL AS active, p.active AND hit IS NOT NULL AS newly_inactive,
    (SELECT count(*) FROM prices WHERE prices.product_id = p.product_id) AS n_prices
FROM products p LEFT JOIN stopped USING (product_id)
"""

RESOLVED_URLS = """
WITH RECURSIVE hops AS (
    SELECT * FROM redirects
    QUALIFY row_number() OVER (PARTITION BY from_url ORDER BY seen_at DESC, redirect_id DESC) = 1
), walk AS (
    SELECT product_id, nullif(url, '') AS url, 0 AS n FROM products
    UNION ALL
    SELECT product_id, to_url, n + 1 FROM walk JOIN hops ON url = from_url WHERE to_url IS NOT NULL AND n <= 20
)
SELECT product_id,
    CASE WHEN url IS NULL THEN 'no_url' WHEN n = 0 THEN 'direct' WHEN n <= 20 THEN 'moved'
        ELSE 'unresolved' END AS state,
    CASE WHEN n <= 20 THEN url END AS final_url,
    CASE WHEN n <= 20 AND url IS NOT NULL THEN n END AS n_hops
FROM walk
QUALIFY n = max(n) OVER (PARTITION BY product_id)
"""

DUPLICATE_PRODUCT_GROUPS = rf"""
WITH RECURSIVE keyed AS (
    SELECT product_id, {PART_NUMBER} AS part,
        nullif(trim(regexp_replace(lower(product), '[ \t-\r]+', ' ', 'g'), ' '), '') AS name
    FROM products
), to_lowest AS (
    SELECT product_id AS here, min(product_id) OVER (PARTITION BY part) AS there FROM keyed WHERE part IS NOT NULL
    UNION SELECT product_id, min(product_id) OVER (PARTITION BY name) FROM keyed WHERE name IS NOT NULL
), links AS (
    SELECT here, there FROM to_lowest UNION SELECT there, here FROM to_lowest
), reach AS (
    SELECT product_id, product_id AS here FROM products
    UNION SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
"""

MERGED_PRODUCTS = f"""
WITH roles AS (
    SELECT *, first_value(product_id) OVER (members ORDER BY active DESC, id) AS keeper,
        CASE WHEN group_size = 1 THEN 'single'
            WHEN count(DISTINCT nullif(trim(lower(brand), ' '), '')) OVER members > 1 THEN 'held'
            WHEN product_id = keeper THEN 'survivor' ELSE 'merged' END AS role,
        if(role = 'merged', keeper, product_id) AS survivor_id
    FROM products JOIN ({DUPLICATE_PRODUCT_GROUPS}) USING (product_id)
    WINDOW members AS (PARTITION BY group_id)
)
SELECT product_id, role, survivor_id, active AND role <> 'merged' AS active, count(price) AS n_prices,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS price_sum
FROM roles
LEFT JOIN (SELECT survivor_id AS product_id, price FROM prices JOIN roles USING (product_id)) USING (product_id)
GROUP BY ALL
"""

WORDS = r"list_distinct([lower(run) FOR run IN regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')])"

SIMILAR_PRODUCT_NAMES = f"""
WITH words AS (
    SELECT product_id, len(words) AS size, unnest(words) AS word
    FROM (SELECT product_id, {WORDS.format(text="product")} AS words FROM products)
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.8
"""

COMPARABLE_PRODUCTS = f"""
WITH named AS (
    SELECT *, [w FOR w IN {WORDS.format(text="product")} IF w NOT IN {WORDS.format(text="brand")}] AS terms
    FROM products WHERE active
), terms AS (
    SELECT product_id, category, type, len(terms) AS size, unnest(terms) AS term FROM named
), scored AS (
    SELECT a.product_id, b.product_id AS rival_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM terms a JOIN terms b USING (category, term)
    WHERE a.type = 'own' AND b.type = 'competitor'
    GROUP BY a.product_id, b.product_id, a.size, b.size
), best AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, rival_id) AS place
    FROM scored WHERE similarity >= 0.5 QUALIFY place <= 3
)
SELECT product_id, CAST(coalesce(place, 0) AS INTEGER) AS position, rival_id, similarity
FROM named LEFT JOIN best USING (product_id)
WHERE type = 'own'
"""
