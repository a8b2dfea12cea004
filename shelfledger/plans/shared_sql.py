"""Shared DuckDB SQL fragments, written for readability rather than scalability."""

SERIES_KEYS = "product_id, retailer, currency"
UTC_DAY = "CAST(timezone('UTC', scraped_at) AS DATE)"
UTC_WEEK = "CAST(date_trunc('week', timezone('UTC', scraped_at)) AS DATE)"
UTC_MONTH = "CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE)"
PART_NUMBER = "nullif(regexp_extract(url, '[0-9]{7,8}'), '')"
PACK_SIZE = r"""regexp_extract(
    lower({text}),
    '(?:^|[^a-z0-9.])(?:([0-9]+) *[x×] *)?([0-9]+(?:\.[0-9]+)?) *(ml|l|g|kg)(?:$|[^a-z0-9])',
    ['times', 'size', 'measure']
)"""
HISTORY_START = "TIMESTAMPTZ '2025-01-31 03:00:00+00'"
NEWEST_FIRST = "ORDER BY scraped_at DESC NULLS FIRST, id DESC"
MEDIAN_PRICE = "median(CAST(price AS DECIMAL(9, 3)))"

USABLE_PRICES = "SELECT * FROM prices WHERE scraped_at IS NOT NULL AND price > 0"

DAILY_CLOSES = f"""
SELECT {SERIES_KEYS}, {UTC_DAY} AS day, price, in_stock
FROM ({USABLE_PRICES})
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, day {NEWEST_FIRST}) = 1
"""

WEEKLY_CLOSES = f"""
SELECT {SERIES_KEYS}, {UTC_WEEK} AS week, price
FROM ({USABLE_PRICES})
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, week {NEWEST_FIRST}) = 1
"""

NEXT_PRICE_ID = "(SELECT coalesce(max(id), 0) FROM prices) + row_number()"
