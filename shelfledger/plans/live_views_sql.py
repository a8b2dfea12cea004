"""DuckDB SQL for snapshots of the ``latest_prices`` and ``price_history`` views at each store lifecycle stage."""

from shelfledger.plans.collection_sql import COLLECTED_PRICES
from shelfledger.plans.shared_sql import HISTORY_START, NEWEST_FIRST, UTC_DAY
from shelfledger.plans.streams_sql import EDITED_CATALOG

_READING = f"""
SELECT '{{stage}}' AS stage, product_id, price, scraped_at, url,
    coalesce(n_history, 0) AS n_history, first_date, last_date
FROM (
    SELECT * FROM {{log}} JOIN {{catalog}} USING (product_id) WHERE active
    QUALIFY row_number() OVER (PARTITION BY product_id {NEWEST_FIRST}) = 1
) FULL JOIN (
    SELECT product_id, count(*) AS n_history, min({UTC_DAY}) AS first_date, max({UTC_DAY}) AS last_date
    FROM {{log}} JOIN {{catalog}} USING (product_id)
    WHERE scraped_at > {HISTORY_START} + to_hours(24 * {{days_later}})
    GROUP BY product_id
) USING (product_id)
"""

VIEWS_BY_STAGE = f"""
WITH loaded AS (SELECT product_id, url, active FROM products),
    edited AS (SELECT product_id, url, active FROM ({EDITED_CATALOG})),
    collected AS (SELECT * FROM prices UNION ALL BY NAME ({COLLECTED_PRICES}))
{_READING.format(stage="setup", log="prices", catalog="loaded", days_later=0)}
UNION ALL {_READING.format(stage="collected", log="collected", catalog="loaded", days_later=0)}
UNION ALL {_READING.format(stage="edited", log="collected", catalog="edited", days_later=0)}
UNION ALL {_READING.format(stage="aged", log="collected", catalog="edited", days_later=30)}
"""
