"""Price log maintenance jobs: deduplication, archiving and small-file compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger import schemas
from shelfledger.functions.dates import utc_month
from shelfledger.jobs.price_log import remove_from_log, rewrite_log
from shelfledger.operators.log_quality import (
    find_duplicate_candidates,
    find_duplicate_observations,
    find_redundant_duplicates,
)
from shelfledger.operators.views import history_start, latest_price_rows
from shelfledger.schemas import BIGINT, STRING, TIMESTAMP, schema
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Partitioning, Store, Table
from shelfledger.sources.tables import PRICES

REMOVED_COPIES = Table(
    "removed_copies",
    schema(id=BIGINT, product_id=STRING, scraped_at=TIMESTAMP, kept_id=BIGINT),
)
PRICE_ARCHIVE = Table(
    "price_archive",
    schemas.PRICES,
    Partitioning("utc_month", lambda: utc_month("scraped_at").cast("string")),
)


def deduplicate_log(store: Store) -> DataFrame:
    """Remove duplicate rows from the log, and return the audit records of the removed rows.

    Day partitions without duplicates are not rewritten. Readers see the previous log until the job commits.
    """
    candidates = materialize_as_parquet(find_duplicate_candidates(store.read(PRICES)))
    duplicates = materialize_as_parquet(find_duplicate_observations(candidates))
    with store.transaction():
        removed = store.append(
            REMOVED_COPIES, find_redundant_duplicates(candidates, duplicates)
        )
        remove_from_log(store, removed)
    return removed


def archive_old_prices(store: Store, as_of: datetime) -> None:
    """Move rows older than the history window to the archive, except for each product's latest row.

    Both tables are updated in one commit, so every row is always in exactly one of them.
    """
    prices = store.read(PRICES)
    is_expired = col("scraped_at") <= history_start(as_of)
    retained_latest = materialize_as_parquet(
        latest_price_rows(prices).filter(is_expired)
    )
    to_archive = prices.filter(is_expired).join(retained_latest, "id", "left_anti")
    with store.transaction():
        archived = store.append(PRICE_ARCHIVE, to_archive, regroup=False)
        if days := PRICES.partitions_of(archived):
            recent_prices = store.read(PRICES, days).filter(~is_expired)
            rewrite_log(
                store,
                recent_prices.unionByName(PRICES.within(retained_latest, days)),
                days,
            )


def compact_log(store: Store, min_writes: int = 4) -> None:
    """Compact the files of day partitions with at least ``min_writes`` appends. The data is unchanged."""
    if days := store.partitions(PRICES, min_writes):
        with store.transaction():
            rewrite_log(store, store.read(PRICES, days), days)
