"""Jobs that maintain tables derived from the price log, so consumers can avoid scanning it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from shelfledger.operators import series, validation
from shelfledger.operators.grouping import latest_log_rows
from shelfledger.schemas import (
    BIGINT,
    BOOLEAN,
    LISTING_KEYS,
    OBSERVATION_COLUMNS,
    PRICE,
    STRING,
    TIMESTAMP,
    schema,
)
from shelfledger.settings import DEFAULTS, Defaults
from shelfledger.sources.store import Store, Table
from shelfledger.sources.tables import PRICES, PRODUCTS

LISTING_PRICES = Table(
    "listing_prices",
    schema(
        product_id=STRING,
        retailer=STRING,
        price=PRICE,
        currency=STRING,
        in_stock=BOOLEAN,
        scraped_at=TIMESTAMP,
        merge_action=STRING,
    ),
)
PRICE_INTERVALS = Table(
    "price_intervals",
    schema(
        first_id=BIGINT,
        product_id=STRING,
        retailer=STRING,
        currency=STRING,
        price=PRICE,
        in_stock=BOOLEAN,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        last_seen_at=TIMESTAMP,
        n_rows=BIGINT,
    ),
)


def build_listing_prices(store: Store) -> None:
    """Write the latest price per product and retailer, ignoring rows with a null ``scraped_at``."""
    timestamped = store.read(PRICES).filter(col("scraped_at").isNotNull())
    with store.transaction():
        store.replace(
            LISTING_PRICES,
            latest_log_rows(timestamped, LISTING_KEYS).withColumn(
                "merge_action", lit("inserted")
            ),
        )


def refresh_listing_prices(
    store: Store, pending: DataFrame, defaults: Defaults = DEFAULTS
) -> DataFrame:
    """Upsert valid batches into ``listing_prices`` without reading the log, and return the merged table.

    An incoming row replaces the stored row unless the stored row is strictly newer. ``merge_action`` records
    the outcome of this merge for each row: ``inserted``, ``replaced`` or ``kept``.
    """
    conformed = validation.conform_prices(pending, defaults)
    accepted = validation.accepted_rows(
        conformed, validation.price_violations(conformed, store.read(PRODUCTS))
    )
    incoming = accepted.filter(col("scraped_at").isNotNull()).select(
        "row_id", *OBSERVATION_COLUMNS
    )
    # Stored rows have a null row_id, which sorts lowest, so incoming rows win ties on scraped_at.
    latest_row = F.max(struct("scraped_at", "row_id", "price", "currency", "in_stock"))
    action = (
        when(isnull("winner.row_id"), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged = (
        store.read(LISTING_PRICES)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(LISTING_KEYS)
        .agg(latest_row.alias("winner"), bool_or(isnull("row_id")).alias("was_stored"))
        .select(*LISTING_KEYS, "winner.*", action.alias("merge_action"))
    )
    with store.transaction():
        return store.replace(LISTING_PRICES, merged)


def build_price_intervals(store: Store) -> DataFrame:
    """Collapse the log into intervals of unchanged price and stock status, then write and return the table."""
    with store.transaction():
        return store.replace(
            PRICE_INTERVALS, series.price_intervals(store.read(PRICES))
        )
