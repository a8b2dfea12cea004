"""The ``run_prices`` table, which tracks the log row written for each run and product.

Batch collection and streaming ingestion both append to the log through this module, so neither duplicates a
price written by the other. Callers are responsible for committing.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, lit, struct

from shelfledger.jobs.concurrency import run_concurrently
from shelfledger.jobs.price_log import AppendResult, append_to_log, rewrite_log
from shelfledger.schemas import (
    BIGINT,
    BOOLEAN,
    OBSERVATION_COLUMNS,
    PRICE,
    STRING,
    TIMESTAMP,
    schema,
)
from shelfledger.sources.store import Store, Table, partition_by_day
from shelfledger.sources.tables import PRICES

RUN_COLUMNS = {"source": STRING, "retailer": STRING, "run_ts": TIMESTAMP}
RUN_KEY = list(RUN_COLUMNS)
RUN_PRODUCT_KEY = [*RUN_KEY, "product_id"]

RUN_PRICES = Table(
    "run_prices",
    schema(
        **RUN_COLUMNS,
        product_id=STRING,
        id=BIGINT,
        price=PRICE,
        in_stock=BOOLEAN,
        is_streamed=BOOLEAN,
    ),
    partition_by_day("run_ts"),
)


def read_run_prices(store: Store, days: Collection[str]) -> DataFrame:
    """Read the prices for the given days, keyed by run and product, with the values in a ``stored`` struct."""
    stored = struct("id", "price", "in_stock", "is_streamed")
    return store.read(RUN_PRICES, days).select(*RUN_PRODUCT_KEY, stored.alias("stored"))


def differs_from_stored() -> Column:
    """Return a predicate for rows whose ``price`` or ``in_stock`` differs from a non-null ``stored`` struct."""
    matches_stored = equal_null("price", "stored.price") & equal_null(
        "in_stock", "stored.in_stock"
    )
    return col("stored").isNotNull() & ~matches_stored


def store_run_prices(
    store: Store, observations: DataFrame, is_streamed: bool
) -> AppendResult:
    """Append valid observations to the log and to ``run_prices``. The input must have a ``source`` column."""

    def append_run_prices(numbered: DataFrame) -> None:
        entries = numbered.withColumns(
            {"run_ts": col("scraped_at"), "is_streamed": lit(is_streamed)}
        )
        store.append(RUN_PRICES, entries, regroup=False)

    order_by = ["scraped_at", "source", "retailer", "product_id"]
    return append_to_log(
        store,
        observations.select("source", *OBSERVATION_COLUMNS),
        order_by,
        append_run_prices,
    )


def delete_run_prices(store: Store, rows: DataFrame) -> None:
    """Delete rows (``id``, ``scraped_at``) from both the log and ``run_prices``."""
    if days := PRICES.partitions_of(rows):
        prices, run_prices = (
            store.read(table, days).join(rows, "id", "left_anti")
            for table in (PRICES, RUN_PRICES)
        )
        run_concurrently(
            store.spark,
            lambda: rewrite_log(store, prices, days),
            lambda: store.replace(RUN_PRICES, run_prices, days),
        )
