"""Shared helpers to read, append and delete price log rows. Callers are responsible for committing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit

from shelfledger import schemas
from shelfledger.functions.dates import utc_day
from shelfledger.jobs.concurrency import run_concurrently
from shelfledger.operators import views
from shelfledger.operators.sequences import number_rows
from shelfledger.operators.skew import (
    shuffle_partitions,
    repartition_by_keys,
    task_count,
)
from shelfledger.sources.store import Store
from shelfledger.sources.tables import PRICES

_LAST_PRICE_ID_KEY = "last_price_id"
_MIN_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class AppendResult:
    """The result of an append to the price log."""

    rows: DataFrame
    """The appended log rows, read back from the written files."""
    origins: DataFrame
    """The id of each appended row, with the input columns that are not stored in the log."""
    ids: range


def read_recent_log(store: Store, as_of: datetime) -> DataFrame:
    """Read the log rows within the history window, pruning older day partitions."""
    first_day = views.history_start(as_of).date()
    return views.recent_prices(store.read_from(PRICES, first_day.isoformat()), as_of)


def get_last_price_id(store: Store) -> int:
    """Return the log's id high-water mark. It is computed once and then persisted with each commit."""
    if _LAST_PRICE_ID_KEY not in store.properties:
        store.properties[_LAST_PRICE_ID_KEY] = (
            store.read(PRICES).agg(F.max("id")).first()[0] or 0
        )
    return store.properties[_LAST_PRICE_ID_KEY]


def append_to_log(
    store: Store,
    observations: DataFrame,
    order_by: Sequence[str],
    on_append: Callable[[DataFrame], object] = lambda numbered: None,
) -> AppendResult:
    """Append valid observations with sequential ids assigned in ``order_by`` order. Empty input writes no files.

    ``on_append`` receives the numbered observations and runs concurrently, e.g. to write them to another table.
    """
    last_id = get_last_price_id(store)
    numbered, row_count = number_rows(observations, order_by, "id", last_id)
    # Rows numbered by time are already range-partitioned with few days per partition, so skip the repartition.
    rows = partitioned = (
        numbered
        if order_by[0] == "scraped_at"
        else _partition_by_id_block(numbered, row_count)
    ).select(PRICES.schema.names)
    if row_count:
        rows, _ = run_concurrently(
            store.spark,
            lambda: store.append(PRICES, partitioned, regroup=False),
            lambda: on_append(numbered),
        )
    store.properties[_LAST_PRICE_ID_KEY] = last_id + row_count
    return AppendResult(
        rows,
        numbered.drop(*schemas.OBSERVATION_COLUMNS),
        range(last_id + 1, last_id + row_count + 1),
    )


def rewrite_log(
    store: Store, remaining: DataFrame, days: Sequence[str], *, regroup: bool = True
) -> None:
    """Overwrite the given day partitions with the ``remaining`` rows. Ids of deleted rows are never reused."""
    get_last_price_id(store)
    store.replace(PRICES, remaining, days, regroup=regroup)


def remove_from_log(store: Store, rows: DataFrame) -> None:
    """Delete rows (``id``, ``scraped_at``) from the log, rewriting only the affected day partitions.

    A single shuffle into bounded (day, id) ranges co-locates rows with their tombstones and partitions the output.
    """
    if days := PRICES.partitions_of(rows):
        stored = store.read(PRICES, days)
        tombstones = rows.dropna(subset="id").select(
            "id", "scraped_at", lit(True).alias("is_removed")
        )
        combined = stored.withColumn("is_removed", lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        partitioned = combined.withColumn(
            "day", utc_day("scraped_at")
        ).repartitionByRange(task_count(stored), "day", "id")
        flagged = partitioned.withColumn(
            "is_removed", bool_or("is_removed").over(Window.partitionBy("id", "day"))
        )
        rewrite_log(store, flagged.filter(~col("is_removed")), days, regroup=False)


def _partition_by_id_block(numbered: DataFrame, row_count: int) -> DataFrame:
    """Repartition by day and id block. Contiguous ids split large days evenly; late-arriving days spread out too."""
    block_rows = max(_MIN_BLOCK_ROWS, row_count // shuffle_partitions(numbered))
    blocks = numbered.withColumns(
        {"day": utc_day("scraped_at"), "block": floor(col("id") / block_rows)}
    )
    return repartition_by_keys(blocks, "day", "block")
