"""Ingest API responses into the price log as they arrive."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when, zeroifnull

from shelfledger.jobs.collectors import API_SOURCE
from shelfledger.jobs.run_record import (
    differs_from_stored,
    read_run_prices,
    store_run_prices,
    delete_run_prices,
)
from shelfledger.operators.grouping import latest_per_group
from shelfledger.operators.responses import decode, latest_responses
from shelfledger.operators.runs import tracked_products
from shelfledger.operators.validation import with_stored_price
from shelfledger.schemas import BIGINT, BOOLEAN, INT, PRICE, STRING, TIMESTAMP, schema
from shelfledger.settings import DEFAULTS
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Store, Table, partition_by_day
from shelfledger.sources.tables import PRODUCTS
from shelfledger.streaming.deliveries import merge_available_batches

_RUN_PRODUCT_KEY = ["run_ts", "product_id"]
_SELECTED_RESPONSE_SCHEMA = schema(
    run_ts=TIMESTAMP,
    product_id=STRING,
    response_id=BIGINT,
    price=PRICE,
    in_stock=BOOLEAN,
    overflow=BOOLEAN,
    overflow_change=INT,
)


def get_selected_responses_table(retailer: str) -> Table:
    """Return a retailer's history table of responses selected per run and product, with a filesystem-safe name.

    The table is append-only. A run's ``overflow_change`` values sum to its number of overflowing prices.
    """
    return Table(
        f"answers-{hashlib.sha256(retailer.encode()).hexdigest()[:16]}",
        _SELECTED_RESPONSE_SCHEMA,
        partition_by_day("run_ts"),
    )


def ingest_responses(
    responses: DataFrame,
    root: str,
    retailer: str = DEFAULTS.retailer,
    currency: str = DEFAULTS.currency,
) -> None:
    """Update the price log to match a batch collection over all of a retailer's responses so far.

    A later micro-batch can supersede a response or contain a price that causes its whole run to be rejected. The
    job then corrects the rows it wrote. Prices stored by a batch collection are never modified or duplicated.
    Processing is incremental: a whole run is reprocessed only when its rejection status changes. Responses
    are joined to products on arrival, so later catalog changes never rewrite history.
    """
    selected_table = get_selected_responses_table(retailer)

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        matched_df = tracked_products(store.read(PRODUCTS)).join(
            latest_responses(batch_df), "part_number"
        )
        offers_df = matched_df.select(
            *_RUN_PRODUCT_KEY, "response_id", col("offer").alias("price"), "in_stock"
        )
        incoming_df = materialize_as_parquet(with_stored_price(offers_df))
        days = selected_table.partitions_of(incoming_df)
        existing_df = store.read(selected_table, days)
        updates_df = store.append(
            selected_table,
            _get_superseding_responses(incoming_df, existing_df),
            regroup=False,
        )
        _update_price_log(
            store,
            _get_affected_prices(existing_df, updates_df),
            days,
            retailer,
            currency,
        )

    merge_available_batches(decode(responses), root, selected_table.name, merge_batch)


def _update_price_log(
    store: Store, prices_df: DataFrame, days: list[str], retailer: str, currency: str
) -> None:
    """Delete streamed rows that differ from ``prices_df``, then insert the non-null prices that have no row."""
    existing_df = read_run_prices(store, days).filter(
        (col("source") == API_SOURCE) & (col("retailer") == retailer)
    )
    joined_df = prices_df.join(
        existing_df.drop("source", "retailer"), _RUN_PRODUCT_KEY, "left"
    )
    is_outdated = differs_from_stored() & col("stored.is_streamed")
    should_insert = col("price").isNotNull() & (col("stored").isNull() | is_outdated)
    changes_df = materialize_as_parquet(
        joined_df.filter(is_outdated | should_insert)
    ).withColumnRenamed("run_ts", "scraped_at")

    delete_run_prices(
        store, changes_df.filter(is_outdated).select("stored.id", "scraped_at")
    )
    metadata_cols = {
        "source": lit(API_SOURCE),
        "retailer": lit(retailer),
        "currency": lit(currency),
    }
    store_run_prices(
        store,
        changes_df.filter(should_insert).withColumns(metadata_cols),
        is_streamed=True,
    )


def _get_superseding_responses(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming responses newer than all existing ones for their key. Only matching keys are aggregated."""
    matched_df = existing_df.join(incoming_df, _RUN_PRODUCT_KEY, "left_semi")
    previous_df = matched_df.groupBy(_RUN_PRODUCT_KEY).agg(
        F.max(struct("response_id", "overflow")).alias("former")
    )
    overflow_change = col("overflow").cast("int") - zeroifnull(
        col("former.overflow").cast("int")
    )
    updates_df = incoming_df.join(previous_df, _RUN_PRODUCT_KEY, "left").filter(
        "former IS NULL OR response_id > former.response_id"
    )
    return updates_df.withColumn("overflow_change", overflow_change).drop("former")


def _get_affected_prices(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return responses whose price log row may need updating. A null ``price`` means no row should exist."""
    run_key = unix_micros("run_ts")
    changes_df = existing_df.withColumn("is_earlier", lit(1)).unionByName(
        updates_df.withColumn("is_earlier", lit(0))
    )

    def has_overflow(weight: Column) -> Column:
        return F.sum(col("overflow_change") * weight) > 0

    # Collects one row per run in the micro-batch's days that has ever had a price overflow.
    grouped_by_run = changes_df.filter("overflow_change != 0").groupBy(run_key)
    run_statuses = grouped_by_run.agg(
        has_overflow(col("is_earlier")), has_overflow(lit(1))
    ).collect()
    if changed_runs := [
        key
        for key, was_rejected, is_rejected in run_statuses
        if was_rejected != is_rejected
    ]:
        reprocessed_df = latest_per_group(
            existing_df.unionByName(updates_df).filter(run_key.isin(changed_runs)),
            _RUN_PRODUCT_KEY,
            ["response_id"],
        )
        updates_df = updates_df.filter(~run_key.isin(changed_runs)).unionByName(
            reprocessed_df
        )
    return updates_df.withColumn(
        "price",
        when(
            ~run_key.isin([key for key, _, is_rejected in run_statuses if is_rejected]),
            col("price"),
        ),
    )
