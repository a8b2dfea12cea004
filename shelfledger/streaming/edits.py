"""Apply a stream of product edits and verify that changed URLs work."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.operators.as_of import URL_CHECK_PERIOD, url_changes, check_url_fixes
from shelfledger.operators.catalog_changes import apply_edits, winning_edits
from shelfledger.schemas import (
    BIGINT,
    FETCHES,
    PRODUCT_EDITS,
    STRING,
    TIMESTAMP,
    schema,
)
from shelfledger.sources.store import Store, Table, partition_by_day
from shelfledger.sources.tables import PRODUCTS
from shelfledger.streaming.deliveries import merge_available_batches, insert_new_rows

LATEST_EDITS = Table("winning_edits", PRODUCT_EDITS)

CHECKED_FETCHES = Table("checked_fetches", FETCHES, partition_by_day("fetched_at"))
URL_CHECKS = Table(
    "url_checks",
    schema(
        edit_id=BIGINT,
        product_id=STRING,
        part_number=STRING,
        edited_at=TIMESTAMP,
        response_id=BIGINT,
        verdict=STRING,
    ),
    partition_by_day("edited_at"),
)


def apply_edit_stream(edits: DataFrame, root: str) -> None:
    """Apply URL changes and deactivations to the product table, regardless of arrival order.

    An edit is applied only when it becomes the latest of its type for its product. A late or duplicate
    edit therefore never overwrites a newer edit or a subsequent change made by another job.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        applied_df = store.read(LATEST_EDITS)
        latest_df = store.replace(
            LATEST_EDITS, winning_edits(applied_df.unionByName(batch_df))
        )
        store.replace(
            PRODUCTS,
            apply_edits(
                store.read(PRODUCTS), latest_df.join(applied_df, "edit_id", "left_anti")
            ),
        )

    merge_available_batches(edits, root, "product_edits", merge_batch)


def maintain_url_checks(edits: DataFrame, responses: DataFrame, root: str) -> None:
    """Update ``url_checks`` with the outcome of the part number's first fetch after each URL change.

    Either stream may be ahead of the other. Each micro-batch recomputes the days of its own edits and the
    days with edits that its responses could match.
    """
    changes_df = url_changes(edits)
    fetches_df = responses.filter(col("part_number").isNotNull()).select(FETCHES.names)

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        _, fetch_days = insert_new_rows(
            store, CHECKED_FETCHES, batch_df.dropna(subset="response_id")
        )
        new_changes_df = batch_df.dropna(subset="edit_id").select(changes_df.columns)
        recheck_days = _expand_days_by_check_period(fetch_days, direction=-1) & set(
            store.partitions(URL_CHECKS)
        )
        days = recheck_days | set(URL_CHECKS.partitions_of(new_changes_df))

        to_check_df = (
            store.read(URL_CHECKS, days)
            .select(changes_df.columns)
            .unionByName(new_changes_df)
            .distinct()
        )
        candidate_fetches_df = store.read(
            CHECKED_FETCHES, _expand_days_by_check_period(days, direction=1)
        )
        store.replace(
            URL_CHECKS, check_url_fixes(to_check_df, candidate_fetches_df), days
        )

    merge_available_batches(
        changes_df.unionByName(fetches_df, allowMissingColumns=True),
        root,
        URL_CHECKS.name,
        merge_batch,
    )


def _expand_days_by_check_period(days: Iterable[str], direction: int) -> set[str]:
    """Return the given days plus those within the check period after (``direction=1``) or before (``-1``) them."""
    offsets = range(URL_CHECK_PERIOD.days + 1)
    return {
        str(date.fromisoformat(day) + timedelta(days=offset * direction))
        for day in days
        for offset in offsets
    }
