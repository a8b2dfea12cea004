"""As-of joins that match each row to the nearest earlier or later row of another table.

A range join on key and time would produce a Cartesian product for each hot key. Instead, the tables
are unioned and sorted within each key, and each row looks up the preceding or following match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, struct, when

from shelfledger.functions.dates import shift_timestamp
from shelfledger.functions.text import part_number
from shelfledger.operators.catalog_changes import SET_URL
from shelfledger.operators.closes import usable_prices
from shelfledger.operators.responses import HTTP_OK
from shelfledger.operators.sequences import with_sequence_columns
from shelfledger.operators.skew import prefilter_by_products
from shelfledger.schemas import SERIES_KEYS

URL_CHECK_PERIOD = timedelta(hours=48)


def check_incoming_prices(
    conformed: DataFrame, prices: DataFrame, jump_factor: int = 3
) -> DataFrame:
    """Compare each incoming price with the latest stored price as of its timestamp.

    The ``verdict`` is ``same``, ``changed``, ``jump`` (by more than ``jump_factor``) or ``unknown``.
    """
    join_keys = [*SERIES_KEYS, "scraped_at"]
    incoming = conformed.select("row_id", "price", *join_keys)
    stored = prefilter_by_products(usable_prices(prices), incoming).select(
        "id", "price", *join_keys
    )
    combined = stored.unionByName(
        incoming.dropna(subset=join_keys), allowMissingColumns=True
    )
    # Stored rows have a null row_id and nulls sort first, so they precede incoming rows with the same timestamp.
    stored_row = when(col("id").isNotNull(), struct("id", "price"))
    matched = with_sequence_columns(
        combined, SERIES_KEYS, ["scraped_at", "row_id", "id"], stored_row
    ).dropna(subset="row_id")
    null_key_rows = incoming.filter(greatest(*map(isnull, join_keys)))

    price = col("price")
    stored_price = col("previous.price")
    verdict = (
        when(price.isNull() | stored_price.isNull(), "unknown")
        .when(
            (price > stored_price * jump_factor) | (stored_price > price * jump_factor),
            "jump",
        )
        .when(price != stored_price, "changed")
        .otherwise("same")
    )
    return matched.unionByName(null_key_rows, allowMissingColumns=True).select(
        "row_id",
        "price",
        col("previous.id").alias("stored_id"),
        stored_price.alias("stored_price"),
        verdict.alias("verdict"),
    )


def url_changes(edits: DataFrame) -> DataFrame:
    """Return the URL edits with the part number extracted from each new URL."""
    new_part_number = part_number(col("url")).alias("part_number")
    return edits.filter(col("edit_kind") == SET_URL).select(
        "edit_id", "product_id", new_part_number, "edited_at"
    )


def check_url_fixes(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Match distinct URL changes to their part number's first response within ``URL_CHECK_PERIOD`` and add a ``verdict``."""
    fetches = responses.select(
        "part_number", col("fetched_at").alias("at"), "response_id", "status"
    )
    combined = changes.withColumn("at", col("edited_at")).unionByName(
        fetches, allowMissingColumns=True
    )
    # Changes have a null response_id and nulls sort first, so they precede responses with the same timestamp.
    fetch_row = when(
        col("response_id").isNotNull(), struct("at", "response_id", "status")
    )
    matched = with_sequence_columns(
        combined.dropna(subset="part_number"),
        ["part_number"],
        ["at", "response_id", "edit_id"],
        fetch_row,
    )
    null_key_rows = changes.filter(col("part_number").isNull())

    response = when(
        col("following.at") <= shift_timestamp("edited_at", URL_CHECK_PERIOD),
        col("following"),
    )
    verdict = (
        when(col("part_number").isNull(), "no_part_number")
        .when(response.isNull(), "not_fetched")
        .when(response["status"] == HTTP_OK, "works")
        .otherwise("fails")
    )
    checked = matched.dropna(subset="edit_id").unionByName(
        null_key_rows, allowMissingColumns=True
    )
    return checked.select(
        *changes.columns,
        response["response_id"].alias("response_id"),
        verdict.alias("verdict")
    )
