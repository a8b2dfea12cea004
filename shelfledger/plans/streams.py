"""Queries that backfill a streaming job from full input tables and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.jobs.price_log import get_last_price_id
from shelfledger.sources.tables import PRICES, PRODUCTS, create_working_copy
from shelfledger.streaming import edits, ingest, monitoring, prices
from shelfledger.streaming.replay import replay


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest response files incrementally and return the rows appended to the price log."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    is_new = col("id") > get_last_price_id(store)
    new_prices = (
        replay(store, data_dir, ["responses"], ingest.ingest_responses)
        .read(PRICES)
        .filter(is_new)
    )
    return new_prices.select(
        "product_id", "scraped_at", "id", "retailer", "price", "currency", "in_stock"
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price stream and return the latest-price table."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    return replay(store, data_dir, ["prices"], prices.maintain_latest_prices).read(
        prices.LATEST_PRICES
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each day on which a competitor's price dropped by at least 10%."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    return replay(store, data_dir, ["prices"], prices.maintain_price_drop_alerts).read(
        prices.PRICE_DROP_ALERTS
    )


def stream_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated rows into daily price and stock metrics per category and retailer."""
    store = replay(
        create_working_copy(spark, data_dir, PRODUCTS),
        data_dir,
        ["prices"],
        prices.maintain_category_daily,
    )
    return store.read(prices.CATEGORY_DAILY).drop("price_sum")


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collector's failure rate over sliding windows to detect blocking and outages."""
    store = create_working_copy(spark, data_dir)
    return replay(store, data_dir, ["responses"], monitoring.maintain_error_rates).read(
        monitoring.ERROR_RATES
    )


def stream_failure_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each part number's failed requests into incidents, so repeated failures raise one ticket."""
    store = create_working_copy(spark, data_dir)
    return replay(store, data_dir, ["responses"], monitoring.maintain_incidents).read(
        monitoring.INCIDENTS
    )


def stream_catalog_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after applying a stream of URL changes and deactivations."""
    store = replay(
        create_working_copy(spark, data_dir, PRODUCTS),
        data_dir,
        ["product_edits"],
        edits.apply_edit_stream,
    )
    return store.read(PRODUCTS).selectExpr("product_id", "* EXCEPT (product_id)")


def stream_url_fix_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the first fetch of each updated URL succeeded."""
    store = replay(
        create_working_copy(spark, data_dir),
        data_dir,
        ["product_edits", "responses"],
        edits.maintain_url_checks,
    )
    return store.read(edits.URL_CHECKS).drop("edited_at")
