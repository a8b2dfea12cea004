"""Queries that validate and load batches from upstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfledger.jobs import derived_tables
from shelfledger.jobs.collection import append_batches
from shelfledger.operators import as_of, validation
from shelfledger.operators.sequences import number_rows
from shelfledger.sources.tables import (
    PRICES,
    PRODUCTS,
    read_table,
    read_tables,
    create_working_copy,
)


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price log's defaults and storage types to pending prices."""
    return validation.conform_prices(read_table(spark, data_dir, "pending_prices"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint in each pending batch."""
    pending_products, products = read_tables(
        spark, data_dir, "pending_products", "products"
    )
    product_errors = validation.product_violations(
        validation.conform_products(pending_products)
    )
    price_errors = validation.price_violations(conform_rows(spark, data_dir), products)
    return _with_source("pending_products", product_errors).unionByName(
        _with_source("pending_prices", price_errors)
    )


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product keys in pending or stored prices that are missing from the catalogue."""
    pending, prices, products = read_tables(
        spark, data_dir, "pending_prices", "prices", "products"
    )
    pending_orphans = _with_source(
        "pending_prices", validation.orphan_keys(pending, products, "row_id")
    )
    return pending_orphans.unionByName(
        _with_source("prices", validation.orphan_keys(prices, products))
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to all pending prices in batch and row order, starting after the log's maximum id."""
    pending, prices = read_tables(spark, data_dir, "pending_prices", "prices")
    max_id = prices.agg(F.max("id")).first()[0] or 0
    numbered, _ = number_rows(
        pending.select("row_id", "batch_id"), ["batch_id", "row_id"], "id", max_id
    )
    return numbered


def incoming_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pending price with the stored price as of its timestamp, to detect jumps before loading."""
    return as_of.check_incoming_prices(
        conform_rows(spark, data_dir), read_table(spark, data_dir, "prices")
    )


def prices_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid pending batches to the price log and return the new rows with their source row ids."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    appended, _ = append_batches(store, read_table(spark, data_dir, "pending_prices"))
    return appended.rows.join(appended.origins, "id").select(
        "row_id", *appended.rows.columns
    )


def latest_prices_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest price per product and retailer from the log, then refresh it from pending batches."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    derived_tables.build_listing_prices(store)
    return derived_tables.refresh_listing_prices(
        store, read_table(spark, data_dir, "pending_prices")
    )


def _with_source(source: str, df: DataFrame) -> DataFrame:
    return df.select(lit(source).alias("source"), "*")
