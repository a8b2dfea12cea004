"""Queries that set up, serve, validate and maintain the price log."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfledger.functions.dates import utc_day, utc_month
from shelfledger.jobs import catalog, maintenance
from shelfledger.jobs.collection import collect_prices
from shelfledger.jobs.collectors import ApiCollector
from shelfledger.jobs.export import export_history
from shelfledger.jobs.setup import set_up_store
from shelfledger.operators import log_quality, series, views
from shelfledger.plans.period import AS_OF, FIRST_DAY, LAST_DAY
from shelfledger.settings import DEFAULTS
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.tables import (
    PRICES,
    PRODUCTS,
    read_prices_from,
    read_table,
    read_tables,
    create_working_copy,
)


def store_setup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load a new store and return the price log's control totals per retailer and day."""
    store = create_working_copy(spark, data_dir)
    set_up_store(store, *read_tables(spark, data_dir, "products", "prices"), as_of)
    return log_quality.control_totals(
        store.read(PRICES), ["retailer", utc_day("scraped_at").alias("day")]
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each active product and register the ``latest_prices`` SQL view."""
    return views.create_latest_prices_view(
        *read_tables(spark, data_dir, "products", "prices")
    )


def price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 90 days of observations and register the ``price_history`` SQL view."""
    prices = read_prices_from(spark, data_dir, views.history_start(as_of).date())
    return views.create_price_history_view(
        read_table(spark, data_dir, "products"), prices, as_of
    )


def live_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    clock_offset: timedelta = timedelta(days=30),
) -> DataFrame:
    """Register both views once and snapshot them per product after setup, collection, edits and a clock advance."""
    products, prices, responses = read_tables(
        spark, data_dir, "products", "prices", "responses"
    )

    def snapshot_views(stage: str) -> DataFrame:
        latest = spark.table("latest_prices").select(
            "product_id", "price", "scraped_at", "url"
        )
        date_bounds = F.min("date").alias("first_date"), F.max("date").alias(
            "last_date"
        )
        history = (
            spark.table("price_history")
            .groupBy("product_id")
            .agg(count("*").alias("n_history"), *date_bounds)
        )
        joined = latest.join(history, "product_id", "full").fillna({"n_history": 0})
        return materialize_as_parquet(joined.select(lit(stage).alias("stage"), "*"))

    store = create_working_copy(spark, data_dir)
    store_views = set_up_store(store, products, prices, as_of)
    snapshots = [snapshot_views("setup")]
    collect_prices(store, [ApiCollector(responses)])
    snapshots.append(snapshot_views("collected"))
    catalog.apply_edits(store, read_table(spark, data_dir, "product_edits"))
    snapshots.append(snapshot_views("edited"))
    store_views.set_clock(as_of + clock_offset)
    return reduce(DataFrame.unionByName, [*snapshots, snapshot_views("aged")])


def price_history_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the 90-day price history as JSON documents and read back their data points."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    return series.history_points(export_history(store, as_of))


def missing_products(
    spark: SparkSession,
    data_dir: str,
    retailer: str = DEFAULTS.retailer,
    day: date = LAST_DAY,
) -> DataFrame:
    """Return active products with no price from ``retailer`` on ``day``, with the days since each was last priced."""
    return log_quality.missing_products(
        *read_tables(spark, data_dir, "products", "prices"), retailer, day
    )


def run_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report collection coverage per retailer and day, flagging empty and partial runs."""
    return log_quality.run_coverage(
        read_prices_from(spark, data_dir, first_day), first_day, last_day
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the price log that are likely collection errors."""
    return log_quality.find_price_outliers(read_table(spark, data_dir, "prices"))


def price_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price log and return the removed rows."""
    return maintenance.deduplicate_log(create_working_copy(spark, data_dir, PRICES))


def price_log_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive rows that neither view needs and return monthly control totals for the live and archive tiers."""
    store = create_working_copy(spark, data_dir, PRICES)
    maintenance.archive_old_prices(store, as_of)
    live = store.read(PRICES).withColumn("tier", lit("live"))
    archive = store.read(maintenance.PRICE_ARCHIVE).withColumn("tier", lit("archive"))
    group_keys = ["tier", utc_month("scraped_at").alias("month")]
    return log_quality.control_totals(live.unionByName(archive), group_keys).drop(
        "max_id"
    )
