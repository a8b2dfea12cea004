"""Queries that extract prices from fetched API responses and product pages and report on collection runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from shelfledger.functions.dates import minute_label, shift_timestamp
from shelfledger.functions.money import sum_prices
from shelfledger.jobs.collection import (
    MISSED_PRODUCTS,
    UNAPPLIED_PRICES,
    collect_prices,
)
from shelfledger.jobs.collectors import ApiCollector, PageCollector
from shelfledger.jobs.nightly import run_nightly
from shelfledger.jobs.run_record import RUN_KEY
from shelfledger.operators import promotions as promotion_reports
from shelfledger.operators import pages, responses, runs
from shelfledger.settings import DEFAULTS
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import (
    PRICES,
    PRODUCTS,
    read_table,
    read_tables,
    create_working_copy,
)


def response_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first catalogue entry of each response, or the reason it is missing."""
    return responses.response_entries(read_table(spark, data_dir, "responses"))


def offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the selling price, list price and stock flag from each valid response."""
    return responses.offer_prices(read_table(spark, data_dir, "responses"))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each run's entries to detect schema drift early."""
    return responses.detect_schema_drift(read_table(spark, data_dir, "responses"))


def response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each active product in each run."""
    return runs.response_lookup(*read_tables(spark, data_dir, "products", "responses"))


def price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's raw price observations, before rounding and validation."""
    priced = runs.priced_products(*_load_products_and_responses(spark, data_dir))
    return runs.price_observations(priced, DEFAULTS.retailer, DEFAULTS.currency)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected, priced and missing products in each run."""
    products, latest_responses = _load_products_and_responses(spark, data_dir)
    all_runs = runs.distinct_runs(read_table(spark, data_dir, "responses"))
    return runs.run_summary(
        products, all_runs, runs.priced_products(products, latest_responses)
    )


def missed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active products with no price in each run."""
    return collection_rejects(spark, data_dir).select("run_ts", "product_id", "product")


def collection_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's unpriced products with their rejection reasons."""
    products, latest_responses = _load_products_and_responses(spark, data_dir)
    return runs.collection_rejects(
        products,
        read_table(spark, data_dir, "responses").select("run_ts"),
        latest_responses,
    )


def missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the sorted names of each run's unpriced products as report lines."""
    return runs.missing_names(collection_rejects(spark, data_dir))


def failing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that fail in consecutive runs and may need a URL fix or deactivation."""
    return runs.failing_products(*_load_products_and_responses(spark, data_dir))


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest collected stock status for each active product."""
    return runs.stock_status(*_load_products_and_responses(spark, data_dir))


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a human-readable report line for each product priced in a run."""
    return promotion_reports.price_report(
        *_load_products_and_responses(spark, data_dir)
    )


def promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on promotion in each run, with their "was" price and discount."""
    return promotion_reports.promotions(*_load_products_and_responses(spark, data_dir))


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's promotions into contiguous periods."""
    return promotion_reports.promotion_spells(
        *_load_products_and_responses(spark, data_dir)
    )


def promotion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of own and competitor products on promotion, per category and run."""
    return promotion_reports.promotion_share(
        *_load_products_and_responses(spark, data_dir)
    )


def was_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit advertised "was" prices against the prices charged in the preceding 30 days."""
    promoted = promotions(spark, data_dir)
    prices = read_table(spark, data_dir, "prices")
    return promotion_reports.was_price_audit(
        promoted, prices, DEFAULTS.retailer, DEFAULTS.currency
    )


def page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and availability from each stored product page."""
    return pages.page_prices(read_table(spark, data_dir, "product_pages"))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect prices from all API runs and return the rows appended to the price log."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    added = collect_prices(store, [_build_api_collector(spark, data_dir)]).added
    return added.rows.select(
        "product_id", "scraped_at", "id", "retailer", "price", "currency", "in_stock"
    )


def catch_up_run(
    spark: SparkSession, data_dir: str, initial_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Collect each run's early responses, rerun with late arrivals included, and return each product's outcome.

    A price from the initial collection is ``kept``, or marked ``conflict`` if the catch-up disagrees with it. Any
    other product is ``added``, ``refused`` if its run was rejected, or ``missed`` if it still has no price.
    """
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    raw_responses = read_table(spark, data_dir, "responses")
    initial = collect_prices(
        store,
        [
            ApiCollector(
                raw_responses.filter(
                    col("fetched_at") < shift_timestamp("run_ts", initial_delay)
                )
            )
        ],
    )
    catch_up = collect_prices(store, [ApiCollector(raw_responses)])

    join_keys = ["run_ts", "product_id"]
    stored_prices = (
        store.read(PRICES)
        .filter(col("id") >= initial.added.ids.start)
        .withColumnRenamed("scraped_at", "run_ts")
    )
    missed = store.read(MISSED_PRODUCTS).select(
        *join_keys, lit("missed").alias("reason")
    )
    rejects = (
        store.read(UNAPPLIED_PRICES).select(*join_keys, "reason").unionByName(missed)
    )
    outcome = coalesce(
        "reason", when(col("id") >= catch_up.added.ids.start, "added").otherwise("kept")
    )
    return stored_prices.join(rejects, join_keys, "full").select(
        *join_keys, outcome.alias("outcome"), "price", "in_stock"
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all runs, write their full reports, and read back the report lines."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    report_path = new_scratch_path(spark, "report")
    collect_prices(
        store, [_build_api_collector(spark, data_dir)], report_to=report_path
    )
    return spark.read.parquet(report_path).drop("source", "retailer")


def daily_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what each run would store, without writing to any table."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    dry_runs = collect_prices(
        store, [_build_api_collector(spark, data_dir)], dry_run=True
    ).runs
    label = minute_label("run_ts").alias("label")
    return dry_runs.select(
        "run_ts",
        label,
        "n_products",
        "n_priced",
        "n_missing",
        "outcome",
        "real_outcome",
    )


def two_pass_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append prices from stored pages to the log and return the source page of each product's price."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    (collector,) = collect_prices(
        store, [PageCollector(read_table(spark, data_dir, "product_pages"))]
    ).collectors
    return pages.two_pass_prices(store.read(PRODUCTS), collector.readings)


def multi_retailer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect API and page prices into one log and reconcile each run against the stored rows."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    page_collector = PageCollector(read_table(spark, data_dir, "product_pages"))
    collection = collect_prices(
        store, [_build_api_collector(spark, data_dir), page_collector]
    )
    stored_totals = (
        collection.added.rows.join(collection.added.origins, "id")
        .groupBy("source", "retailer", col("scraped_at").alias("run_ts"))
        .agg(
            count("*").alias("n_read_back"), sum_prices(col("price")).alias("price_sum")
        )
    )
    n_stored = zeroifnull("n_read_back")
    return collection.runs.join(stored_totals, RUN_KEY, "left").select(
        *RUN_KEY,
        n_stored.alias("n_stored"),
        (col("n_products") - n_stored).alias("n_missing"),
        zeroifnull("price_sum").alias("price_sum"),
        "outcome",
    )


def nightly_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the catalogue from all files, collect all runs, and return the latest prices."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    return run_nightly(
        store,
        read_table(spark, data_dir, "catalog_files"),
        [_build_api_collector(spark, data_dir)],
    ).latest_prices


def _build_api_collector(spark: SparkSession, data_dir: str) -> ApiCollector:
    return ApiCollector(read_table(spark, data_dir, "responses"))


def _load_products_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    products, raw_responses = read_tables(spark, data_dir, "products", "responses")
    return products, responses.latest_responses(responses.decode(raw_responses))
