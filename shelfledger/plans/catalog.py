"""Queries that load and maintain the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, zeroifnull

from shelfledger.functions.money import sum_prices
from shelfledger.jobs import catalog
from shelfledger.jobs.merging import merge_duplicates
from shelfledger.operators import (
    catalog_changes,
    catalog_records,
    matching,
    responses,
    runs,
    views,
)
from shelfledger.sources.catalog_files import unpack_catalog_files
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.store import Store
from shelfledger.sources.tables import (
    PRICES,
    PRODUCTS,
    read_table,
    read_tables,
    create_working_copy,
)


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a run collects prices for."""
    return views.active_products(read_table(spark, data_dir, "products"))


def part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's retailer part number and the number of products that share it."""
    return runs.part_numbers(read_table(spark, data_dir, "products"))


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields of all catalogue files from a directory, logging files with an invalid header."""
    return catalog.scan_folder(spark, *_unpack_catalog(spark, data_dir))


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all catalogue files, trimmed and ready to upsert."""
    return catalog_records.clean_records(
        catalog_records.scan_records(read_table(spark, data_dir, "catalog_files"))
    )


def seed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogue file would be accepted and what it would change."""
    return catalog_records.preview_files(
        *read_tables(spark, data_dir, "catalog_files", "products")
    )


def seed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after seeding it from a directory of all catalogue files."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    catalog.seed_folder(store, *_unpack_catalog(spark, data_dir))
    return _read_stored_products(store)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's version history (SCD Type 2) from seeding the catalogue files."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    return catalog.record_history(store, read_table(spark, data_dir, "catalog_files"))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after upserting the valid pending batches."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    catalog.upsert_batches(store, read_table(spark, data_dir, "pending_products"))
    return _read_stored_products(store)


def catalog_set_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after applying all URL edits, flagging the URLs that changed."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    previous_urls = store.read(PRODUCTS).select(
        "product_id", col("url").alias("former_url")
    )
    catalog.set_urls(
        store,
        catalog_changes.requested_urls(read_table(spark, data_dir, "product_edits")),
    )
    joined = store.read(PRODUCTS).join(previous_urls, "product_id")
    return joined.withColumn("changed", ~equal_null("url", "former_url")).drop(
        "former_url"
    )


def catalog_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deactivations and return each product's active status and price count."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    previous_status = store.read(PRODUCTS).select(
        "product_id", col("active").alias("was_active")
    )
    catalog.deactivate(
        store,
        catalog_changes.requested_deactivations(
            read_table(spark, data_dir, "product_edits")
        ),
    )
    return (
        store.read(PRODUCTS)
        .join(previous_status, "product_id")
        .join(store.read(PRICES).groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            "active",
            (col("was_active") & ~col("active")).alias("newly_inactive"),
            zeroifnull("count").alias("n_prices"),
        )
    )


def resolve_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's URL redirects and store the final URL of redirected products."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    return catalog.cache_resolved_urls(store, read_table(spark, data_dir, "redirects"))


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate products linked by shared part numbers or names."""
    return matching.duplicate_product_groups(read_table(spark, data_dir, "products"))


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products and return each product's merge role and resulting price count and sum."""
    store = create_working_copy(spark, data_dir, PRODUCTS, PRICES)
    roles = merge_duplicates(store).select("product_id", "role", "survivor_id")
    aggs = {"n_prices": count("*"), "price_sum": sum_prices(col("price"))}
    price_totals = (
        store.read(PRICES)
        .groupBy("product_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return (
        roles.join(store.read(PRODUCTS).select("product_id", "active"), "product_id")
        .join(price_totals, "product_id", "left")
        .withColumns({name: zeroifnull(name) for name in aggs})
    )


def product_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the catalogue, then check that each active product's URL points to the item and pack size in its name."""
    store = create_working_copy(spark, data_dir, PRODUCTS)
    catalog.seed_files(store, read_table(spark, data_dir, "catalog_files"))
    listed_names = responses.listed_names(read_table(spark, data_dir, "responses"))
    return matching.audit_listed_names(store.read(PRODUCTS), listed_names)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products with near-identical names, which are likely duplicate listings."""
    return matching.similar_product_names(read_table(spark, data_dir, "products"))


def comparable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three competitor products by name similarity for each own product."""
    return matching.comparable_products(read_table(spark, data_dir, "products"))


def _unpack_catalog(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    catalog_dir = new_scratch_path(spark, "catalog")
    return catalog_dir, unpack_catalog_files(
        read_table(spark, data_dir, "catalog_files"), catalog_dir
    )


def _read_stored_products(store: Store) -> DataFrame:
    return store.read(PRODUCTS).selectExpr("product_id", "* EXCEPT (product_id)")
