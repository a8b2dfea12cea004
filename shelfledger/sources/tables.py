"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

A store can also be used as a data directory. Its current products and prices tables then replace those files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger import schemas
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.store import Store, Table, partition_by_day

PRODUCTS = Table("products", schemas.PRODUCTS)
PRICES = Table("prices", schemas.PRICES, partition_by_day("scraped_at"))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with an input table's declared schema to avoid opening files for schema inference."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    for table in (PRODUCTS, PRICES):
        if name == table.name and (store := Store(spark, data_dir)).has(table):
            return store.read(table)
    return read_files(spark, table_path(data_dir, name), name)


def read_prices_from(spark: SparkSession, data_dir: str, first_day: date) -> DataFrame:
    """Read prices, pruning a store's partitions before the UTC day ``first_day``. Plain files are not filtered."""
    store = Store(spark, data_dir)
    if store.has(PRICES):
        return store.read_from(PRICES, first_day.isoformat())
    return read_files(spark, table_path(data_dir, PRICES.name), PRICES.name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_working_copy(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared scratch directory with shallow clones of the given input tables.

    No data is copied and the inputs are never modified. No files are created until a job writes to the store.
    """
    source_store = Store(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "store"))
    for table in tables:
        store.clone(
            table,
            (
                source_store
                if source_store.has(table)
                else table_path(data_dir, table.name)
            ),
        )
    return store
