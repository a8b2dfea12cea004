"""Merge duplicate catalogue rows into a single product with a single price history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfledger.jobs.price_log import rewrite_log
from shelfledger.operators.catalog_changes import deactivate
from shelfledger.operators.matching import merge_roles
from shelfledger.schemas import STRING, schema
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Store, Table
from shelfledger.sources.tables import PRICES, PRODUCTS

log = logging.getLogger(__name__)

MERGED_PRODUCTS = Table(
    "merged_products", schema(product_id=STRING, survivor_id=STRING)
)
HELD_PRODUCTS = Table(
    "held_products",
    schema(group_id=STRING, product_id=STRING, brand=STRING, product=STRING),
)


def merge_duplicates(store: Store) -> DataFrame:
    """Deactivate duplicate products, reassign their prices to the survivor, and return each product's merge role.

    ``merged_products`` maps duplicate keys to survivor keys, and ``held_products`` lists the groups held for review.
    All rows and ids are preserved. Only the affected day partitions are rewritten, in a single commit.
    """
    products = store.read(PRODUCTS)
    roles = materialize_as_parquet(merge_roles(products))
    with store.transaction():
        merged = store.replace(MERGED_PRODUCTS, roles.filter(col("role") == "merged"))
        held_for_review = store.replace(
            HELD_PRODUCTS, roles.filter(col("role") == "held")
        )
        store.replace(PRODUCTS, deactivate(products, merged))
        if days := PRICES.partitions_of(
            store.read(PRICES).join(merged, "product_id", "left_semi")
        ):
            with_survivor = store.read(PRICES, days).join(merged, "product_id", "left")
            rewrite_log(
                store,
                with_survivor.withColumn(
                    "product_id", coalesce("survivor_id", "product_id")
                ),
                days,
            )
    if not held_for_review.isEmpty():
        log.warning(
            "some groups have several brands and were not merged; table %s lists them",
            HELD_PRODUCTS.name,
        )
    return roles
