"""Initialize a store from existing product and price rows."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfledger import schemas
from shelfledger.jobs.live_views import LiveViews
from shelfledger.operators import validation
from shelfledger.operators.distinct import distinct_counts
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Store, Table
from shelfledger.sources.tables import PRICES, PRODUCTS

log = logging.getLogger(__name__)

ORPHAN_PRICES = Table("orphan_prices", schemas.PRICES)


class ConstraintError(ValueError):
    """Raised when the input rows violate a table constraint."""


def set_up_store(
    store: Store, products: DataFrame, prices: DataFrame, clock: datetime | None = None
) -> LiveViews:
    """Load products and prices as is and register the views. The load is skipped if either table already exists.

    Nulls in required columns and duplicate keys fail the job before any write. Prices for unknown
    products are quarantined in ``orphan_prices``.
    """
    if store.has(PRODUCTS) or store.has(PRICES):
        log.warning("%s is already set up; no rows were loaded", store.root)
    else:
        _check_constraints(products, prices)
        # Join against the few orphan keys rather than the full catalogue to avoid shuffling the log.
        orphan_keys = materialize_as_parquet(
            validation.orphan_keys(prices, products).select("product_id")
        )
        with store.transaction():
            store.replace(PRODUCTS, products)
            store.replace(PRICES, prices.join(orphan_keys, "product_id", "left_anti"))
            store.replace(
                ORPHAN_PRICES, prices.join(orphan_keys, "product_id", "left_semi")
            )
    return LiveViews(store, clock)


def _check_constraints(products: DataFrame, prices: DataFrame) -> None:
    checks = [
        (
            PRODUCTS,
            validation.null_violations(
                products, ["id", *validation.REQUIRED_PRODUCT_COLUMNS, "active"]
            ),
        ),
        (PRODUCTS, validation.unique_violations(products, "id")),
        (PRODUCTS, validation.unique_violations(products, "product_id")),
        (
            PRICES,
            validation.null_violations(
                prices, ["id", *validation.REQUIRED_PRICE_COLUMNS]
            ),
        ),
    ]
    id_counts = distinct_counts(prices, [], "id").first()
    if id_counts.n_distinct != id_counts.n_rows:
        checks.append((PRICES, validation.unique_violations(prices, "id")))
    labelled = [
        violations.withColumn("table", lit(table.name)) for table, violations in checks
    ]
    # Safe to collect: at most one row per rule and column.
    if violation_rows := reduce(DataFrame.unionByName, labelled).collect():
        messages = sorted(
            f"{row.table}.{row.column_name}: {row.n_rows} rows break {row.rule}"
            for row in violation_rows
        )
        raise ConstraintError("; ".join(messages))
