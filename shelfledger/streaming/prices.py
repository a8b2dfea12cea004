"""Tables updated incrementally from a stream of price records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, when

from shelfledger import schemas
from shelfledger.functions.dates import utc_day
from shelfledger.functions.money import is_marked_down, price_ratio
from shelfledger.operators.closes import (
    reduce_hot_products,
    usable_prices,
    with_previous_close,
)
from shelfledger.operators.views import (
    active_products,
    latest_prices,
    latest_price_rows,
)
from shelfledger.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    LOG_ORDER,
    PRICE,
    PRICE_TOTAL,
    SERIES_KEYS,
    STRING,
    TIMESTAMP,
    schema,
)
from shelfledger.settings import COMPETITOR
from shelfledger.sources.scratch import materialize_as_parquet
from shelfledger.sources.store import Partitioning, Store, Table, partition_by_day
from shelfledger.sources.tables import PRODUCTS
from shelfledger.streaming.deliveries import merge_available_batches, insert_new_rows

_SERIES_COLUMNS = dict.fromkeys(SERIES_KEYS, STRING)
_DAY_PARTITIONING = Partitioning("utc_day", lambda: col("day"))

LATEST_PRICE_RECORDS = Table("newest_rows", schemas.PRICES)
LATEST_PRICES = Table(
    "latest_prices",
    schema(
        **dict.fromkeys(["product_id", "brand", "product", "category", "type"], STRING),
        price=PRICE,
        currency=STRING,
        in_stock=BOOLEAN,
        scraped_at=TIMESTAMP,
        url=STRING,
    ),
)

COMPETITOR_CLOSES = Table(
    "rival_closes",
    schema(
        **_SERIES_COLUMNS,
        day=DATE,
        price=PRICE,
        scraped_at=TIMESTAMP,
        id=BIGINT,
        previous_day=DATE,
        old_price=PRICE,
    ),
    _DAY_PARTITIONING,
)
LATEST_COMPETITOR_CLOSES = Table(
    "last_rival_closes", schema(**_SERIES_COLUMNS, day=DATE, price=PRICE)
)
PRICE_DROP_ALERTS = Table(
    "price_drop_alerts",
    schema(
        **_SERIES_COLUMNS, day=DATE, previous_day=DATE, old_price=PRICE, new_price=PRICE
    ),
    _DAY_PARTITIONING,
)

SEEN_OBSERVATIONS = Table(
    "seen_observations",
    schema(**_SERIES_COLUMNS, price=PRICE, in_stock=BOOLEAN, scraped_at=TIMESTAMP),
    partition_by_day("scraped_at"),
)
CATEGORY_DAILY = Table(
    "category_daily",
    schema(
        day=DATE,
        retailer=STRING,
        currency=STRING,
        category=STRING,
        n_observations=BIGINT,
        n_out=BIGINT,
        low_price=PRICE,
        high_price=PRICE,
        mean_price=DOUBLE,
        price_sum=PRICE_TOTAL,
    ),
)


def maintain_latest_prices(prices: DataFrame, root: str) -> None:
    """Update ``latest_prices``. The latest records of inactive products stay in state in case of reactivation."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        latest_df = store.replace(
            LATEST_PRICE_RECORDS,
            latest_price_rows(store.read(LATEST_PRICE_RECORDS).unionByName(batch_df)),
        )
        store.replace(LATEST_PRICES, latest_prices(store.read(PRODUCTS), latest_df))

    merge_available_batches(prices, root, LATEST_PRICES.name, merge_batch)


def maintain_price_drop_alerts(prices: DataFrame, root: str) -> None:
    """Update ``price_drop_alerts`` with the days on which an active competitor's closing price fell by 10% or more.

    A late row can change the alerts for its own day and for the next close in its series. Only the series
    in the micro-batch are recomputed, and only the changed day partitions are rewritten.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        competitors_df = active_products(store.read(PRODUCTS)).filter(
            col("type") == COMPETITOR
        )
        start_days_df = batch_df.groupBy(SERIES_KEYS).agg(
            F.min("day").alias("first_day")
        )
        start_days_df = materialize_as_parquet(
            start_days_df.join(competitors_df, "product_id", "left_semi")
        )
        first_day = start_days_df.agg(F.min("first_day")).first()[0]
        if first_day is None:
            return
        incoming_df = reduce_hot_products(batch_df, [*SERIES_KEYS, "day"]).join(
            competitors_df, "product_id", "left_semi"
        )
        changed_df = materialize_as_parquet(
            _get_changed_closes(
                incoming_df, read_closes_with_lookback(store, start_days_df, first_day)
            )
        )
        days = COMPETITOR_CLOSES.partitions_of(changed_df)
        unchanged_df = store.read(COMPETITOR_CLOSES, days).join(
            changed_df.filter("was_stored"), [*SERIES_KEYS, "day"], "left_anti"
        )
        closes_df = store.replace(
            COMPETITOR_CLOSES,
            unchanged_df.unionByName(changed_df.select(unchanged_df.columns)),
            days,
        )

        price_drops_df = closes_df.filter(
            is_marked_down(col("price"), col("old_price"))
        )
        store.replace(
            PRICE_DROP_ALERTS,
            price_drops_df.withColumnRenamed("price", "new_price"),
            days,
            regroup=False,
        )
        updated_latest_df = changed_df.filter("is_last").select(
            LATEST_COMPETITOR_CLOSES.schema.names
        )
        unchanged_latest_df = store.read(LATEST_COMPETITOR_CLOSES).join(
            updated_latest_df, SERIES_KEYS, "left_anti"
        )
        store.replace(
            LATEST_COMPETITOR_CLOSES,
            unchanged_latest_df.unionByName(updated_latest_df).dropna(
                subset=SERIES_KEYS
            ),
        )

    stream_df = usable_prices(prices).select(
        *SERIES_KEYS, utc_day("scraped_at").alias("day"), "price", *LOG_ORDER
    )
    merge_available_batches(stream_df, root, PRICE_DROP_ALERTS.name, merge_batch)


def maintain_category_daily(prices: DataFrame, root: str) -> None:
    """Update ``category_daily`` with price and stock metrics over deduplicated observations."""
    group_keys = ["day", "retailer", "currency", "category"]

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        new_observations_df, _ = insert_new_rows(store, SEEN_OBSERVATIONS, batch_df)
        increments_df = new_observations_df.join(
            store.read(PRODUCTS), "product_id"
        ).withColumns(
            {
                "day": utc_day("scraped_at"),
                "n_observations": lit(1),
                "n_out": col("in_stock").eqNullSafe(False).cast("int"),
                **dict.fromkeys(["low_price", "high_price", "price_sum"], col("price")),
            }
        )
        totals_df = (
            store.read(CATEGORY_DAILY)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy(group_keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_observations", "n_out", "price_sum")
                ],
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
                price_ratio(F.sum("price_sum"), F.sum("n_observations")).alias(
                    "mean_price"
                ),
            )
        )
        store.replace(CATEGORY_DAILY, totals_df)

    merge_available_batches(
        usable_prices(prices).drop("id"), root, CATEGORY_DAILY.name, merge_batch
    )


def read_closes_with_lookback(
    store: Store, start_days_df: DataFrame, first_day: date
) -> DataFrame:
    """Read the closes of each series in ``start_days_df`` from its ``first_day`` onward, plus the preceding close.

    Partitions before the earliest ``first_day`` are pruned. The preceding close comes from the previous-close
    columns of the series' next close, or from ``last_rival_closes`` if there is no next close.
    """
    is_before_start = col("day") < col("first_day")
    stored_df = (
        store.read_from(COMPETITOR_CLOSES, first_day.isoformat())
        .join(start_days_df, SERIES_KEYS)
        .filter(~is_before_start)
    )
    previous_df = stored_df.selectExpr(
        *SERIES_KEYS, "previous_day AS day", "old_price AS price", "first_day"
    )
    lookback_df = previous_df.unionByName(
        store.read(LATEST_COMPETITOR_CLOSES).join(start_days_df, SERIES_KEYS)
    ).filter(is_before_start)
    return stored_df.unionByName(lookback_df, allowMissingColumns=True).select(
        *SERIES_KEYS, "day", "price", *LOG_ORDER
    )


def _get_changed_closes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new or updated closes and those immediately following them, each with its previous close.

    ``was_stored`` flags rows that replace a stored close, and ``is_last`` flags the latest close in a series.
    All windows share one shuffle and one sort.
    """
    candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        stored_df.withColumn("is_new", lit(False))
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    day = col("day")
    # Prefer a stored close over its redelivered duplicate, so that a replay rewrites nothing.
    ordered_window = series_window.orderBy("day", *LOG_ORDER, desc("is_new"), "price")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    annotated_df = candidates_df.withColumns(
        {
            "next_day": lead(day).over(ordered_window),
            "was_stored": F.max(when(~col("is_new"), day))
            .over(running_window)
            .eqNullSafe(day),
        }
    )
    closes_df = with_previous_close(
        annotated_df.filter(~day.eqNullSafe(col("next_day")))
    )
    flagged_df = closes_df.withColumn(
        "is_changed", col("is_new") | lag("is_new").over(series_window.orderBy("day"))
    )
    is_last = col("next_day").isNull().alias("is_last")
    return flagged_df.filter("is_changed").select(
        *COMPETITOR_CLOSES.schema.names, "was_stored", is_last
    )
