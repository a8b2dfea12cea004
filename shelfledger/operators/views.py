"""The tracker's two reporting views: latest prices and recent price history."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, desc

from shelfledger.functions.dates import shift_timestamp, utc_day
from shelfledger.operators.grouping import prereduce_log, latest_per_group
from shelfledger.settings import HISTORY_DAYS

_VIEW_COLUMNS = [
    "product_id",
    "brand",
    "product",
    "category",
    "type",
    "price",
    "currency",
    "in_stock",
]


def active_products(products: DataFrame) -> DataFrame:
    """Return the products that are still tracked."""
    return products.filter("active")


def latest_price_rows(prices: DataFrame) -> DataFrame:
    """Return each product's latest price log row across retailers. A null timestamp ranks as the latest."""
    return latest_per_group(
        prereduce_log(prices),
        ["product_id"],
        [col("scraped_at").isNull(), "scraped_at", "id"],
    )


def latest_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest price of each active product that has one, regardless of age or stock status."""
    latest_rows = latest_price_rows(prices.drop("retailer"))
    return (
        active_products(products)
        .join(latest_rows, "product_id")
        .select(*_VIEW_COLUMNS, "scraped_at", "url")
    )


def history_start(as_of: datetime, days: int = HISTORY_DAYS) -> datetime:
    """Return the exclusive lower bound of the history window, in UTC."""
    return as_of.astimezone(timezone.utc) - timedelta(days=days)


def recent_prices(
    prices: DataFrame, as_of: datetime | None, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return prices newer than ``as_of`` minus ``days``, with no upper bound. None means query execution time."""
    start = (
        history_start(as_of, days)
        if as_of
        else shift_timestamp(current_timestamp(), -timedelta(days=days))
    )
    return prices.filter(col("scraped_at") > start)


def price_history(
    products: DataFrame,
    prices: DataFrame,
    as_of: datetime | None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return recent observations with current product attributes, including inactive products."""
    enriched = recent_prices(prices, as_of, days).join(products, "product_id")
    return enriched.select(
        *_VIEW_COLUMNS, utc_day("scraped_at").alias("date"), "scraped_at"
    )


def create_latest_prices_view(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Register :func:`latest_prices` as the temp view ``latest_prices``, ordered by product."""
    view = latest_prices(products, prices).orderBy("product_id")
    view.createOrReplaceTempView("latest_prices")
    return view


def create_price_history_view(
    products: DataFrame,
    prices: DataFrame,
    as_of: datetime | None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Register :func:`price_history` as the temp view ``price_history``, ordered by product, then newest first."""
    view = price_history(products, prices, as_of, days).orderBy(
        "product_id", desc("scraped_at")
    )
    view.createOrReplaceTempView("price_history")
    return view
