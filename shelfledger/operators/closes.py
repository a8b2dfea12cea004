"""Downsample the price log to one row per listing and day or week.

Most reports build on these results. Each series has one closing price per day regardless of polling
frequency, so windows and arrays over closes are bounded by the date range. Results are partitioned by
product, and Spark reuses that partitioning for downstream product aggregations and catalogue joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, lag, lead, median, when

from shelfledger.functions.dates import utc_day, utc_week
from shelfledger.functions.money import pence
from shelfledger.operators.grouping import latest_per_group
from shelfledger.operators.skew import hot_key_condition
from shelfledger.schemas import LISTING_KEYS, LOG_ORDER, SERIES_KEYS


def usable_prices(prices: DataFrame) -> DataFrame:
    """Return log rows with a non-null timestamp and a positive price."""
    return prices.filter(col("scraped_at").isNotNull() & (col("price") > 0))


def valid_stock_rows(prices: DataFrame) -> DataFrame:
    """Return log rows with a non-null timestamp and stock flag."""
    return prices.filter(col("scraped_at").isNotNull() & col("in_stock").isNotNull())


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return the last ``price`` per series and UTC ``day``, with that row's ``in_stock``."""
    df = usable_prices(prices).withColumn("day", utc_day("scraped_at"))
    return _last_per_period(df, [*SERIES_KEYS, "day"], ["price", "in_stock"])


def weekly_closes(prices: DataFrame) -> DataFrame:
    """Return the last ``price`` per series and UTC ``week``. Each week is identified by its Monday."""
    df = usable_prices(prices).withColumn("week", utc_week("scraped_at"))
    return _last_per_period(df, [*SERIES_KEYS, "week"], ["price"])


def daily_stock(prices: DataFrame) -> DataFrame:
    """Return the last non-null ``in_stock`` per listing and UTC ``day``, with that row's ``price``."""
    df = valid_stock_rows(prices).withColumn("day", utc_day("scraped_at"))
    return _last_per_period(df, [*LISTING_KEYS, "day"], ["in_stock", "price"])


def daily_observations(timestamped: DataFrame) -> DataFrame:
    """Return the last timestamped row per listing and UTC ``day``, regardless of price and currency."""
    df = timestamped.withColumn("day", utc_day("scraped_at"))
    return _last_per_period(
        df, [*LISTING_KEYS, "day"], ["price", "currency", "in_stock"]
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add ``previous_day`` and ``old_price`` from the series' previous close, regardless of any date gap."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    return closes.withColumns(
        {
            "previous_day": lag("day").over(series_window),
            "old_price": lag("price").over(series_window),
        }
    )


def with_previous_week_close(closes: DataFrame) -> DataFrame:
    """Add the previous calendar week's close as ``old_price``, or null if that week has no close."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week")
    is_consecutive = datediff("week", lag("week").over(series_window)) == 7
    return closes.withColumn(
        "old_price", when(is_consecutive, lag("price").over(series_window))
    )


def with_median_close(closes: DataFrame) -> DataFrame:
    """Add the close (``pence``) and the series' exact median close (``median_pence``) in minor currency units."""
    with_pence = closes.withColumn("pence", pence(col("price")))
    return with_pence.withColumn(
        "median_pence", median("pence").over(Window.partitionBy(*SERIES_KEYS))
    )


def reduce_hot_products(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the latest row per group for products too large for one task. Other rows pass through."""
    is_hot = hot_key_condition(df, ["product_id"])
    return (
        df
        if is_hot is None
        else df.filter(~is_hot).unionByName(
            latest_per_group(df.filter(is_hot), keys, LOG_ORDER)
        )
    )


def _last_per_period(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per group using one shuffle.

    Only hot products are pre-aggregated, since products scraped nightly have no rows to combine.
    """
    df = reduce_hot_products(df.select(*keys, *value_cols, *LOG_ORDER), keys)
    is_last = lead("id").over(Window.partitionBy(*keys).orderBy(*LOG_ORDER)).isNull()
    return (
        df.repartition("product_id")
        .withColumn("is_last", is_last)
        .filter("is_last")
        .select(*keys, *value_cols)
    )
