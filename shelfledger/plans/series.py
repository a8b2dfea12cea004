"""Time series queries on each listing's price and stock status."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.derived_tables import build_price_intervals
from shelfledger.operators import availability, series
from shelfledger.operators.closes import daily_closes, daily_stock
from shelfledger.operators.log_quality import scraped_between
from shelfledger.plans.period import FIRST_DAY, LAST_DAY, MONTH_ENDS
from shelfledger.settings import HISTORY_DAYS
from shelfledger.sources.tables import (
    PRICES,
    read_prices_from,
    read_table,
    read_tables,
    create_working_copy,
)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price change in the price log."""
    return series.price_changes(read_table(spark, data_dir, "prices"))


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price log into a stored table of intervals with constant price and stock status."""
    return build_price_intervals(create_working_copy(spark, data_dir, PRICES))


def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per listing and day, forward-filling missing days for up to a week."""
    return series.daily_price_grid(daily_closes(read_table(spark, data_dir, "prices")))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's weekly open, high, low, close (OHLC) and time-weighted average price."""
    return series.weekly_price_bars(read_table(spark, data_dir, "prices"))


def prices_as_of(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Return a point-in-time price snapshot for each timestamp (month ends by default)."""
    return series.prices_as_of(
        *read_tables(spark, data_dir, "products", "prices"), as_of_times
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily price with its rolling 30-day statistics."""
    return series.rolling_price_stats(
        daily_closes(read_table(spark, data_dir, "prices"))
    )


def inferred_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer past promotions from the price log, which does not record pre-discount prices."""
    return series.inferred_markdowns(
        daily_closes(read_table(spark, data_dir, "prices"))
    )


def price_trends(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Estimate each listing's price trend over the 90 days ending on ``last_day``."""
    first_day = last_day - timedelta(days=HISTORY_DAYS - 1)
    prices = scraped_between(
        read_prices_from(spark, data_dir, first_day), first_day, last_day
    )
    return series.price_trends(daily_closes(prices))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a listing was out of stock."""
    return availability.stockout_spells(read_table(spark, data_dir, "prices"))


def restock_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's stockout survival curve, treating ongoing stockouts as right-censored."""
    return availability.restock_survival(stockout_spells(spark, data_dir))


def weekly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly in-stock rate at each retailer."""
    products, prices = read_tables(spark, data_dir, "products", "prices")
    return availability.weekly_availability(products, daily_stock(prices))


def assortment_changes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count new, dropped and relisted products per retailer and week."""
    first_week = first_day - timedelta(days=first_day.weekday())
    return availability.assortment_changes(
        *read_tables(spark, data_dir, "products", "prices"), first_week, last_day
    )


def approx_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of priced and out-of-stock products per retailer over the trailing 30 days."""
    return availability.approx_tracked_products(read_table(spark, data_dir, "prices"))
