"""Queries that compare prices across categories, brands and retailers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import competition, price_levels, retailers
from shelfledger.operators.closes import daily_closes, weekly_closes
from shelfledger.operators.views import history_start, latest_prices, recent_prices
from shelfledger.plans.period import AS_OF
from shelfledger.sources.tables import read_prices_from, read_table, read_tables


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price cuts and ten largest rises per category and week."""
    products, prices = read_tables(spark, data_dir, "products", "prices")
    return price_levels.top_price_movers(products, weekly_closes(prices))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation per category as a weekly chained index of matched listings."""
    products, prices = read_tables(spark, data_dir, "products", "prices")
    return price_levels.category_price_index(products, weekly_closes(prices))


def price_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the 90-day price history by brand, category and ownership, with subtotals."""
    prices = read_prices_from(spark, data_dir, history_start(as_of).date())
    return price_levels.price_rollup(
        read_table(spark, data_dir, "products"), recent_prices(prices, as_of)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per category and month over the full price log."""
    return price_levels.price_quantiles(
        *read_tables(spark, data_dir, "products", "prices")
    )


def frequent_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent price points for each retailer."""
    return price_levels.frequent_price_points(read_table(spark, data_dir, "prices"))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current unit prices per 100 ml or 100 g."""
    return competition.unit_prices(
        latest_prices(*read_tables(spark, data_dir, "products", "prices"))
    )


def category_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by latest price within each category."""
    return competition.category_price_rank(
        latest_prices(*read_tables(spark, data_dir, "products", "prices"))
    )


def nearest_priced_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest-priced competitor products below and above each own product."""
    return competition.nearest_priced_competitors(
        latest_prices(*read_tables(spark, data_dir, "products", "prices"))
    )


def own_vs_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare own and competitor prices per category, retailer and day."""
    products, prices = read_tables(spark, data_dir, "products", "prices")
    return competition.own_vs_competitor(products, daily_closes(prices))


def brand_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price correlation between each own brand and its competitor brands."""
    products, prices = read_tables(spark, data_dir, "products", "prices")
    return competition.brand_price_correlation(products, daily_closes(prices))


def retailer_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest retailer and the price spread across retailers, per product and day."""
    return retailers.retailer_price_spread(
        daily_closes(read_table(spark, data_dir, "prices"))
    )


def retailer_basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price levels for each pair of retailers, using the products that both sell."""
    return retailers.retailer_basket_index(
        daily_closes(read_table(spark, data_dir, "prices"))
    )


def price_follow_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each retailer follows another's price changes, and the mean lag."""
    return retailers.price_follow_lags(
        daily_closes(read_table(spark, data_dir, "prices"))
    )
