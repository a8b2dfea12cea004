"""Data quality checks on the stored price log: control totals, coverage gaps, duplicates and price outliers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import utc_day, utc_midnight
from shelfledger.functions.money import pence
from shelfledger.operators.distinct import distinct_counts
from shelfledger.operators.grouping import median_from_counts, cumulative_price_counts
from shelfledger.operators.skew import hot_key_condition, task_count
from shelfledger.operators.views import active_products
from shelfledger.schemas import OBSERVATION_COLUMNS, PRICE_TOTAL, SERIES_KEYS
from shelfledger.sources.scratch import materialize_as_parquet


def scraped_between(
    prices: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Filter to an inclusive range of UTC days, using timestamp predicates that push down to the Parquet scan."""
    df = prices.filter(col("scraped_at") < utc_midnight(date_add(lit(last_day), 1)))
    return (
        df
        if first_day is None
        else df.filter(col("scraped_at") >= utc_midnight(lit(first_day)))
    )


def control_totals(prices: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute per-group counts and sums for reconciling two copies of a log."""
    key_names = prices.select(*keys).columns
    df = prices.select(
        *keys,
        col("product_id").alias("_product"),
        pence(col("price")).alias("_pence"),
        "id",
    )
    return distinct_counts(
        df, key_names, "_product", {"_pence": "sum", "id": "max"}
    ).select(
        *key_names,
        "n_rows",
        col("n_distinct").alias("n_products"),
        (col("_pence") * expr("0.01")).cast(PRICE_TOTAL).alias("price_sum"),
        col("id").alias("max_id"),
    )


def missing_products(
    products: DataFrame, prices: DataFrame, retailer: str, day: date
) -> DataFrame:
    """Return active products with no rows for ``retailer`` on ``day``, and when each was last priced there."""
    history = scraped_between(prices.filter(col("retailer") == retailer), None, day)
    last_priced = history.groupBy("product_id").agg(
        F.max("scraped_at").alias("last_priced_at")
    )
    days_stale = datediff(lit(day), utc_day("last_priced_at"))
    return (
        active_products(products)
        .join(last_priced, "product_id", "left")
        .filter(~days_stale.eqNullSafe(0))
        .select(
            "product_id", "product", "last_priced_at", days_stale.alias("days_stale")
        )
    )


def run_coverage(prices: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Classify each retailer's daily coverage as ``empty``, ``partial`` or ``full``.

    The baseline is the retailer's maximum daily product count over the previous seven days.
    """
    daily_counts = (
        scraped_between(prices, first_day, last_day)
        .groupBy("retailer", utc_day("scraped_at").alias("day"))
        .agg(
            count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
        )
    )
    retailer_window = Window.partitionBy("retailer").orderBy("day")
    gap_end = coalesce(date_sub(lead("day").over(retailer_window), 1), lit(last_day))
    count_cols = [
        when(col("offset") == 0, col(name)).otherwise(0).alias(name)
        for name in ("n_rows", "n_products")
    ]
    gap_filled = (
        daily_counts.withColumn("silent_days", datediff(gap_end, "day"))
        .withColumn("offset", explode(sequence(lit(0), "silent_days")))
        .select("retailer", date_add("day", "offset").alias("day"), *count_cols)
    )
    baseline = zeroifnull(F.max("n_products").over(retailer_window.rowsBetween(-7, -1)))
    verdict = (
        when(col("n_products") == 0, "empty")
        .when(col("n_products") * 2 < col("usual"), "partial")
        .otherwise("full")
    )
    return gap_filled.withColumn("usual", baseline).withColumn("verdict", verdict)


def find_duplicate_candidates(prices: DataFrame) -> DataFrame:
    """Return all timestamped rows of duplicated observations, with few false positives, using one shuffle.

    Observations with too many rows for one task pass through unchecked.
    """
    timestamped = prices.filter(col("scraped_at").isNotNull())
    is_hot = hot_key_condition(timestamped, OBSERVATION_COLUMNS)
    repartitioned = (
        timestamped if is_hot is None else timestamped.filter(~is_hot)
    ).repartition(task_count(prices), *OBSERVATION_COLUMNS)
    with_counts = repartitioned.withColumn(
        "n_rows", count("*").over(Window.partitionBy(*OBSERVATION_COLUMNS))
    )
    duplicates = with_counts.filter(col("n_rows") > 1).drop("n_rows")
    return (
        duplicates
        if is_hot is None
        else duplicates.unionByName(timestamped.filter(is_hot))
    )


def find_duplicate_observations(prices: DataFrame) -> DataFrame:
    """Return timestamped observations that occur more than once, each with its minimum id as ``kept_id``."""
    timestamped = prices.filter(col("scraped_at").isNotNull())
    groups = timestamped.groupBy(*OBSERVATION_COLUMNS).agg(
        F.min("id").alias("kept_id"), count("*").alias("n_rows")
    )
    return groups.filter(col("n_rows") > 1)


def find_redundant_duplicates(
    prices: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return the rows in each group from :func:`find_duplicate_observations`, excluding the ``kept_id`` row."""
    # Null join keys never match, so compare the stock flag as "true", "false" or "unknown".
    stock_key = coalesce(col("in_stock").cast("string"), lit("unknown"))
    duplicates = prices.withColumn("in_stock", stock_key).join(
        duplicate_groups.withColumn("in_stock", stock_key), OBSERVATION_COLUMNS
    )
    return duplicates.filter(col("id") != col("kept_id")).select(
        "id", "product_id", "scraped_at", "kept_id"
    )


def find_price_outliers(prices: DataFrame, factor: int = 5) -> DataFrame:
    """Return rows whose price is non-positive or more than ``factor`` times above or below the series median.

    Distinct prices are checked first, so only the few outliers are joined back to the log.
    """
    price = col("price")
    median = col("median_price")
    counts = prices.groupBy(*SERIES_KEYS, "price").agg(
        count_if(price > 0).alias("n_rows")
    )
    series_median = when(
        col("n_total") > 0, median_from_counts(Window.partitionBy(*SERIES_KEYS))
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * factor < median, "too_low")
    )
    outlier_prices = (
        cumulative_price_counts(counts, SERIES_KEYS)
        .withColumn("median_price", series_median)
        .select(*SERIES_KEYS, "price", "median_price", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    flagged = prices.join(
        materialize_as_parquet(outlier_prices), [*SERIES_KEYS, "price"]
    )
    return flagged.select(
        "id", *SERIES_KEYS, "scraped_at", "price", "median_price", "reason"
    )
