"""Stockout, availability and assortment metrics by retailer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    isnull,
    lag,
    lead,
    product,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from shelfledger.functions.dates import utc_day, utc_week
from shelfledger.operators.closes import valid_stock_rows
from shelfledger.operators.sequences import collapse_state_intervals
from shelfledger.schemas import LISTING_KEYS

# Theta sketches with 2^14 entries are exact up to that many products, and accurate to about 0.8% above it.
_SKETCH_BITS = 14


def stockout_spells(prices: DataFrame) -> DataFrame:
    """Return each listing's contiguous out-of-stock intervals, with the restock time if there is one."""
    return (
        collapse_state_intervals(valid_stock_rows(prices), LISTING_KEYS, ["in_stock"])
        .filter(~col("in_stock"))
        .select(
            "first_id",
            *LISTING_KEYS,
            col("first_at").alias("started_at"),
            col("last_at").alias("last_out_at"),
            col("next_at").alias("restocked_at"),
            "n_rows",
            (~col("is_first")).alias("seen_start"),
        )
    )


def restock_survival(spells: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of stockout duration in days for each retailer.

    Open spells are right-censored at their last observation. Spells with an unobserved start are excluded.
    """
    duration = datediff(
        utc_day(coalesce("restocked_at", "last_out_at")), utc_day("started_at")
    )
    counts = (
        spells.filter("seen_start")
        .groupBy("retailer", duration.alias("duration_days"))
        .agg(
            count("restocked_at").alias("n_restocked"),
            count_if(isnull("restocked_at")).alias("n_open"),
        )
    )
    retailer_window = Window.partitionBy("retailer")
    n_at_risk = F.sum(col("n_restocked") + col("n_open")).over(
        retailer_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("n_restocked") / col("n_at_risk")).over(
        retailer_window.orderBy("duration_days")
    )
    return counts.withColumn("n_at_risk", n_at_risk).select(
        "retailer",
        "duration_days",
        "n_at_risk",
        "n_restocked",
        "n_open",
        survival.alias("still_out"),
    )


def weekly_availability(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute each brand's share of in-stock product days per retailer and week from daily stock states."""
    listing_counts = stock.groupBy(
        *LISTING_KEYS, trunc("day", "week").alias("week")
    ).agg(count("*").alias("n_days"), count_if("in_stock").alias("n_days_in"))
    return (
        listing_counts.join(products, "product_id")
        .groupBy("retailer", "brand", "type", "week")
        .agg(
            F.sum("n_days").alias("n_product_days"),
            (F.sum("n_days_in") / F.sum("n_days")).alias("availability"),
            count("*").alias("n_products"),
            count_if(col("n_days_in") < col("n_days")).alias("n_products_out"),
        )
    )


def assortment_changes(
    products: DataFrame, prices: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Count listed, new, relisted and delisted products per retailer, product type and week."""
    timestamped = prices.filter(col("scraped_at").isNotNull())
    weekly_listings = timestamped.select(
        *LISTING_KEYS, utc_week("scraped_at").alias("week")
    ).distinct()
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("week")
    gap_days = datediff("week", lag("week").over(listing_window))
    listing_status = (
        when(gap_days.isNull(), "new")
        .when(gap_days > 7, "returned")
        .otherwise("stayed")
    )
    next_week = date_add("week", 7)
    delisted_week = when(
        ~next_week.eqNullSafe(lead("week").over(listing_window)), next_week
    )
    event = col("event")
    return (
        weekly_listings.join(products.select("product_id", "type"), "product_id")
        .withColumns({"arrival": listing_status, "dropped_in": delisted_week})
        .selectExpr(
            "retailer",
            "type",
            "stack(2, week, arrival, dropped_in, 'dropped') AS (week, event)",
        )
        .filter(col("week").between(first_week, last_week))
        .groupBy("retailer", "type", "week")
        .agg(
            count_if(event != "dropped").alias("n_listed"),
            count_if(event == "new").alias("n_new"),
            count_if(event == "returned").alias("n_returned"),
            count_if(event == "dropped").alias("n_dropped"),
        )
    )


def approx_tracked_products(prices: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct priced and out-of-stock products per retailer and day over a trailing window of ``days``.

    A single scan of the log builds a fixed-size sketch per retailer and day; only the sketches are shuffled.
    """
    product_hash = xxhash64("product_id")
    daily_sketches = (
        prices.filter(col("scraped_at").isNotNull())
        .groupBy("retailer", utc_day("scraped_at").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(product_hash, _SKETCH_BITS).alias("priced"),
            theta_sketch_agg(when(~col("in_stock"), product_hash), _SKETCH_BITS).alias(
                "out"
            ),
        )
    )
    trailing_window = (
        Window.partitionBy("retailer")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "retailer",
        "day",
        F.sum("n_rows").over(trailing_window).alias("n_rows"),
        theta_sketch_estimate(
            theta_union_agg("priced", _SKETCH_BITS).over(trailing_window)
        ).alias("approx_products"),
        theta_sketch_estimate(
            theta_union_agg("out", _SKETCH_BITS).over(trailing_window)
        ).alias("approx_products_out"),
    )
