"""Category- and retailer-level price aggregates: indices, rollups and distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import utc_month
from shelfledger.functions.money import price_ratio
from shelfledger.operators.closes import usable_prices, with_previous_week_close
from shelfledger.operators.grouping import (
    median_from_counts,
    percentile_from_counts,
    cumulative_price_counts,
    top_n_per_group,
)
from shelfledger.schemas import SERIES_KEYS

ROLLUP_LEVELS = {
    "brand": ["category", "type", "brand"],
    "category_type": ["category", "type"],
    "category": ["category"],
    "type": ["type"],
    "total": [],
}


def top_price_movers(
    products: DataFrame, weekly_closes: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` largest relative price cuts and rises of active products per week and category."""
    new_price = col("price")
    old_price = col("old_price")
    changes = (
        with_previous_week_close(weekly_closes)
        .filter(new_price != old_price)
        .join(products.filter("active").select("product_id", "category"), "product_id")
        .withColumn("direction", when(new_price < old_price, "cut").otherwise("rise"))
    )
    # Distinct ratios of stored prices can differ by just over 1e-16, which this decimal resolves but a double cannot.
    exact_ratio = new_price.cast("decimal(26,20)") / old_price
    sort_key = when(new_price < old_price, exact_ratio).otherwise(-exact_ratio)
    keys = ["week", "category", "direction"]
    return top_n_per_group(changes, keys, [sort_key, *SERIES_KEYS], n).select(
        *keys,
        "position",
        *SERIES_KEYS,
        old_price,
        new_price.alias("new_price"),
        price_ratio(new_price, old_price).alias("ratio"),
    )


def category_price_index(
    products: DataFrame, weekly_closes: DataFrame, max_factor: int = 5
) -> DataFrame:
    """Compute a weekly chained index per category from the geometric mean change of series priced in both weeks.

    Changes by a factor greater than ``max_factor`` are treated as collection errors and excluded.
    """
    new_price = col("price")
    old_price = col("old_price")
    is_matched = (new_price <= old_price * max_factor) & (
        old_price <= new_price * max_factor
    )
    log_change = when(is_matched, log(price_ratio(new_price, old_price)))
    weekly_links = (
        with_previous_week_close(weekly_closes)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "currency", "week")
        .agg(
            count(log_change).alias("n_matched"),
            zeroifnull(avg(log_change)).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("category", "currency").orderBy("week")
    )
    return weekly_links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(log_index)}
    ).drop("log_link")


def price_rollup(products: DataFrame, recent_prices: DataFrame) -> DataFrame:
    """Compute counts and statistics of positive prices per currency at each of the ``ROLLUP_LEVELS``.

    The log is pre-aggregated to each product's distinct prices. Flagging one row per product and currency
    lets every level count its products with a sum instead of a distinct count.
    """
    is_lowest = (
        row_number().over(Window.partitionBy("product_id", "currency").orderBy("price"))
        == 1
    )
    product_price_counts = (
        recent_prices.filter(col("price") > 0)
        .groupBy("product_id", "currency", "price")
        .agg(count("*").alias("n_rows"))
        .join(products, "product_id")
        .withColumn("is_lowest", is_lowest)
    )
    dimensions = ROLLUP_LEVELS["brand"]
    levels = [
        struct(
            lit(level).alias("level"),
            *[when(lit(c in group_cols), col(c)).alias(c) for c in dimensions],
        )
        for level, group_cols in ROLLUP_LEVELS.items()
    ]
    keys = ["currency", "level", *dimensions]
    counts = (
        product_price_counts.select(
            "currency", "price", "n_rows", "is_lowest", inline(array(*levels))
        )
        .groupBy(*keys, "price")
        .agg(F.sum("n_rows").alias("n_rows"), count_if("is_lowest").alias("n_products"))
    )
    return (
        cumulative_price_counts(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_products").alias("n_products"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            price_ratio(F.sum(col("price") * col("n_rows")), F.sum("n_rows")).alias(
                "mean_price"
            ),
            median_from_counts().alias("median_price"),
        )
    )


def price_quantiles(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the 10th, 50th, 90th and 99th price percentiles per category, currency and month.

    Pre-aggregating by price before the join reduces the data more than a quantile sketch after the join
    would, and gives exact results.
    """
    keys = ["category", "currency", "month"]
    counts = (
        usable_prices(prices)
        .groupBy(
            "product_id", "currency", utc_month("scraped_at").alias("month"), "price"
        )
        .count()
        .join(products, "product_id")
        .groupBy(*keys, "price")
        .agg(F.sum("count").alias("n_rows"))
    )
    percentiles = [
        percentile_from_counts(percent).alias(f"p{percent}")
        for percent in (10, 50, 90, 99)
    ]
    return (
        cumulative_price_counts(counts, keys)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), *percentiles)
    )


def frequent_price_points(prices: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the prices that make up at least ``min_percent`` of a retailer's rows in a currency.

    Shelf prices have low cardinality, so map-side aggregation of exact counts is as effective as a sketch.
    """
    counts = prices.groupBy("retailer", "currency", "price").agg(
        count("*").alias("approx_rows")
    )
    n_total = F.sum("approx_rows").over(Window.partitionBy("retailer", "currency"))
    return counts.withColumn("n_total", n_total).filter(
        col("approx_rows") * 100 >= col("n_total") * min_percent
    )
