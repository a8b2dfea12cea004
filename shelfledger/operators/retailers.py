"""Compare retailers on the products they share, using daily closing prices.

Retailers are only paired within a product, so group size is bounded by the number of retailers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    inline,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from shelfledger.functions.money import price_ratio
from shelfledger.operators.closes import with_previous_close
from shelfledger.schemas import SERIES_KEYS
from shelfledger.sources.scratch import materialize

_PRODUCT_DAY_KEYS = ["product_id", "currency", "day"]


def retailer_price_spread(closes: DataFrame) -> DataFrame:
    """Return the price range and cheapest retailer per product and day, excluding out-of-stock listings."""
    return (
        closes.filter(~col("in_stock").eqNullSafe(False))
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            count("*").alias("n_retailers"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            (F.max("price") - F.min("price")).alias("spread"),
            F.min(struct("price", "retailer"))["retailer"].alias("cheapest_retailer"),
        )
        .filter(col("n_retailers") > 1)
    )


def retailer_basket_index(closes: DataFrame) -> DataFrame:
    """Compare prices per retailer pair and month, using products that both priced on the same day."""
    offers = sort_array(collect_list(struct("retailer", "price")))
    remaining_offers = F.slice("offers", col("place") + 2, size("offers"))
    price_a = col("a.price")
    price_b = col("b.price")
    return (
        closes.groupBy(*_PRODUCT_DAY_KEYS)
        .agg(offers.alias("offers"))
        .select("*", posexplode("offers").alias("place", "a"))
        .withColumn("b", explode(remaining_offers))
        .withColumns({"retailer_a": col("a.retailer"), "retailer_b": col("b.retailer")})
        .groupBy(
            "retailer_a", "retailer_b", "currency", trunc("day", "month").alias("month")
        )
        .agg(
            count("*").alias("n_matches"),
            count_distinct("product_id").alias("n_products"),
            count_if(price_a < price_b).alias("n_a_cheaper"),
            count_if(price_b < price_a).alias("n_b_cheaper"),
            exp(avg(log(price_ratio(price_a, price_b)))).alias("price_ratio"),
        )
    )


def price_follow_lags(closes: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Measure how often and how quickly each retailer follows another's price changes in the same direction."""
    price = col("price")
    old_price = col("old_price")
    direction = when(price < old_price, "cut").otherwise("rise")
    change = when(price != old_price, struct("day", direction.alias("direction")))
    series = materialize(
        with_previous_close(closes)
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(change).alias("moves"))
    )

    leaders = series.withColumnRenamed("retailer", "leader")
    followers = series.withColumnsRenamed({"retailer": "follower", "moves": "answers"})
    matching_changes = F.filter(
        "answers",
        lambda follower_change: datediff(follower_change["day"], "day").between(
            1, max_lag_days
        )
        & (follower_change["direction"] == col("direction")),
    )
    return (
        leaders.join(followers, ["product_id", "currency"])
        .filter(col("leader") != col("follower"))
        .select("leader", "follower", "answers", inline("moves"))
        .withColumn("lag_days", datediff(array_min(matching_changes["day"]), "day"))
        .groupBy("leader", "follower", "direction")
        .agg(
            count("*").alias("n_moves"),
            count("lag_days").alias("n_followed"),
            avg("lag_days").alias("mean_lag_days"),
        )
    )
