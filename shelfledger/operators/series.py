"""Time series operations on listing prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import utc_midnight, utc_week
from shelfledger.functions.money import from_pence, is_marked_down, pence, price_ratio
from shelfledger.operators.closes import daily_observations, usable_prices
from shelfledger.operators.grouping import latest_log_rows
from shelfledger.operators.sequences import (
    with_sequence_columns,
    collapse_state_intervals,
)
from shelfledger.schemas import LISTING_KEYS, LOG_ORDER, SERIES_KEYS


def price_changes(prices: DataFrame) -> DataFrame:
    """Return the log rows whose price differs from the previous row in their series."""
    sequenced = with_sequence_columns(
        usable_prices(prices).drop("in_stock"),
        SERIES_KEYS,
        LOG_ORDER,
        struct("scraped_at", "price"),
    )
    return sequenced.filter(col("price") != col("previous.price")).select(
        "id",
        *SERIES_KEYS,
        "scraped_at",
        col("previous.scraped_at").alias("previous_at"),
        col("previous.price").alias("old_price"),
        col("price").alias("new_price"),
        price_ratio(col("price"), col("previous.price")).alias("ratio"),
    )


def price_intervals(prices: DataFrame) -> DataFrame:
    """Collapse each series' timestamped log rows into validity intervals of constant price and stock status."""
    return collapse_state_intervals(
        prices.filter(col("scraped_at").isNotNull()), SERIES_KEYS, ["price", "in_stock"]
    ).select(
        "first_id",
        *SERIES_KEYS,
        "price",
        "in_stock",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("last_at").alias("last_seen_at"),
        "n_rows",
    )


def weekly_price_bars(prices: DataFrame) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and time-weighted average price per series and week.

    Each price is weighted by the time until the next row, or until the end of the week.
    """
    keys = [*SERIES_KEYS, "week"]
    observations = (
        usable_prices(prices)
        .drop("in_stock")
        .withColumn("week", utc_week("scraped_at"))
    )
    valid_to = coalesce("following", utc_midnight(date_add("week", 7)))
    weight = (unix_micros(valid_to) - unix_micros("scraped_at")).cast("double")
    price = col("price")
    return (
        with_sequence_columns(observations, keys, LOG_ORDER, col("scraped_at"))
        .groupBy(*keys)
        .agg(
            min_by(price, "position").alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, "position").alias("close_price"),
            (F.sum(pence(price) * weight) / (F.sum(weight) * 100)).alias(
                "weighted_price"
            ),
            count("*").alias("n_rows"),
        )
    )


def prices_as_of(
    products: DataFrame, prices: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return point-in-time price snapshots: each listing's latest row strictly before each cutoff.

    The log is reduced once, to the latest row between consecutive cutoffs. That row is then
    forward-filled to every cutoff up to the listing's next row.
    """
    cutoff_array = lit(sorted(set(cutoffs)))
    period = coalesce(
        *[when(col("scraped_at") < cutoff, lit(cutoff)) for cutoff in sorted(cutoffs)]
    )
    bucketed_prices = prices.filter(col("scraped_at") < max(cutoffs)).withColumn(
        "period", period
    )
    next_period = lead("period").over(
        Window.partitionBy(*LISTING_KEYS).orderBy("period")
    )

    def is_valid_at(cutoff: Column) -> Column:
        return (cutoff >= col("period")) & ~(cutoff >= col("next_period")).eqNullSafe(
            True
        )

    return (
        latest_log_rows(bucketed_prices, [*LISTING_KEYS, "period"])
        .join(products.select("product_id", "brand", "type"), "product_id")
        .withColumn("next_period", next_period)
        .withColumn("as_of", explode(F.filter(cutoff_array, is_valid_at)))
        .select(
            "as_of",
            *LISTING_KEYS,
            "brand",
            "type",
            "price",
            "currency",
            "in_stock",
            "scraped_at",
        )
    )


def daily_price_grid(closes: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return one price per series and day, forward-filling gaps between closes for at most ``max_age_days``."""
    next_day = lead("day").over(Window.partitionBy(*SERIES_KEYS).orderBy("day"))
    gap_days = zeroifnull(datediff(next_day, "day") - 1)
    return (
        closes.withColumn("reach", least(gap_days, lit(max_age_days)))
        .withColumn("age_days", explode(sequence(lit(0), "reach")))
        .select(
            *SERIES_KEYS, date_add("day", "age_days").alias("day"), "price", "age_days"
        )
    )


def rolling_price_stats(closes: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling statistics over a window of ``days`` ending on each close, and flag new lows."""
    trailing_window = _trailing_days_window(days - 1)
    with_stats = closes.withColumn("pence", pence(col("price"))).withColumns(
        {
            "n_days": count("*").over(trailing_window) + 1,
            "earlier_low": F.min("pence").over(trailing_window),
            "earlier_high": F.max("pence").over(trailing_window),
            "earlier_sum": F.sum("pence").over(trailing_window),
        }
    )
    return with_stats.select(
        *SERIES_KEYS,
        "day",
        "price",
        "n_days",
        from_pence(least("pence", "earlier_low")).alias("low_price"),
        from_pence(greatest("pence", "earlier_high")).alias("high_price"),
        ((col("pence") + zeroifnull("earlier_sum")) / (col("n_days") * 100)).alias(
            "mean_price"
        ),
        (col("pence") < col("earlier_low")).eqNullSafe(True).alias("is_new_low"),
    )


def inferred_markdowns(
    closes: DataFrame, days: int = 28, min_closes: int = 7
) -> DataFrame:
    """Return closes at least 10% below the regular price, defined as the modal close of the preceding ``days``."""
    prior_closes = col("earlier")

    def frequency_sort_key(value: Column) -> Column:
        return struct(-size(array_remove(prior_closes, value)), value.alias("value"))

    mode_pence = array_max(transform(array_distinct(prior_closes), frequency_sort_key))[
        "value"
    ]
    # Few closes are at least 10% below the trailing maximum, so compute the mode only for those.
    is_candidate = (size(prior_closes) >= min_closes) & is_marked_down(
        col("pence"), array_max(prior_closes)
    )
    discount_depth = 1 - price_ratio(col("price"), col("regular_price"))
    return (
        closes.withColumn("pence", pence(col("price")))
        .withColumn("earlier", collect_list("pence").over(_trailing_days_window(days)))
        .withColumn("regular_price", when(is_candidate, from_pence(mode_pence)))
        .filter(is_marked_down(col("price"), col("regular_price")))
        .select(
            *SERIES_KEYS, "day", "price", "regular_price", discount_depth.alias("depth")
        )
    )


def price_trends(closes: DataFrame, min_closes: int = 14) -> DataFrame:
    """Fit a log-linear least-squares trend per series and return its 30-day growth factor and latest fitted price."""
    x = unix_date("day").cast("double")
    y = log(col("price").cast("double"))
    slope = try_divide(covar_pop(x, y), var_pop(x))
    return (
        closes.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            exp(slope * 30).alias("monthly_factor"),
            exp(avg(y) + slope * (F.max(x) - avg(x))).alias("trend_price"),
        )
        .filter(col("n_days") >= min_closes)
    )


def history_documents(products: DataFrame, recent_prices: DataFrame) -> DataFrame:
    """Build one nested row per listing, with each day's last observation in the ``points`` array."""
    points = sort_array(collect_list(struct("day", "price", "currency", "in_stock")))
    documents = (
        daily_observations(recent_prices)
        .groupBy(*LISTING_KEYS)
        .agg(points.alias("points"))
    )
    return documents.join(products, "product_id").select(
        *LISTING_KEYS, "product", "category", "points"
    )


def history_points(documents: DataFrame) -> DataFrame:
    """Flatten history documents to one row per point, with a 1-based ``position``."""
    listing_cols = [*LISTING_KEYS, "product", "category"]
    points = documents.select(
        *listing_cols, posexplode("points").alias("index", "point")
    )
    return points.select(*listing_cols, (col("index") + 1).alias("position"), "point.*")


def _trailing_days_window(days: int) -> WindowSpec:
    return (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(-days, -1)
    )
