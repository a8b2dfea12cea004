"""Price comparisons between own and competitor products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    last,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfledger.functions.money import price_ratio
from shelfledger.functions.text import pack_quantity, pack_unit
from shelfledger.operators.closes import with_median_close
from shelfledger.operators.grouping import median_from_counts, cumulative_price_counts
from shelfledger.operators.skew import salted_join
from shelfledger.settings import COMPETITOR, OWN
from shelfledger.sources.scratch import materialize

_PEER_KEYS = ["category", "currency"]


def unit_prices(latest_prices: DataFrame) -> DataFrame:
    """Compute the latest price per 100 ml or 100 g for products whose name includes a pack size."""
    name = col("product")
    with_pack_size = latest_prices.select(
        "product_id",
        "price",
        "currency",
        pack_quantity(name).alias("quantity"),
        pack_unit(name).alias("unit"),
    )
    return with_pack_size.withColumn(
        "unit_price", price_ratio(col("price") * 100, col("quantity"))
    )


def category_price_rank(latest_prices: DataFrame) -> DataFrame:
    """Rank each product by latest price within its category and count cheaper available competitors.

    Ranks are computed per distinct price and joined back, so no task sorts a whole category.
    """
    positive_prices = _materialize_positive_prices(latest_prices)
    is_available_competitor = (col("type") == COMPETITOR) & ~col("in_stock").eqNullSafe(
        False
    )
    counts = positive_prices.groupBy(*_PEER_KEYS, "price").agg(
        count("*").alias("n_rows"), count_if(is_available_competitor).alias("n_rivals")
    )
    cumulative_competitors = F.sum("n_rivals").over(
        Window.partitionBy(*_PEER_KEYS).orderBy("price")
    )
    price_points = cumulative_price_counts(counts, _PEER_KEYS).withColumn(
        "n_cheaper_rivals", cumulative_competitors - col("n_rivals")
    )
    return positive_prices.join(price_points, [*_PEER_KEYS, "price"]).select(
        "product_id",
        *_PEER_KEYS,
        "type",
        "price",
        col("n_total").alias("n_peers"),
        (col("n_below") + 1).alias("price_rank"),
        ((col("n_below") + col("n_rows")) / col("n_total")).alias("share_at_or_below"),
        "n_cheaper_rivals",
    )


def nearest_priced_competitors(latest_prices: DataFrame) -> DataFrame:
    """Find each own product's nearest competitors in its category: one at or below its price, and one above."""
    positive_prices = _materialize_positive_prices(latest_prices)
    competitor = F.min(when(col("type") == COMPETITOR, struct("product_id", "price")))
    price_window = Window.partitionBy(*_PEER_KEYS).orderBy("price")
    price_points = (
        positive_prices.groupBy(*_PEER_KEYS, "price")
        .agg(competitor.alias("rival"))
        .withColumns(
            {
                "below": last("rival", ignorenulls=True).over(price_window),
                "above": expr("lead(rival) IGNORE NULLS").over(price_window),
            }
        )
    )
    return (
        positive_prices.filter(col("type") == OWN)
        .join(price_points, [*_PEER_KEYS, "price"])
        .select(
            "product_id",
            *_PEER_KEYS,
            "price",
            col("below.product_id").alias("below_id"),
            col("below.price").alias("below_price"),
            col("above.product_id").alias("above_id"),
            col("above.price").alias("above_price"),
        )
    )


def own_vs_competitor(products: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute median own and competitor closes per retailer, category and day, and their ratio as a price index."""
    keys = ["retailer", "currency", "category", "day"]
    counts = (
        closes.join(_own_and_competitor_products(products), "product_id")
        .groupBy(*keys, "type", "price")
        .agg(count("*").alias("n_rows"))
    )
    stats_by_type = (
        cumulative_price_counts(counts, [*keys, "type"])
        .groupBy(*keys, "type")
        .agg(F.sum("n_rows").alias("n"), median_from_counts().alias("median"))
    )

    def value_for_type(product_type: str, column: str) -> Column:
        return F.max(when(col("type") == product_type, col(column)))

    pivoted = stats_by_type.groupBy(*keys).agg(
        zeroifnull(value_for_type(OWN, "n")).alias("n_own"),
        zeroifnull(value_for_type(COMPETITOR, "n")).alias("n_competitor"),
        value_for_type(OWN, "median").alias("own_median"),
        value_for_type(COMPETITOR, "median").alias("competitor_median"),
    )
    return pivoted.withColumn(
        "price_index", price_ratio(col("own_median") * 100, col("competitor_median"))
    )


def brand_price_correlation(
    products: DataFrame, closes: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate the daily price levels of each pair of own and competitor brands in a category.

    A price level is the mean ratio of closes to their series' median, excluding outliers beyond a factor of
    five. Pairs with a near-constant level are excluded. Brands are joined once, after aggregating each to a
    single row and filtering out those with too few days or no variation.
    """
    close = col("pence")
    median = col("median_pence")
    levels = (
        with_median_close(closes)
        .filter((close * 5 >= median) & (close <= median * 5))
        .join(_own_and_competitor_products(products), "product_id")
        .groupBy("category", "type", "brand", "day")
        .agg(avg(close / median).alias("level"))
    )
    brand_series = materialize(
        levels.groupBy("category", "type", "brand")
        .agg(sort_array(collect_list(struct("day", "level"))).alias("points"))
        .filter((size("points") >= min_days) & _has_variation(col("points.level")))
    )

    def select_brands(product_type: str, name: str) -> DataFrame:
        df = brand_series.filter(col("type") == product_type).drop("type")
        return df.withColumnsRenamed({"brand": f"{name}_brand", "points": name})

    def pair_levels(_day: Column, own: Column, competitor: Column) -> Column:
        return when(
            own.isNotNull() & competitor.isNotNull(),
            struct(own.alias("own"), competitor.alias("rival")),
        )

    pairs_by_day = map_zip_with(
        map_from_entries("own"), map_from_entries("rival"), pair_levels
    )
    return (
        salted_join(
            select_brands(COMPETITOR, "rival"),
            select_brands(OWN, "own"),
            ["category"],
            salt_by="rival_brand",
        )
        # The explode blocks predicate pushdown, so the overlapping days are computed only once.
        .withColumn("common", explode(array(array_compact(map_values(pairs_by_day)))))
        .filter(
            (size("common") >= min_days)
            & _has_variation(col("common.own"))
            & _has_variation(col("common.rival"))
        )
        .select(
            "category",
            "own_brand",
            "rival_brand",
            size("common").cast("bigint").alias("n_days"),
            _correlation(col("common")).alias("correlation"),
        )
    )


def _has_variation(levels: Column) -> Column:
    return array_max(levels) - array_min(levels) > 0.001


def _correlation(pairs: Column) -> Column:
    """Compute the Pearson correlation of an array of (``own``, ``rival``) structs.

    Values are shifted by the first pair before summing, for numerical stability.
    """

    def accumulate(acc: Column, pair: Column) -> Column:
        x, y = (pair[name] - pairs[0][name] for name in ("own", "rival"))
        return array(
            *[acc[i] + term for i, term in enumerate([x, y, x * x, y * y, x * y])]
        )

    def finish(acc: Column) -> Column:
        (x, y, xx, yy, xy), n = (acc[i] for i in range(5)), size(pairs)
        coefficient = try_divide(
            xy - x * y / n, sqrt((xx - x * x / n) * (yy - y * y / n))
        )
        return when(F.abs(coefficient) < 1e-9, 0.0).otherwise(coefficient)

    return aggregate(
        pairs, array_repeat(lit(0.0), 5).cast("array<double>"), accumulate, finish
    )


def _materialize_positive_prices(latest_prices: DataFrame) -> DataFrame:
    """Filter to positive prices and materialize the result so that reusing it does not rescan the log."""
    return materialize(
        latest_prices.filter(col("price") > 0).select(
            "product_id", *_PEER_KEYS, "type", "price", "in_stock"
        )
    )


def _own_and_competitor_products(products: DataFrame) -> DataFrame:
    return products.filter(col("type").isin(OWN, COMPETITOR)).select(
        "product_id", "category", "type", "brand"
    )
