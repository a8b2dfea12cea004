"""Estimate how competitors' regular prices respond to an own brand's price changes.

Own and competitor prices also move together after a category cost shock. A local projection (Jordà, 2005) of
competitors' later price changes on the brand's change separates the two effects, using one of two designs:

- ``retailers``: cost shocks affect all retailers at once, so retailers are compared within a category and week.
  This measures whether competitors later moved more at the retailers where the brand moved more.
- ``timing``: a brand that reprices uniformly, or sells at one retailer, is compared across weeks. The mean change
  of the category's other brands, in that week and earlier ones, is a proxy for costs. The brand's own lagged
  changes are also controlled for, since competitors may still be responding to them. This design overstates
  the response of competitors that pass costs through much later than the brand does.

Spark aggregates the log to one row per brand, market, retailer and week, and each brand's small regressions run
in a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    log,
    try_divide,
    unix_date,
    when,
)

from shelfledger.models.regular_prices import weekly_regular_prices
from shelfledger.models.shipping import register_pickle_by_value
from shelfledger.schemas import SERIES_KEYS
from shelfledger.settings import COMPETITOR, OWN
from shelfledger.sources.scratch import materialize

register_pickle_by_value(__name__)

# Use the retailers design when more than this share of the variance in a brand's price changes is between retailers.
MIN_RETAILER_SHARE = 0.25

_MARKET_KEYS = ["category", "currency"]
_RETAILER_MARKET_KEYS = [*_MARKET_KEYS, "retailer"]
_LAGS = range(-4, 0)
_VARIANCE_EPSILON = 1e-12
_RESULT_SCHEMA = (
    "own_brand string, weeks_after int, response double, std_error double, placebo double, design string, "
    "n_category_weeks long, naive_response double"
)


def estimate_competitor_reactions(
    products: DataFrame, closes: DataFrame, max_weeks: int = 4
) -> DataFrame:
    """Estimate the cumulative share of a price change that competitors match, per own brand and ``weeks_after``.

    A ``response`` of 0.5 means that after the brand rose by 10%, competitors rose by 5%. It is null only if the
    brand never moved independently of its category, and its ``std_error`` is clustered by week. ``placebo`` is the
    same estimate for as many weeks before the change, and should be near 0. ``naive_response`` ignores cost shocks.
    """
    changes = _weekly_log_changes(closes).join(
        products.select("product_id", "category", "type", "brand"), "product_id"
    )
    own_brand = when(col("type") == OWN, col("brand")).alias("own_brand")
    panel = materialize(
        changes.where(col("type").isin(OWN, COMPETITOR))
        .groupBy(*_RETAILER_MARKET_KEYS, "week", own_brand)
        .agg(avg("move").alias("move"), count("*").alias("n_series"))
    )
    own_brands = panel.drop("n_series").join(
        _build_controls(panel), ["own_brand", *_MARKET_KEYS, "week"]
    )
    lags_and_leads = _value_at_week_offsets(
        col("move"), _RETAILER_MARKET_KEYS, range(-max_weeks, max_weeks + 1)
    ).alias("rival_moves")
    competitors = panel.where(col("own_brand").isNull()).select(
        *_RETAILER_MARKET_KEYS, "week", "n_series", lags_and_leads
    )
    return (
        own_brands.join(competitors, [*_RETAILER_MARKET_KEYS, "week"])
        .groupBy("own_brand")
        .applyInPandas(_estimate_brand, _RESULT_SCHEMA)
    )


def _weekly_log_changes(closes: DataFrame) -> DataFrame:
    """Return the log change in each series' median regular price since the previous week that has one."""
    weekly_prices = weekly_regular_prices(closes).where(col("old_pence").isNotNull())
    return weekly_prices.select(
        *SERIES_KEYS, "week", (log("pence") - log("old_pence")).alias("move")
    )


def _value_at_week_offsets(value: Column, keys: list[str], offsets: range) -> Column:
    """Return an array of ``value`` at each calendar-week offset from the current row, with null for missing weeks."""
    week_window = Window.partitionBy(*keys).orderBy(unix_date("week"))
    return array(
        *[
            F.max(value).over(week_window.rangeBetween(7 * offset, 7 * offset))
            for offset in offsets
        ]
    )


def _build_controls(panel: DataFrame) -> DataFrame:
    """Build controls per own brand, market and week: other brands' mean change, its lags, then the brand's own lags."""
    keys = [*_MARKET_KEYS, "week"]
    aggregates = [F.sum(col("move") * col("n_series")), F.sum("n_series")]
    market_totals = (
        panel.groupBy(keys).agg(*aggregates).toDF(*keys, "all_moves", "n_all")
    )
    brand_totals = (
        panel.where(col("own_brand").isNotNull())
        .groupBy("own_brand", *keys)
        .agg(*aggregates)
    )
    common_change = try_divide(
        col("all_moves") - col("own_moves"), col("n_all") - col("n_own")
    )
    lags = [
        _value_at_week_offsets(change, ["own_brand", *_MARKET_KEYS], _LAGS)
        for change in (common_change, col("own_moves") / col("n_own"))
    ]
    controls = concat(array(common_change), *lags).alias("controls")
    return (
        brand_totals.toDF("own_brand", *keys, "own_moves", "n_own")
        .join(market_totals, keys)
        .select("own_brand", *keys, controls)
    )


def _estimate_brand(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values([*_RETAILER_MARKET_KEYS, "week"], ignore_index=True)
    competitor_changes, controls = (
        np.stack(rows[name]).astype(float) for name in ("rival_moves", "controls")
    )
    controls = np.nan_to_num(controls)
    t0 = competitor_changes.shape[1] // 2
    results = []
    category_weeks = rows.groupby([*_MARKET_KEYS, "week"]).ngroup().to_numpy()
    pooled = np.zeros(len(rows), int)
    own_change = rows["move"].to_numpy()[:, None]
    weights = rows["n_series"].to_numpy()
    retailer_sum_sq, total_sum_sq = (
        (_weighted_demean(own_change, weights, group_ids) ** 2).sum()
        for group_ids in (category_weeks, pooled)
    )
    design = (
        "retailers"
        if retailer_sum_sq > MIN_RETAILER_SHARE * total_sum_sq + _VARIANCE_EPSILON
        else "timing"
    )
    group_ids = category_weeks if design == "retailers" else pooled

    for horizon in range(1, t0 + 1):
        change_after = competitor_changes[:, t0 + 1 : t0 + 1 + horizon].sum(axis=1)
        change_before = competitor_changes[:, t0 - horizon : t0].sum(axis=1)
        if np.isnan(change_after).all():
            break
        response, std_error = _regress(rows, change_after, controls, group_ids)
        # Lagged common changes contain the placebo outcome, so control only for the current week's.
        placebo, _ = _regress(rows, change_before, controls[:, :1], group_ids)
        naive_response, _ = _regress(rows, change_after, controls[:, :0], pooled)
        n_category_weeks = len(
            np.unique(category_weeks[(own_change[:, 0] != 0) & ~np.isnan(change_after)])
        )
        results.append(
            (
                rows["own_brand"][0],
                horizon,
                response,
                std_error,
                placebo,
                design,
                n_category_weeks,
                naive_response,
            )
        )
    return pd.DataFrame(results, columns=range(8))


def _weighted_demean(
    columns: np.ndarray, weights: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Subtract weighted group means and scale by ``sqrt(weights)``, so OLS on the result is weighted least squares."""
    group_ids = np.unique(group_ids, return_inverse=True)[1]
    sums = np.column_stack(
        [np.bincount(group_ids, weights * column) for column in columns.T]
    )
    means = sums / np.bincount(group_ids, weights)[:, None]
    return (columns - means[group_ids]) * np.sqrt(weights)[:, None]


def _regress(
    rows: pd.DataFrame, outcome: np.ndarray, controls: np.ndarray, group_ids: np.ndarray
) -> tuple[float | None, float | None]:
    """Return the effect of the brand's price change, net of group fixed effects and controls, and its standard error."""
    has_outcome = ~np.isnan(outcome)
    columns = np.column_stack([outcome, rows["move"], controls])[has_outcome]
    demeaned_yx, covariates = np.split(
        _weighted_demean(
            columns, rows["n_series"].to_numpy()[has_outcome], group_ids[has_outcome]
        ),
        [2],
        axis=1,
    )
    coefficients = np.linalg.solve(
        covariates.T @ covariates + _VARIANCE_EPSILON * np.eye(covariates.shape[1]),
        covariates.T @ demeaned_yx,
    )
    y, x = (demeaned_yx - covariates @ coefficients).T
    if x @ x <= _VARIANCE_EPSILON + 1e-6 * (demeaned_yx[:, 1] ** 2).sum():
        return None, None
    effect = x @ y / (x @ x)
    cluster_scores = np.bincount(
        pd.factorize(rows["week"][has_outcome])[0], x * (y - effect * x)
    )
    n_weeks = len(cluster_scores)
    return effect, (
        np.sqrt(cluster_scores @ cluster_scores * n_weeks / (n_weeks - 1)) / (x @ x)
        if n_weeks > 1
        else None
    )
