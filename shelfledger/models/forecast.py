"""Forecast each series' price for the next two weeks.

The last price is a good baseline, except that it may be a collection error, promotions end, many recur on
a fixed cycle, and daily repricing adds noise around a level. Features for these effects are derived from
each series' full history. A ridge regression learns their weights from every earlier two-week window of
every series; tasks accumulate its normal equations, so the training examples are never materialized.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode_outer,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfledger.functions.dates import utc_midnight
from shelfledger.functions.money import stored_price
from shelfledger.models import ragged
from shelfledger.models.scored import Scored
from shelfledger.models.shipping import register_pickle_by_value
from shelfledger.operators.closes import daily_closes
from shelfledger.schemas import SERIES_KEYS
from shelfledger.sources.scratch import materialize

register_pickle_by_value(__name__)

HORIZON_DAYS = 14
PROMOTION_CYCLES = np.array([14, 21, 28, 35, 42])
# Thresholds in log units: the distance from the rolling median that marks a close as an error, and the drop
# below the recent high that marks it as a promotion.
ERROR_DISTANCE = float(np.log(4))
PROMOTION_DEPTH = 0.09

_N_NEIGHBOURS = 15
_N_SIGNALS = 6
_RIDGE_PENALTY = 1e-6
_CELLS_PER_BATCH = 1 << 18


def forecast_prices(prices: DataFrame, start: date) -> Scored:
    """Return a daily ``forecast`` and ``actual`` close from ``start`` for each series observed in the prior week.

    The model trains on all earlier rows, regardless of age. Rows from ``start`` onward only populate ``actual``.
    """
    end = utc_midnight(lit(start + timedelta(days=HORIZON_DAYS)))
    closes = daily_closes(prices.where(col("scraped_at") < end))
    close = struct(
        datediff("day", lit(start)).alias("day"),
        col("price").cast("double").alias("price"),
    )
    series = materialize(
        closes.groupBy(*SERIES_KEYS).agg(
            sort_array(collect_list(when(col("day") < start, close))).alias("known"),
            map_from_entries(collect_list(when(col("day") >= start, close))).alias(
                "actuals"
            ),
        )
    )
    weights = _fit_ridge_weights(
        series.where(F.size("known") > 0).select("known.day", "known.price")
    )

    @arrow_udf("array<double>")
    def predict(days: pa.Array, amounts: pa.Array) -> pa.Array:
        forecasts = np.empty((len(days), HORIZON_DAYS))
        for rows, history in _iter_history_matrices(days, amounts):
            level, features = _build_features(
                history, np.arange(len(rows)), np.full(len(rows), history.shape[1])
            )
            forecasts[rows] = np.exp(
                level
                + (features * weights).sum(axis=2).clip(-ERROR_DISTANCE, ERROR_DISTANCE)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(days) + 1) * HORIZON_DAYS, forecasts.ravel()
        )

    last_close = try_element_at("known", lit(-1))
    predictions = materialize(
        series.where(last_close["day"] >= -7)
        .select(
            *SERIES_KEYS,
            "actuals",
            last_close["price"].alias("last"),
            predict("known.day", "known.price").alias("forecasts"),
        )
        .select("*", posexplode_outer("forecasts").alias("ahead", "forecast"))
        .select(
            *SERIES_KEYS,
            date_add(lit(start), "ahead").alias("day"),
            stored_price(col("last")).alias("last_price"),
            stored_price(col("actuals")[col("ahead")]).alias("actual"),
            "forecast",
        )
    )
    metrics = predictions.agg(
        _symmetric_error("forecast").alias("error"),
        _symmetric_error("last_price").alias("last_price_error"),
    )
    return Scored(predictions, metrics.first().asDict())


def _symmetric_error(forecast_col: str) -> Column:
    predicted = col(forecast_col).cast("double")
    actual = col("actual").cast("double")
    return avg(((predicted - actual) / (predicted + actual)) ** 2)


def _fit_ridge_weights(training_series: DataFrame) -> np.ndarray:
    moments = np.zeros((_N_SIGNALS + 2, _N_SIGNALS + 2))
    for cell, total in (
        training_series.mapInArrow(_compute_moments, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    ):
        moments.flat[cell] = total
    ridge = _RIDGE_PENALTY * max(moments[-1, -1], 1) * np.eye(_N_SIGNALS)
    # Round so that forecasts do not depend on the order in which task results were summed.
    return np.linalg.solve(moments[:-2, :-2] + ridge, moments[:-2, -2]).round(6)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate the Gram matrix of [features, target log change, 1] over all historical forecast origins."""
    moments = np.zeros((_N_SIGNALS + 2, _N_SIGNALS + 2))
    for _, history in (
        chunk for batch in batches for chunk in _iter_history_matrices(*batch.columns)
    ):
        origins = np.arange(
            history.shape[1] - HORIZON_DAYS, PROMOTION_CYCLES.max(), -HORIZON_DAYS
        )
        row, origin_idx = np.nonzero(
            ~np.isnan(history[:, origins[:, None] - np.arange(1, 8)]).all(axis=2)
        )
        level, features = _build_features(history, row, origins[origin_idx])
        target = (
            history[row[:, None], origins[origin_idx, None] + np.arange(HORIZON_DAYS)]
            - level
        )
        is_valid = np.abs(target) < ERROR_DISTANCE
        terms = np.column_stack(
            [features[is_valid], target[is_valid], np.ones(is_valid.sum())]
        )
        moments += terms.T @ terms
    yield pa.record_batch({"cell": np.arange(moments.size), "part": moments.ravel()})


def _iter_history_matrices(
    days: pa.Array, amounts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a series-by-day matrix of log closes for each chunk of series of similar age.

    Outliers are replaced by the rolling median. Each matrix is left-padded with NaN for the longest promotion cycle.
    """
    (day, bounds), log_prices = ragged.flatten(days), np.log(ragged.flatten(amounts)[0])
    widths = PROMOTION_CYCLES.max() - day[bounds[:-1]]
    pending = np.argsort(-widths, kind="stable")
    while len(pending):
        rows, pending = np.split(
            pending, [max(_CELLS_PER_BATCH // widths[pending[0]], 1)]
        )
        sizes = bounds[rows + 1] - bounds[rows]
        row, offset = ragged.expand_group_indices(sizes)
        start, size = bounds[rows][row], sizes[row]
        window_start = np.clip(
            offset - _N_NEIGHBOURS // 2, 0, np.maximum(size - _N_NEIGHBOURS, 0)
        )
        window_idx = window_start[:, None] + np.arange(_N_NEIGHBOURS)
        rolling_median = np.median(
            log_prices[start[:, None] + window_idx % size[:, None]], axis=1
        )
        close = log_prices[start + offset]
        history = np.full((len(rows), widths[rows[0]]), np.nan)
        history[row, day[start + offset]] = np.where(
            np.abs(close - rolling_median) < ERROR_DISTANCE, close, rolling_median
        )
        yield rows, history


def _build_features(
    history: np.ndarray, row: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last log close and the features (expected log changes) for each forecast origin column."""
    log_price = pd.DataFrame(history).ffill(axis=1).to_numpy()
    recent_high = log_price.copy()
    for lag in range(1, 29):
        recent_high[:, lag:] = np.fmax(recent_high[:, lag:], log_price[:, :-lag])
    depth = (log_price - recent_high) * (recent_high - log_price > PROMOTION_DEPTH)
    row, last_day, days_ahead = (
        row[:, None],
        origin[:, None] - 1,
        np.arange(HORIZON_DAYS),
    )

    def sum_to_origin(values: np.ndarray) -> np.ndarray:
        return np.nancumsum(values, axis=1)[row, last_day]

    def compute_similarity(lagged_depth: np.ndarray) -> np.ndarray:
        return (
            2
            * sum_to_origin(depth * lagged_depth)
            / (sum_to_origin(depth**2 + lagged_depth**2) + 1e-9)
        )

    similarities = np.hstack(
        [
            compute_similarity(np.roll(depth, cycle, axis=1))
            for cycle in PROMOTION_CYCLES
        ]
    )
    cycle = PROMOTION_CYCLES[similarities.argmax(axis=1), None]
    cycle_confidence = similarities.max(axis=1, keepdims=True)
    previous_cycle_depth = np.nan_to_num(depth[row, last_day + 1 + days_ahead - cycle])
    days_promoted = (
        last_day
        - np.maximum.accumulate(
            np.where(depth < 0, 0, np.arange(depth.shape[1])), axis=1
        )[row, last_day]
    )
    recovery = -depth[row, last_day] * (1 - cycle_confidence)
    level = log_price[row, last_day]
    recent_log_prices = log_price[row, last_day + np.arange(-14, 1)]
    is_repriced_daily = (np.abs(np.diff(recent_log_prices)) > 0).mean(
        axis=1, keepdims=True
    ) > 0.5
    features = np.broadcast_arrays(
        (previous_cycle_depth - depth[row, last_day]) * cycle_confidence,
        recovery * (days_promoted + days_ahead >= 7),
        recovery * (days_promoted + days_ahead >= 14),
        recovery * (days_promoted > 14),
        sum_to_origin(depth) / sum_to_origin(~np.isnan(depth)) * (1 - cycle_confidence),
        (np.nanmean(recent_log_prices[:, 1:], axis=1, keepdims=True) - level)
        * is_repriced_daily,
    )
    return level, np.stack(features, axis=2)
