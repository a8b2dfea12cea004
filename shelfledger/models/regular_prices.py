"""Estimate each series' regular price and detect its change points.

Three sources of variation are handled in turn: collection errors (short-lived outliers), promotions (dips
that recover within weeks) and daily repricing (noise whose scale can be estimated).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfledger.functions import money
from shelfledger.models import ragged
from shelfledger.models.shipping import register_pickle_by_value
from shelfledger.schemas import SERIES_KEYS

register_pickle_by_value(__name__)

# A close is an error if most of its neighbours differ from it by more than this factor.
ERROR_FACTOR = 5
MIN_PROMOTION_DEPTH = 0.08
USUAL_PROMOTION_DAYS = 14
MAX_PROMOTION_DAYS = 28
# Thresholds for a new price level: length in regular closes, relative change, and change in standard errors.
MIN_CLOSES = 7
MIN_CHANGE = 0.005
MIN_STANDARD_ERRORS = 4.0

# Log prices are summed as integer millionths, so floating-point error cannot carry over between series.
_LOG_UNIT = 1e-6
# In days since 1970-01-01.
_EPOCH_MONDAY_OFFSET = 4


def mark_promotions(closes: DataFrame) -> DataFrame:
    """Drop collection errors and return the remaining closes with their price in ``pence`` and ``is_promotion``.

    A close is a promotion if the price was clearly higher both shortly before and shortly after. Near
    either end of a series the unobserved side counts as higher, so a recent cut is not yet treated as regular.
    """
    return _map_series(
        closes, _mark_closes, "day date, pence bigint, is_promotion boolean"
    )


def weekly_regular_prices(closes: DataFrame) -> DataFrame:
    """Return the median ``pence`` per series and ``week`` of the closes :func:`mark_promotions` considers regular.

    ``old_pence`` is the series' previous available weekly median, or null if there is none.
    """
    return _map_series(
        closes, _weekly_medians, "week date, pence double, old_pence double"
    )


def detect_regular_price_breaks(closes: DataFrame) -> DataFrame:
    """Return one row per persistent change in a series' regular price.

    ``day`` is the first close at the new level and ``previous_day`` the close before it. The prices are
    the medians of the two levels, and ``n_closes`` is the number of regular closes at the new level.
    """
    points = sort_array(collect_list(struct("day", "pence", "is_promotion")))
    regular_pence = when(~col("is_promotion"), col("pence"))
    series = (
        mark_promotions(closes)
        .groupBy(*SERIES_KEYS)
        .agg(points.alias("points"), F.min(regular_pence) < F.max(regular_pence))
    )
    varying_series = series.toDF(*SERIES_KEYS, "points", "varies").filter("varies")
    fit_levels_udf = arrow_udf(
        _fit_price_levels, "array<struct<start:int,length:int,pence:bigint>>"
    )
    levels = varying_series.withColumn(
        "levels", fit_levels_udf("points.pence", "points.is_promotion")
    )
    changes = levels.select(
        "*", posexplode(F.slice("levels", 2, size("levels"))).alias("before", "new")
    )

    old_price = money.from_pence(get("levels", col("before"))["pence"])
    new_price = money.from_pence(col("new.pence"))
    return changes.select(
        *SERIES_KEYS,
        get("points", col("new.start"))["day"].alias("day"),
        get("points", col("new.start") - 1)["day"].alias("previous_day"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        money.price_ratio(new_price, old_price).alias("ratio"),
        col("new.length").alias("n_closes"),
    )


def _map_series(
    closes: DataFrame, func: Callable[..., tuple], value_schema: str
) -> DataFrame:
    """Apply ``func(series_ids, day, pence)`` to batches of complete series, each sorted by day.

    ``func`` returns an array of input row indices, used to look up each output row's series keys, followed
    by one array per column in ``value_schema``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, series_ids in ragged.rebatch_by_group(batches, SERIES_KEYS):
            row_idx, *results = func(
                series_ids, batch["day"].to_numpy(), batch["pence"].to_numpy()
            )
            arrays = [*batch.select(SERIES_KEYS).take(row_idx).columns, *results]
            yield pa.record_batch(
                arrays,
                [
                    *SERIES_KEYS,
                    *(column.split()[0] for column in value_schema.split(",")),
                ],
            )

    sorted_closes = closes.repartition("product_id").sortWithinPartitions(
        *SERIES_KEYS, "day"
    )
    points = sorted_closes.select(
        *SERIES_KEYS,
        unix_date("day").alias("day"),
        money.pence(col("price")).alias("pence"),
    )
    return points.mapInArrow(
        process_partition,
        ", ".join([*(f"{name} string" for name in SERIES_KEYS), value_schema]),
    )


def _mark_closes(series_ids: np.ndarray, day: np.ndarray, pence: np.ndarray) -> tuple:
    inlier_idx = np.flatnonzero(_is_inlier(series_ids, pence))
    is_promotion = _is_promotion(
        series_ids[inlier_idx], day[inlier_idx], pence[inlier_idx]
    )
    return (
        inlier_idx,
        pa.array(day[inlier_idx], pa.date32()),
        pence[inlier_idx],
        is_promotion,
    )


def _weekly_medians(
    series_ids: np.ndarray, day: np.ndarray, pence: np.ndarray
) -> tuple:
    inlier_idx, _, _, is_promotion = _mark_closes(series_ids, day, pence)
    regular_idx = inlier_idx[~is_promotion]
    week = day - (day - _EPOCH_MONDAY_OFFSET) % 7
    is_group_start = (np.diff(series_ids[regular_idx], prepend=-1) != 0) | (
        np.diff(week[regular_idx], prepend=0) != 0
    )
    bounds = np.append(np.flatnonzero(is_group_start), len(regular_idx))
    start_idx = regular_idx[is_group_start]
    sorted_pence = pence[regular_idx][
        np.lexsort((pence[regular_idx], np.cumsum(is_group_start)))
    ]
    twice_midpoint = bounds[:-1] + bounds[1:] - 1
    medians = (
        sorted_pence[twice_midpoint // 2] + sorted_pence[(twice_midpoint + 1) // 2]
    ) / 2
    previous_medians = pa.array(
        np.roll(medians, 1), mask=np.diff(series_ids[start_idx], prepend=-1) != 0
    )
    return start_idx, pa.array(week[start_idx], pa.date32()), medians, previous_medians


def _is_inlier(series_ids: np.ndarray, pence: np.ndarray) -> np.ndarray:
    """Flag closes that are within ``ERROR_FACTOR`` of at least half of their neighbours.

    A level that lasts for ``MIN_CLOSES`` closes always passes, however far it is from the other levels.
    """
    votes = np.zeros(len(pence), np.int64)
    upper_bound = pence * ERROR_FACTOR
    for lag in range(1, MIN_CLOSES):
        in_tolerance = (pence[lag:] <= upper_bound[:-lag]) & (
            pence[:-lag] <= upper_bound[lag:]
        )
        vote = (2 * in_tolerance - 1) * (series_ids[lag:] == series_ids[:-lag])
        votes[lag:] += vote
        votes[:-lag] += vote
    return votes >= 0


def _is_promotion(
    series_ids: np.ndarray, day: np.ndarray, pence: np.ndarray
) -> np.ndarray:
    has_fallen, recovers = np.zeros((2, len(pence)), bool)
    close = pence.astype(float)
    promotion_threshold = pence * (1 - MIN_PROMOTION_DEPTH)
    # A series has at most one close per day, so N row lags cover every close within N days.
    for lag in range(1, MAX_PROMOTION_DAYS + 1):
        in_window = (series_ids[lag:] == series_ids[:-lag]) & (
            day[lag:] - day[:-lag] <= MAX_PROMOTION_DAYS
        )
        has_fallen[lag:] |= in_window & (close[lag:] < promotion_threshold[:-lag])
        recovers[:-lag] |= in_window & (close[:-lag] < promotion_threshold[lag:])
    sizes = np.bincount(series_ids)
    ends = np.cumsum(sizes)
    is_near_start = day - day[(ends - sizes)[series_ids]] < USUAL_PROMOTION_DAYS
    is_near_end = day[ends[series_ids] - 1] - day < USUAL_PROMOTION_DAYS
    return (has_fallen & (recovers | is_near_end)) | (recovers & is_near_start)


def _fit_price_levels(pence: pa.Array, is_promotion: pa.Array) -> pa.Array:
    """Segment each series' regular closes into constant levels. ``start`` indexes all closes, promotions included."""
    all_pence, all_bounds = ragged.flatten(pence)
    regular_idx = np.flatnonzero(~ragged.flatten(is_promotion)[0])
    regular_pence = all_pence[regular_idx]
    bounds = np.searchsorted(regular_idx, all_bounds)
    series_ids = ragged.expand_group_indices(np.diff(bounds))[0]
    log_prices = np.rint(np.log(regular_pence) / _LOG_UNIT).astype(np.int64)
    abs_diffs = np.abs(np.diff(log_prices, prepend=0))
    abs_diffs[bounds[:-1]] = 0
    # The level is unchanged on most days, so the median absolute difference estimates the noise.
    noise_scale = ragged.group_medians(abs_diffs, bounds)[series_ids]

    edges = _binary_segmentation(
        log_prices, bounds, np.flatnonzero(abs_diffs), noise_scale
    )
    while True:
        levels = ragged.group_medians(regular_pence, edges)
        is_negligible = np.abs(levels[1:] / levels[:-1] - 1) < np.maximum(
            MIN_CHANGE, noise_scale[edges[1:-1]] * _LOG_UNIT
        )
        if len(
            retained_edges := np.union1d(bounds, edges[1:-1][~is_negligible])
        ) == len(edges):
            break
        edges = retained_edges

    starts = regular_idx[edges[:-1]]
    new_level_idx = np.flatnonzero(~np.isin(edges[:-1], bounds))
    log_changes = np.log(levels[new_level_idx] / levels[new_level_idx - 1])
    starts[new_level_idx] = _locate_change_points(
        all_pence,
        regular_idx[edges[new_level_idx] - 1],
        starts[new_level_idx],
        log_changes,
    )
    start_offsets = (starts - all_bounds[series_ids[edges[:-1]]]).astype(np.int32)
    segments = pa.StructArray.from_arrays(
        [start_offsets, np.diff(edges).astype(np.int32), levels],
        ["start", "length", "pence"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(edges, bounds), segments)


def _binary_segmentation(
    log_prices: np.ndarray,
    edges: np.ndarray,
    splits: np.ndarray,
    noise_scale: np.ndarray,
) -> np.ndarray:
    """Run binary segmentation on all series at once, splitting each segment at its most significant mean shift."""
    prefix_sums = np.concatenate([[0], np.cumsum(log_prices)])
    while len(splits):
        segment_ids = np.searchsorted(edges, splits, "right")
        has_min_length = (splits - edges[segment_ids - 1] >= MIN_CLOSES) & (
            edges[segment_ids] - splits >= MIN_CLOSES
        )
        splits = splits[has_min_length]
        segment_ids = segment_ids[has_min_length]
        start = edges[segment_ids - 1]
        end = edges[segment_ids]
        mean_shift = (prefix_sums[end] - prefix_sums[splits]) / (end - splits) - (
            prefix_sums[splits] - prefix_sums[start]
        ) / (splits - start)
        cusum = np.abs(mean_shift) * np.sqrt(
            (splits - start) * (end - splits) / (end - start)
        )
        best_idx = ragged.group_argmax(cusum, segment_ids)
        best_idx = best_idx[
            cusum[best_idx] > MIN_STANDARD_ERRORS * noise_scale[splits[best_idx]]
        ]
        edges = np.union1d(edges, splits[best_idx])
        splits = splits[np.isin(segment_ids, segment_ids[best_idx])]
    return edges


def _locate_change_points(
    pence: np.ndarray,
    last_old_idx: np.ndarray,
    first_new_idx: np.ndarray,
    log_changes: np.ndarray,
) -> np.ndarray:
    """Return the index of the close at which each level change took effect.

    A change during a promotion appears as a similar step in the promotional price. If there is no such step,
    fall back to the first regular close at the new level.
    """
    change_ids, offset = ragged.expand_group_indices(first_new_idx - last_old_idx)
    candidate_idx = last_old_idx[change_ids] + 1 + offset
    relative_error = np.abs(
        np.log(pence[candidate_idx] / pence[candidate_idx - 1])
        / log_changes[change_ids]
        - 1
    )
    best_idx = ragged.group_argmax(-relative_error, change_ids)
    return np.where(
        relative_error[best_idx] < 0.5, candidate_idx[best_idx], first_new_idx
    )
